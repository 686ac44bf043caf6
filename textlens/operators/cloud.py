"""Word cloud data preparation: token filtering, word and phrase counts, and term weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    desc,
    inline,
    lag,
    lit,
    size,
    struct,
    transform,
    when,
)

from textlens.execution import materialize
from textlens.functions import text
from textlens.functions.statistics import log_likelihood_ratio
from textlens.operators.ranking import get_top_k_rows
from textlens.operators.word_lists import (
    ENGLISH,
    Blocklist,
    StopList,
    clean_tokens,
    flatten_tokens,
)

CLOUD_SIZE = 200
MAX_TOKEN_LENGTH = 10
# A bigram is treated as a phrase when its log-likelihood ratio exceeds this threshold.
PHRASE_THRESHOLD = 30.0


@dataclass(frozen=True)
class CloudFilter:
    """Token filter for word clouds. The blocklist is never applied to model inputs."""

    stop_list: StopList
    blocklist: Blocklist
    max_length: int = MAX_TOKEN_LENGTH

    def candidates(self, df: DataFrame, column: str = "title") -> DataFrame:
        """Add ``tokens`` with stop words and overlong tokens removed, before blocklist filtering."""
        cleaned_df = clean_tokens(df, self.stop_list, column)
        return cleaned_df.withColumn(
            "tokens", text.filter_tokens_by_length("tokens", self.max_length)
        )

    def tokens(self, df: DataFrame, column: str = "title") -> DataFrame:
        """Add the ``tokens`` that pass all filters, preserving punctuation."""
        return self.blocklist.remove_from(self.candidates(df, column), "tokens")

    def words(self, df: DataFrame, column: str = "title") -> DataFrame:
        """Add ``words``: the tokens with punctuation, possessives and numbers removed.

        English stop words are filtered again because stripping punctuation exposes more of them.
        """
        extracted_words = text.words("tokens", text.CLOUD_WORD_PATTERN)
        words_df = (
            self.tokens(df, column).withColumn("words", extracted_words).drop("tokens")
        )
        stripped = transform("words", text.without_possessive)
        return (
            self.stop_list.only(ENGLISH)
            .remove_from(words_df, "words")
            .withColumn("words", F.filter(stripped, lambda word: ~text.is_number(word)))
        )


def count_tokens(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count all occurrences of each element of ``tokens``, as ``term`` and ``n``."""
    exploded_df = flatten_tokens(df, *by)
    return exploded_df.groupBy(*by, col("token").alias("term")).agg(
        count("*").alias("n")
    )


def leading_terms(
    counts_df: DataFrame, k: int = CLOUD_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Rank the top ``k`` terms by ``n`` and add ``weight``, normalized by the highest count."""
    top_terms_df = get_top_k_rows(counts_df, k, [desc("n"), "term"], by)
    weighted_df = top_terms_df.withColumn(
        "weight", col("n") / F.max("n").over(Window.partitionBy(*by))
    )
    value_cols = [name for name in counts_df.columns if name not in (*by, "term")]
    return weighted_df.select(*by, "term", "rank", *value_cols, "weight")


def get_monthly_top_terms(df: DataFrame, segment_col: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` terms per segment and ``month_start``, with previous-month counts."""
    term_window = Window.partitionBy(segment_col, "term").orderBy("month_start")
    is_consecutive = lag("month_start").over(term_window) == add_months(
        "month_start", -1
    )
    n_previous = when(is_consecutive, lag("n").over(term_window)).otherwise(0)
    by = [segment_col, "month_start"]
    counts_df = count_tokens(df, by).withColumn("n_previous", n_previous)
    return leading_terms(counts_df, k, by).select(
        *by, "term", "rank", "n", "weight", "n_previous"
    )


def count_words(df: DataFrame) -> DataFrame:
    """Count the elements of ``words``, merging each plural into its singular if both occur."""
    word = col("token")
    occurrences_df = flatten_tokens(df, column="words").select(
        text.singularize(word).alias("stem"),
        _is_singular(word).alias("is_singular"),
        lit(1).alias("n"),
    )
    return _merge_plural_counts(occurrences_df).drop("stem")


def find_phrases(df: DataFrame, threshold: float = PHRASE_THRESHOLD) -> DataFrame:
    """Find collocations: bigrams in ``words`` whose log-likelihood ratio exceeds ``threshold``."""
    return _compute_word_and_phrase_counts(df, threshold)[1]


def count_words_and_phrases(
    df: DataFrame, threshold: float = PHRASE_THRESHOLD
) -> DataFrame:
    """Count phrases and word occurrences outside of phrases, as ``term`` and ``n``."""
    words_df, phrases_df = _compute_word_and_phrase_counts(df, threshold)

    def build_delta(term: Column, n: Column, is_phrase: bool) -> Column:
        return struct(
            term.alias("term"), n.alias("n"), lit(is_phrase).alias("is_phrase")
        )

    first_word = col("word1")
    second_word = col("word2")
    bigram_count = col("c12")
    count_deltas = array(
        build_delta(concat_ws(" ", first_word, second_word), bigram_count, True),
        build_delta(first_word, -bigram_count, False),
        build_delta(second_word, -bigram_count, False),
    )
    return (
        words_df.select(inline(array(build_delta(col("word"), col("n"), False))))
        .unionByName(phrases_df.select(inline(count_deltas)))
        .groupBy("term", "is_phrase")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > 0)
        .select("term", "n", "is_phrase")
    )


def _is_singular(word: Column) -> Column:
    return text.singularize(word) == word


def _merge_plural_counts(counts_df: DataFrame) -> DataFrame:
    """Sum ``n`` per ``stem``, using the plural form for ``word`` only if no singular occurs."""
    singular_form = when(bool_or("is_singular"), col("stem"))
    return counts_df.groupBy("stem").agg(
        singular_form.otherwise(concat("stem", lit("s"))).alias("word"),
        F.sum("n").alias("n"),
    )


def _compute_word_and_phrase_counts(
    df: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Count words and phrases in a single scan by pairing each word with the next word or null.

    Bigrams are keyed by stem, which a word shares with its plural, so they can be counted before
    determining which plurals to merge.
    """
    bigrams = arrays_zip(
        col("words").alias("word"), F.slice("words", 2, size("words")).alias("next")
    )
    bigrams_df = materialize(
        df.select(inline(bigrams))
        .groupBy(
            text.singularize(col("word")).alias("stem"),
            text.singularize(col("next")).alias("next_stem"),
        )
        .agg(
            count("*").alias("n"),
            bool_or(_is_singular(col("word"))).alias("is_singular"),
        )
    )
    words_df = materialize(_merge_plural_counts(bigrams_df))
    total = lit(words_df.agg(F.sum("n")).first()[0]).cast("bigint")
    phrases_df = (
        bigrams_df.join(words_df.toDF("stem", "word1", "c1"), "stem")
        .join(words_df.toDF("next_stem", "word2", "c2"), "next_stem")
        .select("word1", "word2", "c1", "c2", col("n").alias("c12"))
        .withColumn(
            "score", log_likelihood_ratio(col("c1"), col("c2"), col("c12"), total)
        )
        .filter(col("score") > threshold)
    )
    return words_df, phrases_df
