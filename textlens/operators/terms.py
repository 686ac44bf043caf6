"""Extraction of terms (word n-grams) from cleaned text for use as model features."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    when,
    zip_with,
)

from textlens.execution import materialize
from textlens.functions import text
from textlens.operators.word_lists import StopList, clean_tokens

MAX_TERM_WORDS = 3

# Above this many n-gram prefixes, the lookup costs more in query planning than it saves.
_MAX_PREFIXES = 10_000


def with_words(df: DataFrame, stop_list: StopList, column: str = "title") -> DataFrame:
    """Add ``words``: the words of two or more characters in a text's cleaned tokens."""
    cleaned_df = clean_tokens(df, stop_list, column)
    return cleaned_df.withColumn("words", text.words("tokens")).drop("tokens")


def materialize_words(
    df: DataFrame, stop_list: StopList, column: str = "title", key: str = "article_id"
) -> DataFrame:
    """Replace a text column with its ``words`` and materialize the result for reuse.

    Repartitions by key first, since a slice of a chronologically ordered archive spans few files.
    """
    words_df = with_words(df.repartition(key), stop_list, column)
    return materialize(words_df if column in (key, "words") else words_df.drop(column))


def with_terms(
    df: DataFrame, max_words: int = MAX_TERM_WORDS, min_words: int = 1
) -> DataFrame:
    """Add ``terms``: all space-joined n-grams of ``words``, from ``min_words`` to ``max_words``.

    N-grams can span tokens removed during cleaning, but never span rows.
    """
    ngram_cols = {
        n: f"_terms_of_{n}" if n > 1 else "words"
        for n in range(min_words, max_words + 1)
    }
    ngrams_df = df
    for n in range(max(min_words, 2), max_words + 1):
        ngrams_df = NGram(n=n, inputCol="words", outputCol=ngram_cols[n]).transform(
            ngrams_df
        )
    return ngrams_df.select(*df.columns, concat(*ngram_cols.values()).alias("terms"))


def with_candidate_terms(
    df: DataFrame,
    vocabulary: Iterable[str],
    max_words: int = MAX_TERM_WORDS,
    min_words: int = 1,
) -> DataFrame:
    """Add ``terms`` like :func:`with_terms`, but prune most phrases that are not in ``vocabulary``.

    An n-gram is extended by the next word only if it is a prefix of a vocabulary term. All
    occurrences of vocabulary terms are kept.
    """
    prefixes = {
        term[:end]
        for term in vocabulary
        for end, char in enumerate(term)
        if char == " "
    }
    if len(prefixes) > _MAX_PREFIXES:
        return with_terms(df, max_words, min_words)

    def append_word(run: Column, word: Column) -> Column:
        return when(run.isNotNull(), concat(run, lit(" "), word))

    ngrams_df, ngram_cols = df, ["words"]
    for n in range(2, max_words + 1):
        matched_prefixes = text.mask_unlisted_tokens(ngram_cols[-1], sorted(prefixes))
        ngram_cols.append(f"_terms_of_{n}")
        ngrams = zip_with(
            matched_prefixes, F.slice("words", n, size("words")), append_word
        )
        ngrams_df = ngrams_df.withColumn(ngram_cols[-1], ngrams)
    terms = array_compact(concat(*ngram_cols[min_words - 1 :]))
    return ngrams_df.select(*df.columns, terms.alias("terms"))


def explode_terms(
    df: DataFrame, *keep_cols: str, max_words: int = MAX_TERM_WORDS, min_words: int = 1
) -> DataFrame:
    """Explode ``words`` into one row per ``term``, with its word count and start position."""
    windows_df = df.select(*keep_cols, posexplode(_runs(max_words)).alias("pos", "run"))
    lengths = range(min_words, max_words + 1)
    stack_args = [arg for n in lengths for arg in (lit(n), _build_ngram("run", n))]
    return (
        windows_df.select(
            *keep_cols,
            "pos",
            stack(lit(len(lengths)), *stack_args).alias("n_words", "term"),
        )
        .filter(col("term").isNotNull())
        .select(*keep_cols, "n_words", "pos", "term")
    )


def term_statistics(
    df: DataFrame, max_words: int = MAX_TERM_WORDS, min_words: int = 1
) -> DataFrame:
    """Compute collection frequency ``cf`` and document frequency ``df`` per ``term`` of ``words``.

    Sorting a row's sliding word windows makes those with the same prefix adjacent, so comparing
    each with the previous one detects repeated terms within the row. Both counts then come from one
    partially aggregated shuffle by term, without row IDs. Terms never span a null word.
    """
    return (
        _explode_terms_with_repeat_flag(df, max_words, min_words)
        .groupBy("term")
        .agg(count("*").alias("cf"), count_if(~col("is_repeat")).alias("df"))
    )


def compute_out_of_fold_term_statistics(
    df: DataFrame, folds: int, max_words: int = MAX_TERM_WORDS, min_words: int = 1
) -> DataFrame:
    """Compute :func:`term_statistics` as arrays, where index ``n`` excludes rows in ``fold`` n."""
    out_of_fold_filters = [col("fold") != fold for fold in range(folds)]
    is_first = ~col("is_repeat")
    return (
        _explode_terms_with_repeat_flag(df, max_words, min_words, "fold")
        .groupBy("term")
        .agg(
            array(*map(count_if, out_of_fold_filters)).alias("cf"),
            array(
                *(count_if(condition & is_first) for condition in out_of_fold_filters)
            ).alias("df"),
        )
    )


def _explode_terms_with_repeat_flag(
    df: DataFrame, max_words: int, min_words: int, *keep_cols: str
) -> DataFrame:
    """Explode ``words`` into ``term`` rows, flagging duplicates within a row with ``is_repeat``."""
    windows_df = (
        df.select(*keep_cols, sort_array(_runs(max_words)).alias("run"))
        .withColumn("previous", concat(array(lit(None)), "run"))
        .select(*keep_cols, inline(arrays_zip("run", "previous")))
    )
    stack_args, is_repeat = [], lit(True)
    for n in range(1, max_words + 1):
        is_repeat &= col(f"run.word{n}").eqNullSafe(col(f"previous.word{n}"))
        if n >= min_words:
            stack_args += [_build_ngram("run", n), is_repeat]
    terms = stack(lit(len(stack_args) // 2), *stack_args).alias("term", "is_repeat")
    return windows_df.select(*keep_cols, terms).filter(col("term").isNotNull())


def _runs(max_words: int) -> Column:
    """Build sliding windows over ``words``, one struct per position, null-padded past the end."""
    words = col("words")
    shifted = [
        F.slice(words, n, size(words)).alias(f"word{n}")
        for n in range(1, max_words + 1)
    ]
    return arrays_zip(*shifted)


def _build_ngram(run: str, n_words: int) -> Column:
    """Join the first ``n_words`` words of the ``run`` struct with spaces; null if any is null."""
    parts = [
        part
        for n in range(1, n_words + 1)
        for part in (lit(" "), col(f"{run}.word{n}"))
    ]
    return concat(*parts[1:])
