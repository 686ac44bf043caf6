"""Vocabulary selection and inverse document frequency (IDF) fitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from textlens.execution import create_local_dataframe, materialize
from textlens.functions.statistics import inverse_document_frequency
from textlens.functions.text import mask_unlisted_tokens
from textlens.operators.terms import (
    MAX_TERM_WORDS,
    term_statistics,
    compute_out_of_fold_term_statistics,
)

VOCABULARY_SCHEMA = (
    "term string, term_index int, cf bigint, df bigint, n_docs bigint, "
    "idf double, idf_smooth double"
)

# A vocabulary is sent to every task, so its size has a hard limit.
MAX_VOCABULARY_SIZE = 500_000


@dataclass(frozen=True)
class VocabularySettings:
    """Settings for vocabulary selection.

    The vocabulary contains the ``max_features`` most frequent terms that occur in at least
    ``min_df`` documents. Terms are n-grams of ``min_words`` to ``max_words`` words.
    """

    max_features: int = 2000
    min_df: int = 2
    max_words: int = MAX_TERM_WORDS
    min_words: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.max_words:
            raise ValueError("min_words must lie from 1 to max_words")
        if not 1 <= self.max_features <= MAX_VOCABULARY_SIZE:
            raise ValueError(f"max_features must lie from 1 to {MAX_VOCABULARY_SIZE}")

    @property
    def prunable(self) -> bool:
        """Whether the n-gram range includes both unigrams and longer n-grams to prune."""
        return self.min_words == 1 < self.max_words


@dataclass(frozen=True)
class Vocabulary:
    """An in-memory fitted vocabulary, with entries sorted by ``term_index``."""

    entries: tuple[Row, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> Vocabulary:
        """Collect the output of :func:`fit_vocabulary`, or a saved copy of it, to the driver."""
        columns = StructType.fromDDL(VOCABULARY_SCHEMA).names
        entries = table.select(columns).take(MAX_VOCABULARY_SIZE + 1)
        if len(entries) > MAX_VOCABULARY_SIZE:
            raise ValueError(f"a vocabulary holds at most {MAX_VOCABULARY_SIZE} terms")
        return cls(tuple(sorted(entries, key=lambda entry: entry.term_index)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the entries as a DataFrame."""
        return create_local_dataframe(spark, self.entries, VOCABULARY_SCHEMA)

    def commonest(self, size: int) -> Vocabulary:
        """Return the most frequent terms, reindexed as if fitted with ``max_features=size``."""
        top_entries = sorted(
            self.entries, key=lambda entry: (-entry.cf, entry.term_index)
        )[:size]
        indexed = enumerate(sorted(top_entries, key=lambda entry: entry.term_index))
        return Vocabulary(
            tuple(Row(**entry.asDict() | {"term_index": i}) for i, entry in indexed)
        )

    def column(self, name: str) -> list:
        """Return the values of one field, such as ``term`` or ``idf``, for all entries."""
        return [entry[name] for entry in self.entries]

    def __len__(self) -> int:
        return len(self.entries)


def fit_vocabulary(
    df: DataFrame,
    settings: VocabularySettings = VocabularySettings(),
    n_docs: int | None = None,
    prune: bool = False,
) -> DataFrame:
    """Fit a vocabulary on the ``words`` column. Rows without words still count as documents.

    Pass the row count as ``n_docs`` to avoid recomputing it. ``prune`` gives the same result with
    an extra pass and a much smaller shuffle. It helps when most multi-word terms occur only once,
    as in long texts, and requires ``min_words=1``.
    """
    if prune and settings.min_words > 1:
        raise ValueError("pruning needs min_words=1")
    doc_count = df.agg(count("*")).scalar() if n_docs is None else lit(n_docs)
    words_df = df.select(_mask_rare_words(df, settings).alias("words")) if prune else df
    stats_df = term_statistics(words_df, settings.max_words, settings.min_words)
    return select_vocabulary(stats_df, doc_count, settings)


def fit_fold_vocabularies(
    df: DataFrame, folds: int, settings: VocabularySettings = VocabularySettings()
) -> list[DataFrame]:
    """Fit an out-of-fold vocabulary for each ``fold``, counting terms in a single pass.

    Each result is equivalent to :func:`fit_vocabulary` on the rows of all other folds.
    """
    stats_df = compute_out_of_fold_term_statistics(
        df, folds, settings.max_words, settings.min_words
    )
    candidates_df = materialize(stats_df.filter(array_max("df") >= settings.min_df))
    train_sizes = df.agg(
        *(count_if(col("fold") != fold) for fold in range(folds))
    ).first()

    def select_fold_vocabulary(fold: int) -> DataFrame:
        fold_df = candidates_df.withColumns(
            {name: col(name)[fold] for name in ("cf", "df")}
        )
        return select_vocabulary(
            fold_df.filter("cf > 0"), lit(train_sizes[fold]), settings
        )

    return list(map(select_fold_vocabulary, range(folds)))


def select_vocabulary(
    stats_df: DataFrame,
    n_docs: Column,
    settings: VocabularySettings = VocabularySettings(),
) -> DataFrame:
    """Select the vocabulary from term statistics and index it from 0 in code-point order.

    Frequency ties at the cutoff are also broken by code point, so the result is deterministic.
    """
    return (
        _select_most_frequent_terms(stats_df, settings.min_df, settings.max_features)
        .select(
            "term",
            (row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
            "cf",
            "df",
            n_docs.cast("bigint").alias("n_docs"),
        )
        .withColumn("idf", inverse_document_frequency(col("n_docs"), col("df")))
        .withColumn(
            "idf_smooth", inverse_document_frequency(col("n_docs"), col("df"), True)
        )
    )


def _select_most_frequent_terms(
    stats_df: DataFrame, min_df: int, limit: int
) -> DataFrame:
    return stats_df.filter(col("df") >= min_df).orderBy(desc("cf"), "term").limit(limit)


def _mask_rare_words(df: DataFrame, settings: VocabularySettings) -> Column:
    """Return ``words`` with nulls in place of words too rare to appear in any vocabulary term.

    An n-gram is never more frequent than any of its words. A word that is less frequent than the
    top ``max_features`` unigrams therefore cannot be selected, alone or as part of an n-gram.
    """
    limit = 10 * settings.max_features
    top_words = _select_most_frequent_terms(
        term_statistics(df, max_words=1), settings.min_df, limit
    ).collect()
    min_cf = (
        top_words[settings.max_features - 1].cf
        if len(top_words) >= settings.max_features
        else 0
    )
    frequent_words = [row.term for row in top_words if row.cf >= min_cf]
    if len(frequent_words) == limit:
        # Ties at the cutoff may extend beyond the collected rows, so skip pruning.
        return col("words")
    return mask_unlisted_tokens("words", frequent_words)


def preview_vocabulary(vocabulary: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` terms along with the total vocabulary size."""
    vocabulary_size = count("*").over(Window.partitionBy()).alias("vocabulary_size")
    return vocabulary.select("term_index", "term", vocabulary_size).filter(
        col("term_index") < n
    )


def compare_vocabularies(train: DataFrame, test: DataFrame) -> DataFrame:
    """Full outer join two vocabularies to show which terms were added, removed or reindexed."""

    def prefix_columns(vocabulary: DataFrame, name: str) -> DataFrame:
        return vocabulary.select("term", "term_index", "idf").toDF(
            "term", f"{name}_index", f"{name}_idf"
        )

    status = (
        when(col("test_index").isNull(), "train_only")
        .when(col("train_index").isNull(), "test_only")
        .when(col("train_index") == col("test_index"), "same_index")
        .otherwise("moved")
    )
    joined_df = prefix_columns(train, "train").join(
        prefix_columns(test, "test"), "term", "full"
    )
    return joined_df.select(
        "term",
        "train_index",
        "test_index",
        "train_idf",
        "test_idf",
        status.alias("status"),
    )
