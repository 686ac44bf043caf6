"""Count and TF-IDF vectors. Given a fitted vocabulary, both are computed without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    explode_outer,
    from_json,
    inline_outer,
    lit,
    log,
    sqrt,
    to_json,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import ArrayType

from textlens.functions.columns import array_literal
from textlens.operators.terms import with_candidate_terms, with_terms
from textlens.operators.vocabulary import Vocabulary, VocabularySettings, fit_vocabulary

# Sentinel term index used in long-format output for rows with no in-vocabulary terms.
NO_TERM = -1


@dataclass(frozen=True)
class Weighting:
    """Options for converting term counts to TF-IDF weights."""

    norm: Literal["l1", "l2"] | None = "l2"
    use_idf: bool = True
    smooth_idf: bool = False
    sublinear_tf: bool = False

    def __post_init__(self) -> None:
        if self.norm not in ("l1", "l2", None):
            raise ValueError(f"norm must be 'l1', 'l2' or None, not {self.norm!r}")


class Vectorizer:
    """Converts a ``words`` column to sparse vectors using a fitted vocabulary."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        settings: VocabularySettings = VocabularySettings(),
        weighting: Weighting = Weighting(),
    ):
        self.vocabulary = vocabulary
        self.settings = settings
        self.weighting = weighting
        # MLlib rejects an empty vocabulary. The "" placeholder never matches, so vectors stay zero.
        terms = vocabulary.column("term") or [""]
        idf = vocabulary.column("idf_smooth" if weighting.smooth_idf else "idf") or [
            1.0
        ]
        self._counter = CountVectorizerModel.from_vocabulary(terms, "terms", "counts")
        self._scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(idf if weighting.use_idf else [1.0] * len(idf)),
            inputCol="counts",
            outputCol="_scaled",
        )
        norm_order = 1.0 if weighting.norm == "l1" else 2.0
        self._normalizer = Normalizer(
            p=norm_order, inputCol="_scaled", outputCol="features"
        )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: VocabularySettings = VocabularySettings(),
        n_docs: int | None = None,
        prune: bool = False,
    ) -> Vectorizer:
        """Fit the vocabulary and IDF on the training data. See :func:`fit_vocabulary`."""
        return cls(
            Vocabulary.from_table(fit_vocabulary(df, settings, n_docs, prune)), settings
        )

    def counts(self, df: DataFrame) -> DataFrame:
        """Add ``terms`` and the ``counts`` vector. Out-of-vocabulary terms are not counted."""
        terms_df = with_terms(df, self.settings.max_words, self.settings.min_words)
        return self._counter.transform(terms_df)

    def features(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` vector of weighted term counts. Zero vectors stay zero."""
        vocab_terms = self.vocabulary.column("term")
        settings = self.settings
        terms_df = with_candidate_terms(
            df, vocab_terms, settings.max_words, settings.min_words
        )
        counts_df = self._counter.transform(terms_df).drop("terms")
        if self.weighting.sublinear_tf:
            log_tf = transform(
                get_nonzero_values("counts"), lambda count: 1 + log(count)
            )
            # Rebuilding a vector is expensive and 1 + log(1) = 1, so only do it for counts above 1.
            log_tf_vector = when(
                array_max(get_nonzero_values("counts")) > 1,
                with_values("counts", log_tf),
            )
            counts_df = counts_df.withColumn(
                "counts", log_tf_vector.otherwise(col("counts"))
            )
        scaled_df = self._scaler.transform(counts_df).drop("counts")
        if self.weighting.norm is None:
            return scaled_df.withColumnRenamed("_scaled", "features")
        return self._normalizer.transform(scaled_df).drop("_scaled")

    def entries(self, df: DataFrame, vector: str, *keep_cols: str) -> DataFrame:
        """Explode a vector's non-zero entries into ``term_index``, ``term`` and ``value`` rows.

        A zero vector produces one row with index ``NO_TERM``, a null term and value 0.
        """
        terms = array_literal(self.vocabulary.column("term"), "string")
        return df.select(*keep_cols, inline_outer(_entries(vector))).select(
            *keep_cols,
            coalesce("term_index", lit(NO_TERM)).alias("term_index"),
            terms[col("term_index")].alias("term"),
            coalesce("value", lit(0.0)).alias("value"),
        )

    def weights(
        self, df: DataFrame, weightings: Mapping[str, Weighting], *keep_cols: str
    ) -> DataFrame:
        """Return one row per document and matched term, with one column per named weighting."""
        entries_df = self.counts(df).select(
            *keep_cols, _entries("counts").alias("_entries")
        )
        norms = {
            name: self._length(col("_entries"), how) for name, how in weightings.items()
        }
        entry = col("_entry")
        weight_cols = [
            (self._raw(entry, how) / col(name)).alias(name)
            for name, how in weightings.items()
        ]
        return (
            entries_df.withColumns(norms)
            .withColumn("_entry", explode_outer("_entries"))
            .filter(entry.isNotNull())
            .select(*keep_cols, "_entry.term_index", *weight_cols)
        )

    def _raw(self, entry: Column, how: Weighting) -> Column:
        tf = 1 + log(entry["value"]) if how.sublinear_tf else entry["value"]
        if not how.use_idf:
            return tf
        idf = self.vocabulary.column("idf_smooth" if how.smooth_idf else "idf")
        return tf * array_literal(idf, "double")[entry["term_index"]]

    def _length(self, entries: Column, how: Weighting) -> Column:
        if how.norm is None:
            return lit(1.0)
        raw_weights = transform(entries, lambda entry: self._raw(entry, how))
        if how.norm == "l1":
            return aggregate(raw_weights, lit(0.0), lambda acc, x: acc + x)
        return sqrt(aggregate(raw_weights, lit(0.0), lambda acc, x: acc + x * x))


def get_nonzero_indices(vector: str) -> Column:
    """Return the indices of a sparse vector's non-zero entries in ascending order."""
    return unwrap_udt(vector)["indices"]


def get_nonzero_values(vector: str) -> Column:
    """Return the non-zero values of a sparse vector."""
    return unwrap_udt(vector)["values"]


def with_values(vector: str, values: Column) -> Column:
    """Replace the values of a sparse vector, preserving its indices.

    No SQL function builds a sparse vector, so this uses a JSON round trip, which preserves
    doubles exactly.
    """
    vector_struct = unwrap_udt(vector).withField("values", values)
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]


def vector_sum(vector: str) -> Column:
    """Return the sum of a vector's values."""
    return aggregate(get_nonzero_values(vector), lit(0.0), lambda acc, x: acc + x)


def _entries(vector: str) -> Column:
    return arrays_zip(
        get_nonzero_indices(vector).alias("term_index"),
        get_nonzero_values(vector).alias("value"),
    )
