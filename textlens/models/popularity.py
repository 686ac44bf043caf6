"""End-to-end model that predicts popularity from a raw title."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from textlens.execution import run_in_parallel, create_local_dataframe
from textlens.models.common import Classifier, predict
from textlens.models.forest import ForestSettings, fit_forest, load_forest
from textlens.operators.terms import materialize_words, with_words
from textlens.operators.vectors import Vectorizer, Weighting, get_nonzero_indices
from textlens.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    Vocabulary,
    VocabularySettings,
    fit_vocabulary,
)
from textlens.operators.word_lists import StopList
from textlens.sources.files import read_text, write_text
from textlens.sources.tables import SCHEMAS
from textlens.sources.versions import VersionedFolder


class EmptyVocabularyError(ValueError):
    """Raised when no term occurs in enough training titles to build a vocabulary."""


def require_nonempty_vocabulary(vectorizer: Vectorizer) -> Vectorizer:
    """Refuse a vectorizer whose vocabulary is empty."""
    if not vectorizer.vocabulary:
        raise EmptyVocabularyError(
            "the vocabulary is empty: no term occurs in enough training titles; "
            "supply more titles, lower min_df or shorten the stop list"
        )
    return vectorizer


@dataclass(frozen=True)
class ModelSettings:
    """Settings for vocabulary selection, term weighting and forest training."""

    vocabulary: VocabularySettings = VocabularySettings()
    forest: ForestSettings = ForestSettings()
    weighting: Weighting = Weighting()

    def vectorizer(self, vocabulary: Vocabulary) -> Vectorizer:
        """Build a vectorizer for ``vocabulary`` using these settings."""
        return Vectorizer(vocabulary, self.vocabulary, self.weighting)


@dataclass(frozen=True)
class PopularityModel:
    """A forest together with the stop list, vocabulary and IDF that it was trained with."""

    stop_list: StopList
    vectorizer: Vectorizer
    forest: Classifier
    settings: ModelSettings

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        stop_list: StopList,
        settings: ModelSettings = ModelSettings(),
        text_col: str = "title",
        key: str = "article_id",
    ) -> PopularityModel:
        """Fit the vocabulary, IDF and forest on rows with text, a unique key and 0/1 ``label``."""
        text_df = train_df.select(key, "label", col(text_col).alias("_text"))
        return cls.fit_words(
            materialize_words(text_df, stop_list, "_text", key),
            stop_list,
            settings,
            key,
        )

    @classmethod
    def fit_words(
        cls,
        train_df: DataFrame,
        stop_list: StopList,
        settings: ModelSettings = ModelSettings(),
        key: str = "article_id",
        vocabulary: Vocabulary | None = None,
    ) -> PopularityModel:
        """Like :meth:`fit`, but use an existing ``words`` column so fits can share tokenization."""
        if vocabulary is None:
            vocabulary_df = fit_vocabulary(
                train_df, settings.vocabulary, prune=settings.vocabulary.prunable
            )
            vocabulary = Vocabulary.from_table(vocabulary_df)
        vectorizer = require_nonempty_vocabulary(settings.vectorizer(vocabulary))
        forest = fit_forest(vectorizer.features(train_df), settings.forest, key)
        return cls(stop_list, vectorizer, forest, settings)

    def score(self, df: DataFrame, text_col: str = "title") -> DataFrame:
        """Score raw text, adding ``n_known`` (known terms), ``probability`` and ``predicted``."""
        return self.score_words(with_words(df, self.stop_list, text_col)).drop(
            "words", "features"
        )

    def score_words(self, df: DataFrame) -> DataFrame:
        """Like :meth:`score`, but use an existing ``words`` column and keep ``features``."""
        n_known = size(get_nonzero_indices("features"))
        return predict(
            self.forest, self.vectorizer.features(df).withColumn("n_known", n_known)
        )

    def importances(self) -> DataFrame:
        """Rank the terms by feature importance (normalized impurity decrease)."""
        scores = self.forest.featureImportances.toArray().tolist()
        terms = self.vectorizer.vocabulary.column("term")
        order = sorted(range(len(terms)), key=lambda index: (-scores[index], index))
        rows = [
            (terms[index], index, scores[index], rank)
            for rank, index in enumerate(order, 1)
        ]
        schema = "term string, term_index int, importance double, rank int"
        return create_local_dataframe(self.stop_list.table.sparkSession, rows, schema)

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain a model."""
        spark = self.stop_list.table.sparkSession
        settings = asdict(self.settings) | {
            "custom_suffixes": self.stop_list.custom_suffixes
        }
        writers = {
            "forest": self.forest.save,
            "stop_words": self.stop_list.table.write.parquet,
            "vocabulary": self.vectorizer.vocabulary.to_table(spark).write.parquet,
            "settings.json": lambda path: write_text(
                spark, path, json.dumps(settings, indent=2)
            ),
        }
        run_in_parallel(
            spark, lambda artifact: writers[artifact](f"{folder}/{artifact}"), writers
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PopularityModel:
        """Load a saved model, or the latest version in a job's ``model`` output.

        The loaded model produces exactly the same scores as the original.
        """
        if version := VersionedFolder(spark, folder).newest():
            folder = version.path
        saved_settings = json.loads(read_text(spark, f"{folder}/settings.json"))
        settings = ModelSettings(
            VocabularySettings(**saved_settings["vocabulary"]),
            ForestSettings(**saved_settings["forest"]),
            Weighting(**saved_settings.get("weighting", {})),
        )
        stop_words_df = spark.read.schema(SCHEMAS["stop_words"]).parquet(
            f"{folder}/stop_words"
        )
        vocabulary_df = spark.read.schema(VOCABULARY_SCHEMA).parquet(
            f"{folder}/vocabulary"
        )
        return cls(
            StopList(stop_words_df, tuple(saved_settings["custom_suffixes"])),
            settings.vectorizer(Vocabulary.from_table(vocabulary_df)),
            load_forest(spark, f"{folder}/forest"),
            settings,
        )
