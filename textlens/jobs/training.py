"""Jobs that train, compare and promote models on any table with a text and a numeric measure."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, lit

from textlens.execution import run_in_parallel, materialize
from textlens.functions.statistics import prediction_error
from textlens.models.popularity import ModelSettings, PopularityModel
from textlens.operators.evaluation import accuracy
from textlens.operators.labels import (
    Bounds,
    drop_outliers,
    label_above_mean,
    compute_mean_literal,
)
from textlens.operators.splits import TRAIN_FRACTION, split_in_order
from textlens.operators.terms import materialize_words, with_words
from textlens.operators.vectors import get_nonzero_values
from textlens.operators.word_lists import StopList
from textlens.sources.job_output import read_output, write_output, write_output_files
from textlens.sources.versions import VersionedFolder

STANDING, FRESH = "standing", "fresh"


def label_and_split(
    df: DataFrame,
    id_col: str = "article_id",
    text_col: str = "title",
    measure_col: str = "votes",
    bounds: Bounds = Bounds(),
    train_fraction: float = TRAIN_FRACTION,
) -> tuple[DataFrame, DataFrame]:
    """Drop outliers, label the remaining rows against their mean, and split into train and test.

    ``id_col`` is a unique integer column that orders the split. Both results have the three named
    columns and ``label``. They are repartitioned because, with sorted input, each split is
    concentrated in a subset of the files.
    """
    filtered = drop_outliers(
        df.select(id_col, text_col, measure_col), measure_col, bounds
    )
    split = split_in_order(filtered, id_col, train_fraction)
    labelled = label_above_mean(
        filtered, measure_col, compute_mean_literal(filtered, measure_col)
    )
    labelled = labelled.select(id_col, text_col, measure_col, "label")
    return split.train(labelled).repartition(id_col), split.test(labelled).repartition(
        id_col
    )


def popularity_pipeline(
    df: DataFrame,
    id_col: str = "article_id",
    text_col: str = "title",
    measure_col: str = "votes",
    stop_list: StopList | None = None,
    settings: ModelSettings = ModelSettings(),
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Train a random forest on the earlier rows of a raw table and return the scored test set."""
    train, test = label_and_split(df, id_col, text_col, measure_col, bounds)
    stop_list = stop_list or StopList.of(df.sparkSession)
    scored = PopularityModel.fit(train, stop_list, settings, text_col, id_col).score(
        test, text_col
    )
    return scored.withColumn(
        "pred_diff", prediction_error(col("label"), col("predicted"))
    )


def compare_settings(
    df: DataFrame,
    candidates: Mapping[str, ModelSettings],
    output_dir: str,
    id_col: str = "article_id",
    text_col: str = "title",
    measure_col: str = "votes",
    stop_list: StopList | None = None,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Train, save and reload a model for each candidate, then score the test set with it.

    The outputs are ``model_<name>``, the holdout ``accuracy`` per candidate, and the ``scores``,
    which are also returned.
    """
    spark = df.sparkSession
    stop_list = stop_list or StopList.of(spark)
    train, test = label_and_split(df, id_col, text_col, measure_col, bounds)
    words = materialize(
        with_words(train, stop_list, text_col).select(id_col, "label", "words")
    )

    def train_and_score(name: str) -> DataFrame:
        fitted = PopularityModel.fit_words(words, stop_list, candidates[name], id_col)
        path = write_output_files(spark, fitted.save, output_dir, f"model_{name}")
        model = PopularityModel.load(spark, path)
        return model.score_words(with_words(test, model.stop_list, text_col)).select(
            lit(name).alias("setting"),
            id_col,
            "label",
            "n_known",
            coalesce(array_max(get_nonzero_values("features")), lit(0.0)).alias(
                "weight_max"
            ),
            "probability",
            "predicted",
        )

    scored = reduce(
        DataFrame.unionByName, run_in_parallel(spark, train_and_score, candidates)
    )
    scores = write_output(scored, output_dir, "scores")
    write_output(accuracy(scores, ["setting"]), output_dir, "accuracy")
    return scores


class ModelRegistry:
    """A file-based model registry that tracks which saved model is in production."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    def has_model(self) -> bool:
        """Return whether a production model exists."""
        return (
            VersionedFolder(self.spark, f"{self.folder}/in_service").newest()
            is not None
        )

    def current(self) -> PopularityModel:
        """Load the production model."""
        return PopularityModel.load(self.spark, self._path_in_service())

    def install(
        self, petitions: DataFrame, stop_list: StopList, settings: ModelSettings
    ) -> None:
        """Fit a model on the training split of ``petitions`` and promote it without evaluation."""
        train, _ = label_and_split(petitions)
        self._put_in_service(self._train(train, stop_list, settings))

    def challenge(self, petitions: DataFrame) -> DataFrame:
        """Train a challenger on ``petitions`` and promote it if it outperforms the champion.

        The challenger reuses the champion's stop list and settings. Both are evaluated on the test
        petitions that neither was trained on, and a tie keeps the champion. The outputs are the
        ``scores``, which are also returned, and the ``decision`` with both accuracies. Promotion
        happens last, so an interrupted run leaves the champion in production.
        """
        champion = self.current()
        paths = {STANDING: self._path_in_service()}
        train, test = label_and_split(
            materialize(petitions.select("article_id", "title", "votes"))
        )
        paths[FRESH] = self._train(train, champion.stop_list, champion.settings)
        models = {
            STANDING: champion,
            FRESH: PopularityModel.load(self.spark, paths[FRESH]),
        }

        champion_train_ids = self.spark.read.parquet(f"{paths[STANDING]}/trained_on")
        holdout = test.join(champion_train_ids, "article_id", "left_anti")
        words = materialize_words(holdout.drop("votes"), champion.stop_list)
        scored = [
            model.score_words(words).select(lit(name).alias("model"), "*")
            for name, model in models.items()
        ]
        scores = materialize(
            reduce(DataFrame.unionByName, scored).drop("words", "features")
        )
        accuracies = accuracy(scores, ["model"])
        n_correct = dict(accuracies.select("model", "n_correct").collect())
        winner = (
            FRESH if n_correct.get(FRESH, 0) > n_correct.get(STANDING, 0) else STANDING
        )

        is_winner = col("model") == winner
        saved = write_output(
            scores.withColumn("in_service", is_winner), self.folder, "scores"
        )
        write_output(
            accuracies.withColumn("in_service", is_winner), self.folder, "decision"
        )
        self._put_in_service(paths[winner])
        return saved

    def _train(
        self, train: DataFrame, stop_list: StopList, settings: ModelSettings
    ) -> str:
        def fit_and_save(path: str) -> None:
            PopularityModel.fit(train, stop_list, settings).save(path)
            train.select("article_id").write.parquet(f"{path}/trained_on")

        return write_output_files(self.spark, fit_and_save, self.folder, "models")

    def _put_in_service(self, path: str) -> None:
        name = lit(path.rpartition("/")[2]).alias("name")
        write_output(
            self.spark.range(1, numPartitions=1).select(name), self.folder, "in_service"
        )

    def _path_in_service(self) -> str:
        name = read_output(self.spark, self.folder, "in_service").first()["name"]
        return f"{self.folder}/models/{name}"
