"""End-to-end analysis pipeline, from CSV exports to the final report.

Each stage persists its outputs for downstream stages to read, so an interrupted run can resume
where it left off. The outputs of the stages are:

``ingest``    quarantine, petitions
``profile``   owed_answers, kept, histogram, profile, first_rows
``cloud``     cloud_terms
``features``  vocabulary, vocabulary_preview, vectors, class_balance
``predict``   model, scored, prediction_counts, accuracy
``validate``  fold_scores
``report``    report
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, min_by

from textlens.execution import cached, run_in_parallel, repartition_small_scan
from textlens.functions.statistics import prediction_error
from textlens.models.common import predict
from textlens.models.forest import fit_forest
from textlens.models.popularity import (
    ModelSettings,
    PopularityModel,
    require_nonempty_vocabulary,
)
from textlens.models.validation import fold_scores
from textlens.operators.cloud import (
    CLOUD_SIZE,
    CloudFilter,
    count_words_and_phrases,
    leading_terms,
)
from textlens.operators.evaluation import accuracy
from textlens.operators.ingest import (
    FIELDS,
    check_records,
    get_latest_records,
    rejected_records,
    select_valid_records,
)
from textlens.operators.labels import (
    Bounds,
    drop_outliers,
    flag_above,
    label_above_mean,
)
from textlens.operators.profile import first_rows, histogram, summarize, value_counts
from textlens.operators.splits import (
    FOLDS,
    TEST,
    TRAIN,
    TRAIN_FRACTION,
    Split,
    class_balance,
    split_in_order,
)
from textlens.operators.terms import materialize_words
from textlens.operators.vectors import Vectorizer
from textlens.operators.vocabulary import Vocabulary, fit_vocabulary, preview_vocabulary
from textlens.operators.word_lists import Blocklist, StopList
from textlens.sources.csv_records import column_names, read_records
from textlens.sources.job_output import JobRun, fingerprint_files, digest_of_rows
from textlens.sources.tables import NUMERIC_COLUMNS

log = logging.getLogger(__name__)

STAGES = ("ingest", "profile", "cloud", "features", "predict", "validate", "report")


@dataclass(frozen=True)
class AnalysisSettings:
    """All settings that affect the results, apart from the input and the word lists."""

    bounds: Bounds = Bounds()
    cloud_size: int = CLOUD_SIZE
    train_fraction: float = TRAIN_FRACTION
    folds: int = FOLDS
    model: ModelSettings = ModelSettings()


def run_analysis(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    goal: str = "report",
    *,
    stop_list: StopList | None = None,
    blocklist: Blocklist | None = None,
    settings: AnalysisSettings = AnalysisSettings(),
    source_version: str | None = None,
    resume: bool = True,
    pause: bool = False,
) -> DataFrame:
    """Run the ``goal`` stage and its dependencies, and return that stage's main output.

    ``source`` is a path to CSV exports, a DataFrame of raw records, or a DataFrame of typed
    petitions. If the last run in ``output_dir`` is incomplete and had the same input, word lists
    and settings, it is resumed. Files are fingerprinted by name, size and modification time, and a
    DataFrame by its rows. To skip that row scan, pass a ``source_version`` that changes whenever
    the input does. ``pause`` leaves the run marked as incomplete, so a later call can continue to
    a downstream stage.
    """
    if goal not in STAGES:
        raise ValueError(f"unknown stage {goal!r}; choose one of {', '.join(STAGES)}")
    word_lists = CloudFilter(
        stop_list or StopList.of(spark), blocklist or Blocklist.of(spark)
    )
    source_digest = source_version or _compute_source_digest(spark, source)
    list_entries = word_lists.stop_list.matches().unionByName(
        word_lists.blocklist.fragments(), allowMissingColumns=True
    )
    description = (
        f"input {source_digest}\nlists {digest_of_rows(list_entries)}\n{settings}\n"
    )
    run = JobRun(spark, output_dir, description, resume)
    result = getattr(_Analysis(run, source, word_lists, settings), goal)
    if not pause:
        run.complete()
    return result


def _compute_source_digest(spark: SparkSession, source: str | DataFrame) -> str:
    return (
        fingerprint_files(spark, source)
        if isinstance(source, str)
        else digest_of_rows(source)
    )


@dataclass
class _Analysis:
    """The stages of one run. Each is computed lazily and triggers its upstream stages."""

    run: JobRun
    source: str | DataFrame
    word_lists: CloudFilter
    settings: AnalysisSettings

    @cached_property
    def ingest(self) -> DataFrame:
        """The typed petitions. Invalid records are quarantined."""
        if path := self.run.finished("petitions"):
            return self.run.spark.read.parquet(path)
        records = self.source
        if isinstance(records, str):
            records = read_records(self.run.spark, records)
            column_names(records, required=FIELDS)
        if "record_text" not in records.columns:
            return self.run.table("petitions", lambda: records)
        with cached(check_records(records)) as checked:
            self.run.table("quarantine", lambda: rejected_records(checked))
            return self.run.table(
                "petitions", lambda: get_latest_records(select_valid_records(checked))
            )

    @cached_property
    def profile(self) -> DataFrame:
        """Summary statistics of the numeric columns before and after outlier removal."""
        loaded, filtered = self.ingest, self._kept
        return self._tables(
            {
                "owed_answers": lambda: flag_above(loaded).filter("answer"),
                "histogram": lambda: histogram(filtered, "votes"),
                "first_rows": lambda: _union_stages(
                    first_rows(loaded), first_rows(filtered)
                ),
                "profile": lambda: _union_stages(
                    summarize(loaded, NUMERIC_COLUMNS),
                    summarize(filtered, [*NUMERIC_COLUMNS, "label"]),
                ),
            }
        )["profile"]

    @cached_property
    def cloud(self) -> DataFrame:
        """Weighted words and phrases for the word cloud, from the titles of non-outlier rows."""

        def build() -> DataFrame:
            counts = count_words_and_phrases(
                self.word_lists.words(repartition_small_scan(self._kept))
            )
            return leading_terms(counts, self.settings.cloud_size)

        return self.run.table("cloud_terms", build)

    @cached_property
    def features(self) -> DataFrame:
        """The labelled TF-IDF vectors of the train and test sets."""

        def build() -> DataFrame:
            vectors = self._vectorizer.features(self._words).withColumn(
                "split", self._split.side()
            )
            return vectors.select("article_id", "votes", "split", "label", "features")

        vocabulary = self._vocabulary
        vectors = self.run.table("vectors", build)
        self._tables(
            {
                "vocabulary_preview": lambda: preview_vocabulary(vocabulary),
                "class_balance": lambda: class_balance(vectors),
            }
        )
        return vectors

    @cached_property
    def predict(self) -> DataFrame:
        """The test set with the random forest's predictions."""

        def build() -> DataFrame:
            error = prediction_error(col("label"), col("predicted"))
            scores = predict(self._model.forest, self._vectors(TEST))
            return scores.withColumn("pred_diff", error).drop("split", "features")

        scored = self.run.table("scored", build)
        self._tables(
            {
                "prediction_counts": lambda: value_counts(
                    scored, ["predicted", "pred_diff"]
                ),
                "accuracy": lambda: accuracy(scored),
            }
        )
        return scored

    @cached_property
    def validate(self) -> DataFrame:
        """The random forest's cross-validation scores on the training set."""
        fit = partial(fit_forest, settings=self.settings.model.forest)

        def build() -> DataFrame:
            require_nonempty_vocabulary(self._vectorizer)
            return fold_scores(self._vectors(TRAIN), fit, self.settings.folds)

        return self.run.table("fold_scores", build)

    @cached_property
    def report(self) -> DataFrame:
        """A single-row summary of all other stages. Metrics that cannot be computed are null."""
        return self.run.table("report", self._build_report)

    def _build_report(self) -> DataFrame:
        # Compute the vectors first to materialize the dependencies shared by the parallel stages.
        train = self._vectors(TRAIN)
        test = self._vectors(TEST)
        n_terms = len(self._vectorizer.vocabulary)
        stages = ["profile", "cloud"]
        if n_terms:
            stages.append("predict")
        if n_terms and train.count() >= self.settings.folds:
            stages.append("validate")
        else:
            log.warning(
                "too few training titles or terms: some accuracies are left null"
            )
        outputs = dict(
            zip(stages, run_in_parallel(self.run.spark, partial(getattr, self), stages))
        )

        def agg_scalar(
            df: DataFrame | None, agg_expr: Column, data_type: str
        ) -> Column:
            return (lit(None) if df is None else df.agg(agg_expr).scalar()).cast(
                data_type
            )

        row_count = count("*")
        positive_count = count_if(col("label") == 1)
        holdout_accuracy = accuracy(outputs["predict"]) if n_terms else None
        metrics = {
            "n_loaded": agg_scalar(self.ingest, row_count, "bigint"),
            "n_kept": agg_scalar(self._kept, row_count, "bigint"),
            "votes_mean": agg_scalar(self._kept, avg("votes"), "double"),
            "n_train": agg_scalar(train, row_count, "bigint"),
            "n_test": agg_scalar(test, row_count, "bigint"),
            "train_positives": agg_scalar(train, positive_count, "bigint"),
            "test_positives": agg_scalar(test, positive_count, "bigint"),
            "top_term": agg_scalar(outputs["cloud"], min_by("term", "rank"), "string"),
            "vocabulary_size": lit(n_terms),
            "cv_accuracy_pct": agg_scalar(
                outputs.get("validate"), F.max("mean_accuracy_pct"), "double"
            ),
            "n_correct": agg_scalar(holdout_accuracy, F.max("n_correct"), "bigint"),
            "accuracy_pct": agg_scalar(
                holdout_accuracy, F.max("accuracy_pct"), "double"
            ),
        }
        return self.run.spark.range(1, numPartitions=1).withColumns(metrics).drop("id")

    @cached_property
    def _kept(self) -> DataFrame:
        filtered = drop_outliers(self.ingest, bounds=self.settings.bounds)
        return self.run.table("kept", lambda: label_above_mean(filtered))

    @cached_property
    def _split(self) -> Split:
        return split_in_order(self._kept, fraction=self.settings.train_fraction)

    @cached_property
    def _words(self) -> DataFrame:
        titles = self._kept.select("article_id", "votes", "label", "title")
        return materialize_words(titles, self.word_lists.stop_list)

    @cached_property
    def _vocabulary(self) -> DataFrame:
        def build() -> DataFrame:
            train = self._split.train(self._words)
            settings = self.settings.model.vocabulary
            return fit_vocabulary(
                train, settings, self._split.n_train, settings.prunable
            )

        return self.run.table("vocabulary", build)

    @cached_property
    def _vectorizer(self) -> Vectorizer:
        return self.settings.model.vectorizer(Vocabulary.from_table(self._vocabulary))

    @cached_property
    def _model(self) -> PopularityModel:
        if path := self.run.finished("model"):
            return PopularityModel.load(self.run.spark, path)
        vectorizer = require_nonempty_vocabulary(self._vectorizer)
        settings = self.settings.model
        forest = fit_forest(self._vectors(TRAIN), settings.forest)
        model = PopularityModel(self.word_lists.stop_list, vectorizer, forest, settings)
        self.run.files("model", model.save)
        return model

    def _vectors(self, side: str) -> DataFrame:
        return self.features.filter(col("split") == side)

    def _tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables in parallel."""
        tables = run_in_parallel(
            self.run.spark, lambda item: self.run.table(*item), builders.items()
        )
        return dict(zip(builders, tables))


def _union_stages(loaded: DataFrame, kept: DataFrame) -> DataFrame:
    before = loaded.select(lit("loaded").alias("stage"), "*")
    after = kept.select(lit("kept").alias("stage"), "*")
    return before.unionByName(after, allowMissingColumns=True)
