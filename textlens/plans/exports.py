"""End-to-end jobs that run on the raw CSV records in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_max, coalesce, lit

from textlens.execution import repartition_small_scan
from textlens.jobs.analysis import run_analysis
from textlens.operators.ingest import check_records, rejected_records
from textlens.operators.vectors import (
    get_nonzero_indices,
    get_nonzero_values,
    vector_sum,
)
from textlens.plans.board_data import BoardData
from textlens.sources.job_output import fingerprint_files
from textlens.sources.tables import get_table_path


def _run_export_analysis(board: BoardData, goal: str, **options) -> DataFrame:
    records_df = repartition_small_scan(board.table("petition_csv"))
    fingerprint = fingerprint_files(
        board.spark, get_table_path(board.data_dir, "petition_csv")
    )
    return run_analysis(
        board.spark,
        records_df,
        board.output_dir,
        goal,
        source_version=fingerprint,
        **options,
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into a typed table, one row per petition, and quarantine bad records."""
    return _run_export_analysis(BoardData(spark, data_dir, output_dir), "ingest")


def csv_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report records that fail validation, and save them with their raw text for correction."""
    board = BoardData(spark, data_dir, output_dir)
    rejected_df = rejected_records(
        check_records(repartition_small_scan(board.table("petition_csv")))
    )
    return board.store("rejected_records", rejected_df).drop("record_text")


def profile_and_label_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports, remove outliers and add labels, profiling the data before and after."""
    return _run_export_analysis(BoardData(spark, data_dir, output_dir), "profile")


def word_cloud_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the top 200 weighted words and phrases in the exported titles for a word cloud."""
    board = BoardData(spark, data_dir, output_dir)
    return _run_export_analysis(
        board, "cloud", stop_list=board.stop_list, blocklist=board.blocklist
    )


def feature_build_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save labelled TF-IDF vectors from the exports, and return a summary of each."""
    board = BoardData(spark, data_dir, output_dir)
    return _run_export_analysis(board, "features", stop_list=board.stop_list).select(
        "article_id",
        "split",
        "label",
        array_join(get_nonzero_indices("features").cast("array<string>"), ",").alias(
            "term_indices"
        ),
        vector_sum("features").alias("weight_sum"),
        coalesce(array_max(get_nonzero_values("features")), lit(0.0)).alias(
            "weight_max"
        ),
    )


def popularity_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a popularity model from the exports, and return its test set predictions."""
    board = BoardData(spark, data_dir, output_dir)
    return _run_export_analysis(board, "predict", stop_list=board.stop_list)


def popularity_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis, pausing after saving features and resuming to build the report."""
    board = BoardData(spark, data_dir, output_dir)
    word_lists = {"stop_list": board.stop_list, "blocklist": board.blocklist}
    _run_export_analysis(board, "features", pause=True, **word_lists)
    return _run_export_analysis(board, "report", **word_lists)
