"""Profile the archive, remove outliers, assign labels and split into training and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, split, trunc, when

from textlens.operators import labels, profile, splits
from textlens.operators.ranking import with_row_number
from textlens.plans.board_data import BoardData
from textlens.sources.tables import NUMERIC_COLUMNS

SWEPT_LOWS = (0, 10, 50, 100, 500, 1000)
SWEPT_HIGHS = (50_000, 100_000, 200_000)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the archive's numeric columns without reading its text columns."""
    return BoardData(spark, data_dir).petitions.select(*NUMERIC_COLUMNS)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three oldest petitions as a preview of the archive."""
    return profile.first_rows(BoardData(spark, data_dir).petitions)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count petitions before and after outlier removal."""
    return BoardData(spark, data_dir).petitions.agg(
        count("*").alias("n_all"), count_if(labels.Bounds().keeps()).alias("n_kept")
    )


def threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag petitions above the vote threshold for an answer, whether or not they were answered."""
    return labels.flag_above(project_columns(spark, data_dir))


def outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return petitions with more than 100 and at most 200,000 votes."""
    return BoardData(spark, data_dir).kept


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean votes excluding outliers, above which a petition is labelled popular."""
    return BoardData(spark, data_dir).kept.agg(avg("votes").alias("votes_mean"))


def above_mean_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers, then label each petition by whether its votes exceed the mean."""
    filtered_df = BoardData(spark, data_dir).kept
    return labels.label_above_mean(filtered_df.select("article_id", "votes", "title"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count petitions at each pipeline stage, by drop reason and by split."""
    return profile.count_rows_by_stage(BoardData(spark, data_dir).petitions)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric columns with exact quartiles, before and after outlier removal."""
    # Represent each stage as a masked copy of the columns so both stages share the same scans.
    masks = {"all": lit(True), "kept": labels.Bounds().keeps()}
    masked_cols = {
        f"{stage}/{column}": when(mask, col(column))
        for stage, mask in masks.items()
        for column in NUMERIC_COLUMNS
    }
    masked_df = BoardData(spark, data_dir).petitions.withColumns(masked_cols)
    summary_df = profile.summarize(masked_df, list(masked_cols), exact=True).drop(
        "n_rows"
    )
    name_parts = split("column_name", "/")
    return summary_df.select(
        name_parts[0].alias("stage"),
        name_parts[1].alias("column_name"),
        *summary_df.columns[1:],
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin vote histogram of the full archive to show the effect of outliers."""
    return profile.histogram(BoardData(spark, data_dir).petitions, "votes")


def vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a vote histogram with ten equal-width bins after outlier removal."""
    return profile.histogram(BoardData(spark, data_dir).kept, "votes")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of ``answered`` and ``label`` after outlier removal."""
    labelled_df = labels.label_above_mean(BoardData(spark, data_dir).kept)
    return profile.value_counts(labelled_df, ["answered", "label"])


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate vote quantiles by category and month, by each alone, and overall."""
    petitions_df = BoardData(spark, data_dir).petitions
    return profile.compute_quantile_cube(
        petitions_df.withColumn("month_start", trunc("start_date", "month")),
        "votes",
        {"category": "category", "month": "month_start"},
        profile.QUARTILES | {"p99": 0.99},
    )


def outlier_bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, mean votes and class balance over a grid of outlier bounds."""
    return labels.sweep_bounds(
        BoardData(spark, data_dir).petitions, SWEPT_LOWS, SWEPT_HIGHS
    )


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an upper bound by trimming at three standard deviations until no rows are removed."""
    return labels.trim_outliers(BoardData(spark, data_dir).petitions)


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-outlier petition's position in posting order, 70/30 split and label."""
    board = BoardData(spark, data_dir)
    numbered_df = with_row_number(board.kept, "article_id")
    return board.labelled(numbered_df).select("article_id", "row_pos", "split", "label")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of popular petitions in the training and test sets."""
    board = BoardData(spark, data_dir)
    return splits.class_balance(board.labelled(board.kept))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign the training petitions to five shuffled, equally sized folds."""
    board = BoardData(spark, data_dir)
    train_df = board.labelled(board.split.train(board.kept))
    return splits.assign_folds(train_df).select("article_id", "label", "fold")
