"""Operational reports for petition board administrators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.execution import repartition_small_scan
from textlens.operators.board import (
    summarize_backlog_by_category,
    summarize_daily_activity,
    find_duplicate_titles,
)
from textlens.operators.snapshots import find_label_changes
from textlens.plans.board_data import BoardData


def answer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the petitions that qualify for an answer, and those still pending, by category."""
    return summarize_backlog_by_category(BoardData(spark, data_dir).petitions)


def repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate titles and count how many of their posts are within the outlier bounds."""
    return find_duplicate_titles(
        repartition_small_scan(BoardData(spark, data_dir).petitions)
    )


def flood_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily post counts and top titles, flagging days above three times the baseline."""
    return summarize_daily_activity(BoardData(spark, data_dir).petitions)


def label_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find petitions whose label changes after updating vote counts and recomputing the mean."""
    board = BoardData(spark, data_dir)
    return find_label_changes(board.petitions, board.table("petition_snapshots"))
