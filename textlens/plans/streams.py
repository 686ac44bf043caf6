"""Replay a data directory's full feed through the streaming jobs and return the final results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from textlens.models.popularity import PopularityModel
from textlens.plans.board_data import BoardData
from textlens.plans.modelling import train_and_save
from textlens.streaming.accuracy import AccuracyMonitor
from textlens.streaming.ingest import CsvIngest
from textlens.streaming.petition_state import LatestState, ThresholdAlerts
from textlens.streaming.replay import replay
from textlens.streaming.scoring import PopularityScoring
from textlens.streaming.title_runs import TitleRuns
from textlens.streaming.weekly_terms import WeeklyTerms


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV records exactly once as they arrive, and return record counts per file."""
    return replay(spark, data_dir, "petition_csv", CsvIngest).result()


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked petition's latest state, labelled against the current mean votes."""
    return replay(spark, data_dir, "petition_snapshots", LatestState).result()


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per petition that exceeded 200,000 votes, with its time to answer."""
    return replay(spark, data_dir, "petition_snapshots", ThresholdAlerts).result()


def stream_title_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize posts by title and flag sessions with three or more petitions as floods."""
    return replay(spark, data_dir, "petition_snapshots", TitleRuns).result()


def stream_term_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 tokens per week across the tracked petitions."""
    job_factory = partial(
        WeeklyTerms, cloud_filter=BoardData(spark, data_dir).cloud_filter
    )
    return replay(spark, data_dir, "petition_snapshots", job_factory).result()


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's daily accuracy."""
    job_factory = partial(
        AccuracyMonitor, petitions=BoardData(spark, data_dir).petitions
    )
    return replay(spark, data_dir, "forecasts", job_factory).result()


def stream_popularity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the popularity model, then score every snapshot with the saved model."""
    _, model_path = train_and_save(BoardData(spark, data_dir))
    job_factory = partial(
        PopularityScoring, model=PopularityModel.load(spark, model_path)
    )
    return replay(spark, data_dir, "petition_snapshots", job_factory).result()
