"""Command-line interface. Run locally with ``python -m textlens`` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from textlens.jobs.analysis import STAGES, AnalysisSettings, run_analysis
from textlens.jobs.export_folder import load_exports
from textlens.jobs.training import ModelRegistry
from textlens.jobs.upkeep import Archive, RollingVocabulary
from textlens.models.forest import ForestSettings
from textlens.models.popularity import ModelSettings, PopularityModel
from textlens.operators.labels import Bounds, drop_outliers
from textlens.operators.vocabulary import VocabularySettings
from textlens.operators.word_lists import Blocklist, StopList
from textlens.plans import (
    board_reports,
    exports,
    features,
    forecasts,
    modelling,
    preparation,
    streams,
    titles,
)
from textlens.plans.board_data import BoardData
from textlens.session import build_session
from textlens.sources.csv_files import read_csv
from textlens.sources.csv_records import read_lines
from textlens.sources.job_output import read_output, write_output
from textlens.sources.tables import read_table_stream
from textlens.streaming.accuracy import AccuracyMonitor
from textlens.streaming.ingest import CsvIngest
from textlens.streaming.job import StreamJob
from textlens.streaming.petition_state import LatestState, ThresholdAlerts
from textlens.streaming.scoring import PopularityScoring
from textlens.streaming.title_runs import TitleRuns
from textlens.streaming.weekly_terms import WeeklyTerms

QUERY_MODULES = (
    exports,
    preparation,
    titles,
    features,
    forecasts,
    board_reports,
    modelling,
    streams,
)

# Maps each streaming job to the extra CLI option it requires, if any.
STREAMS = {
    "csv-ingest": None,
    "latest-state": None,
    "threshold-alerts": None,
    "title-runs": None,
    "weekly-terms": "data",
    "accuracy": "data",
    "scoring": "model",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in sorted(available_queries().items()):
            print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")
        return
    required_option = STREAMS[options.job] if options.command == "stream" else None
    if required_option and not getattr(options, required_option):
        parser.error(f"the {options.job} stream needs --{required_option}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("textlens").setLevel(logging.INFO)
    options.run(build_session(options.command), options).show(truncate=40)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries by name: functions that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source = options.input
    if options.format == "parquet":
        source = spark.read.parquet(source)
    elif options.format == "csv":
        source = read_csv(spark, source, text_columns=["category", "title"])
    model_settings = ModelSettings(
        VocabularySettings(max_features=options.max_features),
        ForestSettings(trees=options.trees, max_depth=options.max_depth),
    )
    return run_analysis(
        spark,
        source,
        options.output,
        options.goal,
        stop_list=options.stop_words and StopList.read(spark, options.stop_words),
        blocklist=options.blocklist and Blocklist.read(spark, options.blocklist),
        settings=AnalysisSettings(bounds=Bounds(*options.bounds), model=model_settings),
        resume=not options.fresh,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = available_queries()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark, options.data, *([options.output] if accepts_output_dir else [])
    )
    return (
        write_output(result_df, options.output, options.name)
        if options.output
        else result_df
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return load_exports(spark, options.input, options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.service:
        model = ModelRegistry(spark, options.service).current()
    else:
        model = PopularityModel.load(spark, options.model)
    return write_output(
        model.score(spark.read.parquet(options.input)), options.output, "scores"
    )


def _promote(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    registry = ModelRegistry(spark, options.output)
    if not registry.has_model():
        board = BoardData(spark, options.data)
        registry.install(board.petitions, board.stop_list, ModelSettings())
    registry.challenge(Archive(spark, options.input).read())
    return read_output(spark, options.output, "decision")


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    archive = Archive(spark, options.output)
    archive.create(BoardData(spark, options.data).petitions)
    archive.apply(spark.read.parquet(options.input))
    return archive.read()


def _roll_vocabulary(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    board = BoardData(spark, options.data)
    vocabulary = RollingVocabulary(spark, options.output, board.stop_list)
    vocabulary.add(options.period, drop_outliers(spark.read.parquet(options.input)))
    return vocabulary.read()


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = _build_stream_job(spark, options)
    if options.job == "csv-ingest":
        stream_df = read_lines(spark.readStream, options.input)
    else:
        table_name = "forecasts" if options.job == "accuracy" else "petition_snapshots"
        stream_df = read_table_stream(spark, options.input, table_name)
    if options.every:
        job.start(stream_df, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(stream_df)
    return job.result()


def _build_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    board = BoardData(spark, options.data)
    output_dir = options.output
    match options.job:
        case "csv-ingest":
            return CsvIngest(spark, output_dir)
        case "latest-state":
            return LatestState(spark, output_dir)
        case "threshold-alerts":
            return ThresholdAlerts(spark, output_dir)
        case "title-runs":
            return TitleRuns(spark, output_dir)
        case "weekly-terms":
            return WeeklyTerms(spark, output_dir, board.cloud_filter)
        case "accuracy":
            return AccuracyMonitor(spark, output_dir, board.petitions)
        case _:
            return PopularityScoring(
                spark, output_dir, PopularityModel.load(spark, options.model)
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="textlens", description="Analyse a petition board."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query.set_defaults(run=_query)
    query.add_argument("name", choices=available_queries(), metavar="NAME")
    query.add_argument("data", help="the data folder")
    query.add_argument("--output", help="also store the result in this folder")

    def add_job_parser(
        name: str, handler: Callable, help_text: str, input_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--output", required=True, help="the job's output folder"
        )
        return subparser

    analyse = add_job_parser(
        "analyse", _analyse, "run or resume the whole analysis", "a file or folder"
    )
    analyse.add_argument(
        "--format",
        choices=["export", "csv", "parquet"],
        default="export",
        help="export: petition CSV, validated record by record; csv: any well-formed CSV with "
        "a header row; parquet: raw records or typed petitions",
    )
    analyse.add_argument(
        "--goal", choices=STAGES, default="report", help="the stage to reach"
    )
    analyse.add_argument(
        "--stop-words", help="a .parquet table, or a text file of custom words"
    )
    analyse.add_argument(
        "--blocklist", help="a .parquet table, or a text file of fragments"
    )
    analyse.add_argument(
        "--bounds", type=int, nargs=2, default=(), metavar=("LOW", "HIGH")
    )
    analyse.add_argument(
        "--max-features", type=int, default=VocabularySettings.max_features
    )
    analyse.add_argument("--trees", type=int, default=ForestSettings.trees)
    analyse.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    analyse.add_argument(
        "--fresh", action="store_true", help="do not resume a stopped run"
    )

    add_job_parser(
        "load",
        _load,
        "load CSV exports of any layout into one table",
        "a file or folder",
    )

    score = add_job_parser(
        "score",
        _score,
        "score titles with a saved model",
        "Parquet with a title column",
    )
    model_group = score.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--model", help="the folder of the saved model")
    model_group.add_argument(
        "--service", help="the output of promote, to use the model in service"
    )

    promote = add_job_parser(
        "promote",
        _promote,
        "retrain, and serve the better model",
        "the output of merge",
    )
    promote.add_argument(
        "--data", required=True, help="the data folder for the very first model"
    )

    merge = add_job_parser(
        "merge", _merge, "merge snapshots into a stored archive", "Parquet snapshots"
    )
    merge.add_argument(
        "--data", required=True, help="the data folder with the first archive"
    )

    roll = add_job_parser(
        "roll",
        _roll_vocabulary,
        "add a period to a vocabulary",
        "its Parquet petitions",
    )
    roll.add_argument(
        "--data", required=True, help="the data folder with the stop words"
    )
    roll.add_argument(
        "--period", required=True, type=date.fromisoformat, help="its first day"
    )

    stream = add_job_parser(
        "stream", _stream, "process arriving files", "the folder that files land in"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--data", help="the data folder with the archive and the word lists"
    )
    stream.add_argument("--model", help="the folder of a saved model")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser
