"""Shared fixtures for the SparkSession and the test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import boards
from textlens.session import COMPILER_SETTINGS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a non-UTC time zone, as results must not depend on the zone."""
    return (
        SparkSession.builder.master("local[*]")
        .config(map=COMPILER_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


def _board_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}", False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a dataset of 20,000 petitions."""
    return _board_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset of 2,000 petitions."""
    return _board_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset with nulls, ties, duplicates and special characters."""
    return boards.write_board(
        tmp_path_factory.mktemp("awkward"), boards.generate_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty."""
    return boards.write_board(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark: SparkSession):
    """Override Spark configuration values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
