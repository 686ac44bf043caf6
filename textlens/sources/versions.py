"""Versioned, write-once output folders.

Every write goes to a new subfolder and is committed by an empty marker file of the same name. An
interrupted job therefore leaves the previous result readable, and nothing is ever overwritten,
renamed or deleted, which also makes the protocol safe on object stores. Concurrent writers to the
same folder are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textlens.sources.files import list_names, write_text

# Commit markers are paginated so that a lookup never lists a long-running job's entire history.
MARKERS_PER_PAGE = 1000


@dataclass(frozen=True)
class Version:
    """A committed write."""

    number: int
    path: str


class VersionedFolder:
    """A folder of numbered, immutable versions on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._schema: StructType | None = None

    def find(self, number: int) -> Version | None:
        """Return version ``number``, or ``None`` if it has not been committed."""
        page = self._page(_format_page_name(number))
        return next((version for version in page if version.number == number), None)

    def newest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        pages = map(
            self._page, reversed(list_names(self.spark, f"{self.folder}/_finished"))
        )
        return next((page[-1] for page in pages if page), None)

    def latest(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        if version := self.newest():
            return version
        raise FileNotFoundError(f"nothing has been stored in {self.folder} yet")

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been committed."""
        version = self.newest()
        return version.number + 1 if version else 0

    def publish(self, number: int, write_fn: Callable[[str], None]) -> Version:
        """Run ``write_fn`` on a new subfolder and commit it, unless version ``number`` exists."""
        if existing_version := self.find(number):
            return existing_version
        name = generate_version_name(number)
        write_fn(f"{self.folder}/{name}")
        write_text(
            self.spark,
            f"{self.folder}/_finished/{_format_page_name(number)}/{name}",
            "",
        )
        return Version(number, f"{self.folder}/{name}")

    def write(
        self, df: DataFrame, number: int, compression: str | None = None
    ) -> DataFrame:
        """Publish ``df`` as Parquet and return the contents of version ``number``."""
        self._schema = df.schema
        write_fn = partial(df.write.parquet, compression=compression)
        return self.scan(self.publish(number, write_fn).path)

    def scan(self, *paths: str) -> DataFrame:
        """Read Parquet subfolders as one DataFrame. All versions must share the same schema."""
        if self._schema is None:
            self._schema = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _page(self, page_name: str) -> list[Version]:
        names = list_names(self.spark, f"{self.folder}/_finished/{page_name}")
        return [
            Version(int(name.partition("-")[0]), f"{self.folder}/{name}")
            for name in names
        ]


def generate_version_name(number: int) -> str:
    """Generate a subfolder name that is unique across write attempts for the same version."""
    return f"{number:012d}-{uuid.uuid4().hex[:12]}"


def _format_page_name(number: int) -> str:
    return f"{number // MARKERS_PER_PAGE:09d}"
