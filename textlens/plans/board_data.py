"""Table access and shared preprocessing for a data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from textlens.execution import new_scratch_dir, repartition_small_scan
from textlens.operators.cloud import CloudFilter
from textlens.operators.labels import (
    drop_outliers,
    label_above_mean,
    compute_mean_literal,
)
from textlens.operators.splits import Split, split_in_order
from textlens.operators.terms import with_words
from textlens.operators.vectors import Vectorizer
from textlens.operators.word_lists import Blocklist, StopList
from textlens.sources.job_output import write_output
from textlens.sources.tables import read_table


class BoardData:
    """Datasets for a petition board. Each preprocessing step is built lazily on first access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._output_dir = output_dir

    @cached_property
    def output_dir(self) -> str:
        """The output directory. Defaults to a new directory in shared scratch space."""
        return self._output_dir or new_scratch_dir(self.spark, "output")

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write an output table and return the written data."""
        return write_output(df, self.output_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read a table from the data directory."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def petitions(self) -> DataFrame:
        """The unfiltered petitions table."""
        return self.table("petitions")

    @cached_property
    def kept(self) -> DataFrame:
        """The petitions with outliers filtered out."""
        return drop_outliers(self.petitions)

    @cached_property
    def titles(self) -> DataFrame:
        """The filtered petitions, repartitioned as needed for title processing."""
        return repartition_small_scan(self.kept)

    @cached_property
    def split(self) -> Split:
        """The train/test split of the filtered petitions, in posting order."""
        return split_in_order(self.kept)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add ``label`` and ``split`` columns to the filtered petitions or a subset of them."""
        labelled_df = label_above_mean(
            df, mean=compute_mean_literal(self.kept, "votes")
        ).drop("votes_mean")
        return labelled_df.withColumn("split", self.split.side())

    @cached_property
    def stop_list(self) -> StopList:
        """The board's stop words."""
        return StopList(self.table("stop_words"))

    @cached_property
    def blocklist(self) -> Blocklist:
        """The board's blocked fragments."""
        return Blocklist(self.table("blocked_fragments"))

    @cached_property
    def cloud_filter(self) -> CloudFilter:
        """The word cloud filter, combining the stop list and the blocklist."""
        return CloudFilter(self.stop_list, self.blocklist)

    @cached_property
    def words(self) -> DataFrame:
        """The filtered petitions with their titles tokenized into a ``words`` column."""
        return with_words(self.titles, self.stop_list)

    @cached_property
    def vectorizer(self) -> Vectorizer:
        """The vectorizer, with vocabulary and IDF fitted on the training titles only."""
        return Vectorizer.fit(self.split.train(self.words), n_docs=self.split.n_train)

    @cached_property
    def vectors(self) -> DataFrame:
        """The filtered petitions with their label, split and TF-IDF ``features``."""
        features_df = self.vectorizer.features(self.labelled(self.words))
        return features_df.select("article_id", "votes", "split", "label", "features")
