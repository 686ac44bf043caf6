"""Incremental jobs that update stored results as new batches arrive."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from textlens.execution import materialize
from textlens.functions.columns import literal
from textlens.operators.snapshots import (
    build_initial_state,
    get_rows_to_upsert,
    get_latest_states,
)
from textlens.operators.terms import term_statistics, with_words
from textlens.operators.vocabulary import VocabularySettings, select_vocabulary
from textlens.operators.word_lists import StopList
from textlens.sources.job_output import digest_of_rows
from textlens.sources.stored_tables import AppendTable, CountTable, UpsertTable

# Sentinel term whose document frequency stores the total number of documents.
_EMPTY_TERM = ""


class Archive:
    """A persisted petition archive, updated by upserting crawler snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, ["article_id"])

    def create(self, petitions: DataFrame) -> None:
        """Write ``petitions`` as the initial state, unless one already exists."""
        self.table.upsert(
            build_initial_state(petitions).repartitionByRange("article_id"), 0
        )

    def apply(self, snapshots: DataFrame) -> None:
        """Upsert a batch of snapshots, writing only new and changed petitions.

        Batches may overlap, be replayed or arrive out of order.
        """
        self.table.upsert(self.changes(snapshots), self.table.next_number())

    def changes(self, snapshots: DataFrame) -> DataFrame:
        """Return the rows a batch would upsert, without shuffling unaffected petitions."""
        latest = materialize(get_latest_states(snapshots))
        return get_rows_to_upsert(self.table.around(latest), latest, are_latest=True)

    def read(self) -> DataFrame:
        """Return each petition's current state, source snapshot and ``status``."""
        return self.table.read_in_place().drop("seen_at", "archived")


class RollingVocabulary:
    """A vocabulary that is updated incrementally, without rescanning earlier titles.

    Counts are stored for all terms, including those outside the vocabulary, so every version
    matches a full refit on all titles seen so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        stop_list: StopList,
        settings: VocabularySettings = VocabularySettings(),
    ):
        self.stop_list = stop_list
        self.settings = settings
        self.statistics = CountTable(spark, f"{base_dir}/term_statistics", ["term"])
        self.vocabularies = AppendTable(
            spark, f"{base_dir}/vocabularies", ["period_start", "term"]
        )

    def add(self, period_start: datetime.date, petitions: DataFrame) -> None:
        """Add one period's titles to the term statistics and write that period's vocabulary.

        Periods must arrive in chronological order. Replaying a period is idempotent, and an
        interrupted one resumes from the stored statistics. Different titles for an already counted
        period raise ``ValueError``, since its vocabulary is final.
        """
        batch_id = period_start.toordinal()
        digest = digest_of_rows(petitions.select("title"))
        if self.statistics.note(batch_id) not in (None, digest):
            raise ValueError(
                f"other titles have already been counted for {period_start}; "
                "deliver late titles with the next period"
            )
        if self.vocabularies.find(batch_id):
            return
        words = with_words(petitions, self.stop_list)
        doc_count = petitions.agg(count("*").alias("df")).withColumn(
            "term", lit(_EMPTY_TERM)
        )
        counts = term_statistics(
            words, self.settings.max_words, self.settings.min_words
        )
        self.statistics.add(
            counts.unionByName(doc_count, allowMissingColumns=True), batch_id, digest
        )

        is_empty_term = col("term") == _EMPTY_TERM
        n_docs = self.statistics.read().filter(is_empty_term).select("df").scalar()
        candidates = self.statistics.at_least("cf", self._entry_count()).filter(
            ~is_empty_term
        )
        vocabulary = select_vocabulary(candidates, n_docs, self.settings)
        period_vocabulary = vocabulary.select(
            literal(period_start).alias("period_start"), "*"
        )
        self.vocabularies.append(period_vocabulary, batch_id)

    def read(self) -> DataFrame:
        """Return the vocabularies of all periods so far."""
        return self.vocabularies.read()

    def _entry_count(self) -> int:
        """Return the latest vocabulary's frequency cutoff, which never decreases over time."""
        if not (latest_version := self.vocabularies.newest()):
            return 0
        vocab = self.vocabularies.scan(latest_version.path)
        size, min_cf = vocab.agg(
            count_if(col("df") >= self.settings.min_df), F.min("cf")
        ).first()
        return min_cf if size >= self.settings.max_features else 0
