"""Documents that are partitioned once and checkpointed, for operators that make multiple passes.

Documents are hash-partitioned by key into *chunks* and stored in key order. Intermediate results
are co-partitioned with them, so joins neither shuffle nor sort the texts again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from textlens.llm.corpus import (
    KEY,
    join_findings,
    document_key,
    select_keyed_texts,
    lookup_join,
    deduplicate_by_key,
    checkpoint_and_release_shuffles,
    text_or_empty,
    unique_column_name,
)

CHUNK_BYTES = 4 * 2**20
CHUNK_KEY = ("chunk", *KEY)

_MAX_CHUNKS_PER_PARTITION = 4
_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


class ChunkedDocuments:
    """Documents with integer ids, partitioned into chunks of up to about ``chunk_bytes`` of text.

    ``texts`` holds ``CHUNK_KEY`` and the binary ``text`` of each document with a non-null id.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_col: str,
        text_col: str,
        chunk_bytes: int = CHUNK_BYTES,
    ):
        n_bytes = docs.agg(F.sum(octet_length(text_or_empty(text_col)))).first()[0] or 0
        min_chunks = max(math.ceil(n_bytes / chunk_bytes), 1)
        # Use the session setting as a lower bound: other columns may be much larger than the text.
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self.n_partitions = max(
            math.ceil(min_chunks / _MAX_CHUNKS_PER_PARTITION), shuffle_partitions
        )
        self.n_chunks = self.n_partitions * math.ceil(min_chunks / self.n_partitions)

        self._docs = docs
        self._key = document_key(id_col, text_col)
        deduped = deduplicate_by_key(docs, self._key)
        # Duplicate rows hash to the same chunk and could skew it, so store only their text, once.
        self._has_repeats = deduped is not docs
        if self._has_repeats:
            deduped = select_keyed_texts(deduped, self._key, text_col)
            id_col = "doc_id"
            text_col = "text"

        key = document_key(id_col, text_col) | {"doc_id": col(id_col).cast("bigint")}
        key = {"chunk": self._chunk(*key.values())} | key
        self._names = {name: unique_column_name(docs, f"stored_{name}") for name in key}
        self._stored_key = {name: col(alias) for name, alias in self._names.items()}
        keyed = deduped.withColumns({self._names[name]: key[name] for name in key})
        partitioned = keyed.repartitionById(
            self.n_partitions, self._stored_key["chunk"]
        )
        self._stored = _checkpoint_with_partitioning(
            partitioned.sortWithinPartitions(*self._names.values())
        )
        self.texts = (
            select_keyed_texts(self._stored, self._stored_key, text_col)
            .filter("doc_id IS NOT NULL")
            .withColumn("text", col("text").cast("binary"))
        )

    def deal(self, findings: DataFrame) -> DataFrame:
        """Add ``chunk`` to rows keyed by ``KEY`` and co-partition them with the documents."""
        chunked = findings.withColumn("chunk", self._chunk(*KEY))
        return chunked.repartitionById(self.n_partitions, col("chunk"))

    def with_texts(self, partitioned: DataFrame) -> DataFrame:
        """Join ``text`` onto co-partitioned results that have one row per document."""
        return lookup_join(self.texts, partitioned, CHUNK_KEY, in_place=True)

    def rows_with(self, findings: DataFrame) -> DataFrame:
        """Left join the input rows to ``findings``, which must have at most one row per ``KEY``."""
        if self._has_repeats:
            return join_findings(self._docs, findings, self._key)
        joined = join_findings(
            self._stored, self.deal(findings), self._stored_key, in_place=True
        )
        return joined.drop(*self._names.values())

    def _chunk(self, *key: Column | str) -> Column:
        return pmod(xxhash64(*key), lit(self.n_chunks)).cast("int")


def _checkpoint_with_partitioning(df: DataFrame) -> DataFrame:
    """Checkpoint with AQE disabled, since an adaptive plan loses partitioning and sort order."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_ADAPTIVE_SETTING)
    conf.set(_ADAPTIVE_SETTING, "false")
    try:
        return checkpoint_and_release_shuffles(df)
    finally:
        conf.set(_ADAPTIVE_SETTING, previous_value)
