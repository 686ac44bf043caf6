"""Build training batches from length buckets whose boundaries minimise padding."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from textlens.execution import create_local_dataframe
from textlens.llm.corpus import (
    KEY,
    document_key,
    select_keyed_texts,
    lookup_join,
    deduplicate_by_key,
    checkpoint_and_release_shuffles,
)
from textlens.llm.tasks import make_row_udf
from textlens.llm.tokens import Tokenizer

# The histogram has one row per length, so this bounds the data collected and broadcast.
MAX_SEQUENCE_LENGTH = 131_072


@dataclass(frozen=True)
class BatchShape:
    """Batching limits: at most ``max_length`` tokens per sequence and ``n_buckets`` length buckets.

    A batch holds as many sequences from one bucket as fit in ``token_budget``, including padding.
    """

    max_length: int = 4096
    n_buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self) -> None:
        if self.n_buckets < 1:
            raise ValueError("there must be at least one bucket")
        if not 1 <= self.max_length <= min(self.token_budget, MAX_SEQUENCE_LENGTH):
            raise ValueError(
                f"max_length must fit both token_budget and {MAX_SEQUENCE_LENGTH}"
            )


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` padded lengths that minimise padding for a length histogram.

    Uses dynamic programming: after ``k`` passes, ``cost[end]`` is the minimum padded token count
    for the ``end`` shortest lengths in ``k`` buckets. Ties are broken by the lower boundary.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = cumulative_counts * np.array([0, *lengths])
    bucket_starts = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        next_cost = cost.copy()
        starts = np.zeros(len(cost), np.int64)
        for end, length in enumerate(lengths, 1):
            split_costs = (
                cost[:end] + (cumulative_counts[end] - cumulative_counts[:end]) * length
            )
            starts[end] = split_costs.argmin()
            next_cost[end] = split_costs[starts[end]]
        cost = next_cost
        bucket_starts.append(starts)
    ends = [len(lengths)]
    for starts in reversed(bucket_starts):
        ends.append(starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    shape: BatchShape = BatchShape(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents into sequences and assign each to a batch. Return one row per sequence.

    A sequence is ``n_tokens`` tokens starting at ``token_start`` in the document identified by
    ``doc_id`` and ``text_hash``. It belongs to ``bucket``, is padded to ``padded_length``, and
    occupies ``slot`` in batch ``batch_id``. Batches are numbered from 0, and only the last batch in
    each bucket may be partial.

    Long texts are split without truncation. A null or empty text yields only the end-of-text token,
    and invalid UTF-8 bytes are replaced with U+FFFD. Duplicate rows are each packed, and null ids
    are treated like any other id. Sequences within a bucket are ordered by hash, independently of
    partitioning. Other columns are ignored, and empty input gives empty output.
    """
    count_udf = make_row_udf(tokenizer.count, "long")
    texts = select_keyed_texts(docs, document_key(id_col, text_col), text_col)
    token_counts = checkpoint_and_release_shuffles(
        texts.select(*KEY, count_udf(make_valid_utf8("text")).alias("total"))
    )
    starts = sequence(lit(0), col("total") - 1, lit(shape.max_length))
    length = least(col("total") - col("token_start"), lit(shape.max_length))
    sequences = token_counts.withColumn("token_start", explode(starts)).select(
        *KEY, "token_start", length.alias("n_tokens")
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    buckets = create_local_dataframe(
        docs.sparkSession,
        _assign_length_buckets(histogram, shape),
        "n_tokens long, bucket int, padded_length long, capacity long, first_batch long, lanes int",
    )
    ranked = _with_rank_in_bucket(sequences.join(broadcast(buckets), "n_tokens"))
    return ranked.selectExpr(
        *KEY,
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        "first_batch + rank DIV capacity AS batch_id",
        "rank % capacity AS slot",
    )


def materialize_batches(
    docs: DataFrame,
    plan: DataFrame,
    tokenizer: Tokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build training batches from the output of ``plan_batches``. Return one row per batch.

    ``doc_ids``, ``lengths`` and ``input_ids`` have one element per slot. Token ids are padded to
    the bucket's length with the end-of-text token.
    """

    def encode_and_pad(text: str, spans: list[dict]) -> list[list[int]]:
        tokens = tokenizer.encode(text)
        return [
            tokens[span["token_start"] : span["token_start"] + span["n_tokens"]]
            + [tokenizer.end_of_text] * (span["padded_length"] - span["n_tokens"])
            for span in spans
        ]

    key = document_key(id_col, text_col)
    span_cols = ["token_start", "n_tokens", "padded_length"]
    doc_spans = plan.groupBy(*KEY).agg(collect_set(struct(*span_cols)).alias("places"))
    encode_udf = make_row_udf(encode_and_pad, "array<array<int>>")
    encoded = (
        lookup_join(
            select_keyed_texts(deduplicate_by_key(docs, key), key, text_col),
            doc_spans,
            KEY,
        )
        .withColumn("ids", encode_udf(make_valid_utf8("text"), "places"))
        .select(*KEY, inline(arrays_zip("places.token_start", "ids")))
    )
    slots = sort_array(collect_list(struct("slot", "doc_id", "n_tokens", "ids")))
    return (
        lookup_join(plan, encoded, [*KEY, "token_start"])
        .groupBy("batch_id")
        .agg(slots.alias("slots"))
        .selectExpr(
            "batch_id",
            "slots.doc_id doc_ids",
            "slots.n_tokens lengths",
            "slots.ids input_ids",
        )
    )


def _assign_length_buckets(
    histogram: Mapping[int, int], shape: BatchShape
) -> list[tuple]:
    rows, lower_bound, first_batch = [], 0, 0
    for bucket, boundary in enumerate(optimal_boundaries(histogram, shape.n_buckets)):
        lengths = [length for length in histogram if lower_bound < length <= boundary]
        size, capacity = (
            sum(map(histogram.get, lengths)),
            shape.token_budget // boundary,
        )
        rows += [
            (n, bucket, boundary, capacity, first_batch, math.isqrt(size))
            for n in lengths
        ]
        lower_bound, first_batch = boundary, first_batch + -(-size // capacity)
    return rows


def _with_rank_in_bucket(sequences: DataFrame) -> DataFrame:
    """Add each sequence's zero-based ``rank`` within its bucket.

    To avoid skew, a bucket of n sequences is salted with √n values (``lane``), so window partitions
    hold at most about √n rows, even if every sequence in the corpus has the same length.
    """
    order_cols = [*KEY, "token_start"]
    salted = sequences.withColumn("lane", pmod(xxhash64(*order_cols), col("lanes")))
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane")) - col(
        "count"
    )
    offsets = salted.groupBy("bucket", "lane").count().withColumn("before", offset)
    local_rank = (
        row_number().over(Window.partitionBy("bucket", "lane").orderBy(*order_cols)) - 1
    )
    return salted.join(offsets, ["bucket", "lane"]).withColumn(
        "rank", col("before") + local_rank
    )
