"""Exact substring deduplication of long byte strings, using a partitioned suffix array.

Only suffixes with a long common prefix need to be co-located, so no global sort is required:

1. Each suffix is keyed by its *anchor*, the minimum n-gram hash in its first ``min_bytes`` bytes.
   Equal prefixes have equal anchors. Consecutive suffixes with the same anchor are grouped into a
   *segment* of text.
2. A segment with a unique anchor has no repeats, and identical segments are sorted only once.
3. Spark partitions the segments into shards by anchor. Each shard's suffixes are sorted with the
   difference cover, and adjacent prefixes are compared byte by byte.
4. A skewed anchor with too much text for one shard is repartitioned recursively by longer n-grams.
   In the worst case, n-grams as long as the prefix leave one segment per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    first,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    substring,
    transform,
    zip_with,
)

from textlens.llm.corpus import (
    KEY,
    join_findings,
    document_key,
    select_keyed_texts,
    lookup_join,
    deduplicate_by_key,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from textlens.llm.difference_cover import MAX_SYMBOLS, find_repeat_starts
from textlens.llm.expressions import let, array_or_empty
from textlens.llm.sequences import hash_each, merge_spans, rolling_reduce
from textlens.llm.tasks import map_groups, make_row_udf

# Small shards fit in the CPU cache. One large anchor may fill the rest of the key space.
SHARD_BYTES = 2**16
MAX_ANCHOR_BYTES = MAX_SYMBOLS - SHARD_BYTES

# A piece is a contiguous byte range of a document, starting at ``offset``.
_PIECE_KEY = (*KEY, "offset")
_SEGMENT_COLUMNS = ("anchor", "digest", "start", "end")
_SUFFIX_BATCH_SIZE = 2**15


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every occurrence of each ``min_bytes``-byte substring that appears more than once.

    Texts are compared as UTF-8 bytes. Occurrences may overlap or share a document, but never cross
    document boundaries. All are detected in the original input. Adds ``removed_spans`` (maximal
    half-open byte ranges), ``n_bytes``, ``n_removed``, ``kept_bytes`` and ``kept_text``, in which
    the remaining bytes of a partially removed character become U+FFFD.

    Null text is treated as empty. Ids do not affect matching, so null and duplicate ids are safe.
    Unlike in the other operators, a duplicate row counts as another occurrence of its text. Long
    texts are not truncated, empty input gives empty output, and existing columns with the output
    names are overwritten. ``max_anchor_bytes`` bounds task memory and does not change the result.
    """
    if not 1 <= min_bytes <= SHARD_BYTES or max_anchor_bytes > MAX_ANCHOR_BYTES:
        raise ValueError(f"the limits are {SHARD_BYTES} and {MAX_ANCHOR_BYTES} bytes")
    key = document_key(id_col, text_col)
    pieces = select_keyed_texts(docs, key, text_col).selectExpr(
        *KEY, "0 AS offset", "binary(text) data"
    )
    spans = _repeated_spans(pieces, min_bytes, min_bytes // 2, max_anchor_bytes)
    merge_spans_udf = make_row_udf(
        lambda starts, ends: merge_spans(zip(starts, ends)),
        "array<struct<start: int, end: int>>",
    )
    spans_by_doc = checkpoint_and_release_shuffles(
        spans.groupBy(*KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .select(
            *KEY, merge_spans_udf("spans.start", "spans.end").alias("removed_spans")
        )
    )
    data = text_or_empty(text_col).cast("binary")
    removed_spans = array_or_empty("removed_spans")
    remaining_text = let(
        data, lambda text_bytes: _remove_spans(text_bytes, removed_spans)
    )
    return join_findings(docs, spans_by_doc, key).withColumns(
        {
            "removed_spans": removed_spans,
            "n_bytes": octet_length(data).cast("long"),
            "n_removed": aggregate(
                removed_spans,
                lit(0).cast("long"),
                lambda acc, s: acc + s["end"] - s["start"],
            ),
            "kept_bytes": remaining_text.cast("binary"),
            "kept_text": make_valid_utf8(remaining_text),
        }
    )


def _repeated_spans(
    pieces: DataFrame, width: int, slack: int, max_anchor_bytes: int
) -> DataFrame:
    """Return byte ranges covering all repeats, using n-grams of ``width - slack`` bytes."""
    segment_udf = make_row_udf(
        partial(_segment_piece, width=width, slack=slack),
        "anchor array<long>, digest array<long>, start array<int>, end array<int>",
    )
    segment_arrays = checkpoint_and_release_shuffles(
        pieces.select(*_PIECE_KEY, inline(array(segment_udf("data", "offset"))))
    )
    segments = segment_arrays.select(*_PIECE_KEY, inline(arrays_zip(*_SEGMENT_COLUMNS)))
    shared_anchors = segments.groupBy("anchor").count().filter("count > 1")
    segments = checkpoint_and_release_shuffles(
        lookup_join(segments, shared_anchors, ["anchor"], "semi")
    )

    location_cols = [first(name).alias(name) for name in (*_PIECE_KEY, "start")]
    end = (first("start") + F.min(expr("end - start"))).alias("end")
    n_copies = count("*").alias("copies")
    distinct_segments = checkpoint_and_release_shuffles(
        segments.groupBy("anchor", "digest").agg(n_copies, *location_cols, end)
    )
    duplicates = lookup_join(
        segments, distinct_segments.filter("copies > 1"), ["anchor", "digest"], "semi"
    )
    candidate_anchors = checkpoint_and_release_shuffles(
        distinct_segments.groupBy("anchor")
        .agg(
            F.min("copies").alias("rarest"), F.sum(expr("end - start")).alias("n_bytes")
        )
        .filter("rarest = 1")
        .select(
            "anchor",
            expr(f"{slack} > 0 AND n_bytes > {max_anchor_bytes}").alias("crowded"),
        )
    )
    candidates = _with_segment_data(
        lookup_join(distinct_segments, candidate_anchors, ["anchor"]), pieces
    )
    spans = duplicates.select(*KEY, "start", "end")
    if candidate_anchors.filter("crowded").count():
        candidates = checkpoint_and_release_shuffles(candidates)
        skewed_pieces = candidates.filter("crowded").select(*_PIECE_KEY, "data")
        spans = spans.union(
            _repeated_spans(skewed_pieces, width, slack // 4, max_anchor_bytes)
        )
    return spans.union(
        map_groups(
            candidates.filter("NOT crowded"),
            ["anchor"],
            [*_PIECE_KEY, "data"],
            partial(_find_repeats_in_shards, width=width),
            spans.schema.simpleString(),
        )
    )


def _with_segment_data(segments: DataFrame, pieces: DataFrame) -> DataFrame:
    """Extract each segment's bytes from its parent piece and return them as a new piece."""

    def extract_segment(data: Column, segment: Column) -> Column:
        start = segment["start"]
        length = segment["end"] - segment["start"]
        return struct(
            segment["anchor"].alias("anchor"),
            segment["crowded"].alias("crowded"),
            start.alias("offset"),
            substring(data, start - col("offset") + 1, length).alias("data"),
        )

    segments_by_piece = segments.groupBy(*_PIECE_KEY).agg(
        collect_list(struct("anchor", "crowded", "start", "end")).alias("segments")
    )
    parts = let(
        col("data"),
        lambda data: transform("segments", lambda s: extract_segment(data, s)),
    )
    distinct_pieces = deduplicate_by_key(
        pieces, {name: col(name) for name in _PIECE_KEY}
    )
    return lookup_join(distinct_pieces, segments_by_piece, _PIECE_KEY).select(
        *KEY, inline(parts)
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted spans into a string that may be invalid UTF-8."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(data))
    parts = zip_with(
        starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )
    return array_join(parts, "")


def _segment_piece(data: bytes, offset: int, width: int, slack: int) -> tuple:
    """Compute the ``_SEGMENT_COLUMNS`` arrays for a piece, processing it in bounded slices."""
    slice_size = _SUFFIX_BATCH_SIZE + width - 1
    slice_results = [
        _segment_slice(data[start : start + slice_size], offset + start, width, slack)
        for start in range(0, len(data) - width + 1, _SUFFIX_BATCH_SIZE)
    ]
    return tuple(map(np.concatenate, zip(*slice_results))) or ([],) * len(
        _SEGMENT_COLUMNS
    )


def _segment_slice(
    data: bytes, offset: int, width: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Compute the ``_SEGMENT_COLUMNS`` arrays for a slice of at least ``width`` bytes.

    All suffixes in a segment have their minimizer (leftmost minimum-hash n-gram) at the same text
    position, and so at different relative offsets. No two of them can have the same prefix.

    Periodic text, such as padding, produces a run of identical segments, up to one per byte. Only
    the first two of a run are kept, and the second is extended to the end of the run.
    """
    ngram_hashes = rolling_reduce(
        np.frombuffer(data, np.uint8).astype(np.uint64), width - slack
    )
    anchors = rolling_reduce(ngram_hashes, slack + 1, np.minimum)
    is_start = np.ones(len(anchors), bool)
    is_start[1:] = (anchors[1:] != anchors[:-1]) | (
        ngram_hashes[: len(anchors) - 1] == anchors[:-1]
    )
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:] + (width - 1), len(data))
    digests = hash_each(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )

    keep_mask = np.ones(len(digests), bool)
    keep_mask[2:] = (digests[2:] != digests[1:-1]) | (digests[2:] != digests[:-2])
    return (
        anchors[starts[keep_mask]].view(np.int64),
        digests[keep_mask].view(np.int64),
        (offset + starts[keep_mask]).astype(np.int32),
        (offset + ends[np.append(keep_mask[1:], True)]).astype(np.int32),
    )


def _pack_shards(anchors: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    shard, n_bytes = [], 0
    for segments in anchors:
        shard += segments
        n_bytes += sum(len(segment[-1]) for segment in segments)
        if n_bytes >= SHARD_BYTES:
            yield shard
            shard, n_bytes = [], 0
    if shard:
        yield shard


def _find_repeats_in_shards(
    anchors: Iterator[list[tuple]], width: int
) -> Iterator[tuple]:
    """Yield a span for each run of consecutive suffixes whose prefixes repeat in their shard."""
    for shard in _pack_shards(anchors):
        data = np.frombuffer(b"".join(segment[-1] for segment in shard), np.uint8)
        lengths = np.array([len(segment[-1]) for segment in shard])
        ends = np.cumsum(lengths)
        fits_in_segment = np.arange(len(data)) + width <= np.repeat(ends, lengths)
        starts = find_repeat_starts(data, fits_in_segment, width)
        segment_indices = np.searchsorted(ends, starts, side="right")
        run_starts = np.flatnonzero(np.diff(starts + segment_indices, prepend=-2) != 1)
        for run_start, n_suffixes in zip(
            run_starts, np.diff(run_starts, append=len(starts))
        ):
            segment_index = segment_indices[run_start]
            *doc_key, offset, _ = shard[segment_index]
            start = int(
                offset
                + starts[run_start]
                - ends[segment_index]
                + lengths[segment_index]
            )
            yield *doc_key, start, start + int(n_suffixes) + width - 1
