"""Substring deduplication against earlier documents, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half the minimum passage length, so every
duplicate passage contains a full block of its source. All sliding windows are probed against those
blocks, and the hits are extended in both directions:

- For rare anchors, each hit is compared word by word with the source block's context.
- For frequent anchors, pairwise comparison would be quadratic. Instead, each occurrence is extended
  to every minimum-length window containing it, and identical windows are grouped, with the earliest
  document as their source.

Overlapping extensions with the same source are merged into maximal repeats.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from itertools import takewhile
from operator import eq

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
    when,
)

from textlens.llm.block_probes import probe_blocks
from textlens.llm.chunks import CHUNK_BYTES, CHUNK_KEY, ChunkedDocuments
from textlens.llm.corpus import (
    KEY,
    lookup_join,
    checkpoint_and_release_shuffles,
    text_or_empty,
    with_struct_fields,
)
from textlens.llm.expressions import WHITE_SPACE, array_or_empty
from textlens.llm.sequences import hash_each, merge_spans
from textlens.llm.tasks import make_row_udf

_REPEATS_SCHEMA = "array<struct<start: int, end: int, source_id: long>>"
_IS_SPACE = np.array([chr(byte) in WHITE_SPACE for byte in range(256)])


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_paired_places: int = 4,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Ids must be integers. Words are split on ASCII whitespace and compared without normalization.
    All matching uses the original input. Adds ``repeats`` (half-open word spans, each with the
    ``source_id`` of an earlier document containing it), ``n_words``, ``n_removed`` and
    ``kept_text``, which preserves the spacing of the remaining words.

    Null or empty text has no words. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and rows with a null id are excluded from matching. Long texts
    are not truncated, empty input gives empty output, and existing columns with the output names
    are overwritten. ``max_paired_places`` and ``chunk_bytes`` tune performance and do not change
    what is removed.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    block = (min_words + 1) // 2
    chunked = ChunkedDocuments(docs, id_col, text_col, chunk_bytes)
    hits = checkpoint_and_release_shuffles(probe_blocks(chunked, block))
    occurrences = checkpoint_and_release_shuffles(_find_shared_anchors(hits, block))
    is_rare = col("n_places") <= max_paired_places
    extensions = checkpoint_and_release_shuffles(
        _extend_matches_pairwise(occurrences.filter(is_rare), chunked, block, min_words)
    ).union(_extend_in_groups(occurrences.filter(~is_rare), chunked, block, min_words))
    spans = collect_list(struct("start", "end", "source_id")).alias("spans")
    merged = make_row_udf(_maximal_repeats, _REPEATS_SCHEMA)(
        "spans.start", "spans.end", "spans.source_id"
    )
    repeats = checkpoint_and_release_shuffles(
        extensions.groupBy(*KEY).agg(spans).select(*KEY, merged.alias("repeats"))
    )

    remove_spans_udf = make_row_udf(
        _remove_word_spans, "n_words long, n_removed long, kept_text string"
    )
    return with_struct_fields(
        chunked.rows_with(repeats).withColumn("repeats", array_or_empty("repeats")),
        remove_spans_udf(
            text_or_empty(text_col).cast("binary"), "repeats.start", "repeats.end"
        ),
        ["n_words", "n_removed", "kept_text"],
    )


def _find_shared_anchors(hits: DataFrame, block: int) -> DataFrame:
    """Return all occurrences of anchors that are a block of one document and recur in a later one."""
    occurrences = hits.select(*KEY, inline(arrays_zip("position", "anchor")))
    anchor_stats = occurrences.groupBy("anchor").agg(
        count("*").alias("n_places"),
        F.min(when(col("position") % block == 0, col("doc_id"))).alias("first_source"),
        F.max("doc_id").alias("last"),
    )
    shared_anchors = anchor_stats.filter("first_source < last").select(
        "anchor", "n_places", "last"
    )
    return lookup_join(occurrences, shared_anchors, ["anchor"])


def _extend_matches_pairwise(
    places: DataFrame, docs: ChunkedDocuments, block: int, min_words: int
) -> DataFrame:
    """Extend matches by comparing each source block's context with its hits in later documents.

    Only an excerpt around the block is sent to the target, never the full source text. Occurrences
    are paired before any text is fetched, so each excerpt is shuffled only once.
    """
    source_blocks = places.filter(
        (col("position") % block == 0) & (col("doc_id") < col("last"))
    )
    targets = places.select("anchor", struct(*KEY, "position").alias("target"))
    pairs = source_blocks.join(targets, "anchor").filter("doc_id < target.doc_id")
    # Sort by position so that overlapping excerpts are adjacent and compress well.
    sorted_pairs = sort_array(collect_list(struct("position", "target")))
    pairs_by_source = (
        docs.deal(pairs).groupBy(*CHUNK_KEY).agg(sorted_pairs.alias("pairs"))
    )
    extract_contexts_udf = make_row_udf(
        partial(_extract_block_contexts, block=block, reach=min_words - block),
        "array<struct<lead: int, excerpt: binary>>",
    )
    contexts = extract_contexts_udf("text", "pairs.position").alias("around")
    excerpts = docs.with_texts(pairs_by_source).select(
        col("doc_id").alias("source_id"), inline(arrays_zip("pairs", contexts))
    )
    hits = (
        docs.deal(excerpts.select("pairs.target.*", "around.*", "source_id"))
        .groupBy(*CHUNK_KEY)
        .agg(
            collect_list(struct("position", "lead", "excerpt", "source_id")).alias(
                "hits"
            )
        )
    )
    extend_udf = make_row_udf(
        partial(_extend_matches, min_words=min_words), _REPEATS_SCHEMA
    )
    return docs.with_texts(hits).select(*KEY, inline(extend_udf("text", "hits")))


def _extend_in_groups(
    places: DataFrame, docs: ChunkedDocuments, block: int, min_words: int
) -> DataFrame:
    """Match extensions of frequent anchors by 128-bit digest, using one row per extension."""
    positions = places.groupBy(*KEY).agg(collect_list("position").alias("positions"))
    hash_windows_udf = make_row_udf(
        partial(_hash_anchor_windows, block=block, min_words=min_words),
        "array<struct<start: int, digest: binary>>",
    )
    texts = docs.with_texts(docs.deal(positions))
    window_digests = texts.select(
        *KEY, hash_windows_udf("text", "positions").alias("each")
    )
    extensions = checkpoint_and_release_shuffles(window_digests).select(
        *KEY, inline("each")
    )
    digest_sources = (
        extensions.groupBy("digest")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"))
        .filter("source_id < last")
    )
    duplicates = lookup_join(extensions, digest_sources, ["digest"]).filter(
        "source_id < doc_id"
    )
    # A repeat produces one match per word, so shuffle only the start position of each match.
    starts = duplicates.groupBy(*KEY, "source_id").agg(
        collect_list("start").alias("starts")
    )
    covered_spans_udf = make_row_udf(
        partial(_covered_spans, min_words=min_words), _REPEATS_SCHEMA
    )
    return starts.select(*KEY, inline(covered_spans_udf("starts", "source_id")))


def _extract_block_contexts(
    text: bytes, positions: list[int], block: int, reach: int
) -> list[tuple]:
    """Return (leading word count, excerpt) per block, with up to ``reach`` words on either side."""
    words = text.split()
    leading_counts = [min(position, reach) for position in positions]
    return [
        (n_leading, b" ".join(words[position - n_leading : position + block + reach]))
        for position, n_leading in zip(positions, leading_counts)
    ]


def _extend_matches(text: bytes, hits: list[dict], min_words: int) -> list[tuple]:
    words, matches = text.split(), []
    for hit in hits:
        position = hit["position"]
        n_leading = hit["lead"]
        source_words = hit["excerpt"].split()
        left_context = words[max(position - n_leading, 0) : position]
        start = position - _common_prefix_length(
            left_context[::-1], source_words[:n_leading][::-1]
        )
        end = position + _common_prefix_length(
            words[position : position + min_words], source_words[n_leading:]
        )
        if end - start >= min_words:
            matches.append((start, end, hit["source_id"]))
    return _maximal_repeats(*zip(*matches)) if matches else []


def _common_prefix_length(first: list[bytes], second: list[bytes]) -> int:
    return sum(takewhile(bool, map(eq, first, second)))


def _hash_anchor_windows(
    text: bytes, positions: list[int], block: int, min_words: int
) -> list[tuple]:
    """Return the start and digest of each window of ``min_words`` words that contains an anchor."""
    hashes = hash_each(text.split())
    hash_bytes = hashes.tobytes()
    item_size = hashes.itemsize
    n_windows = len(hashes) - min_words + 1
    start_ranges = merge_spans(
        (position + block - min_words, position + 1) for position in positions
    )
    return [
        (
            start,
            xxhash.xxh3_128_digest(
                hash_bytes[item_size * start : item_size * (start + min_words)]
            ),
        )
        for range_start, range_end in start_ranges
        for start in range(max(range_start, 0), min(range_end, n_windows))
    ]


def _covered_spans(starts: list[int], source: int, min_words: int) -> list[tuple]:
    return [
        (*span, source)
        for span in merge_spans((start, start + min_words) for start in starts)
    ]


def _maximal_repeats(
    starts: list[int], ends: list[int], sources: list[int]
) -> list[tuple]:
    spans_by_source = defaultdict(list)
    for start, end, source in zip(starts, ends, sources):
        spans_by_source[source].append((start, end))
    return sorted(
        (*span, source)
        for source in spans_by_source
        for span in merge_spans(spans_by_source[source])
    )


def _remove_word_spans(
    text: bytes, starts: list[int], ends: list[int]
) -> tuple[int, int, str]:
    """Remove word spans and their trailing whitespace from the text."""
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    spans = merge_spans(zip(starts, ends))
    bounds = [
        0,
        *(offsets[word_index] for span in spans for word_index in span),
        len(text),
    ]
    kept_bytes = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        len(offsets) - 1,
        sum(end - start for start, end in spans),
        kept_bytes.decode(errors="replace"),
    )
