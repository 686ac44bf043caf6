"""Probe a sharded index of fixed-size word blocks with every rolling window of a corpus.

There is one probe per word, far too many to shuffle as rows, so documents are partitioned into
chunks of bounded size. Each chunk sends each index shard one batched request of four-byte hash
tags. The shard responds with the matching tags, and the chunk maps them back to word positions. A
request holds each tag at most twice, which limits skew: the cost of a very common passage scales
with the number of chunks that contain it, not with its number of occurrences.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from textlens.llm.chunks import ChunkedDocuments
from textlens.llm.sequences import (
    hash_each,
    isin_sorted,
    rolling_reduce,
    sort_and_cap_duplicates,
)

_CHUNKS_PER_SHARD = 4
_TAG_BITS = np.uint64(32)


def probe_blocks(docs: ChunkedDocuments, block_words: int) -> DataFrame:
    """Return the keys of the documents involved in a match, with the match positions.

    A match is a window equal to a non-overlapping block of any text, excluding self-matches. The
    ``position`` and ``anchor`` arrays hold the word offset and 64-bit hash of each matching window
    and block. There are no false negatives, but tags are shorter than hashes, so collisions can
    cause a few false positives.
    """
    n_shards = math.ceil(docs.n_chunks / _CHUNKS_PER_SHARD)
    prober = _Prober(block_words, n_shards)

    chunks = docs.texts.groupBy("chunk")
    requests = chunks.applyInArrow(
        lambda rows: prober.ask(rows),
        "shard int, sender int, windows binary, blocks binary",
    )
    shards = requests.repartitionById(n_shards, "shard").groupBy("shard")
    responses = shards.applyInArrow(
        lambda rows: prober.answer(rows), "sender int, addresses binary"
    )
    routed_responses = responses.repartitionById(docs.n_partitions, "sender")
    return chunks.cogroup(routed_responses.groupBy("sender")).applyInArrow(
        lambda rows, matches: prober.locate(rows, matches),
        "doc_id long, text_hash long, position array<int>, anchor array<long>",
    )


class _Prober:
    """The three steps of a probe. An *address* has the shard id in its high bits, then the tag."""

    def __init__(self, block_words: int, n_shards: int) -> None:
        self.block_words = block_words
        self.n_addresses = np.uint64(n_shards) << _TAG_BITS

    def ask(self, chunk: pa.Table) -> pa.Table:
        """Build one request for each shard that the chunk's windows and blocks hash to."""
        doc_addresses = [
            self._window_hashes(text) % self.n_addresses
            for text in chunk["text"].to_pylist()
        ]
        windows = sort_and_cap_duplicates(np.concatenate(doc_addresses), times=2)
        blocks = sort_and_cap_duplicates(
            np.concatenate([x[:: self.block_words] for x in doc_addresses])
        )
        shards = sort_and_cap_duplicates(windows >> _TAG_BITS)

        def pack_tags(addresses: np.ndarray) -> pa.Array:
            return _pack_binary(
                addresses.astype(np.uint32), addresses.searchsorted(shards << _TAG_BITS)
            )

        return pa.table(
            {
                "shard": shards.astype(np.int32),
                "sender": pa.repeat(chunk["chunk"][0], len(shards)),
                "windows": pack_tags(windows),
                "blocks": pack_tags(blocks),
            }
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Return each sender's matching addresses, ignoring a block's match with its own window."""
        window_tags = _unpack_binary(requests["windows"], np.uint32)
        sorted_tags = np.sort(window_tags)
        index = sort_and_cap_duplicates(_unpack_binary(requests["blocks"], np.uint32))
        matched_tags = index[
            isin_sorted(index, sorted_tags[1:][sorted_tags[1:] == sorted_tags[:-1]])
        ]
        match_idx = np.flatnonzero(isin_sorted(window_tags, matched_tags))

        sizes = pc.binary_length(requests["windows"]).to_numpy() // window_tags.itemsize
        shard = np.uint64(requests["shard"][0].as_py()) << _TAG_BITS
        addresses = _pack_binary(
            shard | window_tags[match_idx],
            match_idx.searchsorted(np.cumsum(sizes) - sizes),
        )
        responses = pa.table({"sender": requests["sender"], "addresses": addresses})
        return responses.filter(pc.not_equal(addresses, b""))

    def locate(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        """Map the matched addresses back to window positions in the chunk's documents."""
        matched_addresses = np.sort(_unpack_binary(responses["addresses"], np.uint64))
        positions, anchors = [], []
        for text in chunk["text"].to_pylist():
            hashes = self._window_hashes(text)
            match_idx = np.flatnonzero(
                isin_sorted(hashes % self.n_addresses, matched_addresses)
            )
            positions.append(match_idx.astype(np.int32))
            anchors.append(hashes[match_idx].view(np.int64))
        return (
            chunk.drop_columns(["chunk", "text"])
            .append_column("position", pa.array(positions, pa.list_(pa.int32())))
            .append_column("anchor", pa.array(anchors, pa.list_(pa.int64())))
            .filter([len(match_idx) > 0 for match_idx in positions])
        )

    def _window_hashes(self, text: bytes) -> np.ndarray:
        return rolling_reduce(hash_each(text.split()), self.block_words)


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split an array into one binary value per offset in ``starts``, without a Python loop."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
