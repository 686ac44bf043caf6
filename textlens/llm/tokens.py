"""A serializable byte-level BPE tokenizer for encoding text and counting tokens on executors."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import tiktoken
from pyspark.sql import SparkSession

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in a run without spaces, so longer runs are chunked to this size.
MAX_RUN_CHARS = 10_000

# With SPLIT_PATTERN, these spaces always start a token, so words can be tokenized independently.
_WORD_START = re.compile(r" (?=\S)")
_REMEMBERED_WORDS, _REMEMBERED_CHARS = 500_000, 40


class _TokenCountCache(dict):
    """Cache of per-word token counts. Most words recur, and a lookup is far cheaper than BPE."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self._encode = encode

    def __missing__(self, word: str) -> int:
        count = len(self._encode(" " + word))
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _REMEMBERED_CHARS:
            self[word] = count
        return count


class Tokenizer:
    """A tokenizer loaded from a ``.tiktoken`` ranks file, by default the one in ``$TOKENIZER_DIR``.

    The file, whose size is fixed by its vocabulary, is read on the driver and broadcast to the
    executors. Every encoded text ends with the ``end_of_text`` token, the highest rank plus one.
    """

    def __init__(self, spark: SparkSession, ranks_file: str | None = None) -> None:
        if ranks_file is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a ranks file, or set TOKENIZER_DIR for {DEFAULT_RANKS_FILE}"
            )
        path = Path(ranks_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        entries = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_text = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)

    def __getstate__(self) -> dict:
        return {"end_of_text": self.end_of_text, "_ranks": self._ranks}

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as a list of token ids."""
        first, *words = _WORD_START.split(text)
        runs = [first, *(" " + word for word in words)]
        return [token for run in runs for token in self._encode_run(run)] + [
            self.end_of_text
        ]

    def count(self, text: str) -> int:
        """Count the tokens in ``text``, several times faster than ``len(encode(text))``."""
        first, *words = _WORD_START.split(text)
        return (
            len(self._encode_run(first))
            + sum(map(self._word_counts.__getitem__, words))
            + 1
        )

    def _encode_run(self, run: str) -> list[int]:
        if len(run) <= MAX_RUN_CHARS:
            return self._encoding.encode_ordinary(run)
        chunks = (
            run[start : start + MAX_RUN_CHARS]
            for start in range(0, len(run), MAX_RUN_CHARS)
        )
        return [token for chunk in chunks for token in self._encode_run(chunk)]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

    @cached_property
    def _word_counts(self) -> _TokenCountCache:
        return _TokenCountCache(self._encode_run)
