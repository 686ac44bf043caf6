"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from textlens.execution import create_local_dataframe

SYLLABLES = (
    "ka",
    "To",
    "mi",
    "É",
    "é",
    "ß",
    "한",
    "😀",
    "ra",
    "Lu",
    "ne",
    "so",
    "7",
    "vi",
)

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "text_hash key_doc_id key_text_hash KEY_DIGEST digest fields position line anchor node root "
    "count start end data offset chunk words term rows table row value features a.b"
).split()

# Nulls in every column, blank texts, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", "a"),
    (9003, " \t\r\n\x0b\x0c ", None),
    (9004, "\n\n", "b"),
    (None, None, None),
    (None, "a text without an id", "a"),
    (9005, "the same row twice", "a"),
    (9005, "the same row twice", "a"),
    (9005, "another text under that id", "a"),
    (9006, "no break　here\x00 İ ΑΣ   #*$%&|<>", "b"),
    (-(2**62), "an id far below zero", "b"),
]


def words(seed: object, n: int) -> list[str]:
    """Generate ``n`` synthetic words. Different seeds share almost no word sequences."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def random_text(seed: object, n: int) -> str:
    return " ".join(words(seed, n))


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position in random.Random(str(seed)).sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def make_document_rows(texts: Iterable[str | None], source: str = "a") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def read_document_rows(data_dir: str) -> list[tuple]:
    return read_table_rows(data_dir, "documents", "doc_id", "text", "source")
