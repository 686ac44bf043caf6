"""Document key, join and checkpoint helpers shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    xxhash64,
)

from textlens.execution import materialize

# Composite key that identifies a document without carrying its text.
KEY = ("doc_id", "text_hash")

MAX_BROADCAST_ROWS = 500_000
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(text_col), lit(""))


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Return the ``KEY`` expressions. The hash only needs to distinguish texts with the same id."""
    return {"doc_id": col(id_col), "text_hash": xxhash64(text_or_empty(text_col))}


def select_keyed_texts(
    docs: DataFrame, key: Mapping[str, Column], text_col: str
) -> DataFrame:
    """Select only the key columns and ``text``."""
    key_cols = [column.alias(name) for name, column in key.items()]
    return docs.select(*key_cols, text_or_empty(text_col).alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of an expensive struct as columns, evaluating it once per row."""
    temp_col = unique_column_name(df, "fields")
    computed = df.withColumn(temp_col, explode(array(struct)))
    return computed.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    in_place: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed or null, to a lookup ``table`` with few rows per key.

    Null-safe equality gives the join its own shuffles, which no adjacent aggregation depends on.
    Only then can adaptive query execution (AQE) split a skewed key across tasks.

    Use ``in_place`` when both sides are co-partitioned and have no skewed keys. It joins on plain
    equality to avoid reshuffling either side, so null keys never match.
    """
    key_pairs = [(col(f"rows.{name}"), col(f"table.{name}")) for name in on]
    conditions = [
        left == right if in_place else left.eqNullSafe(right)
        for left, right in key_pairs
    ]
    joined = df.alias("rows").join(table.alias("table"), conditions, how)
    value_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in table.columns if name not in on]
    )
    return joined.select("rows.*", *(f"table.{name}" for name in value_cols))


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    key: Mapping[str, Column],
    how: str = "left",
    in_place: bool = False,
) -> DataFrame:
    """Join ``docs`` to ``findings``, which must have at most one row per ``key``."""
    aliases = {name: unique_column_name(docs, f"key_{name}") for name in key}
    replaced_cols = (
        [] if how in ("semi", "anti") else [c for c in findings.columns if c not in key]
    )
    keyed = docs.withColumns({aliases[name]: key[name] for name in key}).drop(
        *replaced_cols
    )
    joined = lookup_join(
        keyed,
        findings.withColumnsRenamed(aliases),
        list(aliases.values()),
        how,
        in_place,
    )
    return joined.drop(*aliases.values())


def deduplicate_by_key(docs: DataFrame, key: Mapping[str, Column]) -> DataFrame:
    """Deduplicate by ``key``, counting keys first to avoid shuffling texts when all are unique."""
    key_cols = {
        unique_column_name(docs, f"key_{name}"): column for name, column in key.items()
    }
    keyed = docs.withColumns(key_cols)
    if keyed.groupBy(*key_cols).count().filter("count > 1").isEmpty():
        return docs
    return keyed.dropDuplicates(list(key_cols)).drop(*key_cols)


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark clean up upstream shuffle files.

    A multi-step job then needs disk space only for its largest step, not for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows, if within the row limit."""
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table
