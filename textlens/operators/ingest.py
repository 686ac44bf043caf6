"""Validation of raw CSV records into typed petitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    least,
    lit,
    max_by,
    size,
    struct,
    when,
)

from textlens.functions import csv_text
from textlens.functions.columns import evaluate_once
from textlens.sources.tables import STATE_COLUMNS

HEADER = "header"
VALID = "valid"
REJECTED = "rejected"

# Export fields, in the order assumed for records that have no header.
FIELDS = ("article_id", *STATE_COLUMNS)

_LOCATION_COLUMNS = ("record_id", "file_name", "record_no", "line_no")
_FIELD_PARSERS = {
    "article_id": csv_text.strict_bigint,
    "start_date": csv_text.strict_date,
    "answered": csv_text.strict_flag,
    "votes": csv_text.strict_bigint,
}


def check_records(records: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Parse and validate records, adding ``outcome``, typed fields and any rejection ``reason``.

    If the records have a ``header`` column, fields are looked up by its names. The raw values of
    ``extra_fields`` are returned in the ``extra`` array. ``reason`` is the first failed check:
    ``header`` if the header is missing a field, ``quoting``, ``field_count`` or the name of a field
    that cannot be parsed. Empty fields become null, and only ``article_id`` is non-nullable. Values
    are not trimmed, and only rejected records keep their ``record_text``.
    """
    fields = col("fields")
    header = col("header") if "header" in records.columns else lit(list(FIELDS))
    text_cols = {
        f"{name}_text": csv_text.get_field_by_name(fields, header, name)
        for name in FIELDS
    }
    extra_values = array(
        *(csv_text.get_field_by_name(fields, header, name) for name in extra_fields)
    )
    raw_cols = dict(zip(FIELDS, map(col, text_cols)))
    typed_cols = raw_cols | {
        name: parse(raw_cols[name]) for name, parse in _FIELD_PARSERS.items()
    }

    reason = when(~least(*(array_contains(header, name) for name in FIELDS)), "header")
    reason = reason.when(fields.isNull(), "quoting")
    reason = reason.when(size(fields) != size(header), "field_count")
    reason = reason.when(raw_cols["article_id"].isNull(), "article_id")
    for name in _FIELD_PARSERS:
        reason = reason.when(col(name).isNull() & raw_cols[name].isNotNull(), name)

    is_data = col("record_no") > 0
    is_rejected = col("reason").isNotNull()
    outcome = when(is_rejected, REJECTED).when(is_data, VALID).otherwise(HEADER)
    return (
        records.withColumn("fields", csv_text.split_fields(col("record_text")))
        .withColumns(text_cols)
        .withColumns(typed_cols)
        .withColumn("reason", when(is_data, reason))
        .select(
            *_get_existing_columns(records, *_LOCATION_COLUMNS),
            evaluate_once(outcome).alias("outcome"),
            "reason",
            when(is_rejected, col("record_text")).alias("record_text"),
            *FIELDS,
            *([extra_values.alias("extra")] if extra_fields else []),
        )
    )


def rejected_records(checked_df: DataFrame) -> DataFrame:
    """Return the rejected records with their source location, reason and raw text."""
    rejected_df = checked_df.filter(col("outcome") == REJECTED)
    return rejected_df.select(
        *_get_existing_columns(checked_df, *_LOCATION_COLUMNS), "reason", "record_text"
    )


def select_valid_records(checked_df: DataFrame) -> DataFrame:
    """Return the typed valid records with their source location. Petitions are not deduplicated."""
    valid_df = checked_df.filter(col("outcome") == VALID)
    return valid_df.select(
        *FIELDS, *_get_existing_columns(checked_df, "extra", *_LOCATION_COLUMNS)
    )


def get_latest_records(valid_df: DataFrame) -> DataFrame:
    """Deduplicate valid records by petition, keeping the one with the highest ``record_id``."""
    latest = max_by(struct(*STATE_COLUMNS, "record_id"), "record_id")
    return (
        valid_df.groupBy("article_id")
        .agg(latest.alias("latest"))
        .select("article_id", "latest.*")
    )


def _get_existing_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in names if name in df.columns]
