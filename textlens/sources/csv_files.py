"""Read and write well-formed CSV files with header rows, preserving text values exactly.

For exports that may contain malformed records, see :mod:`textlens.sources.csv_records`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    format_string,
    lit,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from textlens.functions import csv_text
from textlens.functions.columns import evaluate_once
from textlens.sources.csv_records import column_names, read_records

# RFC 4180 quoting. By default Spark escapes with backslashes and trims values on write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default name for an unnamed first column, such as the index of an exported DataFrame.
_UNNAMED_COLUMN = "_c0"

# Candidate types for schema inference, narrowest first, with the regex their values must match.
_INFERRED_TYPES = {
    "int": r"[-+]?\d+",
    "bigint": r"[-+]?\d+",
    "double": r"[-+]?[\d.]+([eE][-+]?\d+)?|NaN|-?Inf(inity)?",
    "boolean": r"(?i)true|false",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d([ T].+)?",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a new folder of UTF-8 CSV files with LF line endings, each with a header row."""
    df.write.options(**_DIALECT).csv(folder, lineSep="\n", quoteAll=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    text_columns: Collection[str] = (),
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with header rows. Empty fields become null.

    Lines may end in LF or CRLF, and line breaks inside values are preserved. Large files are split
    across tasks even if they contain multiline values. Columns are resolved against each file's own
    header, and a malformed record fails the read with its file name and line number.

    Without a ``schema``, names come from the headers and types are inferred in one extra pass.
    ``text_columns`` are always read as strings, so titles such as ``007`` are preserved.
    ``options``, such as ``sep`` or ``encoding``, specify a dialect other than RFC 4180 in UTF-8.
    Passing any of them falls back to Spark's built-in CSV reader.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if options:
        reader = spark.read.options(**{**_DIALECT, "multiLine": True, **options})
        schema = schema or _with_string_types(
            reader.csv(path, inferSchema=True).schema, text_columns
        )
        return reader.schema(schema).csv(path)

    records = read_records(spark, path)
    names = column_names(records, tuple(schema.names) if schema else ())
    parsed_df = _split_records(records)
    columns = {
        name: csv_text.get_field_by_name(col("fields"), col("header"), name)
        for name in names
    }
    schema = schema or _with_string_types(
        _infer_schema(parsed_df, columns), text_columns
    )
    typed_columns = (
        columns[field.name].cast(field.dataType).alias(field.name or _UNNAMED_COLUMN)
        for field in schema
    )
    return parsed_df.select(*typed_columns)


def _split_records(records: DataFrame) -> DataFrame:
    fields, header = col("fields"), col("header")
    error_message = format_string(
        "bad quoting or field count in line %d of %s", "line", "file_name"
    )
    validated_fields = when(size(fields) == size(header), fields).otherwise(
        raise_error(error_message)
    )
    return (
        records.filter("line_no > 0 AND record_text != ''")
        .withColumn("line", col("line_no") + 1)
        .withColumn("fields", csv_text.split_fields(col("record_text")))
        .withColumn("fields", evaluate_once(validated_fields))
    )


def _infer_schema(df: DataFrame, columns: dict[str, Column]) -> StructType:
    def infer_type(value: Column) -> Column:
        candidates = []
        for type_name, pattern in _INFERRED_TYPES.items():
            matches_type = (
                value.rlike(rf"\A(?:{pattern})\z")
                & value.try_cast(type_name).isNotNull()
            )
            candidates.append(
                when(every(when(value.isNotNull(), matches_type)), type_name)
            )
        return coalesce(*candidates, lit("string"))

    strings_df = df.select(
        *(value.alias(f"text_{i}") for i, value in enumerate(columns.values()))
    )
    type_names = (
        strings_df.select(*map(infer_type, map(col, strings_df.columns))).first() or ()
    )
    return StructType(
        list(map(StructField, columns, map(DataType.fromDDL, type_names)))
    )


def _with_string_types(schema: StructType, names: Collection[str]) -> StructType:
    return StructType(
        [
            StructField(field.name, StringType()) if field.name in names else field
            for field in schema
        ]
    )
