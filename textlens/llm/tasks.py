"""Helpers for applying Python functions to Arrow batches with bounded memory use."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ROW_BATCH_SIZE = 256


def iter_arrow_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Yield the rows of the given Arrow columns as tuples."""
    for start in range(0, len(columns[0]), ROW_BATCH_SIZE):
        yield from zip(
            *(column.slice(start, ROW_BATCH_SIZE).to_pylist() for column in columns)
        )


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF.

    ``func`` may return tuples for structs and NumPy arrays for arrays.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (func(*row) for row in iter_arrow_rows(columns))
        chunks = [
            pa.array(chunk, arrow_type) for chunk in batched(results, ROW_BATCH_SIZE)
        ]
        return pa.concat_arrays(chunks) if chunks else pa.array([], arrow_type)

    return arrow_udf(process_batch, spark_type)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    func: Callable[[Iterator[list[tuple]]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream many small groups through ``func``, each as a list of ``value_cols`` tuples.

    Groups share Arrow batches to avoid a JVM-to-Python round trip per group. The caller must
    ensure that group sizes are bounded.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(schema))
    n_keys = len(key_cols)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in iter_arrow_rows(batch.columns))
        rows_by_key = groupby(rows, lambda row: row[:n_keys])
        groups = ([row[n_keys:] for row in group] for _, group in rows_by_key)
        for chunk in batched(func(groups), 16 * ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    sorted_df = (
        df.select(*key_cols, *value_cols)
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols)
    )
    return sorted_df.mapInArrow(process_partition, schema)
