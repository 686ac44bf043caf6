"""Split CSV files into raw records so that each can be validated independently.

Files are read as lines, which Spark can split across tasks regardless of file size. Records with
quoted line breaks are then reassembled, but only if the combined lines are correctly quoted and
have as many fields as the file's header. Otherwise the first line becomes its own record and
parsing resumes at the next, so a stray or unclosed quote cannot corrupt subsequent records.

Lines stay in their input partitions, grouped into *blocks* of a few thousand. Only lines that may
belong to a multiline record are shuffled, and the resulting spans are joined back to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    greatest,
    inline,
    lag,
    lead,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from textlens.execution import materialize
from textlens.functions import csv_text

MAX_COLUMNS = 10_000

_BLOCK_KEY = ["file_name", "block"]

# Block metadata takes about 500 bytes per block, plus 12 bytes per multiline record.
_MAX_BROADCAST_BLOCKS = 100_000
_MAX_BROADCAST_SPANS = 5_000_000


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as raw records. See :func:`assemble_records` for the schema."""
    return assemble_records(read_lines(spark.read, path))


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read files recursively into ``file_name``, ``block`` and ``line``, as a batch or stream."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def assemble_records(lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Return one row per record, with its position, ``record_text`` and file's ``header`` names.

    ``record_no`` is the record's position in the file and ``line_no`` the line on which it starts;
    both are 0 for the header, which must be a single line. ``record_id`` increases from
    ``first_id`` in file name and line order, so later exports supersede earlier ones when files
    are named by date. Lines may end in LF or CRLF.
    """
    line_blocks = materialize(_group_lines_into_blocks(lines))
    summaries = materialize(_summarize_blocks(line_blocks))
    block_metadata = materialize(_with_headers_and_offsets(summaries))
    blocks = block_metadata.drop("top")
    can_broadcast = blocks.count() <= _MAX_BROADCAST_BLOCKS
    block_candidates = summaries.select("block", "telling").join(
        broadcast(blocks) if can_broadcast else blocks, "block"
    )
    spans = materialize(
        _find_multiline_records(_select_boundary_candidates(block_candidates))
    )

    layouts = _with_spans(blocks, spans)
    if can_broadcast and spans.count() <= _MAX_BROADCAST_SPANS:
        layouts = broadcast(materialize(layouts))
    blocks_with_spans = line_blocks.select("block", "lines").join(layouts, "block")
    span_starts = col("opens")
    span_ends = col("closes")
    continuation_counts = col("joined")
    single_line_records = _slice_block_lines(
        blocks_with_spans,
        span_ends,
        array_append(span_starts, size("lines")),
        continuation_counts,
    )
    multiline_parts = _slice_block_lines(
        blocks_with_spans,
        array_prepend(span_starts, 0),
        span_ends,
        array_prepend(continuation_counts, 0),
    )
    first_line = when(col("stretch") == 0, col("carried_from")).otherwise(
        col("start_id")
    )
    metadata_columns = ["line_id", "file_name", "record_no", "line_no", "header"]
    sorted_lines = sort_array(collect_list(struct("line_id", "line")))
    multiline_records = (
        multiline_parts.groupBy(first_line)
        .agg(
            min_by(struct(*metadata_columns), "line_id").alias("opening"),
            array_join(sorted_lines["line"], "\n").alias("line"),
        )
        .select("opening.*", "line")
    )
    # Headers come from the block metadata, so a header-only query does not scan the data lines.
    data_records = multiline_records.unionByName(
        single_line_records.select(*metadata_columns, "line")
    ).filter("line_no != 0")
    return (
        _select_header_lines(block_metadata)
        .unionByName(data_records)
        .select(
            (col("line_id") + first_id).alias("record_id"),
            "file_name",
            "record_no",
            "line_no",
            _strip_trailing_cr(col("line")).alias("record_text"),
            "header",
        )
    )


def column_names(records: DataFrame, required: tuple[str, ...] = ()) -> list[str]:
    """Return distinct header names, leftmost first. Raise if a file lacks a required column."""
    headers = records.filter("line_no = 0").select("file_name", "header")
    distinct_headers = (
        headers.groupBy("header").agg(F.min("file_name")).take(MAX_COLUMNS + 1)
    )
    indexed_names = sorted(
        (index, name)
        for header, _ in distinct_headers
        for index, name in enumerate(header)
    )
    names = list(dict.fromkeys(name for _, name in indexed_names))
    if max(len(distinct_headers), len(names)) > MAX_COLUMNS:
        raise ValueError(
            f"the files have more than {MAX_COLUMNS} different headers or columns"
        )
    for header, file_name in distinct_headers:
        if missing := [name for name in required if name not in header]:
            raise ValueError(
                f"the header of {file_name} lacks the columns {', '.join(missing)}"
            )
    return names


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _group_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Group consecutive ``lines`` of a file ``split`` into one row per ``block``, with no shuffle.

    ``telling`` holds the indices of the lines that :func:`_find_multiline_records` needs: those
    that may open a multiline record, and the lines containing quotes from there, or from the start
    of the block, up to the next marker.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_names, splits, texts, markers in (
            batch.columns for batch in batches if len(batch)
        ):
            is_new_split = pc.or_(
                *(
                    pc.not_equal(column[1:], column[:-1])
                    for column in (file_names, splits)
                )
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_new_split) + 1), len(texts)]
            ):
                quote_counts = pc.count_substring(texts[start:end], '"').to_numpy()
                may_open = np.append(True, quote_counts % 2 == 1)
                marker_mask = np.append(True, markers[start:end])
                last_marker = np.maximum.accumulate(
                    np.arange(len(marker_mask)) * marker_mask
                )[:-1]
                candidate_indices = np.flatnonzero(
                    may_open[1:] | (may_open[last_marker] & (quote_counts > 0))
                )
                yield pa.record_batch(
                    {
                        "file_name": file_names.take([start]),
                        "split": splits.take([start]),
                        "lines": pa.ListArray.from_arrays(
                            [0, end - start], texts[start:end]
                        ),
                        "telling": pa.array([candidate_indices], pa.list_(pa.int32())),
                    }
                )

    line = col("line")
    is_marker = line.contains('"') & ~csv_text.ends_inside_quotes(
        concat(lit('"'), line)
    )
    schema = "file_name string, split bigint, lines array<string>, telling array<int>"
    blocks = lines.select(*_BLOCK_KEY, line, is_marker.alias("is_mark")).mapInArrow(
        build_blocks, schema
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _summarize_blocks(line_blocks: DataFrame) -> DataFrame:
    """Extract the per-block metadata needed to find record boundaries, in a single pass.

    Includes the line count, the boundary candidates (``telling``) and, for blocks in a file's
    first split, the first line (``top``).
    """

    def get_indexed_line(index: Column) -> Column:
        return struct(index.alias("place"), col("lines")[index].alias("line"))

    return line_blocks.select(
        *_BLOCK_KEY,
        "split",
        when(col("split") == 0, col("lines")[0]).alias("top"),
        size("lines").alias("n_lines"),
        transform("telling", get_indexed_line).alias("telling"),
    )


def _with_headers_and_offsets(summaries: DataFrame) -> DataFrame:
    """Add each block's file ``header`` and the per-file and global offsets of its first line.

    Only these summary rows are sorted across blocks.
    """
    file_window = Window.partitionBy("file_name").orderBy("split", "block")
    global_window = Window.orderBy("file_name", "split", "block")
    header = first(csv_text.field_values(_strip_trailing_cr(col("top")))).over(
        file_window
    )
    return summaries.select(
        *_BLOCK_KEY,
        "top",
        coalesce(header, array()).alias("header"),
        (F.sum("n_lines").over(file_window) - col("n_lines")).alias("top_no"),
        (F.sum("n_lines").over(global_window) - col("n_lines")).alias("top_id"),
    )


def _select_header_lines(blocks: DataFrame) -> DataFrame:
    position_exprs = [
        "top_id AS line_id",
        "file_name",
        "top_no AS record_no",
        "top_no AS line_no",
    ]
    return blocks.filter("top_no = 0").selectExpr(
        *position_exprs, "header", "top AS line"
    )


def _select_boundary_candidates(blocks: DataFrame) -> DataFrame:
    lines = blocks.select(*_BLOCK_KEY, "header", "top_id", inline("telling"))
    return lines.selectExpr(*_BLOCK_KEY, "header", "top_id + place AS line_id", "line")


def _with_spans(blocks: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each block's multiline record offsets: ``opens`` (inclusive) and ``closes`` (exclusive).

    ``closes`` starts with the end of the record ``carried_from`` an earlier block, or with 0. The
    file's continuation line count up to each end offset is ``joined_before`` plus ``joined``.
    """
    continuation_count = col("last_line") - col("first_line")
    span = struct(
        (col("first_line") - col("top_id")).cast("int").alias("open"),
        (col("last_line") + 1 - col("top_id")).cast("int").alias("close"),
        F.sum(continuation_count)
        .over(Window.partitionBy("block").orderBy("first_line"))
        .alias("joined"),
    )
    spans_by_block = (
        spans.join(blocks.select("block", "top_id"), "block")
        .withColumn("span", span)
        .groupBy("block")
        .agg(
            sort_array(collect_list("span")).alias("spans"),
            F.sum(continuation_count).alias("extra_lines"),
            F.max("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("top_id")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_end = greatest(
        F.max("last_line").over(preceding_window) + 1 - col("top_id"), lit(0)
    )

    def get_span_values(field: str) -> Column:
        return coalesce(col("spans")[field], array()).cast("array<int>")

    return blocks.join(spans_by_block, "block", "left").select(
        *blocks.columns,
        F.max("first_line").over(preceding_window).alias("carried_from"),
        coalesce(F.sum("extra_lines").over(preceding_window), lit(0)).alias(
            "joined_before"
        ),
        get_span_values("open").alias("opens"),
        concat(array(carryover_end.cast("int")), get_span_values("close")).alias(
            "closes"
        ),
        array_prepend(get_span_values("joined"), 0).alias("joined"),
    )


def _slice_block_lines(
    blocks: DataFrame, starts: Column, ends: Column, continuation_counts: Column
) -> DataFrame:
    """Explode each ``[start, end)`` slice (``stretch``) of a block into numbered lines."""

    def build_slice(bounds: Column, index: Column) -> Column:
        start = bounds["start"]
        lines = F.slice("lines", start + 1, greatest(bounds["end"] - start, lit(0)))
        return struct(
            index.alias("stretch"),
            (col("top_id") + start).alias("start_id"),
            (col("top_no") + start).alias("start_no"),
            (col("joined_before") + bounds["joined"]).alias("joined_above"),
            lines.alias("lines"),
        )

    slice_bounds = arrays_zip(
        starts.alias("start"), ends.alias("end"), continuation_counts.alias("joined")
    )
    block_columns = ["file_name", "header", "carried_from"]
    return (
        blocks.select(*block_columns, inline(transform(slice_bounds, build_slice)))
        .select("*", posexplode("lines").alias("place", "line"))
        .withColumn("line_id", col("start_id") + col("place"))
        .withColumn("line_no", col("start_no") + col("place"))
        .withColumn("record_no", col("line_no") - col("joined_above"))
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the block, ``first_line`` and ``last_line`` of each multiline record."""
    line = col("line")
    as_continuation = concat(lit('"'), line)
    quoted_lines = lines.filter(line.contains('"')).withColumn(
        "commas_after", csv_text.count_unquoted_commas(as_continuation)
    )
    ends_in_quotes = csv_text.ends_inside_quotes(as_continuation)
    # A marker is a line that cannot be in the middle of a multiline record.
    markers = quoted_lines.filter(~ends_in_quotes).select(
        *_BLOCK_KEY,
        "line_id",
        "commas_after",
        (size("header") - 1 - csv_text.count_unquoted_commas(line)).alias(
            "commas_needed"
        ),
        csv_text.ends_inside_quotes(line).alias("can_open"),
        csv_text.is_well_quoted(_strip_trailing_cr(as_continuation)).alias("can_close"),
    )
    spans = _with_next_marker(markers).filter("can_open AND next.can_close")
    spans = spans.selectExpr(
        *_BLOCK_KEY,
        "line_id AS first_line",
        "next.line_id AS last_line",
        "commas_needed - next.commas_after AS commas_needed",
        "can_close OR next.can_open AS may_chain",
    )
    # Lines between two markers may close one field and open another, so count their delimiters too.
    valid_spans = (
        spans.filter("commas_needed >= 0")
        .withColumn("line_id", explode(sequence("first_line", "last_line")))
        .join(
            quoted_lines.filter(ends_in_quotes).select("line_id", "commas_after"),
            "line_id",
            "left",
        )
        .groupBy(spans.columns)
        .agg(zeroifnull(F.sum("commas_after")).alias("commas_between"))
        .filter("commas_between = commas_needed")
    )
    return _drop_overlapping_spans(valid_spans).select(
        *_BLOCK_KEY, "first_line", "last_line"
    )


def _with_next_marker(markers: DataFrame) -> DataFrame:
    """Add the file's ``next`` marker. Only each block's first and last are sorted across blocks."""
    marker = struct("line_id", "can_open", "can_close", "commas_after")
    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("line_id")
    is_inner = (
        lag(marker).over(block_window).isNotNull()
        & lead(marker).over(block_window).isNotNull()
    )
    cross_block_window = Window.partitionBy("file_name", "inner_block").orderBy(
        "line_id"
    )
    return markers.withColumns(
        {
            "next": lead(marker).over(block_window),
            "inner_block": when(is_inner, col("block")),
        }
    ).withColumn("next", coalesce("next", lead(marker).over(cross_block_window)))


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep every other span in each chain of overlapping spans, starting with the first.

    Spans overlap when a line, such as a lone quote, could both end one span and begin the next.
    Spans that cannot overlap are resolved within their own block.
    """
    local_block = when(~col("may_chain"), col("block"))
    span_window = Window.partitionBy("file_name", local_block).orderBy("first_line")
    starts_chain = ~lag("last_line").over(span_window).eqNullSafe(col("first_line"))
    chain_start = F.max(when(col("starts_chain"), col("span_no"))).over(span_window)
    return (
        spans.withColumns(
            {"span_no": row_number().over(span_window), "starts_chain": starts_chain}
        )
        .withColumn("place_in_chain", col("span_no") - chain_start)
        .filter(col("place_in_chain") % 2 == 0)
    )
