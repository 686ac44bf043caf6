"""Tests for the CSV reader's scan count and header handling. All malformed files are synthetic."""

from __future__ import annotations

import re

from tests.boards import HEADER
from tests.comparison import assert_rows_equal
from textlens.jobs.export_folder import load_exports
from textlens.sources import csv_records
from textlens.sources.job_output import read_output


def count_line_scans(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return len(re.findall(r"LogicalRDD .*\blines#", plan))


def test_record_detection_scans_once_and_headers_need_no_scan(
    spark, tmp_path, monkeypatch
):
    scan_counts = []
    original_materialize = csv_records.materialize

    def materialize_spy(df):
        scan_counts.append(count_line_scans(df))
        return original_materialize(df)

    monkeypatch.setattr(csv_records, "materialize", materialize_spy)
    (tmp_path / "a.csv").write_text('id,title\n1,"two\nlines"\n2,one\n')
    records_df = csv_records.read_records(spark, str(tmp_path))
    assert sum(scan_counts) == 1
    assert count_line_scans(records_df.filter("line_no = 0")) == 0
    assert csv_records.column_names(records_df) == ["id", "title"]


def test_edge_case_headers_are_read_as_records(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    for name, content in zip(
        "abcde", [b"", b"only\r\n", b"\n\n", b'"open\nshut"', b"x\nx\nx"]
    ):
        (tmp_path / f"{name}.csv").write_bytes(content)
    assert_rows_equal(
        csv_records.read_records(spark, str(tmp_path)).drop("file_name"),
        [
            (0, 0, 0, "only", ["only"]),
            *[(1 + n, n, n, "", [""]) for n in range(2)],
            *[(3 + n, n, n, text, []) for n, text in enumerate(['"open', 'shut"'])],
            *[(5 + n, n, n, "x", ["x"]) for n in range(3)],
        ],
    )


def test_header_only_file_adds_columns_to_schema(spark, tmp_path):
    (export_dir := tmp_path / "exports").mkdir()
    (export_dir / "a.csv").write_text(f"{HEADER}\n1,,,,,\n1,,,,,\n,,,,,\n\n")
    (export_dir / "b.csv").write_text(f"{HEADER},content")
    assert_rows_equal(
        load_exports(spark, str(export_dir), f"{tmp_path}/out"), [(1, *[None] * 6)] * 2
    )
    quarantine_df = read_output(spark, f"{tmp_path}/out", "quarantine")
    assert_rows_equal(
        quarantine_df.select("line_no", "reason"),
        [(3, "article_id"), (4, "field_count")],
    )
