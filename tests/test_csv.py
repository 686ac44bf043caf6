"""Tests for CSV reading, writing and validation. All malformed records are synthetic."""

from __future__ import annotations

import gzip
import random
import re
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.boards import MALFORMED_RECORDS, HEADER, csv_record
from tests.comparison import assert_rows_equal, collect_rows
from tests.shuffles import bytes_shuffled
from textlens.jobs.export_folder import load_exports
from textlens.operators import ingest
from textlens.sources.csv_files import read_csv, write_csv
from textlens.sources.csv_records import read_records
from textlens.sources.job_output import read_output
from textlens.sources.tables import SCHEMAS

EDGE_CASE_TITLES = [
    *[
        "a,b",
        'say "hi"',
        '"',
        '""',
        '","',
        "back\\",
        '\\"',
        "\\n",
        " both ",
        "\ttab\t",
        " ",
    ],
    *[
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\n",
        "\r\n",
        "\r",
        "end\n",
        '"\n"',
        ",\n,",
        "a\n\nb",
    ],
    *[
        "null",
        "NULL",
        "NaN",
        "#hash",
        "007",
        "학교 🙏",
        "\ufeffmark",
        "\x00nul",
        HEADER,
    ],
    'x"' * 50_000,
]


def validate_csv_texts(spark, texts):
    rows = [
        (record_no, "a.csv", record_no, text)
        for record_no, text in enumerate([HEADER, *texts])
    ]
    return ingest.check_records(spark.createDataFrame(rows, SCHEMAS["petition_csv"]))


def test_malformed_records_have_expected_rejection_reasons(spark):
    rejected_df = ingest.rejected_records(
        validate_csv_texts(spark, list(MALFORMED_RECORDS))
    )
    assert_rows_equal(
        rejected_df.select("record_text", "reason"), MALFORMED_RECORDS.items()
    )


def test_validation_preserves_titles(spark):
    texts = [
        csv_record((n, "", "", "", "", title))
        for n, title in enumerate(EDGE_CASE_TITLES)
    ]
    valid_df = ingest.select_valid_records(validate_csv_texts(spark, texts))
    assert_rows_equal(
        valid_df.select("article_id", "title"), enumerate(EDGE_CASE_TITLES)
    )


def test_deduplication_keeps_latest_valid_record(spark):
    texts = [
        "7,2023-01-01,old,0,1,old",
        '"007","2024-02-29","","1","-9223372036854775808",',
        "7,2023-01-01,broken,5,1,broken",
    ]
    latest_df = ingest.get_latest_records(
        ingest.select_valid_records(validate_csv_texts(spark, texts))
    )
    assert_rows_equal(latest_df, [(7, date(2024, 2, 29), None, 1, -(2**63), None, 2)])


@pytest.mark.parametrize("schema", [None, SCHEMAS["petitions"]])
def test_csv_round_trip(spark, tmp_path, schema):
    rows = [
        (2**40 + n, date(2023, 1, 1), t, 0, n, t)
        for n, t in enumerate(EDGE_CASE_TITLES)
    ]
    blank_row = (1, None, "", None, None, None)
    petitions_df = spark.createDataFrame([*rows, blank_row], SCHEMAS["petitions"])
    write_csv(petitions_df, f"{tmp_path}/out")
    actual_df = read_csv(spark, f"{tmp_path}/out", schema)
    assert actual_df.columns == petitions_df.columns
    assert_rows_equal(actual_df, [*rows, (1, None, None, None, None, None)])


def test_text_columns_skip_type_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b",title\r\n5,007\r\n6,1e3\r\n")
    actual_df = read_csv(spark, str(tmp_path), text_columns=["title"])
    assert_rows_equal(actual_df.select("_c0", "title"), [(5, "007"), (6, "1e3")])


def read_ordered_records(spark, input_dir):
    records_df = read_records(spark, str(input_dir)).select("record_id", "record_text")
    return [text for _, text in sorted(collect_rows(records_df))]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("block_size", [200, 10**8])
def test_splits_files_into_records(spark, tmp_path, configure, line_end, block_size):
    configure("spark.sql.files.maxPartitionBytes", block_size)
    rng = random.Random(5)
    texts = [*EDGE_CASE_TITLES[:-1], "long\n" * 150]
    expected = []
    for name in ("a.csv", "b.csv"):
        rows = [
            (n, None, rng.choice(texts), 0, 5, rng.choice(texts)) for n in range(150)
        ]
        records = [HEADER, *map(csv_record, rows)]
        (tmp_path / name).write_bytes((line_end.join(records) + line_end).encode())
        expected += records
    assert read_ordered_records(spark, tmp_path) == expected


def test_malformed_record_does_not_merge_with_adjacent_records(spark, tmp_path):
    valid = ["2,,,,,plain", '3,,,,,"two\nlines"', '4,,,,,"quoted"']
    malformed = list(MALFORMED_RECORDS)
    records = [
        HEADER,
        *(text for record in malformed for text in (record, *valid)),
        '5,,,,,"cut off',
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(records).encode())
    (tmp_path / "b.csv").write_bytes(b'title"\n6,,,,,next file')
    assert read_ordered_records(spark, tmp_path) == [
        *records,
        'title"',
        "6,,,,,next file",
    ]


def test_quote_only_lines_are_paired_from_start_of_file(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 16)
    records = ["title", *['"\n"'] * 20]
    (tmp_path / "a.csv").write_text("\n".join(records))
    assert read_ordered_records(spark, tmp_path) == records


def test_records_include_record_number_and_start_line(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'\xef\xbb\xbfh\n"a\nb"\n\nc\n'))
    records_df = read_records(spark, str(tmp_path)).select(
        "record_no", "line_no", "record_text"
    )
    assert_rows_equal(
        records_df, [(0, 0, "h"), (1, 1, '"a\nb"'), (2, 3, ""), (3, 4, "c")]
    )


def test_records_between_unmatched_quotes_remain_valid(spark, tmp_path):
    lines = [
        '1,,c,0,5,"never closed',
        "2,,c,0,500,good",
        "3,,c,0,6,too",
        '4,,tv 5",0,5,t',
        "5,,,,,",
    ]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *lines]))
    validated_df = ingest.check_records(read_records(spark, str(tmp_path)))
    assert_rows_equal(
        ingest.select_valid_records(validated_df).select("article_id"),
        [(2,), (3,), (5,)],
    )
    rejected_df = ingest.rejected_records(validated_df).select("record_no", "reason")
    assert_rows_equal(rejected_df, [(1, "quoting"), (4, "quoting")])


def test_record_boundaries_match_sequential_parser_on_random_input(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    rng = random.Random(8)
    field_pattern = '(?:"(?:[^"]|"")*"|[^",\r\n]*)'
    tokens = ['"', '"', ",", ",", "a", '""', '","']
    lines = [
        "a,b,c",
        *("".join(rng.choices(tokens, k=rng.randint(0, 3))) for _ in range(2000)),
    ]
    expected, start = [], 0
    while start < len(lines):
        spans = ("\n".join(lines[start:end]) for end in range(start + 1, start + 40))
        text = next(
            (
                span
                for span in spans
                if re.fullmatch(",".join([field_pattern] * 3), span)
            ),
            lines[start],
        )
        expected.append((len(expected), start, text))
        start += 1 + text.count("\n")
    assert len(lines) - len(expected) > 50
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    records_df = read_records(spark, str(tmp_path))
    assert_rows_equal(
        records_df.select("record_no", "line_no", "record_text"), expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multi_partition_read_preserves_titles(spark, tmp_path, configure, line_end):
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = list(enumerate(EDGE_CASE_TITLES[:-1] * 8))
    records = ["id,title", *map(csv_record, rows), ""]
    (tmp_path / "a.csv").write_bytes(line_end.join(records).encode())
    actual_df = read_csv(spark, f"{tmp_path}/a.csv")
    assert_rows_equal(actual_df, rows)
    assert actual_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_infers_schema_across_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,big,x.y,day,at,flag,none,mixed\n1,1,1,2023-01-05,,true,,1\n"
    )
    (tmp_path / "b.csv").write_text(
        "mixed,at,x.y,big\n1d,2023-01-05 10:00:00,2.5,4294967296\n"
    )
    actual_df = read_csv(spark, str(tmp_path))
    assert dict(actual_df.dtypes) == {
        **{
            "n": "int",
            "big": "bigint",
            "x.y": "double",
            "day": "date",
            "at": "timestamp",
        },
        **{"flag": "boolean", "none": "string", "mixed": "string"},
    }
    assert_rows_equal(
        actual_df.select("n", "big", "mixed"), [(1, 1, "1"), (None, 2**32, "1d")]
    )


def test_read_csv_supports_custom_delimiter_and_raises_on_malformed_record(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("a;b\n1;x\n2;y,z\n")
    assert_rows_equal(read_csv(spark, str(tmp_path), sep=";"), [(1, "x"), (2, "y,z")])
    with pytest.raises(PySparkException, match="line 3 of .*a.csv"):
        read_csv(spark, str(tmp_path)).collect()


def test_load_exports_resolves_columns_by_name(spark, tmp_path):
    (export_dir := tmp_path / "exports").mkdir()
    (export_dir / "a.csv").write_text(
        f"{HEADER}\n1,,edu,0,5,road\n1,,edu,0,5,road\n2,,edu,0,5\n"
    )
    reordered_header = "reason,votes,answered,title,start_date,category,article_id"
    (export_dir / "b.csv").write_bytes(
        f'{reordered_header}\r\nwhy,6,1,"a\r\nb",,car,3\r\n,x,,,,,4\r\n'.encode()
    )
    loaded_df = load_exports(spark, str(export_dir), f"{tmp_path}/out")
    assert loaded_df.columns == [*ingest.FIELDS, "reason"]
    duplicate_row = (1, None, "edu", 0, 5, "road", None)
    assert_rows_equal(
        loaded_df,
        [duplicate_row, duplicate_row, (3, None, "car", 1, 6, "a\r\nb", "why")],
    )
    quarantine_df = read_output(spark, f"{tmp_path}/out", "quarantine")
    assert_rows_equal(
        quarantine_df.select("line_no", "reason", "record_text"),
        [(3, "field_count", "2,,edu,0,5"), (3, "votes", ",x,,,,,4")],
    )
    (export_dir / "c.csv").write_text(
        "article_id,start_date,category,answered,likes,title\n"
    )
    with pytest.raises(ValueError, match="c.csv lacks the columns votes"):
        load_exports(spark, str(export_dir), f"{tmp_path}/out")


def write_large_export(spark, export_dir):
    """Write petitions with incompressible titles (1% span two lines); return the size in bytes."""
    title_expr = (
        "concat(sha2(string(id), 512), if(id % 100 = 0, '\nmore', '')) AS title"
    )
    other_exprs = ["'' AS start_date", "'' AS category", "0 AS answered", "id AS votes"]
    petitions_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS article_id", *other_exprs, title_expr
    )
    write_csv(petitions_df, str(export_dir))
    return sum(file.stat().st_size for file in export_dir.glob("*.csv"))


def test_load_exports_does_not_shuffle_single_line_records(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    input_bytes = write_large_export(spark, tmp_path / "in")
    shuffle_bytes = bytes_shuffled(
        spark, lambda: load_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    )
    assert 0 < shuffle_bytes < input_bytes / 10
    assert read_output(spark, f"{tmp_path}/out", "records").count() == 20_000


@pytest.mark.parametrize("limit", ["_MAX_BROADCAST_BLOCKS", "_MAX_BROADCAST_SPANS"])
def test_records_are_unchanged_when_broadcast_limit_is_exceeded(
    spark, tmp_path, configure, monkeypatch, limit
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(f"textlens.sources.csv_records.{limit}", 0)
    records = [
        "id,title",
        *map(csv_record, enumerate([*EDGE_CASE_TITLES[:-1], "long\n" * 10])),
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(records).encode())
    assert read_ordered_records(spark, tmp_path) == records


def test_read_csv_does_not_shuffle_single_line_records(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    input_bytes = write_large_export(spark, tmp_path / "in")
    rows = []
    shuffle_bytes = bytes_shuffled(
        spark, lambda: rows.extend(collect_rows(read_csv(spark, f"{tmp_path}/in")))
    )
    assert 0 < shuffle_bytes < input_bytes / 10
    assert len(rows) == 20_000
