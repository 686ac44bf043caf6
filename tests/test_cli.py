"""Tests for the CLI, run in-process with the shared test SparkSession."""

from __future__ import annotations

import pytest

from tests import boards
from textlens.cli import STREAMS, main
from textlens.sources.job_output import read_output

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def analysed(tmp_path_factory):
    """Run ``analyse`` on a CSV file with a custom schema and return the output directory."""
    base_dir = tmp_path_factory.mktemp("cli")
    posts = [(200, "도로"), (9000, "학교 급식"), (9000, "학교 급식")] * 20
    rows = [(article_id, 0, *post, "a\nb") for article_id, post in enumerate(posts)]
    records = ["article_id,answered,votes,title,content", *map(boards.csv_record, rows)]
    (base_dir / "in.csv").write_text("\n".join(records), encoding="utf-8")
    main(
        f"analyse --format csv --input {base_dir}/in.csv --output {base_dir}/out --trees 5".split()
    )
    return f"{base_dir}/out"


def test_analyse(spark, analysed):
    report = read_output(spark, analysed, "report").first()
    assert (report.n_loaded, report.vocabulary_size, report.accuracy_pct) == (
        60,
        4,
        100.0,
    )


def test_score(spark, tmp_path, analysed, awkward_dir):
    petitions_path = f"{awkward_dir}/petitions.parquet"
    main(
        f"score --model {analysed}/model --input {petitions_path} --output {tmp_path}".split()
    )
    scores = read_output(spark, str(tmp_path), "scores")
    assert (
        scores.filter("probability >= 0").count()
        == spark.read.parquet(petitions_path).count()
    )


def test_load(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"note,{boards.HEADER}\nkept,1,,,,150,road\n")
    main(f"load --input {tmp_path}/a.csv --output {tmp_path}/out".split())
    assert read_output(spark, f"{tmp_path}/out", "records").first().note == "kept"


def test_promote_and_score_with_serving_model(spark, tmp_path, awkward_dir):
    snapshots_path = f"{awkward_dir}/petition_snapshots.parquet"
    data_option = f"--data {awkward_dir}"
    main(
        f"merge {data_option} --input {snapshots_path} --output {tmp_path}/archive".split()
    )
    main(
        f"promote {data_option} --input {tmp_path}/archive --output {tmp_path}/service".split()
    )
    main(
        f"score --service {tmp_path}/service --input {snapshots_path} --output {tmp_path}".split()
    )
    assert (
        read_output(spark, f"{tmp_path}/service", "decision")
        .filter("in_service")
        .count()
        == 1
    )
    assert (
        read_output(spark, str(tmp_path), "scores").count()
        == spark.read.parquet(snapshots_path).count()
    )


def test_list(capsys):
    main(["list"])
    assert "top_terms" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["answer_backlog", "vocabulary_fit"])
def test_query(spark, tmp_path, awkward_dir, name):
    main(["query", name, awkward_dir, "--output", str(tmp_path)])
    assert not read_output(spark, str(tmp_path), name).isEmpty()


@pytest.mark.parametrize(
    ("command", "table", "column"),
    [
        ("merge", "petition_snapshots", "status"),
        ("roll --period 2023-01-01", "petitions", "idf"),
    ],
)
def test_maintenance_commands(capsys, tmp_path, awkward_dir, command, table, column):
    input_path = f"{awkward_dir}/{table}.parquet"
    main(
        f"{command} --data {awkward_dir} --input {input_path} --output {tmp_path}".split()
    )
    assert f"{column}|" in capsys.readouterr().out


@pytest.mark.parametrize("job", STREAMS)
def test_stream(capsys, tmp_path, analysed, awkward_dir, job):
    table = "forecasts" if job == "accuracy" else "petition_snapshots"
    input_file = tmp_path / "inbox" / "first"
    boards.write_rows(input_file, table, boards.generate_skewed_tables()[table])
    if job == "csv-ingest":
        input_file.write_text(f"{boards.HEADER}\n1,,,,150,road\n")
    path_options = (
        f"--input {tmp_path}/inbox --output {tmp_path}/out --data {awkward_dir}"
    )
    main(f"stream {job} {path_options} --model {analysed}/model".split())
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines()) > 1
    )


def test_stream_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main("stream scoring --input a --output b".split())
    assert "needs --model" in capsys.readouterr().err
