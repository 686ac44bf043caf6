"""Tests for write-once versioned folders, incremental tables and resumable job runs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.comparison import assert_rows_equal
from textlens import execution
from textlens.sources import versions
from textlens.sources.job_output import JobRun, digest_of_rows, read_output
from textlens.sources.stored_tables import AppendTable, CountTable, UpsertTable
from textlens.sources.versions import VersionedFolder


@pytest.fixture
def pairs(spark):
    return lambda *rows: execution.create_local_dataframe(
        spark, rows, "key string, n bigint"
    )


def test_partially_written_version_is_never_read(spark, tmp_path, pairs):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.write(pairs(("a", 1)), 0)

    def write_and_fail(path):
        pairs(("lost", 0)).write.parquet(path)
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        folder.publish(1, write_and_fail)
    assert_rows_equal(folder.scan(folder.latest().path), [("a", 1)])
    assert_rows_equal(folder.write(pairs(("b", 2)), 1), [("b", 2)])


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been stored"):
        AppendTable(spark, str(tmp_path), ["key"]).read()


@pytest.mark.parametrize("max_parts", [2, 16])
def test_appends_are_deduplicated_and_idempotent(spark, tmp_path, pairs, max_parts):
    table = AppendTable(spark, str(tmp_path), ["key"], max_parts)
    batches = [pairs(("b", 1), ("b", 1)), pairs(), pairs(("a", 2), ("b", 1), ("c", 3))]
    for batch_id in (0, 0, 1, 2, 2):
        table.append(table.unseen(batches[batch_id], batch_id), batch_id)
    assert_rows_equal(table.read(), [("a", 2), ("b", 1), ("c", 3)])
    assert_rows_equal(table.earlier(batches[2], 2), [("b", 1)])


def test_compaction_bounds_file_count_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    listings = []
    original_list_names = versions.list_names

    def list_names_spy(*args):
        listings.append(original_list_names(*args))
        return listings[-1]

    monkeypatch.setattr(versions, "list_names", list_names_spy)
    monkeypatch.setattr(versions, "MARKERS_PER_PAGE", 10)
    table = AppendTable(spark, str(tmp_path), ["id"], max_parts=8)
    large_part_files = table.append(
        spark.range(100, 200_000, numPartitions=1), 0
    ).inputFiles()
    for batch_id in range(1, 56):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        files = table.read().inputFiles()
        assert len(files) <= 8 and set(large_part_files) < set(files)
    assert_rows_equal(table.read().filter("id < 100"), zip(range(1, 56)))
    assert max(map(len, listings)) <= 10


@pytest.mark.parametrize("max_parts", [2, 3, 16])
def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path, pairs, max_parts):
    batches = [
        pairs(("a", 1), ("a", 2), ("b", 1)),
        pairs(("a", 3), ("c", 1)),
        pairs(("c", 2)),
    ]
    for batch_id in (0, 1, 1, 2, 0):
        table = UpsertTable(spark, str(tmp_path), ["key"], max_parts)
        table.upsert(batches[batch_id], batch_id)
    assert_rows_equal(table.read(), [("a", 3), ("b", 1), ("c", 2)])
    assert len(table.superseded()) == {2: 2, 3: 0, 16: 0}[max_parts]


@pytest.mark.parametrize("max_parts", [2, 3, 16])
def test_count_table_ignores_replayed_batches(spark, tmp_path, pairs, max_parts):
    table = CountTable(spark, str(tmp_path), ["key"], max_parts)
    for batch_id in (0, 1, 1, 2, 3, 0):
        table.add(pairs(("a", 1), (None, 10)), batch_id)
    assert_rows_equal(table.read(), [("a", 4), (None, 40)])


@pytest.mark.parametrize("floor", [0, 3, 12, 13, 99])
def test_at_least_filters_on_totals_across_batches(spark, tmp_path, pairs, floor):
    table = CountTable(spark, str(tmp_path), ["key"])
    for batch_id in range(3):
        table.add(
            pairs(("steady", 4), ("sudden", 11 if batch_id == 2 else 1), ("rare", 1)),
            batch_id,
        )
    totals = [("steady", 12), ("sudden", 13), ("rare", 3)]
    assert_rows_equal(
        table.at_least("n", floor), [row for row in totals if row[1] >= floor]
    )


def test_rejects_out_of_order_batch(spark, tmp_path, pairs):
    table = CountTable(spark, str(tmp_path), ["key"])
    table.add(pairs(("a", 1)), 5)
    with pytest.raises(ValueError, match="older"):
        table.add(pairs(("a", 1)), 4)


@pytest.mark.parametrize(
    ("completed", "description", "resume", "expected"),
    [
        (False, "same", True, "first"),
        (True, "same", True, "second"),
        (False, "other", True, "second"),
        (False, "same", False, "second"),
    ],
)
def test_resumes_only_incomplete_run_with_same_description(
    spark, tmp_path, pairs, completed, description, resume, expected
):
    first_run = JobRun(spark, str(tmp_path), "same")
    first_run.table("out", lambda: pairs(("first", 0)))
    if completed:
        first_run.complete()
    JobRun(spark, str(tmp_path), description, resume).table(
        "out", lambda: pairs(("second", 0))
    )
    assert_rows_equal(read_output(spark, str(tmp_path), "out"), [(expected, 0)])


def test_digest_depends_on_content_but_not_row_order(spark):
    def digest(*rows):
        return digest_of_rows(
            execution.create_local_dataframe(
                spark, rows, "a int, b int, c map<int, int>"
            )
        )

    first, second = (1, None, None), (None, 1, None)
    assert digest(first, second) == digest(second, first)
    assert (
        len(
            {
                digest(first),
                digest(second),
                digest(first, first),
                digest((1, None, {1: 1})),
            }
        )
        == 4
    )


def make_stub_session(master, settings):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_dir_is_under_cluster_shared_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert execution.new_scratch_dir(session, "job").startswith(
        "hdfs:///shared/textlens/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(make_stub_session(master, {}))
