"""Tests for archive upserts and the rolling vocabulary."""

from __future__ import annotations

import math
from datetime import date
from operator import attrgetter

import pytest

from tests import brute_force
from tests.boards import utc_timestamp
from tests.comparison import assert_rows_equal, collect_rows
from tests.shuffles import bytes_shuffled
from textlens.jobs.upkeep import Archive, RollingVocabulary
from textlens.operators.splits import split_by_quarter
from textlens.operators.vocabulary import VocabularySettings
from textlens.plans.board_data import BoardData
from textlens.sources import versions
from textlens.sources.tables import SCHEMAS, STATE_COLUMNS

get_state = attrgetter(*STATE_COLUMNS)


def stop(*arguments):
    raise OSError("stopped")


def reference_merge(board):
    archived = {row.article_id: get_state(row) for row in board.petitions}
    merged = {key: (*state, None, "unchanged") for key, state in archived.items()}
    for row in sorted(
        board.table("petition_snapshots"), key=attrgetter("seen_at", "snapshot_id")
    ):
        old_state = archived.get(row.article_id)
        new_state = get_state(row)
        status = (
            "inserted"
            if old_state is None
            else "unchanged" if old_state == new_state else "updated"
        )
        merged[row.article_id] = (*new_state, row.snapshot_id, status)
    return [(key, *values) for key, values in merged.items()]


@pytest.mark.parametrize("order", [(0, 1, 1, 2, 3, 0), (3, 2, 1, 0)])
def test_batches_merge_in_any_order(spark, tmp_path, awkward_dir, order):
    data = BoardData(spark, awkward_dir)
    batches = list(
        split_by_quarter(data.table("petition_snapshots"), "received_at").values()
    )
    for batch_index in order:
        archive = Archive(spark, str(tmp_path))
        archive.create(data.petitions)
        archive.apply(batches[batch_index])
    assert_rows_equal(archive.read(), reference_merge(brute_force.Board(awkward_dir)))


def test_reverted_petition_is_marked_unchanged(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    null_state = (None,) * 5
    archive.create(spark.createDataFrame([(1, *null_state)], SCHEMAS["petitions"]))
    edited_state = (None, "", None, None, None)
    for day, state, status in [
        (1, edited_state, "updated"),
        (2, null_state, "unchanged"),
    ]:
        row = (day, 1, utc_timestamp(day), utc_timestamp(day), *state)
        archive.apply(spark.createDataFrame([row], SCHEMAS["petition_snapshots"]))
        assert_rows_equal(archive.read(), [(1, *state, day, status)])


def test_upserting_scattered_keys_does_not_shuffle_archive(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    state_exprs = ["date(null) start_date", "'' category", "0 answered", "id votes"]
    title_expr = "sha2(string(id), 512) title"
    petitions = spark.range(50_000).selectExpr(
        "id article_id", *state_exprs, title_expr
    )
    archive = Archive(spark, str(tmp_path))
    full_shuffle_bytes = bytes_shuffled(spark, lambda: archive.create(petitions))

    def apply_batches():
        for day in (1, 2):
            snapshot_exprs = [
                f"bigint({day}) snapshot_id",
                f"timestamp_seconds({day}) seen_at",
            ]
            archive.apply(
                petitions.filter("article_id % 500 = 0").selectExpr(
                    "*", *snapshot_exprs
                )
            )

    assert bytes_shuffled(spark, apply_batches) < full_shuffle_bytes / 10
    assert (
        bytes_shuffled(spark, lambda: archive.read().toArrow())
        < full_shuffle_bytes / 10
    )
    assert_rows_equal(
        archive.read().groupBy("snapshot_id").count(), [(None, 49_900), (2, 100)]
    )


def test_failed_batch_preserves_previous_state(
    spark, tmp_path, awkward_dir, monkeypatch
):
    data = BoardData(spark, awkward_dir)
    archive = Archive(spark, str(tmp_path))
    archive.create(data.petitions)
    rows_before = collect_rows(archive.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(versions, "write_text", stop)
        archive.apply(data.table("petition_snapshots"))
    assert_rows_equal(archive.read(), rows_before)
    archive.apply(data.table("petition_snapshots"))
    assert_rows_equal(archive.read(), reference_merge(brute_force.Board(awkward_dir)))


def test_rolling_vocabulary_matches_full_refit_each_period(
    spark, tmp_path, awkward_dir, monkeypatch
):
    data = BoardData(spark, awkward_dir)
    board = brute_force.Board(awkward_dir)
    expected, cumulative_rows = [], []
    for quarter_start, petitions in split_by_quarter(data.kept, "start_date").items():
        failing_job, resumed_job = (
            RollingVocabulary(
                spark, str(tmp_path), data.stop_list, VocabularySettings(30)
            )
            for _ in range(2)
        )
        monkeypatch.setattr(failing_job.vocabularies, "append", stop)
        with pytest.raises(OSError, match="stopped"):
            failing_job.add(quarter_start, petitions)
        resumed_job.add(quarter_start, petitions)
        resumed_job.add(quarter_start, petitions)

        cumulative_rows += petitions.collect()
        for index, (term, corpus_freq, doc_freq) in enumerate(
            board.vocabulary(cumulative_rows, 30)
        ):
            idf = math.log(len(cumulative_rows) / doc_freq) + 1
            expected.append(
                (
                    quarter_start,
                    term,
                    index,
                    corpus_freq,
                    doc_freq,
                    len(cumulative_rows),
                    idf,
                )
            )
    assert_rows_equal(resumed_job.read().drop("idf_smooth"), expected)
    with pytest.raises(ValueError, match="older"):
        resumed_job.add(date(2020, 1, 1), data.kept)
    with pytest.raises(ValueError, match="other titles have already been counted"):
        resumed_job.add(quarter_start, petitions.limit(5))


def test_small_batch_pushes_id_filter_down_to_scan(
    spark, tmp_path, sample_dir, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 5000)
    archive = Archive(spark, str(tmp_path))
    archive.create(BoardData(spark, sample_dir).petitions)
    rows = [
        (key, key, utc_timestamp(1), utc_timestamp(1), *(None,) * 5)
        for key in (17, 2**40)
    ]
    batch_df = spark.createDataFrame(rows, SCHEMAS["petition_snapshots"])
    archive.apply(batch_df)
    archive.changes(batch_df).explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert scans and all("LessThanOrEqual(article_id,17)" in scan for scan in scans)
