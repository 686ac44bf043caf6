"""Compare streaming jobs against brute-force results across restarts, crashes and arrival orders."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import boards, brute_force
from tests.comparison import assert_rows_equal, collect_rows
from textlens.models.forest import ForestSettings
from textlens.models.popularity import ModelSettings, PopularityModel
from textlens.operators import ingest
from textlens.plans import streams
from textlens.plans.board_data import BoardData
from textlens.session import SESSION_DEFAULTS
from textlens.sources.csv_records import read_lines
from textlens.sources.tables import read_table_stream
from textlens.sources.versions import VersionedFolder
from textlens.streaming.accuracy import AccuracyMonitor
from textlens.streaming.ingest import CsvIngest
from textlens.streaming.petition_state import LatestState, ThresholdAlerts
from textlens.streaming.scoring import PopularityScoring
from textlens.streaming.title_runs import TitleRuns
from textlens.streaming.weekly_terms import WeeklyTerms

SNAPSHOTS = "petition_snapshots"


@pytest.fixture(scope="module")
def board(awkward_dir):
    return brute_force.Board(awkward_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds an input file and runs a new job instance from the same checkpoint."""
    input_dir = tmp_path / "inbox"

    def write_and_process(job_factory, table, rows):
        boards.write_rows(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows
        )
        job = job_factory(spark, f"{tmp_path}/job")
        job.catch_up(read_table_stream(spark, str(input_dir), table))
        return job

    return write_and_process


@pytest.fixture(params=["restarts", "crash"])
def replay(request, deliver, monkeypatch, configure):
    """Return a helper that streams an edge-case table out of order, optionally crashing mid-batch.

    The crash scenario uses the CLI's state store, and the restart scenario uses Spark's default.
    """
    for key, value in SESSION_DEFAULTS.items():
        if request.param == "crash" and key.startswith("spark.sql.streaming."):
            configure(key, value)

    def run_scenario(job_factory, table):
        rows = boards.generate_skewed_tables()[table]
        random.Random(request.param).shuffle(rows)
        deliver(job_factory, table, rows[0::3])
        if request.param == "restarts":
            deliver(job_factory, table, rows[1::3])
            deliver(job_factory, table, [])
        else:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(VersionedFolder, "publish", fail_after_publish(batch=1))
                deliver(job_factory, table, rows[1::3])
        return deliver(job_factory, table, rows[2::3])

    return run_scenario


def fail_after_publish(batch):
    original_publish = VersionedFolder.publish

    def publish_and_fail(folder, number, *args):
        version = original_publish(folder, number, *args)
        if number == batch:
            raise OSError("stopped before the stream could record the batch")
        return version

    return publish_and_fail


def group_snapshots_by_petition(board):
    by_petition = defaultdict(list)
    for row in sorted(
        board.table(SNAPSHOTS), key=lambda row: (row.seen_at, row.snapshot_id)
    ):
        by_petition[row.article_id].append(row)
    return list(by_petition.values())


def make_snapshot(snapshot_id, article_id=1, day=1, answered=0, votes=0):
    timestamp = boards.utc_timestamp(day)
    return (
        snapshot_id,
        article_id,
        timestamp,
        timestamp,
        timestamp.date(),
        None,
        answered,
        votes,
        "title",
    )


def test_latest_state(replay, board):
    labels = brute_force.compute_labels(
        rows[-1] for rows in group_snapshots_by_petition(board)
    )
    expected = []
    for rows in group_snapshots_by_petition(board):
        latest = rows[-1]
        state = (
            latest.snapshot_id,
            latest.seen_at,
            latest.answered,
            latest.votes,
            latest.title,
        )
        peak_votes = max(
            (row.votes for row in rows if row.votes is not None), default=None
        )
        label = labels.get(latest.article_id)
        expected.append((latest.article_id, *state, rows[0].seen_at, peak_votes, label))
    assert_rows_equal(replay(LatestState, SNAPSHOTS).result(), expected)


def test_threshold_alerts(replay, board):
    expected = []
    for rows in group_snapshots_by_petition(board):
        answered_at = next((row.seen_at for row in rows if row.answered == 1), None)
        if crossing := next((row for row in rows if (row.votes or 0) > 200_000), None):
            wait_seconds = answered_at and int(
                (answered_at - crossing.seen_at).total_seconds()
            )
            expected.append(
                (
                    crossing.article_id,
                    crossing.seen_at,
                    crossing.votes,
                    answered_at,
                    wait_seconds,
                )
            )
    assert_rows_equal(replay(ThresholdAlerts, SNAPSHOTS).result(), expected)


def test_late_snapshot_updates_alert(deliver):
    deliver(ThresholdAlerts, SNAPSHOTS, [make_snapshot(1, day=3, answered=1)])
    job = deliver(ThresholdAlerts, SNAPSHOTS, [make_snapshot(2, day=4, votes=300_000)])
    assert_rows_equal(
        job.result().select("votes_at_crossing", "wait_seconds"), [(300_000, -86_400)]
    )
    job = deliver(ThresholdAlerts, SNAPSHOTS, [make_snapshot(3, day=2, votes=200_001)])
    assert_rows_equal(
        job.result().select("votes_at_crossing", "wait_seconds"), [(200_001, 86_400)]
    )


def test_title_sessions(replay, board):
    sessions = []
    posts = {
        (row.title, row.start_date, row.article_id) for row in board.table(SNAPSHOTS)
    }
    for title, day, article_id in sorted(post for post in posts if post[0] and post[1]):
        if (
            not sessions
            or sessions[-1][0] != title
            or (day - sessions[-1][1][-1]).days > 3
        ):
            sessions.append((title, [], set()))
        sessions[-1][1].append(day)
        sessions[-1][2].add(article_id)
    expected = [
        (title, days[0], days[-1], len(ids), len(ids) >= 3)
        for title, days, ids in sessions
    ]
    assert_rows_equal(replay(TitleRuns, SNAPSHOTS).result(), expected)


def test_late_post_merges_two_sessions(deliver):
    job = deliver(
        TitleRuns,
        SNAPSHOTS,
        [make_snapshot(1, 1, 1), make_snapshot(2, 1, 7), make_snapshot(3, 2, 7)],
    )
    assert job.result().count() == 2
    job = deliver(TitleRuns, SNAPSHOTS, [make_snapshot(4, 3, 4)])
    assert_rows_equal(
        job.result(), [("title", date(2023, 1, 1), date(2023, 1, 7), 3, True)]
    )


def test_weekly_terms(spark, replay, board):
    occurrences_by_week = defaultdict(set)
    for row in board.table(SNAPSHOTS):
        week_start = row.seen_at.date() - timedelta(days=row.seen_at.weekday())
        if brute_force.is_within_vote_bounds(row.votes):
            occurrences_by_week[week_start].update(
                (term, row.article_id) for term in board.cloud_tokens(row.title)
            )
    expected = []
    for week_start, occurrences in occurrences_by_week.items():
        counts = Counter(sorted(term for term, _ in occurrences)).most_common(15)
        expected += [
            (week_start, term, n, rank)
            for rank, (term, n) in enumerate(counts, start=1)
        ]
    cloud_filter = BoardData(spark, board.data_dir).cloud_filter
    job = replay(
        partial(WeeklyTerms, cloud_filter=cloud_filter, cloud_size=15), SNAPSHOTS
    )
    assert_rows_equal(job.result(), expected)


def test_accuracy_monitor(spark, replay, board):
    daily_outcomes = defaultdict(list)
    for row in board.table("forecasts"):
        is_scored = row.predicted in (0, 1) and row.article_id in board.labels
        outcome = row.predicted == board.labels[row.article_id] if is_scored else None
        daily_outcomes[row.forecaster, row.made_at.date()].append(outcome)
    expected = []
    for group_key, outcomes in daily_outcomes.items():
        n_correct = outcomes.count(True)
        n_scored = len(outcomes) - outcomes.count(None)
        accuracy_pct = 100 * n_correct / n_scored if n_scored else None
        expected.append((*group_key, len(outcomes), n_scored, n_correct, accuracy_pct))
    petitions_df = BoardData(spark, board.data_dir).petitions
    job = replay(partial(AccuracyMonitor, petitions=petitions_df), "forecasts")
    assert_rows_equal(job.result(), expected)


def test_streaming_scores_match_batch_scores_without_duplicates(
    spark, replay, awkward_dir
):
    data = BoardData(spark, awkward_dir)
    settings = ModelSettings(forest=ForestSettings(trees=5, max_depth=4))
    model = PopularityModel.fit(data.labelled(data.kept), data.stop_list, settings)
    snapshots_df = (
        data.table(SNAPSHOTS).select("snapshot_id", "article_id", "title").distinct()
    )
    job = replay(partial(PopularityScoring, model=model), SNAPSHOTS)
    assert_rows_equal(
        job.result(), collect_rows(model.score(snapshots_df).drop("title")), tolerance=0
    )


def test_records_are_ingested_exactly_once(spark, replay, awkward_dir):
    job = replay(CsvIngest, "petition_csv")
    checked_df = ingest.check_records(
        BoardData(spark, awkward_dir).table("petition_csv")
    )
    assert_rows_equal(
        job.petitions.read(), collect_rows(ingest.select_valid_records(checked_df))
    )
    assert_rows_equal(
        job.quarantine.read(), collect_rows(ingest.rejected_records(checked_df))
    )
    file_stats = {row.file_name: row for row in job.result().collect()}
    assert tuple(file_stats["b.csv"]) == ("b.csv", 0, 0, 0, 0, 0)
    assert (
        file_stats["a.csv"].n_records
        == file_stats["a.csv"].n_valid + file_stats["a.csv"].n_rejected
        == 300
    )


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The second export is intentionally truncated.
    for name, body in {
        "a": '1,,,,150,"x\ny"\n2,,,,5,z\n',
        "b": '1,,,,170,x\n3,,,,1,"cu',
    }.items():
        (input_dir / f"{name}.csv").write_text(f"{boards.HEADER}\n{body}")
        job = CsvIngest(spark, f"{tmp_path}/job")
        job.catch_up(read_lines(spark.readStream, str(input_dir)))
    assert_rows_equal(
        job.result().drop("file_name"), [(2, 2, 0, 1, 150), (2, 1, 1, 1, 170)]
    )
    assert_rows_equal(job.petitions.read().select("title"), [("x\ny",), ("z",), ("x",)])


def test_later_export_takes_precedence_after_crash(spark, tmp_path, monkeypatch):
    (input_dir := tmp_path / "inbox").mkdir()
    job = CsvIngest(spark, f"{tmp_path}/job")
    (input_dir / "january.csv").write_text(
        f"{boards.HEADER}\n1,,,,1,x\n2,,,,2,x\n7,,,,150,x\n"
    )
    job.catch_up(read_lines(spark.readStream, str(input_dir)))
    (input_dir / "february.csv").write_text(f"{boards.HEADER}\n7,,,,900,x\n")
    (input_dir / "notes.csv").write_text("article_id,note\n7,no export\n")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedFolder, "publish", fail_after_publish(batch=1))
        job.catch_up(read_lines(spark.readStream, str(input_dir)))
    job.catch_up(read_lines(spark.readStream, str(input_dir)))
    latest_df = ingest.get_latest_records(job.petitions.read())
    assert_rows_equal(
        latest_df.select("article_id", "votes"), [(1, 1), (2, 2), (7, 900)]
    )
    assert_rows_equal(job.quarantine.read().select("reason"), [("header",)])


def test_accuracy_monitor_pushes_batch_id_range_down_to_label_scan(
    spark, tmp_path, awkward_dir, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 5000)
    data = BoardData(spark, awkward_dir)
    monitor = AccuracyMonitor(spark, str(tmp_path), data.petitions)
    monitor.daily_counts(data.table("forecasts").where("forecaster = 'idle'")).explain()
    (label_scan,) = (
        line for line in capsys.readouterr().out.splitlines() if "/labels/" in line
    )
    assert "GreaterThanOrEqual(article_id,99999)" in label_scan


def test_streaming_scores_cover_every_snapshot(spark, sample_dir):
    board = brute_force.Board(sample_dir)
    known_terms = {term for term, _, _ in board.vocabulary(board.train)}
    titles = {row.snapshot_id: row.title for row in board.table("petition_snapshots")}
    scores = streams.stream_popularity_scoring(spark, sample_dir).toPandas()
    scores["title"] = scores.snapshot_id.map(titles)

    assert sorted(scores.snapshot_id) == sorted(titles)
    assert list(scores.n_known) == [
        len(known_terms.intersection(board.terms(t))) for t in scores.title
    ]
    assert (scores.predicted == (scores.probability > 0.5)).all()
    assert scores.groupby("title").probability.nunique().max() == 1
    assert scores.probability[scores.n_known == 0].nunique() == 1
