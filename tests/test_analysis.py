"""End-to-end tests for the analysis job's stages, outputs and restarts."""

from __future__ import annotations

import statistics
from collections import defaultdict
from functools import partial

import pytest

from tests import brute_force
from tests.boards import HEADER
from tests.comparison import assert_rows_equal, connect, collect_rows
from textlens.execution import create_local_dataframe
from textlens.jobs import analysis
from textlens.jobs.analysis import AnalysisSettings, run_analysis
from textlens.models.forest import ForestSettings
from textlens.models.popularity import (
    EmptyVocabularyError,
    ModelSettings,
    PopularityModel,
)
from textlens.operators.word_lists import StopList
from textlens.plans import exports, exports_sql
from textlens.plans.board_data import BoardData
from textlens.sources.job_output import digest_of_rows, read_output
from textlens.sources.tables import SCHEMAS, get_table_path

SMALL_FOREST = AnalysisSettings(
    model=ModelSettings(forest=ForestSettings(trees=10, max_depth=4))
)


@pytest.fixture(scope="module")
def finished(spark, sample_dir, tmp_path_factory):
    """Run the full analysis with default settings and return a reader for its outputs."""
    output_dir = str(tmp_path_factory.mktemp("analysis"))
    exports.popularity_report_job(spark, sample_dir, output_dir)
    return partial(read_output, spark, output_dir)


def test_report_summarizes_stage_outputs(finished, sample_dir):
    with connect(sample_dir) as connection:
        loaded = connection.sql(exports_sql.CSV_INGEST).df()
        vectors = connection.sql(exports_sql.VECTOR_DIGESTS).df()
        word_cloud = connection.sql(exports_sql.WORD_CLOUD).df()
    train_labels, test_labels = (
        vectors.label[vectors.split == split] for split in ("train", "test")
    )
    (report,) = finished("report").collect()
    assert report[:9] == (
        len(loaded),
        len(vectors),
        pytest.approx(loaded.votes[loaded.article_id.isin(vectors.article_id)].mean()),
        len(train_labels),
        len(test_labels),
        train_labels.sum(),
        test_labels.sum(),
        word_cloud.sort_values("rank").term.iloc[0],
        finished("vocabulary").count(),
    )
    assert report.n_correct == finished("scored").where("label = predicted").count()
    assert report.accuracy_pct == pytest.approx(100 * report.n_correct / report.n_test)
    assert report.accuracy_pct > 100 * (1 - test_labels.mean())
    assert report.cv_accuracy_pct > 100 * (1 - train_labels.mean())


def test_saved_model_reproduces_scores(spark, finished):
    scored = finished("scored").toPandas()
    assert brute_force.auc(scored.label, scored.probability) >= 0.75
    assert (scored.pred_diff == (scored.label - (scored.probability > 0.5)).abs()).all()
    test_df = finished("kept").join(finished("scored"), "article_id", "left_semi")
    rescored = PopularityModel.load(spark, f"{finished.args[1]}/model").score(test_df)
    columns = ["article_id", "probability", "predicted"]
    assert_rows_equal(
        rescored.select(columns), collect_rows(finished("scored").select(columns))
    )


def test_auxiliary_reports_match_main_report(finished):
    report = finished("report").first()
    assert sum(row.n for row in finished("histogram").collect()) == report.n_kept
    above_threshold = finished("petitions").where("votes > 200000")
    assert_rows_equal(
        finished("owed_answers").drop("answer"), collect_rows(above_threshold)
    )
    assert_rows_equal(
        finished("first_rows").groupBy("stage").count(), [("loaded", 3), ("kept", 3)]
    )
    assert_rows_equal(
        finished("vocabulary_preview").drop("term"),
        [(index, report.vocabulary_size) for index in range(10)],
    )
    assert_rows_equal(
        finished("class_balance").select("split", "positives"),
        [("train", report.train_positives), ("test", report.test_positives)],
    )
    correct = (
        finished("prediction_counts")
        .where("column_name = 'pred_diff' AND value = 0")
        .first()
    )
    assert correct.n_rows == finished("accuracy").first().n_correct == report.n_correct


def test_profile_reports_statistics_for_both_stages(finished):
    rows_by_stage = {
        "loaded": finished("petitions").collect(),
        "kept": finished("kept").collect(),
    }
    profile = finished("profile").collect()
    assert len({(row.stage, row.column_name) for row in profile}) == len(profile) == 7
    for row in profile:
        column = [petition[row.column_name] for petition in rows_by_stage[row.stage]]
        values = [value for value in column if value is not None]
        assert (row.n_rows, row.n) == (len(column), len(values))
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert row.mean == pytest.approx(statistics.fmean(values))
        assert row.stddev == pytest.approx(statistics.stdev(values))
        for percentile in (25, 50, 75):
            assert brute_force.is_near_quantile(
                row[f"p{percentile}"], values, percentile / 100
            )


def test_restart_reuses_completed_stages(
    spark, tmp_path, small_dir, monkeypatch, configure
):
    records = BoardData(spark, small_dir).table("petition_csv")
    run = partial(run_analysis, spark, settings=SMALL_FOREST)
    uninterrupted = run(records, f"{tmp_path}/whole")

    def fail_after_partial_save(model, folder):
        model.forest.save(f"{folder}/forest")
        raise OSError("stopped")

    configure("spark.sql.shuffle.partitions", 3)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(analysis.PopularityModel, "save", fail_after_partial_save)
        run(records.repartition(5), f"{tmp_path}/stopped")
    monkeypatch.setattr(
        analysis, "check_records", lambda _: pytest.fail("validated again")
    )
    resumed = run(records, f"{tmp_path}/stopped")

    assert_rows_equal(resumed, collect_rows(uninterrupted), tolerance=0)
    scores = [
        read_output(spark, f"{tmp_path}/{name}", "scored")
        for name in ("whole", "stopped")
    ]
    assert_rows_equal(scores[0], collect_rows(scores[1]), tolerance=0)
    attempts = {
        path.name: len(list(path.glob("0*")))
        for path in (tmp_path / "stopped").iterdir()
    }
    assert attempts.pop("model") == 2
    assert set(attempts.values()) == {1}


def test_restart_detects_new_export_file(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    for file_number in (1, 2):
        (tmp_path / "exports" / f"{file_number}.csv").write_text(
            f"{HEADER}\n{file_number},,,,150,road\n"
        )
        loaded = run_analysis(
            spark, f"{tmp_path}/exports", f"{tmp_path}/out", "ingest", pause=True
        )
        assert loaded.count() == file_number


def test_restart_detects_modified_export_file(spark, tmp_path):
    for votes in (150, 160):
        (tmp_path / "a.csv").write_text(f"{HEADER}\n1,,,,{votes},road\n")
        loaded = run_analysis(
            spark, f"{tmp_path}/a.csv", f"{tmp_path}/out", "ingest", pause=True
        )
        assert loaded.first().votes == votes


def test_restart_detects_different_input_rows(spark, tmp_path, small_dir):
    stored = BoardData(spark, small_dir).petitions
    in_memory = [spark.createDataFrame([row], stored.schema) for row in stored.take(2)]
    for petitions in (stored.where("votes > 1000"), stored, *in_memory):
        loaded = run_analysis(spark, petitions, str(tmp_path), "ingest", pause=True)
        assert_rows_equal(loaded, collect_rows(petitions))


def test_restart_detects_table_changes_from_file_metadata(spark, tmp_path, monkeypatch):
    def digest_word_lists_only(table):
        assert "record_text" not in table.columns
        return digest_of_rows(table)

    monkeypatch.setattr(analysis, "digest_of_rows", digest_word_lists_only)
    monkeypatch.setattr(analysis.JobRun, "complete", lambda run: None)
    load = partial(exports.csv_ingest, spark, str(tmp_path), f"{tmp_path}/out")
    for record_number in (1, 2):
        record = (record_number, "a.csv", record_number, f"{record_number},,,,150,road")
        records = create_local_dataframe(spark, [record], SCHEMAS["petition_csv"])
        records.write.parquet(
            get_table_path(str(tmp_path), "petition_csv"), mode="append"
        )
        assert load().count() == record_number
    monkeypatch.setattr(
        analysis, "check_records", lambda _: pytest.fail("validated again")
    )
    assert load().count() == 2


def test_restart_detects_modified_stop_list(spark, tmp_path):
    petitions = spark.createDataFrame(
        [(1, 150, "road school")], ["article_id", "votes", "title"]
    )
    for stop_word, term in [("road", "school"), ("school", "road")]:
        options = {"stop_list": StopList.of(spark, [stop_word]), "pause": True}
        word_cloud = run_analysis(spark, petitions, str(tmp_path), "cloud", **options)
        assert_rows_equal(word_cloud.select("term"), [(term,)])


def test_csv_file_ingest_matches_record_table_ingest(spark, tmp_path, awkward_dir):
    records_by_file = defaultdict(list)
    for record in brute_force.Board(awkward_dir).table("petition_csv"):
        records_by_file[record.file_name].append(record.record_text)
    (tmp_path / "exports").mkdir()
    for name, texts in records_by_file.items():
        (tmp_path / "exports" / name).write_bytes(
            "".join(f"{t}\r\n" for t in texts).encode()
        )

    expected = collect_rows(
        exports.csv_ingest(spark, awkward_dir, f"{tmp_path}/a").drop("record_id")
    )
    for _ in range(2):
        loaded = run_analysis(spark, f"{tmp_path}/exports", f"{tmp_path}/b", "ingest")
        assert_rows_equal(loaded.drop("record_id"), expected)
    from_records, from_files = (
        read_output(spark, f"{tmp_path}/{run}", "quarantine")[
            "record_no", "reason", "record_text"
        ]
        for run in "ab"
    )
    assert_rows_equal(from_files, collect_rows(from_records))


def test_empty_input_produces_report_but_no_model(spark, empty_dir):
    expected = [(0, 0, None, 0, 0, 0, 0, None, 0, None, None, None)]
    assert_rows_equal(exports.popularity_report_job(spark, empty_dir), expected)
    with pytest.raises(EmptyVocabularyError):
        exports.popularity_job(spark, empty_dir)


def test_rejects_unknown_stage(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown stage"):
        run_analysis(spark, "exports", str(tmp_path), "paint")
