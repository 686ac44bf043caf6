"""Compare reports on ten synthetic petitions against hand-computed results.

Petitions 1, 2, 4 and 5 form the training set, and 6 and 7 form the test set. Of these, only
petition 5 exceeds the mean of 62,000 / 6 votes.
"""

from __future__ import annotations

from datetime import date
from math import log

import pytest

from tests import boards
from tests.boards import utc_timestamp
from tests.comparison import assert_rows_equal
from textlens.plans import board_reports, features, forecasts, preparation, titles

JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
FEB_5 = date(2023, 2, 5)
FEB_6 = date(2023, 2, 6)

TABLES = {
    "petitions": [
        (1, JAN, "edu", 0, 200, "The school meal"),
        (2, JAN, "edu", 1, 400, "school  MEAL please."),
        (3, JAN, None, None, 50, "The school meal"),
        (4, FEB_5, "edu", 0, 600, "school road road"),
        (5, FEB_5, "car", 0, 60_000, "road the the"),
        (6, FEB_5, "car", 0, 300, "road tax"),
        (7, None, "car", 0, 500, "road tax"),
        (8, FEB_6, "car", None, 300_000, None),
        (9, FEB_6, "car", 1, 250_000, "THE school\tmeal"),
        (10, None, None, 0, None, "그리고 7 ?! 그리고."),
    ],
    "petition_snapshots": [
        (
            snapshot_id,
            article_id,
            utc_timestamp(day),
            utc_timestamp(day),
            None,
            None,
            None,
            votes,
            None,
        )
        for snapshot_id, (article_id, day, votes) in enumerate(
            [(5, 9, 300), (5, 8, 7000), (11, 9, 900)]
        )
    ],
    "forecasts": [
        (1, 6, "ash", utc_timestamp(1), 1, 0.9),
        (2, 6, "ash", utc_timestamp(2), 0, 0.25),
        (3, 7, "ash", utc_timestamp(1), 0, 0.21),
        (4, 1, "ash", utc_timestamp(1), 0, 0.5),
        (5, 6, "elm", utc_timestamp(1), 1, 1.0),
        (6, 7, "elm", utc_timestamp(1), 1, 1.2),
    ],
    "stop_words": [("The", "english"), ("please", "custom"), ("never", "custom")],
    "blocked_fragments": [("ax",), ("x",), ("ea",), ("zz",)],
}

EXPECTED = {
    preparation.stage_row_counts: [
        ("all", 10, 1.0),
        ("no_votes", 1, 0.1),
        ("too_few", 1, 0.1),
        ("too_many", 2, 0.2),
        ("kept", 6, 0.6),
        ("train", 4, 0.4),
        ("test", 2, 0.2),
    ],
    board_reports.answer_backlog: [
        ("edu", 3, 0, 0, 0, None, 1),
        ("car", 5, 2, 1, 1, FEB_6, 0),
        (None, 2, 0, 0, 0, None, 0),
    ],
    board_reports.repeated_titles: [
        ("the school meal", 3, 1, 250_000, 1, JAN, FEB_6, 2),
        ("road tax", 2, 2, 500, 6, FEB_5, FEB_5, 1),
    ],
    board_reports.flood_days: [
        (JAN, 3, 2, 2, "The school meal", 2, 0.0, False),
        (FEB_5, 3, 3, 3, "road tax", 1, 0.0, True),
        (FEB_6, 2, 0, 1, "THE school\tmeal", 1, 3 / 28, True),
    ],
    board_reports.label_refresh: [
        (4, 600, 600, 0, 1, "mean"),
        (5, 60_000, 300, 1, 0, "votes"),
        (7, 500, 500, 0, 1, "mean"),
        (11, None, 900, None, 1, "new"),
    ],
    titles.stopword_hits: [
        ("english", "the", 3, 2),
        ("custom", "please", 1, 1),
        ("custom", "never", 0, 0),
    ],
    titles.blocklist_impact: [
        ("ax", 2, 1, 0, "tax"),
        ("x", 2, 1, 0, "tax"),
        ("ea", 2, 1, 2, "meal"),
        ("zz", 0, 0, 0, None),
    ],
    titles.top_terms_by_segment: [
        ("edu", JAN, "school", 1, 2, 1.0, 0),
        ("edu", FEB, "road", 1, 2, 1.0, 0),
        ("edu", FEB, "school", 2, 1, 0.5, 2),
        ("car", FEB, "road", 1, 2, 1.0, 0),
    ],
    features.term_totals: [
        (0, "meal", 2),
        (1, "road", 3),
        (2, "school", 3),
        (3, "school meal", 2),
    ],
    features.vocabulary_drift: [
        ("meal", 0, None, log(2) + 1, None, "train_only"),
        ("road", 1, 0, log(2) + 1, 1.0, "moved"),
        ("school", 2, None, log(4 / 3) + 1, None, "train_only"),
        ("school meal", 3, None, log(2) + 1, None, "train_only"),
        ("road tax", None, 1, None, 1.0, "test_only"),
        ("tax", None, 2, None, 1.0, "test_only"),
    ],
    features.vocabulary_coverage: [
        ("train", JAN, 2, 0, 6, 6, 1.0),
        ("train", FEB, 2, 0, 7, 4, 4 / 7),
        ("test", FEB, 1, 0, 3, 1, 1 / 3),
        ("test", None, 1, 0, 3, 1, 1 / 3),
    ],
    forecasts.score_calibration: [
        ("ash", 2, 2, 0.23, 0.0, 0.23),
        ("elm", 9, 1, 1.0, 0.0, 1.0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return boards.write_board(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_hand_computed_results(spark, data_dir, query):
    assert_rows_equal(query(spark, data_dir), EXPECTED[query])


def test_outlier_bound_sweep(spark, data_dir):
    sweep_df = preparation.outlier_bound_sweep(spark, data_dir)
    assert_rows_equal(
        sweep_df.filter("lo IN (0, 1000) AND hi = 50000 OR lo = 50 AND hi = 200000"),
        [
            (0, 50_000, 6, 2050 / 6, 3, 0.5),
            (50, 200_000, 6, 62_000 / 6, 1, 1 / 6),
            (1000, 50_000, 0, None, 0, None),
        ],
    )


def test_default_stop_list_matches_function_words_digits_and_punctuation(
    spark, data_dir
):
    hits_df = (
        titles.default_stop_list(spark, data_dir)
        .filter("n_tokens > 0")
        .drop("list_name")
    )
    assert_rows_equal(
        hits_df, [("the", 5, 4), ("그리고", 2, 1), ("7", 1, 1), ("?!", 1, 1)]
    )
