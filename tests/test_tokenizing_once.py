"""Check that each synthetic title is tokenized once for both vocabulary fitting and vectorization."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import udf

from textlens.functions import text
from textlens.plans import modelling
from textlens.plans.board_data import BoardData


@pytest.mark.parametrize(
    ("query", "scores_test_rows"),
    [(modelling.cross_validate, False), (modelling.forest_threshold_sweep, True)],
)
def test_each_title_is_tokenized_once(
    spark, tmp_path, monkeypatch, query, scores_test_rows
):
    votes_expr = "200 + id % 2 * 900 votes"
    title_expr = "if(id % 2 = 0, 'road', 'school') title"
    petitions_df = spark.range(100).selectExpr("id article_id", votes_expr, title_expr)
    petitions_df.write.parquet(f"{tmp_path}/petitions.parquet")
    stop_words_df = spark.sql("SELECT 'the' word, 'english' list_name")
    stop_words_df.write.parquet(f"{tmp_path}/stop_words.parquet")
    tokenization_count = spark.sparkContext.accumulator(0)
    original_words = text.words

    @udf("array<string>", useArrow=False)
    def count_calls(words):
        tokenization_count.add(1)
        return words

    monkeypatch.setattr(
        text,
        "words",
        lambda tokens: count_calls.asNondeterministic()(original_words(tokens)),
    )
    assert query(spark, str(tmp_path)).collect()
    split = BoardData(spark, str(tmp_path)).split
    assert tokenization_count.value == split.n_train + scores_test_rows * split.n_test
