"""Verify term effects on synthetic titles by rescoring vectors with each term zeroed out."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors

from textlens.models.common import predict
from textlens.models.explanations import term_effects
from textlens.models.forest import ForestSettings, fit_forest
from textlens.operators.vectors import Vectorizer


def test_forest_term_effects_match_ablation_without_building_per_term_vectors(
    spark, capsys
):
    titles = [["road"], ["school", "meal"], ["road", "meal"], []]
    rows = [(n, n % 2, titles[n % 4]) for n in range(40)]
    words_df = spark.createDataFrame(
        rows, "article_id bigint, label int, words array<string>"
    )
    vectorizer = Vectorizer.fit(words_df)
    vectors_df = vectorizer.features(words_df)
    forest = fit_forest(vectors_df, ForestSettings(trees=5, max_depth=2))
    effects_df = term_effects(forest, vectorizer, vectors_df)
    effects_df.explain(extended=True)
    assert "to_json" not in capsys.readouterr().out

    effect_rows = effects_df.collect()
    ablated_rows = []
    features_by_id = dict(vectors_df.select("article_id", "features").collect())
    for row in effect_rows:
        weights = enumerate(features_by_id[row.article_id].toArray())
        ablated_weights = [
            0.0 if index == row.term_index else weight for index, weight in weights
        ]
        ablated_rows.append((row.probability_without, Vectors.dense(ablated_weights)))
    scored_rows = predict(
        forest, spark.createDataFrame(ablated_rows, ["claimed", "features"])
    ).collect()
    assert [row.claimed for row in scored_rows] == [
        row.probability for row in scored_rows
    ]
    assert len(effect_rows) == 10 * (1 + 3 + 3 + 1) and any(
        row.effect for row in effect_rows
    )
