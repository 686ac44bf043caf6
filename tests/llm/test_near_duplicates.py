"""Tests for near-duplicate clustering, odd sketches and connected components."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    make_document_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from textlens.execution import create_local_dataframe
from textlens.llm.components import connected_components
from textlens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from textlens.llm.odd_sketches import MinHasher

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")
HASHER = MinHasher(85)


def test_handles_edge_cases_short_texts_and_exact_threshold(spark):
    base_words = words("edge", 24)
    long_text = random_text("long", 60_000)
    texts = [
        " ".join(base_words),
        " ".join(base_words[:21]),
        " ".join(base_words[4:]),
        "Two Words",
        "two\n\twords ",
        "two words more",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 50, 1),
        "a text without an id",
    ]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    docs = with_conflicting_columns(corpus(spark, rows), "KEPT", "n_shingles")
    result = group_near_duplicates(docs, HASHER).select(*RESULT_COLUMNS, "digest")
    assert_rows_equal(
        result, [(*row, "mine") for row in brute_force.near_duplicates(rows, 85)]
    )
    # 17 of 20 shingles meets the 85% threshold exactly; 16 of 20 falls below it.
    assert {(1, 17, 0, False, "mine"), (2, 16, 2, True, "mine")} <= set(
        collect_rows(result)
    )


@pytest.mark.parametrize("tile_documents", [6, 1024])
def test_sparse_hot_cluster_and_chain_match_brute_force(spark, tile_documents):
    base_text = random_text("base", 200)
    chain_words = words("chain", 400)
    variants = [replace_random_words(base_text, 1 + i % 5, i) for i in range(60)]
    derived_variants = [
        replace_random_words(text, 2, f"child{i}")
        for i, text in enumerate(variants[::2])
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 150]) for start in range(0, 240, 10)
    ]
    texts = variants + derived_variants + chain_texts + [variants[3]] * 40
    random.Random(0).shuffle(texts)
    rows = make_document_rows(texts)
    expected = brute_force.near_duplicates(rows, 85)
    assert 10 < sum(row[-1] for row in expected) < 60
    result = group_near_duplicates(
        corpus(spark, rows), HASHER, tile_documents=tile_documents
    )
    assert_rows_equal(result.select(*RESULT_COLUMNS), expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    base_text = random_text("base", 200)
    rows = [
        (5, base_text, "a"),
        (3, replace_random_words(base_text, 1, 1), "a"),
        (None, base_text, "a"),
        (7, base_text, "a"),
    ]
    deduplicated_df = drop_near_duplicates(
        corpus(spark, rows + rows[1:2] + EDGE_CASE_ROWS)
    )
    assert_rows_equal(deduplicated_df, [rows[1], *set(EDGE_CASE_ROWS)])


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(
        group_near_duplicates(corpus(spark, [])).select(*RESULT_COLUMNS), []
    )


def test_odd_sketches_estimate_high_similarities_accurately():
    errors = []
    for seed in range(200):
        text = random_text(seed, 300)
        pair = [
            HASHER.shingles(doc.encode())
            for doc in (text, replace_random_words(text, seed % 7, seed))
        ]
        sketch_a, sketch_b = (
            np.frombuffer(HASHER.sketch(shingles), np.uint64) for shingles in pair
        )
        exact_jaccard = len(np.intersect1d(*pair)) / len(np.union1d(*pair))
        errors.append(HASHER.estimates(sketch_a, sketch_b[None])[0] - exact_jaccard)
    assert abs(np.mean(errors)) < 0.003 and np.std(errors) < 0.012
    assert min(errors) > HASHER.least_estimate - 0.85


def test_lsh_band_collision_rate_matches_expected_probability():
    collision_rates = []
    for seed in range(300):
        base_words = words(seed, 104)
        pair = [
            HASHER.shingles(" ".join(tokens).encode())
            for tokens in (base_words, base_words[:89])
        ]
        collision_rates.append(np.mean(HASHER.bands(pair[0]) == HASHER.bands(pair[1])))
    assert np.mean(collision_rates) == pytest.approx(
        0.85**HASHER.band_samples, abs=0.015
    )
    assert min(collision_rates) > 0


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1100)),
        (900, 900),
    ]
    roots = connected_components(create_local_dataframe(spark, edges, "a long, b long"))
    expected_star = [(node, 1000) for node in (*range(1001, 1100), 5000)]
    assert_rows_equal(roots, [(node, 0) for node in range(1, 200)] + expected_star)
