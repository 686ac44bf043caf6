"""Tests for benchmark decontamination and the positional index."""

from __future__ import annotations

import random

import pytest

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    make_document_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from textlens.execution import create_local_dataframe
from textlens.llm.decontamination import mark_contamination
from textlens.llm.positional_index import PositionalIndex

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def test_handles_short_items_threshold_and_edge_cases(spark):
    question = words("question", 30)
    ngram = " ".join(question[5:18])
    items = [
        (1, " ".join(question)),
        (2, ngram),
        (2, ngram),
        (10, "Same-Row"),
        (3, "é"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "far below"),
        (6, "words that no document has"),
    ]
    texts = [
        f"{random_text(0, 247)} {ngram}",
        f"{ngram} {random_text(1, 248)}",
        ",\n".join(question).replace("a", "A"),
        " ".join(question[:12]),
        " ".join([*question[:9], "other", *question[10:20]]),
        "É",
        f"{random_text(2, 50_000)} {ngram} {random_text(3, 50_000)} {ngram}",
    ]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS + [(None, ngram, "a")]
    docs = with_conflicting_columns(
        corpus(spark, rows), "matches", "N_HIT", "item_id", "phrase"
    )
    expected = brute_force.contamination(rows, items)
    assert [row[-1] for row in expected[:7]] == [
        True,
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert_rows_equal(
        mark_contamination(docs, benchmark(spark, items)).select(*RESULT_COLUMNS),
        expected,
    )


@pytest.fixture(scope="module")
def babble(spark, tmp_path_factory):
    """Return random document rows and their full positional index, reloaded from disk.

    The vocabulary has only three words, so every posting list is long.
    """
    rng = random.Random(2)
    index_dir = f"{tmp_path_factory.mktemp('index')}/postings"
    rows = make_document_rows(
        " ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(30)
    )
    PositionalIndex.build(corpus(spark, rows), index_dir)
    return rows, PositionalIndex.load(corpus(spark, rows), index_dir)


def test_persisted_index_supports_arbitrary_benchmark(spark, babble):
    rows, index = babble
    items = [(1, "a a a a a b c"), (2, "c b a c"), (3, "c c c")]
    result = mark_contamination(
        corpus(spark, rows), benchmark(spark, items), 5, index=index
    )
    assert_rows_equal(
        result.select(*RESULT_COLUMNS), brute_force.contamination(rows, items, 5)
    )


@pytest.mark.parametrize(("slop", "n_lists"), [(0, 1), (1, 2), (2, 9)])
def test_phrase_and_proximity_search(spark, babble, slop, n_lists):
    rows, index = babble
    phrases = list(enumerate([list("abcab"), list("aaaaaa"), ["c"], list("abx")]))
    expected = []
    for doc_id, text, _ in rows:
        tokens = text.split()
        for phrase_id, phrase in phrases:
            for start in range(len(tokens)):
                word_positions = enumerate(phrase, start)
                if all(
                    word in tokens[max(pos - slop, 0) : pos + slop + 1]
                    for pos, word in word_positions
                ):
                    end = min(start + len(phrase), len(tokens))
                    expected.append(
                        (doc_id, phrase_id, start, end, tokens[start:end] == phrase)
                    )
    phrases_df = create_local_dataframe(
        spark, phrases, "phrase long, words array<string>"
    )
    assert_rows_equal(
        index.search(phrases_df, slop, n_lists).drop("text_hash"), expected
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert mark_contamination(corpus(spark, []), benchmark(spark, [(1, "a")])).isEmpty()
    result = mark_contamination(
        corpus(spark, make_document_rows(["a b"])), benchmark(spark, [])
    )
    assert_rows_equal(result.select(*RESULT_COLUMNS), [(0, 2, 0, [], False)])
