"""Tests for the secret scanner. All credentials here are randomly generated test data."""

from __future__ import annotations

import random
import string

import pytest

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    make_document_rows,
    random_text,
    with_conflicting_columns,
)
from textlens.execution import create_local_dataframe
from textlens.llm import secrets
from textlens.llm.secrets import SecretScanner

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
DICTIONARY = (
    "account service manager default example handler request window change your".split()
)


def generate_findings(seed, n):
    """Generate labelled findings that differ only in their value, path or preceding keyword."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        random_token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        random_letters = "".join(rng.choices(string.ascii_lowercase, k=28))
        dictionary_words = "".join(rng.choices(DICTIONARY, k=4))
        rows += [
            ("src/app.py", "password = ", random_token, "", True),
            ("src/app.py", "password = ", random_letters, "", True),
            ("src/app.py", "password = ", dictionary_words, "", False),
            ("src/app.py", "checksum = ", random_token, "", False),
            ("tests/fixtures/app.py", "password = ", random_token, "", False),
        ]
    return rows


@pytest.fixture(scope="module")
def scanner(spark):
    rows_with_nulls = [
        (None, None, "lonely", None, False),
        (None, None, None, None, True),
        ("a", "", "b", "", None),
    ]
    findings = create_local_dataframe(
        spark, generate_findings(1, 150) + rows_with_nulls, FINDINGS_SCHEMA
    )
    return SecretScanner.fit(findings, DICTIONARY, max_training_rows=600, n_trees=20)


def test_classifies_held_out_findings(spark, scanner):
    held_out = create_local_dataframe(spark, generate_findings(2, 100), FINDINGS_SCHEMA)
    outcomes = collect_rows(
        scanner.score(held_out).selectExpr("is_secret", "score >= 0.5")
    )
    for label in (True, False):
        predictions = [
            predicted for is_secret, predicted in outcomes if is_secret == label
        ]
        assert predictions.count(label) >= 0.98 * len(predictions)


def test_scan_flags_and_redacts_only_secrets(spark, scanner):
    key = generate_findings(3, 1)[0][2]
    text = (
        f'😀 password = "{key}"\nchecksum = {key}\npassword = changeyourdefaultaccount'
    )
    long_text = f"{random_text(0, 100_000)}\npassword = {key}"
    rows = [(1, text, "src/app.py")] * 2 + [
        (2, text, "tests/fixtures/app.py"),
        (None, long_text, "src/app.py"),
    ]
    docs = with_conflicting_columns(
        corpus(spark, rows + EDGE_CASE_ROWS), "path", "score", "secrets"
    )
    findings = scanner.scan(docs)
    assert_rows_equal(
        findings.filter("is_secret").select("doc_id", "start", "end", "preview"),
        [
            (i, t.index(key), t.index(key) + len(key), f"{key[:4]}…")
            for i, t, _ in rows
            if i != 2
        ],
    )
    assert findings.count() == 10
    expected = [
        (i, t if i == 2 else (t or "").replace(key, "[SECRET]", 1))
        for i, t, _ in rows + EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        secrets.redact(docs, findings).select("doc_id", "redacted_text"), expected
    )
    assert scanner.scan(corpus(spark, [])).isEmpty()


def test_save_and_load_preserves_scores(spark, tmp_path, scanner):
    scanner.save(spark, str(tmp_path))
    findings = create_local_dataframe(
        spark, [*generate_findings(4, 5), (None,) * 5], FINDINGS_SCHEMA
    )
    loaded = SecretScanner.load(spark, str(tmp_path))
    assert_rows_equal(
        loaded.score(findings), collect_rows(scanner.score(findings)), tolerance=0
    )


def test_candidates_are_assigned_values_and_long_tokens(spark):
    token = "Ab3" * 7
    texts = [
        f"a\nb {token}. c\nd",
        "pin=12345 key: 'abc123'",
        f"A_VERY_LONG_SETTING_NAME={token}==",
        token[:19],
    ]
    candidates = secrets.find_candidates(corpus(spark, make_document_rows(texts, None)))
    assert_rows_equal(
        candidates.select("doc_id", *secrets.FINDING_COLUMNS),
        [
            (0, None, "b ", token, ". c"),
            (1, None, "pin=12345 key: '", "abc123", "'"),
            (2, None, "A_VERY_LONG_SETTING_NAME=", f"{token}==", ""),
        ],
    )


def test_features_match_expected_values():
    features = secrets.value_features("YourKey123", {"your", "our", "key"})
    assert features["length"] == 10 and features["dictionary_coverage"] == 0.7
    assert features["class_changes"] == 4 / 9 and features["predictable_steps"] == 2 / 9
    assert features["upper_to_lower"] == 2 / 9 and features["digit_to_lower"] == 0


def test_dictionary_contains_most_frequent_words(spark):
    docs = corpus(spark, make_document_rows(["Cat cat, dog of of of", "bee ant", None]))
    assert secrets.frequent_words(docs, 3) == ["cat", "ant", "bee"]


def test_training_requires_both_labels(spark):
    with pytest.raises(ValueError, match="both true and false"):
        SecretScanner.fit(
            create_local_dataframe(spark, generate_findings(5, 1)[:2], FINDINGS_SCHEMA),
            [],
        )
