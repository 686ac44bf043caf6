"""Tests for URL filter rules. All URLs are synthetic test data."""

from __future__ import annotations

import random

import pytest

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from textlens.execution import create_local_dataframe
from textlens.llm.queries import URL_RULES
from textlens.llm.url_filter import UrlRule, build_trie, apply_url_rules, longest_match

RULES = [UrlRule.parse(line) for line in URL_RULES]
RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def pages(spark, urls):
    return create_local_dataframe(spark, zip(urls), "url string")


def test_verdicts_match_expected_values(spark):
    long_path = "/en" * 100_000
    expected = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        (
            "x://example.com/de/\n://org",
            "example.com",
            "/de/\n://org",
            "example.com/de/",
            "block",
        ),
        ("http://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        (f"http://net{long_path}", "net", long_path, "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [row[0] for row in expected]), "HOST", "rule"
    )
    assert_rows_equal(
        apply_url_rules(pages_df, RULES).select(*RESULT_COLUMNS), expected
    )


def test_trie_lookup_matches_brute_force():
    rng = random.Random(3)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/", "/a", "/ab", "/b"], k=rng.randint(0, 3)))

    for _ in range(100):
        rules = [
            UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path())
            for _ in range(30)
        ]
        trie = build_trie(rules)
        for host, path in (generate_host_and_path() for _ in range(50)):
            expected = brute_force.url_verdict(f"http://{host}{path}", rules)[2:]
            assert (longest_match(trie, host, path) or (None, "allow")) == expected


def test_block_rule_wins_ties_and_default_is_configurable(spark):
    rules = map(UrlRule.parse, ["allow A.org/", "block a.org/", "allow b.org"])
    result = apply_url_rules(
        pages(spark, ["s://a.org/", "s://b.org", "s://c.org"]), rules, "block"
    )
    assert_rows_equal(
        result.select("rule", "verdict"),
        [("a.org/", "block"), ("b.org", "allow"), (None, "block")],
    )


def test_rejects_invalid_and_oversized_rules():
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule.parse("deny a.org/")
    with pytest.raises(ValueError, match="too long to broadcast"):
        build_trie(RULES, max_chars=20)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(apply_url_rules(pages(spark, []), []).select(*RESULT_COLUMNS), [])
