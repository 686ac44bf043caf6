"""Tests for tokenization, word extraction, n-grams, stop lists and blocklists."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col

from tests import boards
from tests.comparison import assert_rows_equal
from textlens.functions import text
from textlens.operators import word_lists
from textlens.operators.cloud import CloudFilter
from textlens.operators.terms import explode_terms, term_statistics, with_terms
from textlens.operators.word_lists import Blocklist, StopList, clean_tokens
from textlens.plans.board_data import BoardData
from textlens.sources.tables import read_table_stream


def evaluate(spark, column_fn, value, data_type="string"):
    return (
        spark.createDataFrame([(value,)], f"x {data_type}")
        .select(column_fn(col("x")))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("title", "expected"),
    [
        (" a b ", ["", "a", "b"]),
        ("A\t\x0bB\r\n", ["a", "", "b"]),
        ("", [""]),
        (None, [""]),
        ("  \n", []),
        ("a\u3000b\xa0c", ["a\u3000b\xa0c"]),
    ],
)
def test_raw_tokens(spark, title, expected):
    assert evaluate(spark, text.raw_tokens, title) == expected


def test_raw_tokens_match_mllib_tokenizer(spark, awkward_dir):
    titles_df = BoardData(spark, awkward_dir).petitions.dropna(subset="title")
    tokenized_df = Tokenizer(inputCol="title", outputCol="theirs").transform(titles_df)
    assert tokenized_df.filter(col("theirs") != text.raw_tokens("title")).isEmpty()


def test_lowercase_follows_unicode_in_any_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    lowercased_df = spark.createDataFrame([("İI ΟΔΟΣ É",)], ["x"]).select(
        text.lowercase("x")
    )
    locale.setDefault(locale("tr"))
    try:
        assert lowercased_df.first()[0] == "İI ΟΔΟΣ É".lower()
    finally:
        locale.setDefault(original_locale)


def test_words_require_at_least_two_unicode_word_characters(spark):
    actual = evaluate(
        spark, lambda x: text.words(text.tokens(x)), "don't e-mail a_b 법 학교, 3.14"
    )
    assert actual == ["don", "mail", "a_b", "학교", "14"]


def test_token_length_counts_code_points(spark):
    tokens = ["가" * 10, "가" * 11, "🙏" * 10]
    actual = evaluate(
        spark, lambda x: text.filter_tokens_by_length(x, 10), tokens, "array<string>"
    )
    assert actual == ["가" * 10, "🙏" * 10]


@pytest.mark.parametrize(("max_length", "count"), [(1, 2), (2, 4), (9, 5)])
def test_substrings(spark, max_length, count):
    actual = evaluate(spark, lambda x: text.substrings(x, max_length), "a🙏a")
    assert sorted(actual) == sorted(["a", "🙏", "a🙏", "🙏a", "a🙏a"][:count])


@pytest.mark.parametrize(
    ("words", "max_words", "expected"),
    [
        ([], 3, []),
        (["aa", "bb"], 3, ["aa", "bb", "aa bb"]),
        (["aa", "bb"], 1, ["aa", "bb"]),
        (list("abcd"), 4, [*"abcd", "a b", "b c", "c d", "a b c", "b c d", "a b c d"]),
    ],
)
def test_terms_as_array_and_exploded_rows(spark, words, max_words, expected):
    df = spark.createDataFrame([(words,)], "words array<string>")
    assert with_terms(df, max_words).first().terms == expected
    assert_rows_equal(
        explode_terms(df, max_words=max_words).select("term"), zip(expected)
    )


def test_terms_respect_min_words(spark):
    df = spark.createDataFrame([(list("abab"),)], "words array<string>")
    terms = ["a b", "b a", "a b", "a b a", "b a b"]
    assert with_terms(df, min_words=2).first().terms == terms
    assert_rows_equal(explode_terms(df, min_words=2).select("term"), zip(terms))
    assert_rows_equal(
        term_statistics(df, min_words=2), [(t, terms.count(t), 1) for t in set(terms)]
    )


def test_document_frequency_counts_overlapping_repeats_once(spark):
    df = spark.createDataFrame(
        [(["a", "a", "a"],), (["a"],), ([],)], "words array<string>"
    )
    assert_rows_equal(
        term_statistics(df), [("a", 4, 2), ("a a", 2, 1), ("a a a", 1, 1)]
    )


def test_only_custom_stop_words_match_with_trailing_period(spark):
    titles_df = spark.createDataFrame([("The the. x x  합니다. 합니다",)], ["title"])
    cleaned_df = clean_tokens(titles_df, StopList.of(spark, ["합니다", "x x"]))
    assert cleaned_df.first().tokens == ["the.", "x", "x"]


def test_stop_words_support_special_characters(spark):
    special_tokens = [
        "'",
        '"',
        "\\",
        "\\n",
        "${spark.master}",
        "`",
        "--",
        "/*",
        "?",
        ":x",
        "\0",
        "🙏",
    ]
    titles_df = spark.createDataFrame(
        [(" ".join([*special_tokens, "road"]),)], ["title"]
    )
    assert clean_tokens(
        titles_df, StopList.of(spark, special_tokens)
    ).first().tokens == ["road"]


def test_fragments_are_literal_and_case_sensitive(spark):
    tokens = ["의사", "회의", "학교", "axb", "a.b", "cat", "학교"]
    df = spark.createDataFrame([(tokens,)], ["tokens"])
    blocklist = Blocklist.of(spark, ["의", "a.b", "CAT", ""])
    assert blocklist.remove_from(df, "tokens").first().tokens == [
        "학교",
        "axb",
        "cat",
        "학교",
    ]


def test_large_word_lists_avoid_shuffle_and_support_streaming(spark, tmp_path, capsys):
    rng = random.Random(1)

    def random_word(length):
        return "".join(
            rng.choices("가나다라마바사아자차카타파하🙏'$\\bcfghjklnpqr", k=length)
        )

    stop_words = {random_word(5) for _ in range(50_000)}
    fragments = {random_word(rng.choice([3, 4, 4, 4, 5, 6])) for _ in range(5_000)}
    sorted_stop_words = sorted(stop_words)
    titles = [
        [random_word(7), rng.choice(sorted_stop_words), random_word(9), random_word(5)]
        for _ in range(100)
    ]
    rows = [
        (n, None, None, None, None, " ".join(tokens)) for n, tokens in enumerate(titles)
    ]
    boards.write_rows(tmp_path / "inbox" / "0.parquet", "petitions", rows)
    expected = [
        (
            n,
            [
                t
                for t in tokens
                if t not in stop_words and not any(f in t for f in fragments)
            ],
        )
        for n, tokens in enumerate(titles)
    ]

    cloud_filter = CloudFilter(
        StopList.of(spark, stop_words), Blocklist.of(spark, fragments)
    )
    cloud_filter.tokens(spark.read.parquet(f"{tmp_path}/inbox")).explain()
    assert "Exchange" not in capsys.readouterr().out
    stream_df = cloud_filter.tokens(
        read_table_stream(spark, f"{tmp_path}/inbox", "petitions")
    )
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("article_id", "tokens"), expected
    )


def test_rejects_oversized_word_list(spark, monkeypatch):
    monkeypatch.setattr(word_lists, "MAX_LIST_SIZE", 2)
    with pytest.raises(ValueError, match="at most 2 entries"):
        Blocklist.of(spark, "abc").remove_from(
            spark.sql("SELECT array('a') tokens"), "tokens"
        )


def test_reads_word_lists_from_text_files(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("합니다\n", encoding="utf-8")
    (tmp_path / "block.txt").write_text("의\n\n", encoding="utf-8")
    cloud_filter = CloudFilter(
        StopList.read(spark, f"{tmp_path}/stop.txt"),
        Blocklist.read(spark, f"{tmp_path}/block.txt"),
    )
    titles_df = spark.createDataFrame([("The 학교 회의 합니다.",)], ["title"])
    assert cloud_filter.tokens(titles_df).first().tokens == ["학교"]
