"""Tokenization and word extraction.

A *token* is a whitespace-delimited string, including punctuation. A *word* is a sequence of letters
and digits within the tokens that remain after stop-word removal.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collate,
    exists,
    expr,
    flatten,
    least,
    left,
    lit,
    lower,
    regexp_extract_all,
    rlike,
    rtrim,
    sequence,
    size,
    split,
    transform,
    when,
)

from textlens.functions.columns import array_literal

# Token delimiters: exactly the characters that \s matches in a Java regex.
ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# Java's \w matches only ASCII, so use explicit Unicode character classes.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
CLOUD_WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']+"


def lowercase(text: Column | str) -> Column:
    """Lowercase with the Unicode root locale, not the executor's. Null becomes an empty string."""
    collated = collate(coalesce(text, lit("")), "UNICODE")
    return lower(collated).cast("string")


def raw_tokens(text: Column | str) -> Column:
    """Lowercase and split on each whitespace character, dropping only trailing empty tokens.

    Empty or null text yields one empty token; whitespace-only text yields none.
    """
    split_tokens = split(rtrim(lowercase(text), lit(ASCII_WHITE_SPACE)), r"\s")
    return when(rlike(text, lit(r"\A\s++\z")), array()).otherwise(split_tokens)


def tokens(text: Column | str) -> Column:
    """Return the non-empty lowercase tokens of ``text``, in order."""
    return regexp_extract_all(lowercase(text), lit(r"\S+"), 0)


def join_tokens(token_list: Column | str) -> Column:
    """Join tokens into a space-separated string."""
    return array_join(token_list, " ")


def filter_tokens_by_length(token_list: Column | str, max_length: int) -> Column:
    """Keep tokens of at most ``max_length`` code points."""
    return F.filter(token_list, lambda token: F.length(token) <= max_length)


def remove_tokens(token_list: str, excluded: Iterable[str]) -> Column:
    """Remove the tokens in ``excluded``. Unlike ``array_except``, this preserves duplicates."""
    return expr(
        f"filter(`{token_list}`, token -> NOT {_token_membership_sql(excluded)})"
    )


def mask_unlisted_tokens(token_list: str, allowed: Iterable[str]) -> Column:
    """Replace each token that is not in ``allowed`` with null."""
    return expr(
        f"transform(`{token_list}`, token -> if({_token_membership_sql(allowed)}, token, NULL))"
    )


def remove_tokens_containing(token_list: str, fragments: Collection[str]) -> Column:
    """Remove tokens that contain any of ``fragments``.

    Each token's substrings are looked up in a set, so the cost does not grow with the list size.
    """
    if not fragments:
        return col(token_list)
    lengths_sql = ", ".join(map(str, sorted(set(map(len, fragments)))))
    starts_sql = "sequence(1, greatest(length(whole) - n + 1, 1))"
    substrings_sql = f"transform({starts_sql}, start -> substring(whole, start, n))"
    contains_sql = f"exists(array({lengths_sql}), n -> exists({substrings_sql}, token -> {_token_membership_sql(fragments)}))"
    return expr(f"filter(`{token_list}`, whole -> NOT {contains_sql})")


def _token_membership_sql(values: Iterable[str]) -> str:
    """Build a hash-set lookup in SQL, which takes one JVM call where ``isin`` takes thousands.

    Values containing special SQL characters are hex-encoded to avoid escaping.
    """
    literals = [
        (
            f"string(X'{value.encode().hex()}')"
            if set(value) & set("'\\$")
            else f"'{value}'"
        )
        for value in values
    ]
    return f"(token IN ({', '.join(literals)}))" if literals else "false"


def words(token_list: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words from an array of tokens, in order."""
    return regexp_extract_all(join_tokens(token_list), lit(pattern), 0)


def without_possessive(word: Column) -> Column:
    """Strip one trailing ``'s``."""
    return when(word.endswith("'s"), left(word, F.length(word) - 2)).otherwise(word)


def singularize(word: Column) -> Column:
    """Strip a trailing ``s`` unless the word ends in ``ss``."""
    looks_plural = word.endswith("s") & ~word.endswith("ss")
    return when(looks_plural, left(word, F.length(word) - 1)).otherwise(word)


def is_number(word: Column) -> Column:
    """Check whether a word consists only of Unicode decimal digits."""
    return word.rlike(r"\A\p{Nd}++\z")


def word_count(term: Column | str) -> Column:
    """Count the words in a space-separated term."""
    return size(split(term, " "))


def contains_any(token: Column, fragments: Iterable[str]) -> Column:
    """Check whether a token contains any of ``fragments`` as a literal substring."""
    return exists(
        array_literal(fragments, "string"), lambda fragment: token.contains(fragment)
    )


def substrings(token: Column, max_length: int) -> Column:
    """Return distinct substrings up to ``max_length``, used as join keys for substring matching."""
    token_length = F.length(token)

    def get_substrings_at(start: Column) -> Column:
        lengths = sequence(lit(1), least(token_length - start + 1, lit(max_length)))
        return transform(lengths, lambda length: token.substr(start, length))

    return array_distinct(
        flatten(transform(sequence(lit(1), token_length), get_substrings_at))
    )
