"""Licence detection by hashing normalised text, using only built-in DataFrame functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from textlens.functions.columns import evaluate_once
from textlens.llm.corpus import (
    KEY,
    join_findings,
    broadcast_if_small,
    document_key,
    select_keyed_texts,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from textlens.llm.expressions import let, split_lines, array_or_empty

# Spelling variants and their canonical forms. They are replaced as substrings, in both documents
# and the catalogue. Punctuation variants such as "sub-license" and "sublicense" need no entry.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# After any comment markers, matches "copyright" with a symbol, year or placeholder, or the symbol
# alone. Wrapped lines that start with "copyright notice" or a clause label "(c)" do not match.
COPYRIGHT_LINE = r"(?md)^[^\p{L}\p{N}\n©]*+(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|©|c\)[ \t]*\d{4}).*"


def canonical_lines(text: Column) -> Column:
    """Normalise text to lowercase letters, digits and line feeds, with canonical spellings.

    Copyright lines are blanked, since they identify the holder rather than the licence terms.
    """
    cleaned = replace(
        regexp_replace(lower(text), COPYRIGHT_LINE, ""), lit("&"), lit("and")
    )
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", ""),
    )


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 of the normalised text without line breaks, or null if that is empty."""
    return let(canonical_lines(text), _digest)


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of text files named by licence id, such as ``MIT.txt``."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license_id"), col("value").alias("text"))


def known_digests(catalogue: DataFrame) -> DataFrame:
    """Return the distinct ``license_id`` and hex ``digest`` pairs in a catalogue.

    Each entry provides either the licence ``text`` or a precomputed ``digest``. The result is
    itself a valid catalogue.
    """
    digest_exprs = (
        [canonical_digest(text_or_empty("text"))] if "text" in catalogue.columns else []
    )
    digest_exprs += [unhex("digest")] if "digest" in catalogue.columns else []
    if not digest_exprs:
        raise ValueError("a catalogue needs a text or a digest column")
    digest = evaluate_once(lower(F.hex(coalesce(*digest_exprs))))
    return catalogue.select("license_id", digest.alias("digest")).dropna().distinct()


def identify_licenses(
    docs: DataFrame,
    catalogue: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match documents against a ``catalogue`` of ``license_id`` and ``text`` or ``digest``.

    The full text, each paragraph and each line are looked up separately, so notices inside longer
    documents are found. Matching is exact after normalisation: one changed or added word prevents
    a match. Adds ``license_matches`` (``license_id``, a ``scope`` of text, paragraph or line, and
    the zero-based ``position`` within that scope) and their distinct ``license_ids``, both sorted.

    Null, empty and copyright-only texts match nothing, and catalogue entries with such a text or
    without an id are ignored. A text listed under several ids matches all of them. Duplicate rows
    get identical results, and null ids are treated like any other id. Long texts are not truncated,
    empty input gives empty output, and existing columns with the output names are overwritten.
    """
    digest_lookup = known_digests(catalogue).withColumn("digest", unhex("digest"))
    digest_lookup = broadcast_if_small(checkpoint_and_release_shuffles(digest_lookup))
    key = document_key(id_col, text_col)
    segments = select_keyed_texts(docs, key, text_col).select(
        *KEY, inline(let(canonical_lines(col("text")), _digests_by_scope))
    )
    matches = sort_array(collect_set(struct("license_id", "scope", "position")))
    findings = (
        segments.join(digest_lookup, "digest")
        .groupBy(*KEY)
        .agg(matches.alias("license_matches"))
    )
    return join_findings(docs, findings, key).withColumns(
        {
            "license_matches": array_or_empty("license_matches"),
            "license_ids": array_distinct(
                array_or_empty("license_matches")["license_id"]
            ),
        }
    )


def _digest(lines: Column) -> Column:
    joined_lines = replace(lines, lit("\n"), lit(""))
    return let(joined_lines, lambda text: when(text != "", unhex(sha2(text, 256))))


def _digests_by_scope(lines: Column) -> Column:
    """Return the scope, position and digest of a normalised text, its paragraphs and its lines."""

    def hash_segments(scope: str, segments: Column) -> Column:
        return transform(
            segments,
            lambda segment, position: struct(
                lit(scope).alias("scope"),
                position.alias("position"),
                _digest(segment).alias("digest"),
            ),
        )

    return concat(
        hash_segments("text", array(lines)),
        hash_segments("paragraph", array_remove(split(lines, "\n\n+"), "")),
        hash_segments("line", split_lines(lines)),
    )
