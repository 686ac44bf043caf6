"""A persisted positional inverted index with phrase and proximity search, using the DataFrame API."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_min,
    array_remove,
    bit_or,
    col,
    collect_list,
    count,
    every,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from textlens.llm.corpus import (
    KEY,
    broadcast_if_small,
    document_key,
    select_keyed_texts,
    lookup_join,
    checkpoint_and_release_shuffles,
)
from textlens.llm.expressions import ascii_lower, let

# Token delimiters: all ASCII characters except digits and lowercase letters.
tokenize_for_index = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Sentinel appended to each document to record its length. Real words are never empty.
_END_OF_TEXT = ""


def index_words(text: Column) -> Column:
    """Tokenize text, lowercasing A-Z. All non-ASCII characters count as word characters."""
    return array_remove(split(ascii_lower(text), tokenize_for_index), "")


@dataclass(frozen=True)
class PositionalIndex:
    """The ``postings`` (term, document, position) of a corpus and their source ``texts``.

    Each input partition is written as a separate Parquet segment, sorted by term. Building needs
    no shuffle, and a frequent term's posting list is spread across all segments. Terms are stored
    as hashes; collisions only add false positives, which are removed by checking the source text.
    """

    postings: DataFrame
    texts: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        index_dir: str,
        vocabulary: DataFrame | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> PositionalIndex:
        """Index all documents and write the postings to a new directory, ``index_dir``.

        If a ``vocabulary`` (column ``word``) is given, only its words are indexed, and only
        phrases made of those words can be searched.
        """
        texts = select_keyed_texts(docs, document_key(id_col, text_col), text_col)
        words = array_append(index_words(col("text")), _END_OF_TEXT)
        postings = texts.select(
            *KEY, posexplode(words).alias("position", "word")
        ).select(xxhash64("word").alias("term"), *KEY, "position")
        if vocabulary is not None:
            sentinel = docs.sparkSession.range(1).select(lit(_END_OF_TEXT))
            terms = (
                vocabulary.select("word")
                .union(sentinel)
                .select(xxhash64("word").alias("term"))
            )
            postings = postings.join(
                broadcast_if_small(checkpoint_and_release_shuffles(terms.distinct())),
                "term",
                "semi",
            )
        postings.sortWithinPartitions("term").write.parquet(
            index_dir, compression="zstd"
        )
        return cls.load(docs, index_dir, id_col, text_col)

    @classmethod
    def load(
        cls,
        docs: DataFrame,
        index_dir: str,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> PositionalIndex:
        """Load the index that was built from ``docs`` in ``index_dir``."""
        texts = select_keyed_texts(docs, document_key(id_col, text_col), text_col)
        return cls(docs.sparkSession.read.parquet(index_dir), texts)

    def lengths(self) -> DataFrame:
        """Return the key and ``n_words`` of every document."""
        sentinels = self.postings.filter(col("term") == xxhash64(lit(_END_OF_TEXT)))
        return sentinels.select(
            *KEY, col("position").cast("long").alias("n_words")
        ).distinct()

    def search(self, phrases: DataFrame, slop: int = 0, n_lists: int = 2) -> DataFrame:
        """Find all occurrences of ``phrases``, each given as a unique ``phrase`` id and ``words``.

        A phrase matches at word position ``start`` if each of its words is within ``slop``
        positions of its expected position. Returns the document key, ``phrase``, ``start``,
        ``end`` (exclusive) and ``exact``, which is false for a proximity-only match.

        The posting lists of a phrase's ``n_lists`` rarest words are shifted by their offsets and
        intersected. The few remaining candidates are verified against the document text, which
        avoids shuffling the long posting lists of frequent words.
        """
        if slop < 0 or not 1 <= n_lists <= 30:
            raise ValueError(
                "slop must not be negative, and n_lists must be from 1 to 30"
            )
        probes = broadcast_if_small(
            checkpoint_and_release_shuffles(self._rarest_terms(phrases, n_lists))
        )
        start = col("position") - col("offset")
        candidates = (
            self.postings.join(probes, "term")
            .withColumn("start", explode(sequence(start - slop, start + slop)))
            .filter("start >= 0")
            .groupBy(*KEY, "phrase", "start", "all_lists")
            .agg(bit_or("list_bit").alias("found_in"))
            .filter("found_in = all_lists")
        )
        return self._confirm(lookup_join(candidates, phrases, ["phrase"]), slop)

    def _rarest_terms(self, phrases: DataFrame, n_lists: int) -> DataFrame:
        """Return each phrase's rarest terms and offsets, skipping phrases with unindexed words."""
        terms = phrases.select(
            "phrase", posexplode("words").alias("offset", "word")
        ).select("phrase", "offset", xxhash64("word").alias("term"))
        phrase_window = Window.partitionBy("phrase")
        ranked = lookup_join(
            terms, self.postings.groupBy("term").count(), ["term"], "left"
        ).withColumns(
            {
                "rarity": row_number().over(phrase_window.orderBy("count", "offset"))
                - 1,
                "n_lists": least(count("*").over(phrase_window), lit(n_lists)).cast(
                    "int"
                ),
                "possible": every(isnotnull("count")).over(phrase_window),
            }
        )
        return ranked.filter("possible AND rarity < n_lists").selectExpr(
            "term",
            "phrase",
            "offset",
            "shiftleft(1, rarity) AS list_bit",
            "shiftleft(1, n_lists) - 1 AS all_lists",
        )

    def _confirm(self, candidates: DataFrame, slop: int) -> DataFrame:
        def verify_candidate(doc_words: Column, candidate: Column) -> Column:
            start = candidate["start"]
            phrase_words = candidate["words"]

            def is_within_slop(word: Column, offset: Column) -> Column:
                window_start = greatest(start + offset - slop, lit(0))
                window_words = F.slice(
                    doc_words,
                    window_start + 1,
                    start + offset + slop + 1 - window_start,
                )
                return array_contains(window_words, word)

            return struct(
                candidate["phrase"].alias("phrase"),
                start.alias("start"),
                least(start + size(phrase_words), size(doc_words)).alias("end"),
                (
                    F.slice(doc_words, start + 1, size(phrase_words)) == phrase_words
                ).alias("exact"),
                array_min(transform(phrase_words, is_within_slop)).alias("near"),
            )

        candidates_by_doc = candidates.groupBy(*KEY).agg(
            collect_list(struct("phrase", "start", "words")).alias("candidates")
        )
        match_results = let(
            index_words(col("text")),
            lambda doc_words: transform(
                "candidates", lambda candidate: verify_candidate(doc_words, candidate)
            ),
        )
        return (
            lookup_join(
                self.texts, checkpoint_and_release_shuffles(candidates_by_doc), KEY
            )
            .select(*KEY, inline(match_results))
            .filter("near AND start < end")
            .drop("near")
            .distinct()
        )
