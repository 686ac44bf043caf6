"""Detect benchmark contamination in training documents using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from textlens.execution import new_scratch_dir
from textlens.llm.corpus import (
    KEY,
    join_findings,
    document_key,
    lookup_join,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from textlens.llm.expressions import let, array_or_empty
from textlens.llm.positional_index import PositionalIndex, index_words


def benchmark_windows(benchmark: DataFrame, window_words: int = 13) -> DataFrame:
    """Return the ``item_id``, ``words`` and ``phrase`` id of each item's distinct sliding windows.

    An item shorter than ``window_words`` yields one window; an item with no words yields none.
    """

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window_words))

    words = explode(let(index_words(text_or_empty("text")), build_windows))
    item_windows = benchmark.select("item_id", words.alias("words")).filter(
        size("words") > 0
    )
    return item_windows.distinct().withColumn("phrase", xxhash64("words"))


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    slop: int = 0,
    index: PositionalIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Flag documents that contain word windows from a ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``, ``matches`` (word spans, each with an ``exact`` flag), ``n_hit`` (the number
    of words covered by any span), ``item_ids`` (sorted) and ``contaminated``, which is true if
    ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``. A nonzero
    ``slop`` also matches windows whose words are shifted by up to that many positions.

    Pass a prebuilt ``index`` of the documents to reuse it across benchmarks. Otherwise, an index
    limited to the benchmark's vocabulary is built in a new scratch directory under the shared one.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing. An
    item with a null id still matches but is omitted from ``item_ids``. Duplicate rows get identical
    results, and a null document id is treated like any other id. Texts are never truncated, empty
    input gives empty output, and input columns that share a name with an added one are overwritten.
    """
    windows = checkpoint_and_release_shuffles(
        benchmark_windows(benchmark, window_words)
    )
    if index is None:
        index_dir = new_scratch_dir(docs.sparkSession, "postings")
        vocabulary = windows.select(explode("words").alias("word"))
        index = PositionalIndex.build(docs, index_dir, vocabulary, id_col, text_col)
    matches = checkpoint_and_release_shuffles(
        index.search(windows.select("phrase", "words").distinct(), slop)
    )

    spans = matches.groupBy(*KEY).agg(
        sort_array(collect_set(struct("start", "end", "exact"))).alias("matches")
    )
    matched_items = (
        lookup_join(
            matches.select(*KEY, "phrase").distinct(), windows.drop("words"), ["phrase"]
        )
        .groupBy(*KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    positions = transform(
        "matches", lambda span: sequence(span["start"], span["end"] - 1)
    )
    n_hit = col("n_hit")
    findings = (
        lookup_join(
            index.lengths(), lookup_join(spans, matched_items, KEY), KEY, "left"
        )
        .withColumns(
            {
                "matches": array_or_empty("matches"),
                "item_ids": array_or_empty("item_ids"),
            }
        )
        .withColumn("n_hit", size(array_distinct(flatten(positions))).cast("long"))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words")),
        )
    )
    return join_findings(
        docs, checkpoint_and_release_shuffles(findings), document_key(id_col, text_col)
    )
