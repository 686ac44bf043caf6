"""Line-level deduplication across documents, using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    length,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    unhex,
)

from textlens.functions.columns import evaluate_once
from textlens.llm.corpus import (
    KEY,
    join_findings,
    document_key,
    select_keyed_texts,
    lookup_join,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from textlens.llm.expressions import (
    WHITE_SPACE,
    ascii_lower,
    split_lines,
    array_or_empty,
    remove_lines,
)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines that occur in at least ``min_documents`` documents.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. Trimmed lines shorter
    than ``min_chars`` code points are never dropped. Adds ``n_lines`` (before dropping),
    ``dropped_lines`` (zero-based positions) and ``kept_text`` (the remaining lines, unchanged).

    A null or empty text counts as one empty line and is kept. A document whose lines are all
    dropped keeps its row, with an empty ``kept_text``. Duplicate rows and repeated lines within a
    document count once towards document frequency. Null ids are treated like any other id. Long
    texts are not truncated, empty input gives empty output, and existing columns with the output
    names are overwritten.

    Lines are counted by 128-bit digest, and partial aggregation limits skew from hot keys. Each
    text is shuffled once, to join it with the line positions to drop.
    """
    key = document_key(id_col, text_col)
    lines = select_keyed_texts(docs, key, text_col).select(
        *KEY, posexplode(split_lines(col("text"))).alias("position", "line")
    )
    trimmed_line = evaluate_once(btrim("line", lit(WHITE_SPACE)))
    digests = checkpoint_and_release_shuffles(
        lines.withColumn("line", trimmed_line)
        .filter(length("line") >= min_chars)
        .select(*KEY, "position", unhex(md5(ascii_lower(col("line")))).alias("digest"))
    )
    doc_frequencies = (
        digests.select("digest", *KEY).distinct().groupBy("digest").count()
    )
    common_digests = doc_frequencies.filter(col("count") >= min_documents)
    dropped_positions = (
        lookup_join(digests, common_digests, ["digest"], "semi")
        .groupBy(*KEY)
        .agg(sort_array(collect_set("position")).alias("dropped_lines"))
    )
    text = text_or_empty(text_col)
    return join_findings(
        docs, checkpoint_and_release_shuffles(dropped_positions), key
    ).withColumns(
        {
            "n_lines": size(split_lines(text)).cast("long"),
            "dropped_lines": array_or_empty("dropped_lines"),
            "kept_text": remove_lines(text, array_or_empty("dropped_lines")),
        }
    )
