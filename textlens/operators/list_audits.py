"""Audits of the manually curated word lists, and suggestions for new blocklist fragments."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, desc, min_by, struct

from textlens.execution import create_local_dataframe, materialize
from textlens.functions import text
from textlens.functions.columns import sum_if
from textlens.operators.cloud import CLOUD_SIZE, count_tokens
from textlens.operators.word_lists import Blocklist, StopList, flatten_tokens

# A token is generic if no category accounts for more than 1 / GENERIC_SPREAD of its occurrences.
GENERIC_SPREAD = 3


def audit_stop_list(
    df: DataFrame, stop_list: StopList, column: str = "title", key: str = "article_id"
) -> DataFrame:
    """Count the tokens removed and the rows affected by each stop list entry.

    The list is size-checked and broadcast, so frequent tokens cannot skew the join.
    """
    entry_keys = ["list_name", "word"]
    matches = stop_list.matches().distinct()
    stop_tokens_df = stop_list.among(
        df.withColumn("tokens", text.tokens(column)), "tokens"
    )
    match_counts = (
        flatten_tokens(stop_tokens_df, key)
        .join(broadcast(matches), "token")
        .groupBy(*entry_keys)
        .agg(F.count("*").alias("n_tokens"), count_distinct(key).alias("n_petitions"))
    )
    return (
        matches.select(*entry_keys)
        .distinct()
        .join(match_counts, entry_keys, "left")
        .fillna(0)
    )


def audit_blocklist(candidates: DataFrame, blocklist: Blocklist) -> DataFrame:
    """Count the ``tokens`` in ``candidates`` that each fragment blocks, in total and exclusively.

    Tokens are counted first, so each distinct token is matched only once.
    """
    token_counts = count_tokens(candidates).withColumnRenamed("term", "token")
    n = col("n")
    fragment_stats = (
        blocklist.hits(token_counts)
        .withColumn("n_fragments", F.count("*").over(Window.partitionBy("token")))
        .groupBy("fragment")
        .agg(
            F.sum(n).alias("n_tokens"),
            F.count("*").alias("n_distinct"),
            sum_if(col("n_fragments") == 1, n).alias("n_sole"),
            min_by("token", struct(-n, "token")).alias("top_token"),
        )
    )
    return (
        blocklist.fragments()
        .distinct()
        .join(fragment_stats, "fragment", "left")
        .fillna(0)
    )


def suggest_fragments(
    df: DataFrame, category_col: str = "category", cloud_size: int = CLOUD_SIZE
) -> DataFrame:
    """Suggest fragments by iteratively blocking generic ``tokens`` until the word cloud has none.

    Returns each new fragment with the iteration that found it and its rank in that iteration's
    cloud. The texts are scanned once; each iteration uses only the remaining distinct tokens.
    """
    remaining_df = (
        count_tokens(df, [category_col])
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.max("n").alias("n_top_category"))
    )
    suggestions = []
    for iteration in count(1):
        remaining_df = materialize(remaining_df)
        top_terms = remaining_df.orderBy(desc("n"), "term").take(cloud_size)
        generic_terms = {
            term: (term, iteration, rank, n, n_top_category)
            for rank, (term, n, n_top_category) in enumerate(top_terms, start=1)
            if len(term) > 1 and GENERIC_SPREAD * n_top_category <= n
        }
        if not generic_terms:
            break
        suggestions.extend(generic_terms.values())
        remaining_df = remaining_df.filter(
            ~text.contains_any(col("term"), generic_terms)
        )
    schema = "fragment string, round_no int, rank int, n bigint, n_top_category bigint"
    return create_local_dataframe(df.sparkSession, suggestions, schema)
