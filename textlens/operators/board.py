"""Petition board reports: answer backlog, duplicate titles and daily volume spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from textlens.functions import text
from textlens.operators.labels import ANSWER_THRESHOLD, Bounds

BASELINE_DAYS = 28
# A day is flagged as ``is_flood`` when its post count exceeds this multiple of the baseline.
FLOOD_FACTOR = 3


def summarize_backlog_by_category(
    petitions: DataFrame, threshold: int = ANSWER_THRESHOLD
) -> DataFrame:
    """Count the petitions per category that are due an answer, answered or still waiting."""
    is_due = coalesce(col("votes") > threshold, lit(False))
    is_answered = col("answered").eqNullSafe(1)
    return petitions.groupBy("category").agg(
        count("*").alias("n_petitions"),
        count_if(is_due).alias("n_due"),
        count_if(is_due & is_answered).alias("n_answered"),
        count_if(is_due & ~is_answered).alias("n_waiting"),
        F.min(when(is_due & ~is_answered, col("start_date"))).alias("oldest_waiting"),
        count_if(is_answered & ~is_due).alias("n_answered_not_due"),
    )


def find_duplicate_titles(petitions: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Summarize each title that was posted more than once, ignoring case and whitespace."""
    return (
        petitions.groupBy(
            text.join_tokens(text.tokens("title")).alias("title_key")
        ).agg(
            count("*").alias("n_posts"),
            count_if(bounds.keeps()).alias("n_kept"),
            F.max("votes").alias("max_votes"),
            F.min("article_id").alias("first_article_id"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
            count_distinct("start_date").alias("n_days"),
        )
        # Tie the empty-key filter to the count, as predicate pushdown would repeat tokenization.
        .filter(when(col("n_posts") > 1, col("title_key")) != "")
    )


def summarize_daily_activity(
    petitions: DataFrame,
    bounds: Bounds = Bounds(),
    baseline_days: int = BASELINE_DAYS,
    factor: int = FLOOD_FACTOR,
) -> DataFrame:
    """Return daily post counts and top titles, flagging spikes above the trailing baseline.

    ``is_flood`` is only true for days preceded by a full baseline window.
    """
    dated_df = petitions.filter(col("start_date").isNotNull())
    titled_posts = when(col("title").isNotNull(), col("n")).otherwise(0)
    daily_df = (
        dated_df.groupBy("start_date", "title")
        .agg(count("*").alias("n"), count_if(bounds.keeps()).alias("n_kept"))
        .groupBy("start_date")
        .agg(
            F.sum("n").alias("n_posts"),
            F.sum("n_kept").alias("n_kept"),
            count("title").alias("n_titles"),
            min_by("title", struct(-titled_posts, "title")).alias("top_title"),
            F.max(titled_posts).alias("top_posts"),
        )
    )
    day_number = unix_date("start_date")
    # An unpartitioned window is safe here: there is one row per day regardless of input size.
    date_window = Window.orderBy(day_number)
    trailing_posts = coalesce(
        F.sum("n_posts").over(date_window.rangeBetween(-baseline_days, -1)), lit(0)
    )
    has_baseline = day_number - F.min(day_number).over(date_window) >= baseline_days
    is_spike = col("n_posts") * baseline_days > factor * trailing_posts
    return daily_df.withColumns(
        {
            "baseline": trailing_posts / baseline_days,
            "is_flood": has_baseline & is_spike,
        }
    )
