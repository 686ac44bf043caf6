"""Tokenize titles, compute word cloud terms, and audit the stop list and blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size, trunc

from textlens.execution import repartition_small_scan
from textlens.functions import text
from textlens.operators import cloud, list_audits, word_lists
from textlens.plans.board_data import BoardData


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into lowercase tokens with their positions, including empty tokens."""
    titles_df = repartition_small_scan(BoardData(spark, data_dir).petitions)
    return titles_df.select(
        "article_id", posexplode(text.raw_tokens("title")).alias("pos", "token")
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each title and report its token counts before and after."""
    board = BoardData(spark, data_dir)
    tokens_df = repartition_small_scan(board.petitions).withColumn(
        "tokens", text.tokens("title")
    )
    cleaned_df = board.stop_list.remove_from(
        tokens_df.withColumn("n_tokens", size("tokens")), "tokens"
    )
    return cleaned_df.select(
        "article_id",
        "n_tokens",
        size("tokens").alias("n_clean"),
        text.join_tokens("tokens").alias("clean_text"),
    )


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text of each non-outlier title, used to extract classifier features."""
    board = BoardData(spark, data_dir)
    return _concat_tokens(word_lists.clean_tokens(board.titles, board.stop_list))


def flatten_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the cleaned tokens of non-outlier titles into rows, keeping duplicates."""
    board = BoardData(spark, data_dir)
    cleaned_df = word_lists.clean_tokens(board.titles, board.stop_list)
    return word_lists.flatten_tokens(cleaned_df, "article_id")


def token_length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned non-outlier titles without tokens over the word cloud's length limit."""
    board = BoardData(spark, data_dir)
    return _concat_tokens(board.cloud_filter.candidates(board.titles))


def substring_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter like :func:`token_length_filter`, also dropping tokens with a blocked substring."""
    board = BoardData(spark, data_dir)
    return _concat_tokens(board.cloud_filter.tokens(board.titles))


def _concat_tokens(df: DataFrame) -> DataFrame:
    clean_text_col = text.join_tokens("tokens").alias("clean_text")
    return df.select("article_id", size("tokens").alias("n_tokens"), clean_text_col)


def cloud_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word cloud tokens, excluding stop words and overlong or blocked tokens."""
    board = BoardData(spark, data_dir)
    return word_lists.flatten_tokens(
        board.cloud_filter.tokens(board.titles), "article_id"
    )


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent tokens in non-outlier titles, with ranks and weights."""
    board = BoardData(spark, data_dir)
    return cloud.leading_terms(
        cloud.count_tokens(board.cloud_filter.tokens(board.titles))
    )


def top_terms_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tokens per category and month, with their previous month's counts."""
    board = BoardData(spark, data_dir)
    dated_df = board.titles.filter(col("start_date").isNotNull())
    with_month_df = dated_df.withColumn("month_start", trunc("start_date", "month"))
    return cloud.get_monthly_top_terms(
        board.cloud_filter.tokens(with_month_df), "category"
    )


def cloud_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word cloud words, removing punctuation, possessives and numbers and merging plurals."""
    board = BoardData(spark, data_dir)
    return cloud.count_words(board.cloud_filter.words(board.titles))


def cloud_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word cloud's bigram collocations with their counts and collocation scores."""
    board = BoardData(spark, data_dir)
    return cloud.find_phrases(board.cloud_filter.words(board.titles))


def stopword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stop word's matches in non-outlier titles, including words with no matches."""
    board = BoardData(spark, data_dir)
    return list_audits.audit_stop_list(board.titles, board.stop_list)


def default_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches across all titles for each entry in the built-in default stop list."""
    titles_df = repartition_small_scan(BoardData(spark, data_dir).petitions)
    return list_audits.audit_stop_list(titles_df, word_lists.StopList.of(spark))


def blocklist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and distinct tokens each blocked substring removes from the word cloud."""
    board = BoardData(spark, data_dir)
    candidates_df = board.cloud_filter.candidates(board.titles)
    return list_audits.audit_blocklist(candidates_df, board.blocklist)


def blocklist_refinement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest generic words to block to keep the word cloud topical, and save the extended list."""
    board = BoardData(spark, data_dir, output_dir)
    suggestions_df = list_audits.suggest_fragments(
        board.cloud_filter.tokens(board.titles)
    )
    extended_df = board.blocklist.fragments().unionByName(
        suggestions_df.select("fragment")
    )
    board.store("blocked_fragments", extended_df.distinct())
    return suggestions_df
