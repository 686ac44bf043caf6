"""Feature extraction queries that build the classifier's n-grams, vocabulary and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from textlens.execution import repartition_small_scan
from textlens.operators import diagnostics, sketches
from textlens.operators.terms import explode_terms, with_words
from textlens.operators.vectors import Weighting
from textlens.operators.vocabulary import (
    compare_vocabularies,
    fit_vocabulary,
    preview_vocabulary,
)
from textlens.operators.word_lists import flatten_tokens
from textlens.plans.board_data import BoardData

# Each of these differs from the default weighting in one option.
ALTERNATIVE_WEIGHTINGS = {
    "weight_l1": Weighting(norm="l1"),
    "weight_smooth": Weighting(smooth_idf=True),
    "weight_sublinear": Weighting(sublinear_tf=True),
    "weight_no_idf": Weighting(use_idf=False),
}


def _fit_training_vocabulary(board: BoardData) -> DataFrame:
    return fit_vocabulary(board.split.train(board.words), n_docs=board.split.n_train)


def word_analyzer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words in each non-outlier petition's title, with their positions."""
    words_df = flatten_tokens(
        BoardData(spark, data_dir).words, "article_id", column="words"
    )
    return words_df.withColumnRenamed("token", "word")


def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unigrams, bigrams and trigrams in each non-outlier petition's title."""
    return explode_terms(BoardData(spark, data_dir).words, "article_id")


def vocabulary_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a 2,000-term vocabulary on the training titles and save it."""
    board = BoardData(spark, data_dir, output_dir)
    vocabulary_df = board.store("vocabulary", _fit_training_vocabulary(board))
    return vocabulary_df.select("term", "term_index", "cf", "df")


def vocabulary_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training vocabulary's size and its first ten terms."""
    return preview_vocabulary(_fit_training_vocabulary(BoardData(spark, data_dir)))


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unsmoothed and smoothed IDF of each vocabulary term."""
    return _fit_training_vocabulary(BoardData(spark, data_dir)).drop("cf")


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for each train and test title using the training vocabulary."""
    board = BoardData(spark, data_dir)
    counts_df = board.vectorizer.counts(board.labelled(board.words))
    entries_df = board.vectorizer.entries(counts_df, "counts", "article_id", "split")
    tf = col("value").cast("bigint").alias("tf")
    return entries_df.select("article_id", "term_index", "split", "term", tf)


def term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count of each vocabulary term in the training set."""
    board = BoardData(spark, data_dir)
    return diagnostics.compute_term_totals(
        board.split.train(board.words), board.vectorizer
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF vectors used as model input, one row per title and in-vocabulary term."""
    board = BoardData(spark, data_dir)
    entries_df = board.vectorizer.entries(
        board.vectors, "features", "article_id", "split"
    )
    weight = col("value").alias("weight")
    return entries_df.select("article_id", "term_index", "split", "term", weight)


def tfidf_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term weights with one column per alternative weighting scheme."""
    board = BoardData(spark, data_dir)
    return board.vectorizer.weights(board.words, ALTERNATIVE_WEIGHTINGS, "article_id")


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training vocabulary with one fitted on the test titles.

    Few terms keep their index, so a model must never score vectors from a refitted vocabulary.
    """
    board = BoardData(spark, data_dir)
    test_vocabulary_df = fit_vocabulary(
        board.split.test(board.words), n_docs=board.split.n_test
    )
    return compare_vocabularies(_fit_training_vocabulary(board), test_vocabulary_df)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training vocabulary's coverage of titles by split and month."""
    board = BoardData(spark, data_dir)
    words_df = board.labelled(board.words).withColumn(
        "month_start", trunc("start_date", "month")
    )
    return diagnostics.compute_vocabulary_coverage(
        words_df, board.vectorizer, ["split", "month_start"]
    )


def term_label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vocabulary term's association with above-average votes in the training set."""
    board = BoardData(spark, data_dir)
    train_df = board.labelled(board.split.train(board.words))
    return diagnostics.compute_label_association(train_df, board.vectorizer)


def long_text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary and IDF on a corpus of long documents."""
    board = BoardData(spark, data_dir)
    words_df = with_words(
        repartition_small_scan(board.table("documents")), board.stop_list, "text"
    )
    return fit_vocabulary(words_df, prune=True).select(
        "term", "term_index", "cf", "df", "idf"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate vocabulary terms that account for at least 0.05% of all term occurrences."""
    board = BoardData(spark, data_dir)
    words_df = with_words(repartition_small_scan(board.petitions), board.stop_list)
    return sketches.find_frequent_terms(explode_terms(words_df))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct term counts."""
    board = BoardData(spark, data_dir)
    dated_df = repartition_small_scan(
        board.petitions.filter(col("start_date").isNotNull())
    )
    with_month_df = dated_df.withColumn("month_start", trunc("start_date", "month"))
    terms_df = explode_terms(with_words(with_month_df, board.stop_list), "month_start")
    growth_df = sketches.estimate_term_growth(terms_df, "month_start")
    return growth_df.withColumnRenamed("distinct_in_period", "distinct_in_month")
