"""Train, validate and apply models on archived petition titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from textlens.execution import materialize, repartition_small_scan
from textlens.jobs import training
from textlens.jobs.upkeep import Archive
from textlens.models import validation
from textlens.models.common import predict
from textlens.models.comparison import compare_classifiers
from textlens.models.explanations import term_effects
from textlens.models.forest import ForestSettings, fit_forest
from textlens.models.linear import predict_log_votes, term_weights
from textlens.models.popularity import (
    ModelSettings,
    PopularityModel,
    require_nonempty_vocabulary,
)
from textlens.models.topics import describe_topics
from textlens.operators.evaluation import mean_accuracy_pct, sweep_thresholds
from textlens.operators.labels import (
    Bounds,
    label_above_mean,
    label_within_bounds,
    compute_mean_literal,
)
from textlens.operators.terms import with_words
from textlens.operators.vectors import Vectorizer, Weighting
from textlens.operators.vocabulary import VocabularySettings
from textlens.plans.board_data import BoardData
from textlens.sources.job_output import write_output_files

TUNED_VOCABULARY_SIZES = (500, 2000)
TUNED_DEPTHS = (10, 30)
FEATURE_SETTINGS = {
    "words": ModelSettings(
        VocabularySettings(max_words=1), weighting=Weighting(norm="l1", use_idf=False)
    ),
    "phrases": ModelSettings(
        VocabularySettings(min_words=2),
        weighting=Weighting(smooth_idf=True, sublinear_tf=True),
    ),
    "standard": ModelSettings(),
}


def _get_training_titles(board: BoardData) -> DataFrame:
    return board.labelled(board.split.train(board.titles))


def _vectorize_titles(
    board: BoardData, kept: DataFrame
) -> tuple[Vectorizer, DataFrame]:
    """Return a vectorizer fitted on the training split and the labelled vectors of ``kept``.

    Each title is tokenized once. Rows are repartitioned first to avoid skew, because an archive
    in posting order has all test rows in its last files.
    """
    titles_df = board.labelled(kept).select("article_id", "label", "title")
    words_df = materialize(
        with_words(titles_df.repartition("article_id"), board.stop_list).drop("title")
    )
    vectorizer = Vectorizer.fit(
        board.split.train(words_df), n_docs=board.split.n_train, prune=True
    )
    return require_nonempty_vocabulary(vectorizer), vectorizer.features(words_df).drop(
        "words"
    )


def _score_test_set(board: BoardData, settings: ForestSettings) -> DataFrame:
    _, vectors_df = _vectorize_titles(board, board.kept)
    forest = fit_forest(board.split.train(vectors_df), settings)
    return predict(forest, board.split.test(vectors_df))


def _save_model(board: BoardData, model: PopularityModel) -> str:
    return write_output_files(board.spark, model.save, board.output_dir, "model")


def train_and_save(board: BoardData) -> tuple[PopularityModel, str]:
    """Fit the popularity model on the training titles, save it, and return it with its path."""
    model = PopularityModel.fit(_get_training_titles(board), board.stop_list)
    return model, _save_model(board, model)


def forest_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the random forest, and rank terms by feature importance."""
    model, _ = train_and_save(BoardData(spark, data_dir, output_dir))
    return model.importances()


def forest_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the random forest, then write its scores for the full archive.

    Outliers are scored too, with split ``'outside'`` and a null label.
    """
    board = BoardData(spark, data_dir, output_dir)
    _, model_path = train_and_save(board)
    scored_df = PopularityModel.load(spark, model_path).score(
        repartition_small_scan(board.petitions)
    )
    split_col = (
        when(Bounds().keeps(), board.split.side()).otherwise("outside").alias("split")
    )
    label_col = label_within_bounds(board.petitions).alias("label")
    output_df = scored_df.select(
        "article_id", split_col, label_col, "probability", "predicted"
    )
    return board.store("scores", output_df)


def popularity_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the archive to the scored test set without writing any output."""
    board = BoardData(spark, data_dir)
    return training.popularity_pipeline(
        board.petitions, stop_list=board.stop_list
    ).drop("title")


def feature_settings_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with saved models trained on unigrams, longer n-grams and both."""
    board = BoardData(spark, data_dir, output_dir)
    return training.compare_settings(
        board.petitions, FEATURE_SETTINGS, board.output_dir, stop_list=board.stop_list
    )


def model_promotion_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the snapshots into the archive, retrain, and promote the better model."""
    board = BoardData(spark, data_dir, output_dir)
    registry = training.ModelRegistry(spark, board.output_dir)
    registry.install(board.petitions, board.stop_list, ModelSettings())
    archive = Archive(spark, f"{board.output_dir}/archive")
    archive.create(board.petitions)
    archive.apply(board.table("petition_snapshots"))
    return registry.challenge(archive.read())


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's effect on the random forest's predicted probability per test title."""
    board = BoardData(spark, data_dir)
    vectorizer, vectors_df = _vectorize_titles(board, board.kept)
    forest = fit_forest(board.split.train(vectors_df))
    return term_effects(forest, vectorizer, board.split.test(vectors_df))


def forest_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's test precision and recall per threshold, for threshold tuning."""
    board = BoardData(spark, data_dir)
    return sweep_thresholds(_score_test_set(board, ForestSettings()), "probability")


def class_weighted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set using balanced class weights to improve recall on popular petitions."""
    scored_df = _score_test_set(
        BoardData(spark, data_dir), ForestSettings(balanced=True)
    )
    return scored_df.select("article_id", "label", "probability", "predicted")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's accuracy on each of five folds of the training set."""
    board = BoardData(spark, data_dir)
    _, vectors_df = _vectorize_titles(board, board.split.train(board.kept))
    return validation.fold_scores(vectors_df)


def cv_mean_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cross-validation in one row: mean accuracy in percent, and min and max accuracy."""
    return cross_validate(spark, data_dir).agg(
        count("*").alias("n_folds"),
        mean_accuracy_pct().alias("mean_accuracy_pct"),
        F.min("accuracy").alias("min_accuracy"),
        F.max("accuracy").alias("max_accuracy"),
    )


def cross_validate_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for the training set, refitting the vocabulary per fold."""
    board = BoardData(spark, data_dir)
    scored_df = validation.predict_out_of_fold(
        _get_training_titles(board), board.stop_list
    )
    return scored_df.select(
        "article_id", "label", "fold", "n_known", "probability", "predicted"
    )


def forest_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune vocabulary size and tree depth on the training set only, and save the best model."""
    board = BoardData(spark, data_dir, output_dir)
    train_df = _get_training_titles(board)
    trials_df, best_model = validation.tune_hyperparameters(
        train_df, board.stop_list, TUNED_VOCABULARY_SIZES, TUNED_DEPTHS
    )
    _save_model(board, best_model)
    return trials_df


def quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest by quarter, retraining at the start of each quarter."""
    board = BoardData(spark, data_dir)
    return validation.backtest_by_quarter(board.titles, board.stop_list)


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest, naive Bayes, logistic regression and the majority-class baseline."""
    board = BoardData(spark, data_dir)
    _, vectors_df = _vectorize_titles(board, board.kept)
    # Materialize each split: every model reads both, and checkpoints lack predicate pushdown.
    train_df, test_df = map(
        materialize, (board.split.train(vectors_df), board.split.test(vectors_df))
    )
    return compare_classifiers(train_df, test_df)


def logistic_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's logistic regression coefficient; positive values favour popularity."""
    board = BoardData(spark, data_dir)
    return term_weights(board.split.train(board.vectors), board.vectorizer.vocabulary)


def vote_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the logarithm of each test petition's votes from its title."""
    board = BoardData(spark, data_dir)
    scored_df = predict_log_votes(
        board.split.train(board.vectors), board.split.test(board.vectors)
    )
    return scored_df.select(
        "article_id", "log_votes", "baseline", "predicted_log_votes"
    )


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 topics on non-outlier titles and return their top terms, sizes and vote statistics."""
    board = BoardData(spark, data_dir)
    return describe_topics(
        label_above_mean(board.words, mean=compute_mean_literal(board.kept, "votes"))
    )
