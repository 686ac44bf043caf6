"""Model validation: cross-validation, hyperparameter tuning and backtesting.

Each routine fits independent models in parallel. Titles are tokenized only once.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from textlens.execution import (
    cached,
    run_in_parallel,
    create_local_dataframe,
    materialize,
)
from textlens.functions.columns import literal
from textlens.models.common import Learner, predict
from textlens.models.forest import fit_forest
from textlens.models.popularity import (
    EmptyVocabularyError,
    ModelSettings,
    PopularityModel,
)
from textlens.operators.evaluation import (
    accuracy,
    mean_accuracy_pct,
    compute_auc_and_brier,
)
from textlens.operators.labels import label_above_mean
from textlens.operators.splits import (
    FOLDS,
    assign_folds,
    split_by_quarter,
    split_in_order,
)
from textlens.operators.terms import materialize_words
from textlens.operators.vocabulary import (
    Vocabulary,
    fit_fold_vocabularies,
    fit_vocabulary,
)
from textlens.operators.word_lists import StopList


def fold_scores(
    vectors_df: DataFrame,
    fit: Learner = fit_forest,
    folds: int = FOLDS,
    seed: int = 0,
    key: str = "article_id",
) -> DataFrame:
    """Run k-fold cross-validation and return the per-fold and mean accuracy.

    The vectors were fitted before the split, so held-out titles leak slightly into the vocabulary.
    :func:`predict_out_of_fold` avoids this leakage.
    """
    folds_df = assign_folds(
        materialize(vectors_df.select(key, "features", "label")), key, folds, seed
    )
    n_rows = _count_rows_for_folds(folds_df, folds)

    def score_fold(fold: int) -> tuple:
        model = fit(folds_df.filter(col("fold") != fold))
        metrics = accuracy(predict(model, folds_df.filter(col("fold") == fold))).first()
        return fold, n_rows - metrics.n_scored, metrics.n_scored, metrics.n_correct

    counts = run_in_parallel(folds_df.sparkSession, score_fold, range(folds))
    schema = "fold int, n_fit bigint, n_held bigint, n_correct bigint"
    scores_df = create_local_dataframe(folds_df.sparkSession, counts, schema)
    scores_df = scores_df.withColumn("accuracy", col("n_correct") / col("n_held"))
    return scores_df.withColumn(
        "mean_accuracy_pct", scores_df.agg(mean_accuracy_pct()).scalar()
    )


def predict_out_of_fold(
    train_df: DataFrame,
    stop_list: StopList,
    settings: ModelSettings = ModelSettings(),
    folds: int = FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Score each labelled title with a vocabulary, IDF and forest fitted on the other folds."""
    words_df = materialize_words(train_df, stop_list)
    _count_rows_for_folds(words_df, folds)
    folds_df = assign_folds(words_df, folds=folds, seed=seed)
    vocabularies = fit_fold_vocabularies(folds_df, folds, settings.vocabulary)

    def predict_fold(fold: int) -> DataFrame:
        fit_df = folds_df.filter(col("fold") != fold)
        vocabulary = Vocabulary.from_table(vocabularies[fold])
        model = PopularityModel.fit_words(
            fit_df, stop_list, settings, vocabulary=vocabulary
        )
        return model.score_words(folds_df.filter(col("fold") == fold)).drop(
            "words", "features"
        )

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(folds_df.sparkSession, predict_fold, range(folds)),
    )


def _count_rows_for_folds(df: DataFrame, folds: int) -> int:
    n_rows = df.count()
    if n_rows < folds:
        raise ValueError(
            f"{folds} folds need at least {folds} training rows, not {n_rows}"
        )
    return n_rows


def tune_hyperparameters(
    train_df: DataFrame,
    stop_list: StopList,
    vocabulary_sizes: Sequence[int],
    depths: Sequence[int],
    settings: ModelSettings = ModelSettings(),
) -> tuple[DataFrame, PopularityModel]:
    """Grid search over vocabulary size and tree depth, validating on the latest training rows.

    Returns the trial results and the most accurate model. Ties go to the smallest model.
    """
    words_df = materialize_words(train_df, stop_list)
    split = split_in_order(words_df)
    vocabulary_settings = replace(
        settings.vocabulary, max_features=max(vocabulary_sizes)
    )
    vocabulary = Vocabulary.from_table(
        fit_vocabulary(split.train(words_df), vocabulary_settings, split.n_train)
    )

    def run_trial(params: tuple[int, int]) -> tuple[PopularityModel, int]:
        size, depth = params
        trial_settings = replace(
            settings,
            vocabulary=replace(settings.vocabulary, max_features=size),
            forest=replace(settings.forest, max_depth=depth),
        )
        model = PopularityModel.fit_words(
            split.train(words_df),
            stop_list,
            trial_settings,
            vocabulary=vocabulary.commonest(size),
        )
        return (
            model,
            accuracy(model.score_words(split.test(words_df))).first().n_correct,
        )

    param_grid = sorted(product(vocabulary_sizes, depths))
    trials = run_in_parallel(train_df.sparkSession, run_trial, param_grid)
    best_model, _ = max(trials, key=lambda trial: trial[1])
    rows = [
        (*params, len(model.vectorizer.vocabulary), split.n_train, split.n_test)
        + (n_correct, n_correct / split.n_test, model is best_model)
        for params, (model, n_correct) in zip(param_grid, trials)
    ]
    schema = (
        "max_features int, max_depth int, vocabulary_size int, n_fit bigint, n_valid bigint, "
        "n_correct bigint, accuracy double, is_best boolean"
    )
    return create_local_dataframe(train_df.sparkSession, rows, schema), best_model


def backtest_by_quarter(
    petitions: DataFrame, stop_list: StopList, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Run an expanding-window backtest: test on each quarter after training on all earlier data.

    The mean used as the label threshold also comes only from earlier data. Metrics are null for
    quarters whose training data yields an empty vocabulary.
    """
    words_df = materialize_words(petitions, stop_list)
    quarters = split_by_quarter(words_df, "start_date")

    def evaluate_quarter(start: datetime.date) -> tuple:
        history_df = words_df.filter(col("start_date") < literal(start))
        n_train, mean_votes = history_df.agg(count("*"), avg("votes")).first()
        train_df, test_df = (
            label_above_mean(df, mean=lit(mean_votes))
            for df in (history_df, quarters[start])
        )
        n_test, positives = test_df.agg(count("*"), F.sum("label")).first()
        quarter_stats = (start, n_train, n_test, mean_votes, positives)
        try:
            model = PopularityModel.fit_words(train_df, stop_list, settings)
        except EmptyVocabularyError:
            return *quarter_stats, None, None, None
        with cached(
            model.score_words(test_df).select("label", "probability", "predicted")
        ) as scored_df:
            n_correct = accuracy(scored_df).first().n_correct
            auc = compute_auc_and_brier(scored_df, "probability").first().auc
        return *quarter_stats, n_correct, n_correct / n_test, auc

    schema = (
        "quarter_start date, n_train bigint, n_test bigint, votes_mean double, positives bigint, "
        "n_correct bigint, accuracy double, auc double"
    )
    spark = petitions.sparkSession
    return create_local_dataframe(
        spark, run_in_parallel(spark, evaluate_quarter, list(quarters)[1:]), schema
    )
