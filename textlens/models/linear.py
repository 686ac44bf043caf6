"""Linear models on title vectors. Unlike the forest, they give each term a signed weight."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit, log

from textlens.execution import create_local_dataframe
from textlens.models.common import binary_label, repartition_for_training
from textlens.operators.vectors import NO_TERM
from textlens.operators.vocabulary import Vocabulary

# L2 regularization strength: scales the sum of squared term weights added to the mean loss.
WEIGHT_PENALTY = 0.0005

_MAX_ITERATIONS = 1000


def fit_logistic(
    vectors: DataFrame, penalty: float = WEIGHT_PENALTY, tolerance: float = 1e-7
) -> LogisticRegressionModel:
    """Minimize the mean logistic loss plus ``penalty`` times the sum of the squared weights.

    The L2 penalty applies to the weights of the unstandardized features, not to the intercept.
    """
    estimator = LogisticRegression(
        regParam=2 * penalty,
        standardization=False,
        tol=tolerance,
        maxIter=_MAX_ITERATIONS,
    )
    model = estimator.fit(
        repartition_for_training(vectors.select("features", binary_label()))
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"logistic regression did not converge in {_MAX_ITERATIONS} iterations"
        )
    return model


def term_weights(
    vectors: DataFrame, vocabulary: Vocabulary, penalty: float = WEIGHT_PENALTY
) -> DataFrame:
    """Return each term's logistic regression coefficient, with the intercept under ``NO_TERM``.

    The result is empty unless both classes are present, since the loss otherwise has no minimum.
    """
    rows = []
    if vectors.select("label").distinct().count() == 2:
        model = fit_logistic(vectors, penalty)
        weights = model.coefficients.toArray().tolist()
        rows.append((NO_TERM, None, model.intercept))
        rows.extend(
            zip(vocabulary.column("term_index"), vocabulary.column("term"), weights)
        )
    return create_local_dataframe(
        vectors.sparkSession, rows, "term_index int, term string, weight double"
    )


def predict_log_votes(
    train_df: DataFrame, test_df: DataFrame, penalty: float = WEIGHT_PENALTY
) -> DataFrame:
    """Fit a ridge regression and add ``log_votes`` and ``predicted_log_votes`` to the test set.

    Also adds the training mean as ``baseline``. The log transform keeps a few very large vote
    counts from dominating the fit.
    """
    train_df, test_df = (
        df.withColumn("log_votes", log("votes")) for df in (train_df, test_df)
    )
    baseline = train_df.agg(avg("log_votes")).first()[0]
    if baseline is None:
        raise ValueError("a regression needs at least one training row")
    estimator = LinearRegression(
        labelCol="log_votes",
        predictionCol="predicted_log_votes",
        regParam=2 * penalty,
        standardization=False,
        solver="l-bfgs",
    )
    model = estimator.fit(
        repartition_for_training(train_df.select("features", "log_votes"))
    )
    return model.transform(test_df.withColumn("baseline", lit(baseline)))
