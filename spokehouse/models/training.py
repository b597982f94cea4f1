"""Shared helpers for fitting, saving, scoring and evaluating supervised models."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
)

from spokehouse.operators.ranking import add_running_total
from spokehouse.session import cached

logger = logging.getLogger(__name__)

LinearEstimator = LogisticRegression | LinearRegression


def fit_and_score(
    estimator: LinearEstimator, train_df: DataFrame, scoring_df: DataFrame, path: str
) -> DataFrame:
    """Fit on ``features`` and ``label`` in ``train_df``, and add ``estimate`` to ``scoring_df``.

    The model is saved to ``path`` and reloaded for scoring, which verifies the saved copy. For a
    classifier, the estimate is the probability of label 1. If the training set is empty, no model
    is saved and the estimate defaults to 0.5 for classification or 0 for regression.
    """
    is_classifier = isinstance(estimator, LogisticRegression)
    with cached(train_df):
        if train_df.count() == 0:
            logger.warning("no training rows for %s; the estimates say nothing", path)
            return scoring_df.withColumn("estimate", lit(0.5 if is_classifier else 0.0))
        estimator.fit(train_df).write().overwrite().save(path)
    if is_classifier:
        predictions = LogisticRegressionModel.load(path).transform(scoring_df)
        return predictions.withColumn("estimate", vector_to_array("probability")[1])
    predictions = LinearRegressionModel.load(path).transform(scoring_df)
    return predictions.withColumnRenamed("prediction", "estimate")


def evaluate_classifier(
    predictions: DataFrame, outcome: Column, probability: Column
) -> DataFrame:
    """Return one row of AUC, Brier score and calibration metrics, ignoring null outcomes.

    The AUC is exact: rows are grouped by probability without binning, so only equal values tie.
    """
    label = outcome.cast("int")
    threshold_stats = (
        predictions.filter(outcome.isNotNull())
        .groupBy(probability.alias("step"))
        .agg(
            F.sum(label).cast("double").alias("positive"),
            F.sum(1 - label).cast("double").alias("negative"),
            F.sum(probability).alias("expected"),
            F.sum((probability - label) ** 2).alias("squared_error"),
        )
    )
    threshold_stats = add_running_total(
        threshold_stats, ["step"], "negative", "negative_so_far"
    )
    negatives_below = col("negative_so_far") - col("negative") / 2
    positives = F.sum("positive")
    negatives = F.sum("negative")
    n_rows = positives + negatives
    return threshold_stats.withColumn("wins", col("positive") * negatives_below).agg(
        coalesce(n_rows.cast("long"), lit(0)).alias("n_rows"),
        try_divide(F.sum("wins"), positives * negatives).alias("auc"),
        (F.sum("squared_error") / n_rows).alias("brier_score"),
        (F.sum("expected") / n_rows).alias("mean_probability"),
        (positives / n_rows).alias("positive_share"),
    )


def evaluate_regression(
    predictions: DataFrame, actual: Column, predicted: Column
) -> DataFrame:
    """Return one row of error metrics, ignoring rows where ``actual`` is null."""
    actual = actual.cast("double")
    error = predicted - actual
    return predictions.agg(
        count(actual).alias("n_rows"),
        sqrt(avg(error**2)).alias("rmse"),
        stddev_pop(actual).alias("rmse_of_best_constant"),
        avg(error).alias("bias"),
        try_divide(100 * F.sum(F.abs(error)), F.sum(actual)).alias(
            "absolute_error_pct"
        ),
    )
