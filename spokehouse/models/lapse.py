"""Churn model predicting which customers will place no approved order in the coming months."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from spokehouse.models.training import evaluate_classifier, fit_and_score
from spokehouse.periods import Period
from spokehouse.retail import sales
from spokehouse.sources.datasets import Shop
from spokehouse.sources.parquet import materialize, write_table

SECOND_HALF_OF_2018 = Period(date(2018, 7, 1), date(2018, 12, 31))


def customer_lapse_model(
    shop: Shop, target: str, *, horizon: Period = SECOND_HALF_OF_2018
) -> DataFrame:
    """Return ``p_lapse`` and the ``lapsed`` label for customers who ordered before ``horizon``.

    The model trains on the period of equal length just before the horizon, so orders in the horizon
    cannot leak into training. Writes ``model``, ``scores`` and ``quality`` to ``target``.
    """
    orders = sales.filter_attributed_orders(shop.orders)
    estimator = LogisticRegression(family="binomial", regParam=1e-2, tol=1e-4)
    train_df = _build_customer_features(orders, horizon.preceding()).select(
        "features", "label"
    )
    test_df = _build_customer_features(orders, horizon)
    predictions_df = fit_and_score(
        estimator, materialize(train_df, "training"), test_df, f"{target}/model"
    )

    scores_df = predictions_df.select(
        "customer_id", "lapsed", col("estimate").alias("p_lapse")
    )
    scores_df = write_table(scores_df, f"{target}/scores")
    write_table(
        evaluate_classifier(scores_df, col("lapsed"), col("p_lapse")),
        f"{target}/quality",
    )
    return scores_df


def _build_customer_features(orders: DataFrame, horizon: Period) -> DataFrame:
    """Build one row per customer, with features from before ``horizon`` and a label from it."""
    days_before = datediff(lit(horizon.first), "order_date")
    order_age = when(days_before > 0, days_before)
    return (
        orders.groupBy("customer_id")
        .agg(
            F.min(order_age).alias("since_last"),
            F.max(order_age).alias("since_first"),
            count(order_age).alias("n_orders"),
            count_if(order_age <= 90).alias("n_last_quarter"),
            count_if(order_age <= 180).alias("n_last_half"),
            (~bool_or(horizon.holds("order_date"))).alias("lapsed"),
        )
        .filter(col("n_orders") > 0)
        .withColumns(
            {"features": _build_feature_vector(), "label": col("lapsed").cast("double")}
        )
    )


def _build_feature_vector() -> Column:
    since_last, since_first, n_orders = map(
        col, ("since_last", "since_first", "n_orders")
    )
    # Add 30 days to the active span so that single-order customers have a finite order rate.
    orders_missed = since_last * n_orders / (since_first - since_last + 30)
    feature_cols = [
        since_last,
        since_first,
        n_orders,
        "n_last_quarter",
        "n_last_half",
        orders_missed,
    ]
    return array_to_vector(array(*map(log1p, feature_cols)))
