"""Booking-level models for cancellation risk and expected nightly price.

Both train on arrivals through a cutoff year and score later arrivals. Each writes ``model``,
``scores`` and ``quality`` to its target directory. Feature hashing avoids collecting a category
vocabulary and needs no special handling for null or unseen values.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat_ws, count, floor, greatest, lit, when

from spokehouse.hotel import stays
from spokehouse.models.training import (
    LinearEstimator,
    evaluate_classifier,
    fit_and_score,
    evaluate_regression,
)
from spokehouse.sources.parquet import materialize, write_table

N_FEATURES = 1 << 14

# Upper bound for each input, so that a data entry error cannot dominate the fit. Larger values are
# clipped; no booking is dropped. Override with the ``limits`` argument of either model.
FEATURE_CAPS = {
    "avg_room_price": 1_000,
    "lead_time": 730,
    "n_adults": 4,
    "n_children": 3,
    "special_requests": 4,
    "car_parking_space": 1,
    "repeated_guest": 1,
    "previous_cancellations": 2,
    "previous_bookings_not_canceled": 3,
}

FeatureCaps = Mapping[str, int]


def cancellation_model(
    bookings: DataFrame,
    target: str,
    *,
    learn_through: int = 2017,
    limits: FeatureCaps = FEATURE_CAPS,
) -> DataFrame:
    """Predict ``p_cancel`` for arrivals after ``learn_through`` using logistic regression."""
    features = {
        **_common_features(limits),
        "price": floor(_clip_feature("avg_room_price", limits).cast("double") / 25),
        "cancelled_before": _categorical_feature("previous_cancellations", limits),
        "stayed_before": _categorical_feature("previous_bookings_not_canceled", limits),
    }
    label = when(stays.has_known_status(), stays.is_cancelled())
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    predictions_df = _train_and_score(
        bookings, features, label, estimator, learn_through, target
    )

    scores_df = predictions_df.select(
        "booking_id", "status", col("estimate").alias("p_cancel")
    )
    scores_df = write_table(scores_df, f"{target}/scores")
    write_table(
        evaluate_classifier(scores_df, label, col("p_cancel")), f"{target}/quality"
    )
    return scores_df


def room_price_model(
    bookings: DataFrame,
    target: str,
    *,
    learn_through: int = 2017,
    limits: FeatureCaps = FEATURE_CAPS,
) -> DataFrame:
    """Compute ``predicted_price`` for arrivals after ``learn_through`` using linear regression.

    Uses feature crosses because season and segment have a multiplicative effect on room price.
    """
    features = {
        **_common_features(limits),
        "room_in_segment": concat_ws("/", "room_type", "market_segment"),
        "room_in_month": concat_ws("/", "room_type", "arrival_month"),
        "segment_in_month": concat_ws("/", "market_segment", "arrival_month"),
    }
    price = col("avg_room_price")
    estimator = LinearRegression(solver="l-bfgs", regParam=0.1, tol=1e-3)
    predictions_df = _train_and_score(
        bookings, features, price, estimator, learn_through, target
    )

    predicted_price = greatest("estimate", lit(0.0)).alias("predicted_price")
    scores_df = write_table(
        predictions_df.select("booking_id", price, predicted_price), f"{target}/scores"
    )
    write_table(
        evaluate_regression(scores_df, price, col("predicted_price")),
        f"{target}/quality",
    )
    return scores_df


def _train_and_score(
    bookings: DataFrame,
    features: dict[str, Column],
    label: Column,
    estimator: LinearEstimator,
    learn_through: int,
    target: str,
) -> DataFrame:
    """Train on arrivals up to and including ``learn_through`` and score later arrivals.

    All features have low cardinality, so many bookings share a feature vector. These are aggregated
    into weighted rows, so the optimizer iterates over those instead of every booking.
    """
    features_df = bookings.withColumns({**features, "label": label.cast("double")})
    is_train = col("arrival_year") <= learn_through
    labelled_df = features_df.filter(is_train).dropna(subset="label")
    weight = count("*").alias("weight")
    if isinstance(estimator, LogisticRegression):
        weighted_df = labelled_df.groupBy(*features, "label").agg(weight)
    else:
        weighted_df = labelled_df.groupBy(*features).agg(
            weight, avg("label").alias("label")
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=N_FEATURES
    )
    train_df = hasher.transform(materialize(weighted_df, "training")).drop(*features)
    test_df = hasher.transform(features_df.filter(~is_train).drop("label"))
    return fit_and_score(
        estimator.setWeightCol("weight"), train_df, test_df, f"{target}/model"
    )


def _common_features(limits: FeatureCaps) -> dict[str, Column]:
    return {
        "room": col("room_type"),
        "segment": col("market_segment"),
        "meals": col("meal_plan"),
        "month": col("arrival_month").cast("string"),
        "lead_weeks": floor(_clip_feature("lead_time", limits) / 7),
        "adults": _categorical_feature("n_adults", limits),
        "children": _categorical_feature("n_children", limits),
        "requests": _categorical_feature("special_requests", limits),
        "parking": _categorical_feature("car_parking_space", limits),
        "returning": _categorical_feature("repeated_guest", limits),
    }


def _clip_feature(name: str, limits: FeatureCaps) -> Column:
    """Clip a column to between 0 and its upper bound, if it has one. Nulls are preserved."""
    value, upper_bound = col(name), limits.get(name)
    return when(value < 0, 0).when(value > upper_bound, upper_bound).otherwise(value)


def _categorical_feature(name: str, limits: FeatureCaps) -> Column:
    return _clip_feature(name, limits).cast("string")
