"""Daily hotel occupancy forecasting."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    datediff,
    exp,
    least,
    lit,
    log,
    sin,
    weekday,
)

from spokehouse.hotel.occupancy import daily_guests
from spokehouse.models.training import evaluate_regression
from spokehouse.periods import Period
from spokehouse.sources.parquet import materialize, write_table

TRAINING_PERIOD = Period(date(2017, 1, 1), date(2018, 9, 30))
LAST_QUARTER_OF_2018 = Period(date(2018, 10, 1), date(2018, 12, 31))

YEARLY_HARMONICS = 2


def occupancy_forecast(
    bookings: DataFrame,
    target: str,
    *,
    learn_from: Period = TRAINING_PERIOD,
    horizon: Period = LAST_QUARTER_OF_2018,
    closure_share: float = 0.5,
    max_growth: float = 3.0,
) -> DataFrame:
    """Return ``forecast_guests`` and the actual ``total_guests`` for each day of ``horizon``.

    Fits a multiplicative model of trend, yearly seasonality and day-of-week effects to the daily
    guest counts in ``learn_from``. Days without guests do not reflect demand and are excluded; a
    second fit also excludes the low-occupancy days around them. Writes ``forecast`` and
    ``quality`` to ``target``.

    Args:
        closure_share: Days with less than this fraction of their fitted guest count are treated as
            part of a closure. Set to 0 to train on every day with at least one guest.
        max_growth: Caps forecasts at this multiple of the historical maximum, since a trend fitted
            to only a few days can diverge. Set to infinity to disable the cap.
    """
    if horizon.first <= learn_from.last:
        raise ValueError("the horizon must start after the last day learned from")
    daily_df = materialize(
        daily_guests(bookings, Period(learn_from.first, horizon.last)), "guests"
    )
    daily_df = daily_df.withColumns(
        {"features": _build_feature_vector(horizon.first), "label": log("total_guests")}
    )
    train_df = daily_df.filter(
        learn_from.holds("calendar_dt") & (col("total_guests") > 0)
    )
    horizon_df = daily_df.filter(horizon.holds("calendar_dt"))

    max_guests = train_df.agg(F.max("total_guests")).first()[0]
    if max_guests is None:
        horizon_df = horizon_df.withColumn("forecast_guests", lit(0.0))
    else:
        estimator = LinearRegression(solver="normal", regParam=1e-3)
        initial_fit_df = estimator.fit(train_df).transform(train_df)
        inliers_df = initial_fit_df.filter(
            col("total_guests") > closure_share * exp("prediction")
        )
        model = estimator.fit(inliers_df.drop("prediction"))
        capped_forecast = least(exp("prediction"), lit(max_growth * max_guests))
        horizon_df = model.transform(horizon_df).withColumn(
            "forecast_guests", capped_forecast
        )

    forecast_df = horizon_df.select("calendar_dt", "total_guests", "forecast_guests")
    forecast_df = write_table(forecast_df, f"{target}/forecast")
    metrics_df = evaluate_regression(
        forecast_df, col("total_guests"), col("forecast_guests")
    )
    write_table(metrics_df, f"{target}/quality")
    return forecast_df


def _build_feature_vector(origin: date) -> Column:
    years = datediff("calendar_dt", lit(origin)) / 365.25
    fourier_terms = [
        trig_fn(2 * math.pi * harmonic * years)
        for harmonic in range(1, YEARLY_HARMONICS + 1)
        for trig_fn in (sin, cos)
    ]
    weekday_dummies = [
        (weekday("calendar_dt") == day).cast("double") for day in range(1, 7)
    ]
    return array_to_vector(array(years, *fourier_terms, *weekday_dummies))
