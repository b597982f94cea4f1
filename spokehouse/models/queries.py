"""Entry points that train each model on exported data and write to a new temporary directory."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.numbers import cast_decimals_to_double
from spokehouse.models import bookings, forecast, lapse, recommendations, segments
from spokehouse.sources.datasets import read_bookings, read_shop
from spokehouse.sources.folders import create_temp_folder


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of bookings from 2018 on, training on earlier ones."""
    output_dir = create_temp_folder(spark, "cancellation_model")
    return bookings.cancellation_model(read_bookings(spark, data_dir), output_dir)


def room_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the nightly price of bookings from 2018 on, training on earlier ones."""
    output_dir = create_temp_folder(spark, "room_price_model")
    return cast_decimals_to_double(
        bookings.room_price_model(read_bookings(spark, data_dir), output_dir)
    )


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual guest counts for each day of the last quarter of 2018."""
    output_dir = create_temp_folder(spark, "occupancy_forecast")
    return forecast.occupancy_forecast(read_bookings(spark, data_dir), output_dir)


def customer_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of placing no order in the second half of 2018."""
    output_dir = create_temp_folder(spark, "customer_lapse_model")
    return lapse.customer_lapse_model(read_shop(spark, data_dir), output_dir)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by purchasing behavior."""
    output_dir = create_temp_folder(spark, "customer_segments")
    return cast_decimals_to_double(
        segments.customer_segments(read_shop(spark, data_dir), output_dir)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten products for each customer, excluding those already purchased."""
    output_dir = create_temp_folder(spark, "product_recommendations")
    return recommendations.product_recommendations(
        read_shop(spark, data_dir), output_dir
    )
