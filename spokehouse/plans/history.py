"""SCD Type 2 customer history and point-in-time lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnull,
    lag,
    row_number,
    struct,
    when,
)

from spokehouse.operators.skew import lookup
from spokehouse.operators.stacking import union_by_name
from spokehouse.operators.versions import (
    daily_versions,
    holds_on,
    latest_lines,
    with_valid_to,
)
from spokehouse.quality.conform import validate_lines
from spokehouse.schemas import CUSTOMER, ORDERS
from spokehouse.sources.keyed_table import KeyedTable
from spokehouse.sources.parquet import materialize

TRACKED_COLUMNS = ["address", "postcode", "job_industry_category", "wealth_segment"]


def update_customer_history(
    stored: DataFrame, feed: DataFrame, target: str
) -> DataFrame:
    """Merge the feed into the SCD Type 2 table ``<target>/customer_history`` and return it.

    A new history is seeded from the ``stored`` customers, whose versions have a null
    ``valid_from``. A customer's last valid record of a day opens a new version if a tracked column
    changed. ``valid_to`` is exclusive, and null for the current version.

    Only customers in the feed are rewritten. Apply deliveries in date order, whole days at a time;
    reapplying them is idempotent.
    """
    updates = daily_versions(validate_lines(feed, CUSTOMER).valid, "customer_id")
    initial_history = _drop_unchanged_versions(union_by_name([stored, updates]))
    path = f"{target}/customer_history"
    history = KeyedTable(
        stored.sparkSession, path, initial_history.schema, "customer_id"
    )
    if not history.exists():
        keys = union_by_name(df.select("customer_id") for df in (stored, feed))
        history.replace(initial_history, keys_like=keys)
        return history.read()

    updates = materialize(
        updates.select("customer_id", "valid_from", *TRACKED_COLUMNS), "observed"
    )
    existing = history.read_keys(updates).join(
        updates, ["customer_id", "valid_from"], "left_anti"
    )
    history.upsert(_drop_unchanged_versions(union_by_name([existing, updates])))
    return history.read()


def orders_with_segment_as_of(
    stored: DataFrame, customer_feed: DataFrame, order_feed: DataFrame
) -> DataFrame:
    """Join each order in the feed to its customer's segment and state as of the order date.

    ``known_from`` is ``feed`` if a valid customer record had arrived by then, ``stored`` if the
    values come from the stored customers (as they do for undated orders), and ``none`` otherwise.
    """
    feed_versions = daily_versions(
        validate_lines(customer_feed, CUSTOMER).valid, "customer_id"
    )
    customer_versions = with_valid_to(
        union_by_name([stored, feed_versions]), "customer_id"
    ).select(
        "customer_id",
        "valid_from",
        "valid_to",
        "wealth_segment",
        "state",
        when(isnull("valid_from"), "stored").otherwise("feed").alias("known_from"),
    )
    orders = latest_lines(validate_lines(order_feed, ORDERS).valid, "order_id")
    return (
        lookup(
            orders.select("order_id", "customer_id", "order_date"),
            customer_versions,
            "customer_id",
            "left",
            spread_by="order_id",
            where=holds_on(col("order_date")),
            keys_from=order_feed,
        )
        .drop("valid_from", "valid_to")
        .fillna({"known_from": "none"})
    )


def _drop_unchanged_versions(df: DataFrame) -> DataFrame:
    """Keep only versions that change a tracked column. Expects at most one per customer and day."""
    window = Window.partitionBy("customer_id").orderBy(asc_nulls_first("valid_from"))
    tracked_values = struct(*TRACKED_COLUMNS)
    changes = (
        df.withColumn(
            "is_repeat", tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter(~col("is_repeat"))
        .withColumn("version_no", row_number().over(window))
    )
    versions = with_valid_to(changes, "customer_id")
    return versions.select(
        "customer_id", "version_no", "valid_from", "valid_to", *TRACKED_COLUMNS
    )
