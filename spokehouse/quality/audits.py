"""Read-only data quality audits to run before a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from spokehouse.functions.fields import trim_to_null
from spokehouse.functions.numbers import coalesce_zero
from spokehouse.operators.keys import find_primary_key_violations, find_orphans
from spokehouse.operators.stacking import union_by_name, union_with_label
from spokehouse.quality.conform import faults, is_invalid, with_typed_fields
from spokehouse.schemas import (
    BOOKINGS,
    RETAIL_TABLES_BY_NAME,
    RETAIL_TABLES,
    TEXT,
    RetailTable,
)
from spokehouse.sources.datasets import Shop


def find_field_errors(feed: DataFrame, table: RetailTable) -> DataFrame:
    """Return one row per invalid field in a feed, with the error reason and raw value."""
    invalid = with_typed_fields(feed, table).filter(is_invalid(table))
    errors = array(*[when(rule.applies, rule.as_struct()) for rule in faults(table)])
    return invalid.select("line_id", inline(array_compact(errors)))


def feed_rejects(feeds: Shop) -> DataFrame:
    """Return every field in the four feeds that violates its declared type or length."""
    errors_by_feed = {
        table.feed_name: find_field_errors(feeds[table], table)
        for table in RETAIL_TABLES
    }
    return union_with_label(errors_by_feed, "feed_name")


def feed_column_profile(feeds: Shop) -> DataFrame:
    """Profile each raw field per file date: missing count, exact distinct count and max length."""
    unpivoted = {
        table.feed_name: feeds[table].unpivot(
            "file_date",
            [field.name for field in table.raw_fields],
            "column_name",
            "value",
        )
        for table in RETAIL_TABLES
    }
    group_cols = ["feed_name", "file_date", "column_name"]
    return (
        union_with_label(unpivoted, "feed_name")
        .groupBy(*group_cols, trim_to_null("value").alias("text"))
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("n_lines"),
            coalesce_zero(F.sum(when(isnull("text"), col("count")))).alias("n_missing"),
            count("text").alias("n_distinct"),
            coalesce_zero(F.max(length("text"))).alias("max_length"),
        )
    )


def unreadable_booking_fields(raw_bookings: DataFrame) -> DataFrame:
    """Count the raw values in numeric booking columns that fail to cast.

    The load silently nulls these values and keeps the bookings, so this audit exposes the loss.
    """
    numeric_fields = [field for field in BOOKINGS.fields if field.type != TEXT]
    cast_failures = {
        f.name: when(col(f.name).try_cast(f.type).isNull(), col(f.name))
        for f in numeric_fields
    }
    return (
        raw_bookings.withColumns(cast_failures)
        .unpivot([], list(cast_failures), "column_name", "raw_value")
        .filter(isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("n_bookings"))
    )


def primary_key_violations(feeds: Shop, bookings: DataFrame) -> DataFrame:
    """Return null and duplicate primary keys in the feeds and bookings.

    An ``n_versions`` of 1 means the rows for that key are identical.
    """
    tables = {
        table.feed_name: feeds[table].select(*table.columns) for table in RETAIL_TABLES
    }
    tables[BOOKINGS.name] = bookings.select(*BOOKINGS.columns)

    def find_violations(df: DataFrame) -> DataFrame:
        key = df.columns[0]
        key_value = col(key).cast("string").alias("key_value")
        return find_primary_key_violations(df, key).select(
            key_value, "n_rows", "n_versions"
        )

    return union_with_label(
        {name: find_violations(df) for name, df in tables.items()}, "table_name"
    )


def foreign_key_violations(feeds: Shop, snapshot: Shop) -> DataFrame:
    """Return feed records, valid or not, whose parent ID is in neither snapshot nor feeds."""

    def get_parent_ids(parent: RetailTable) -> DataFrame:
        feed_ids = feeds[parent].select(parent.key).distinct()
        return snapshot[parent].select(parent.key).union(feed_ids)

    return union_by_name(
        find_orphans(
            feeds[child],
            get_parent_ids(RETAIL_TABLES_BY_NAME[fk.parent]),
            fk.name,
            "line_id",
        ).select(
            lit(child.feed_name).alias("feed_name"),
            "line_id",
            lit(fk.name).alias("column_name"),
            col(fk.name).alias("missing_id"),
        )
        for child in RETAIL_TABLES
        for fk in child.foreign_keys
    )


def find_postcode_conflicts(customers: DataFrame) -> DataFrame:
    """Return postcodes with more than one distinct non-null state, country or valuation."""
    columns_by_alias = {
        "n_states": "state",
        "n_countries": "country",
        "n_valuations": "property_valuation",
    }
    return (
        customers.dropna(subset="postcode")
        .groupBy("postcode")
        .agg(
            count("*").alias("n_customers"),
            *[
                count_distinct(column).alias(name)
                for name, column in columns_by_alias.items()
            ],
            F.min("customer_id").alias("first_customer_id"),
        )
        .filter(greatest(*columns_by_alias) > 1)
    )
