"""Normalize the order model into a snowflake schema: place, customer, product and transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spokehouse.functions.fields import matches
from spokehouse.operators.keys import (
    find_primary_key_violations,
    find_missing_parent_keys,
)
from spokehouse.operators.ranking import nth_per_group
from spokehouse.operators.skew import lookup
from spokehouse.operators.stacking import union_by_name
from spokehouse.quality.audits import find_postcode_conflicts
from spokehouse.retail import sales
from spokehouse.schemas import ORDERS, SNOWFLAKE_TABLES, Table
from spokehouse.session import map_concurrently, run_concurrently
from spokehouse.sources.datasets import Shop, get_loaded_table
from spokehouse.sources.parquet import write_table

SnowflakeTables = dict[str, DataFrame]


def normalize(spark: SparkSession, shop: Shop, target: str) -> SnowflakeTables:
    """Overwrite the four snowflake tables in ``target`` and return them keyed by name.

    The model assumes valid primary and foreign keys, and that a postcode determines its place.
    Violations are written to ``key_violations`` and ``postcode_conflicts``.
    """
    if get_loaded_table(spark, target, ORDERS).exists():
        raise ValueError(
            f"{target} holds the order model, whose tables would be overwritten"
        )
    tables = split(shop)
    written_tables = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{target}/{name}"), tables
    )
    conflicts = find_postcode_conflicts(_cast_postcode_to_numeric(shop.customers))
    run_concurrently(
        spark,
        lambda: write_table(
            find_key_violations(written_tables), f"{target}/key_violations"
        ),
        lambda: write_table(conflicts, f"{target}/postcode_conflicts"),
    )
    return written_tables


def split(shop: Shop) -> SnowflakeTables:
    """Build the four tables, cast to their declared types. Amounts that overflow become null.

    Each place takes its attributes from the customer with the lowest ID in that postcode. Each
    order line with a matching order becomes a transaction.
    """
    customers = _cast_postcode_to_numeric(shop.customers)
    first_customer_per_postcode = nth_per_group(
        customers.dropna(subset="postcode"), ["postcode"], ["customer_id"], 1
    )
    deceased = col("deceased_indicator")
    source_dfs = {
        "place": first_customer_per_postcode.withColumn(
            "property_valuation", F.round("property_valuation")
        ),
        "customer": customers.withColumn(
            "deceased_indicator", when(deceased.isin("Y", "N"), deceased == "Y")
        ),
        "product": shop.products,
        "transaction": sales.join_orders(shop.lines, shop.orders).withColumnsRenamed(
            {
                "order_item_id": "transaction_id",
                "order_date": "transaction_date",
                "item_list_price_at_sale": "list_price",
                "item_standard_cost_at_sale": "standard_cost",
            }
        ),
    }
    return {
        table.name: source_dfs[table.name].select(
            [
                col(field.name).try_cast(field.type).alias(field.name)
                for field in table.fields
            ]
        )
        for table in SNOWFLAKE_TABLES
    }


def find_key_violations(tables: SnowflakeTables) -> DataFrame:
    """Return each value that violates a primary or foreign key constraint, with its row count."""

    def format_violations(
        df: DataFrame, table: Table, column: str, constraint_type: str
    ) -> DataFrame:
        return df.select(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(constraint_type).alias("kind"),
            col(column).alias("key_value"),
            "n_rows",
        )

    violations = []
    for table in SNOWFLAKE_TABLES:
        table_df = tables[table.name]
        pk_violations = find_primary_key_violations(
            table_df.select(table.key), table.key
        )
        violations.append(
            format_violations(pk_violations, table, table.key, "primary_key")
        )
        for fk in table.foreign_keys:
            fk_violations = find_missing_parent_keys(
                table_df, tables[fk.parent], fk.name
            )
            violations.append(
                format_violations(fk_violations, table, fk.name, "foreign_key")
            )
    return union_by_name(violations)


def join_transactions_with_place(tables: SnowflakeTables) -> DataFrame:
    """Left-join each transaction to its customer's place; a missing customer or place gives nulls."""
    customer_places = tables["customer"].select("customer_id", "postcode")
    customer_places = lookup(
        customer_places, tables["place"], "postcode", "left", spread_by="customer_id"
    )
    joined = lookup(
        tables["transaction"],
        customer_places,
        "customer_id",
        "left",
        spread_by="transaction_id",
    )
    return joined.withColumn("transaction_date", col("transaction_date").cast("date"))


def _cast_postcode_to_numeric(customers: DataFrame) -> DataFrame:
    postcode = col("postcode")
    numeric_postcode = when(matches(postcode, "[0-9]{1,18}"), postcode.try_cast("long"))
    return customers.withColumn("postcode", numeric_postcode)
