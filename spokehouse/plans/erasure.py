"""Erase customers from the stored tables and archived feeds while preserving sales data.

Customer rows are deleted. Their orders are kept with a null ``customer_id``, which preserves
referential integrity and all totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from spokehouse.operators.skew import lookup
from spokehouse.operators.stacking import union_with_label
from spokehouse.schemas import CUSTOMER, ORDERS, RetailTable
from spokehouse.session import map_concurrently
from spokehouse.sources.datasets import MissingTableError, Shop
from spokehouse.sources.keyed_table import KeyedTable
from spokehouse.sources.parquet import StagingArea, write_table


def initialize_tables(
    spark: SparkSession, stored: Shop, feeds: Shop, target: str
) -> None:
    """Copy customers, orders and their feeds to ``target``, skipping tables that already exist."""
    sources = {table.export_name: stored[table] for table in (CUSTOMER, ORDERS)}
    sources |= {table.feed_name: feeds[table] for table in (CUSTOMER, ORDERS)}
    tables = _get_keyed_tables(spark, target, CUSTOMER) | _get_keyed_tables(
        spark, target, ORDERS
    )
    map_concurrently(spark, lambda name: tables[name].create(sources[name]), tables)


def erase_customers(
    spark: SparkSession, target: str, customer_ids: DataFrame
) -> DataFrame:
    """Erase each given ``customer_id`` from the four tables created by :func:`initialize_tables`.

    Only the affected ID ranges are rewritten, and their old files are removed. Orders are
    processed first, so an interrupted run leaves no orphaned orders and can be completed by
    rerunning the job. Returns the counts per table, which are also written to ``erasure_report``.
    """
    orders = _get_keyed_tables(spark, target, ORDERS)
    customers = _get_keyed_tables(spark, target, CUSTOMER)
    tables = orders | customers
    if missing := [name for name, table in tables.items() if not table.exists()]:
        raise MissingTableError(f"{target} lacks {missing}")

    def erase_from_table(name: str) -> DataFrame:
        table = tables[name]
        is_order_table = name in orders
        df = table.read()
        matched = lookup(
            df, ids_to_erase, "customer_id", "left_semi", spread_by=table.key
        )
        n_before, n_matched = df.count(), matched.count()
        if is_order_table:
            table.upsert(matched.withColumn("customer_id", lit(None).cast("long")))
        else:
            table.delete(matched.select(table.key))
        return table.read().agg(
            lit(n_before).cast("long").alias("n_before"),
            lit(0 if is_order_table else n_matched).cast("long").alias("n_deleted"),
            lit(n_matched if is_order_table else 0).cast("long").alias("n_detached"),
            count("*").alias("n_after"),
            count_if(isnull("customer_id")).alias("n_null_customer"),
        )

    with StagingArea() as staging:
        ids_to_erase = staging.store(
            customer_ids.select("customer_id").dropna().distinct(), "erased"
        )
        counts = map_concurrently(spark, erase_from_table, orders) | map_concurrently(
            spark, erase_from_table, customers
        )
    return write_table(
        union_with_label(counts, "table_name"), f"{target}/erasure_report"
    )


def _get_keyed_tables(
    spark: SparkSession, target: str, table: RetailTable
) -> dict[str, KeyedTable]:
    """Return a retail table's stored table and feed archive, keyed by their names in ``target``."""
    export_name = table.export_name
    feed_name = table.feed_name
    return {
        export_name: KeyedTable(
            spark, f"{target}/{export_name}", table.schema, table.key
        ),
        feed_name: KeyedTable(
            spark, f"{target}/{feed_name}", table.feed_schema, "line_id"
        ),
    }
