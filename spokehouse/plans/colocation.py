"""Optional bucketed copies of orders and order lines, for frequently run reports."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.plans.create_tables import create_database
from spokehouse.schemas import ORDER_ITEMS, ORDERS, RetailTable
from spokehouse.session import map_concurrently
from spokehouse.sources.datasets import Shop
from spokehouse.sources.folders import qualify_path

_BUCKETED_TABLES = (ORDERS, ORDER_ITEMS)


def bucket_order_tables(
    spark: SparkSession, shop: Shop, location: str, database: str, n_buckets: int
) -> Shop:
    """Bucket orders and order lines by ``order_id`` and return a shop that reads those tables.

    Reports based on order amounts can then aggregate the lines without shuffling the largest
    table. Each bucket is read by one task, so choose ``n_buckets`` to give a few hundred megabytes
    per bucket, and use the unbucketed tables if a single order exceeds that size.
    """
    location = qualify_path(spark, location)
    create_database(spark, database, location)

    def write_bucketed(table: RetailTable) -> DataFrame:
        name = f"{table.name}_by_order"
        writer = shop[table].repartition(n_buckets, "order_id").write.mode("overwrite")
        writer = writer.bucketBy(n_buckets, "order_id").sortBy("order_id")
        writer.saveAsTable(f"{database}.{name}", "parquet", path=f"{location}/{name}")
        return spark.table(f"{database}.{name}")

    bucketed = map_concurrently(spark, write_bucketed, _BUCKETED_TABLES)
    return Shop(lambda table: bucketed[table] if table in bucketed else shop[table])
