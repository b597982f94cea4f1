"""Create the four retail tables from a database export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from spokehouse.operators.keys import find_primary_key_violations
from spokehouse.operators.stacking import union_with_label
from spokehouse.plans.warehouse import Warehouse
from spokehouse.schemas import RETAIL_TABLES, RetailTable
from spokehouse.session import map_concurrently
from spokehouse.sources.datasets import Shop
from spokehouse.sources.folders import qualify_path


class PrimaryKeyError(ValueError):
    """Raised when an export contains a null or duplicate primary key."""


def create_tables(
    spark: SparkSession, export: Shop, location: str, database: str
) -> None:
    """Create and populate any of the four tables that are missing from ``location``.

    Tables are registered in the session catalog as ``<database>.<table>``, and the daily load and
    merge can use ``location`` as their target. Existing tables are left unchanged; partially
    loaded ones are reloaded. If primary key validation fails, no table is written.
    """
    location = qualify_path(spark, location)
    create_database(spark, database, location)
    warehouse = Warehouse(spark, location)
    missing = warehouse.absent_tables()
    map_concurrently(
        spark, lambda table: _validate_primary_key(export[table], table), missing
    )
    map_concurrently(
        spark, lambda table: warehouse.table(table).replace(export[table]), missing
    )

    for table in RETAIL_TABLES:
        name = f"{database}.{table.name}"
        if not spark.catalog.tableExists(name):
            path = warehouse.table(table).path
            options = {"recursiveFileLookup": "true"}
            spark.catalog.createTable(name, path, "parquet", table.schema, **options)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    if not database.isidentifier():
        raise ValueError(f"{database!r} is not a plain database name")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{path}}", path=location
    )


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the position, row count and null count of every column in the four tables."""
    tables = {
        t.name: _describe_columns(spark.table(f"{database}.{t.name}"))
        for t in RETAIL_TABLES
    }
    return union_with_label(tables, "table_name")


def _validate_primary_key(df: DataFrame, table: RetailTable) -> None:
    violation = find_primary_key_violations(df.select(table.key), table.key).first()
    if violation:
        raise PrimaryKeyError(
            f"{table.name}.{table.key} is {violation[table.key]} in {violation.n_rows} row(s)"
        )


def _describe_columns(df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_null"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
