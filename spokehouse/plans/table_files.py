"""Load per-table CSV files into the four retail tables, enforcing types and key constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from spokehouse.functions.numbers import coalesce_zero
from spokehouse.operators.skew import lookup, with_measured_size
from spokehouse.operators.stacking import union_by_name
from spokehouse.plans.warehouse import Warehouse, by_table_name
from spokehouse.quality.conform import CheckedLines, validate_all_feeds
from spokehouse.quality.foreign_keys import judge_orphans
from spokehouse.schemas import (
    LINE_METADATA_COLUMNS,
    MONEY,
    RETAIL_TABLES,
    TEXT,
    RetailTable,
)
from spokehouse.session import map_concurrently, run_concurrently
from spokehouse.sources.feed_files import read_table_files
from spokehouse.sources.parquet import StagingArea, write_table

CONFLICT = "conflict"

_METRIC_COLUMNS = "n_read n_invalid n_conflict n_repeat n_orphan n_loaded text_length money_total".split()


def load_table_files(
    spark: SparkSession, source: str, target: str, sep: str = ","
) -> DataFrame:
    """Overwrite the four tables in ``target`` with the files under ``<source>/<table name>``.

    The files carry no version ordering, so each record gets the first outcome that applies:
    *invalid* if it fails field validation, *conflict* if the valid records for its key differ in
    any value, *repeat* if it is an exact duplicate of the record kept for its key, *orphan* if it
    references a parent that was not loaded, and *loaded* otherwise.

    Invalid, conflicting and orphan records go to ``quarantine/<table>`` with a reason. The result
    depends only on the input files, so an interrupted load can be safely rerun. Returns the counts
    per table, plus the total text length and monetary amount of the written table as control
    totals. These metrics are also written to ``load_report``.
    """
    warehouse = Warehouse(spark, target)
    with StagingArea() as staging:
        validated = validate_all_feeds(
            spark, read_table_files(spark, source, sep), staging.store
        )
        flagged = map_concurrently(
            spark, lambda table: _flag_conflicts(validated[table]), RETAIL_TABLES
        )
        fk_checked = judge_orphans(
            flagged, choose=lambda records: records.valid.distinct()
        )

        def publish(table: RetailTable) -> DataFrame:
            return _publish_table(
                warehouse, flagged[table], staging.store(fk_checked[table], table.name)
            )

        report = by_table_name(map_concurrently(spark, publish, RETAIL_TABLES))
        return write_table(report, f"{target}/load_report")


def _flag_conflicts(validated: CheckedLines) -> CheckedLines:
    """Reject all valid records whose key has more than one distinct version.

    Exact duplicates are collapsed before the shuffle.
    """
    table = validated.table
    version_counts = (
        validated.valid.distinct()
        .groupBy(table.key)
        .agg(count("*").alias("n_versions"))
    )
    conflicting_keys = with_measured_size(version_counts.filter(col("n_versions") > 1))
    joined = lookup(
        validated.rows,
        conflicting_keys,
        table.key,
        "left",
        spread_by=struct(*table.columns),
    )
    is_conflict = isnull("reason") & isnotnull("n_versions")
    return CheckedLines(table, joined).refusing(is_conflict, f"{table.key}: {CONFLICT}")


def _publish_table(
    warehouse: Warehouse, validated: CheckedLines, fk_checked: DataFrame
) -> DataFrame:
    """Write one table and its quarantined records, and return its load metrics."""
    table = validated.table
    is_rejected = isnotnull("reason")
    rejected = validated.quarantine(fk_checked.filter(is_rejected)).drop(
        *LINE_METADATA_COLUMNS
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(table).replace(fk_checked.filter(~is_rejected)),
        lambda: write_table(rejected, f"{warehouse.folder}/quarantine/{table.name}"),
    )

    def select_metrics(df: DataFrame, **metrics: Column | int) -> DataFrame:
        return df.select(*(lit(value).alias(name) for name, value in metrics.items()))

    is_conflict = col("reason").endswith(CONFLICT)
    input_metrics = select_metrics(
        validated.rows,
        n_read=1,
        n_invalid=when(~is_conflict, 1),
        n_conflict=when(is_conflict, 1),
        n_repeat=when(~is_rejected, 1),
    )
    key_metrics = select_metrics(fk_checked, n_repeat=-1, n_orphan=when(is_rejected, 1))
    output_metrics = select_metrics(
        warehouse.table(table).read(),
        n_loaded=1,
        text_length=sum(
            coalesce_zero(length(f.name)) for f in table.fields if f.type == TEXT
        ),
        money_total=sum(coalesce_zero(f.name) for f in table.fields if f.type == MONEY),
    )
    return union_by_name([input_metrics, key_metrics, output_metrics]).agg(
        *(coalesce_zero(F.sum(c)).alias(c) for c in _METRIC_COLUMNS)
    )
