"""The daily full load of four CSV feeds into typed tables with validated keys."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, isnotnull, lit

from spokehouse.plans.warehouse import Warehouse, by_table_name
from spokehouse.quality.conform import CheckedLines, validate_all_feeds
from spokehouse.quality.foreign_keys import judge_orphans
from spokehouse.schemas import RETAIL_TABLES, RetailTable
from spokehouse.session import map_concurrently, run_concurrently
from spokehouse.sources.feed_files import read_feed_files
from spokehouse.sources.parquet import StagingArea, write_table


def load_tables(
    spark: SparkSession, source: str, target: str, sep: str = ","
) -> DataFrame:
    """Overwrite the four tables in ``target`` with the contents of the feed files in ``source``.

    Each record has one outcome: *invalid* if it fails field validation, *superseded* if a later
    valid record has the same key, *orphan* if it references a parent that was not loaded, and
    *loaded* otherwise. Invalid and orphan records go to ``quarantine/<table>`` with their reason.

    All four feeds are validated before any table is modified, and the result depends only on the
    files, so an interrupted load can safely be rerun. Returns the counts per table, which are also
    written to ``load_report``.
    """
    warehouse = Warehouse(spark, target)
    with _CountingStagingArea() as staging:
        validated = validate_all_feeds(
            spark, read_feed_files(spark, source, sep), staging.store
        )
        fk_checked = judge_orphans(validated)

        def publish(table: RetailTable) -> DataFrame:
            staged_df = staging.store(fk_checked[table], table.name)
            n_read, n_invalid = staging.counts[validated[table].rows]
            n_keys, n_orphan = staging.counts[staged_df]
            outcome_counts = {
                "n_read": n_read,
                "n_invalid": n_invalid,
                "n_superseded": n_read - n_invalid - n_keys,
                "n_orphan": n_orphan,
            }
            return _publish_table(warehouse, validated[table], staged_df).agg(
                *(
                    lit(n).cast("long").alias(name)
                    for name, n in outcome_counts.items()
                ),
                count("*").alias("n_loaded"),
            )

        report = by_table_name(map_concurrently(spark, publish, RETAIL_TABLES))
        return write_table(report, f"{target}/load_report")


class _CountingStagingArea(StagingArea):
    """A staging area that tracks each table's total and rejected row counts in ``counts``.

    Rejected rows are those with a ``reason``. The counts are observed in the final stage of the
    write, where Spark counts a retried task only once.
    """

    def __init__(self) -> None:
        super().__init__()
        self.counts: dict[DataFrame, tuple[int, int]] = {}

    def store(self, df: DataFrame, label: str) -> DataFrame:
        observation = Observation()
        observed_df = df.observe(
            observation, count("*").alias("all"), count("reason").alias("refused")
        )
        staged_df = super().store(observed_df, label)
        self.counts[staged_df] = observation.get["all"], observation.get["refused"]
        return staged_df


def _publish_table(
    warehouse: Warehouse, validated: CheckedLines, fk_checked: DataFrame
) -> DataFrame:
    """Write one table and its quarantined records, and return the written table."""
    table = warehouse.table(validated.table)
    is_rejected = isnotnull("reason")
    run_concurrently(
        warehouse.spark,
        lambda: table.replace(fk_checked.filter(~is_rejected)),
        lambda: warehouse.quarantine(
            validated, fk_checked.filter(is_rejected), keep_other_days=False
        ),
    )
    return table.read()
