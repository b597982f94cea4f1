"""Idempotent Parquet writes: a repeated write overwrites rows instead of duplicating them."""

import logging
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from spokehouse.session import map_concurrently
from spokehouse.sources import folders

logger = logging.getLogger(__name__)

# Writes a DataFrame under a label and reads it back: ``materialize`` or ``StagingArea.store``.
MaterializeFn = Callable[[DataFrame, str], DataFrame]

# Jobs rely on the _SUCCESS marker to detect partial writes, so cluster defaults must not disable it.
_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its columns in schema order, regardless of partitioning."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def _create_writer(
    rows: DataFrame, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    if partition_by:
        # Rebalancing avoids small files while still splitting large partitions across tasks.
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.partitionBy(*partition_by).option(_MARK_SUCCESS_CONF, True)
    return writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    _create_writer(rows, partition_by, "static").parquet(path)
    logger.info("wrote %s", path)
    return read_table(rows.sparkSession, path, rows.schema)


def write_split(rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Like :func:`write_table` without a shuffle. Use when each task has few partition values."""
    _create_writer(rows, (), "static").partitionBy(partition_col).parquet(path)
    logger.info("wrote %s", path)
    return read_table(rows.sparkSession, path, rows.schema)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _create_writer(rows, partition_by, "dynamic").parquet(path)
    logger.info("replaced partitions of %s", path)


def replace_folders(
    rows: DataFrame, path: str, partition_col: str, folder_names: Collection[str]
) -> None:
    """Overwrite the partition folders in ``folder_names`` with ``rows`` in a single job.

    Folders that receive no rows are truncated so that no stale data remains.
    """
    spark = rows.sparkSession
    previous_files = {
        name: folders.entries(spark, f"{path}/{name}") for name in folder_names
    }
    overwrite_partitions(rows, path, [partition_col])

    def truncate_if_unchanged(name: str) -> None:
        if folders.entries(spark, f"{path}/{name}") == previous_files[name]:
            write_table(rows.drop(partition_col).limit(0), f"{path}/{name}")

    map_concurrently(spark, truncate_if_unchanged, folder_names)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to shared storage so that the result survives executor loss."""
    return write_table(
        rows, f"{folders.create_temp_folder(rows.sparkSession, label)}/rows"
    )


class StagingArea(AbstractContextManager):
    """Context manager that stores a job's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ExitStack] = {}

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Like :func:`materialize`, but the result is only valid inside the ``with`` block."""
        with ExitStack() as cleanup:
            folder = cleanup.enter_context(
                folders.temporary_folder(rows.sparkSession, label)
            )
            staged_df = write_table(rows, f"{folder}/rows")
            self._folders[staged_df] = cleanup.pop_all()
        return staged_df

    def replace(
        self, previous_df: DataFrame | None, rows: DataFrame, label: str
    ) -> DataFrame:
        """Stage ``rows`` and delete ``previous_df``, so a loop retains only its latest iteration."""
        staged_df = self.store(rows, label)
        if previous_df is not None:
            self._folders.pop(previous_df).close()
        return staged_df

    def __exit__(self, *exc_info) -> None:
        while self._folders:
            self._folders.popitem()[1].close()
