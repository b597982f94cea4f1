"""An append-only log that buffers upserts so that a table's key ranges are rewritten only once.

Scattered changes touch every key range, so applying each upsert directly would rewrite the table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from spokehouse.operators.keys import find_primary_key_violations, prefilter_by_keys
from spokehouse.operators.stacking import union_by_name
from spokehouse.sources import folders
from spokehouse.sources.parquet import write_table

IS_NEW_COLUMN = "is_new"
_LOG_ENTRY_COLUMN = "log_entry"


@dataclass(frozen=True)
class UpsertLog:
    """A log that stores each upsert in a sequentially numbered folder under ``path``."""

    spark: SparkSession
    path: str
    schema: StructType

    def entries(self) -> list[str]:
        """Return the paths of committed log entries, skipping partial writes."""
        entry_paths = (
            f"{self.path}/{name}" for name in folders.entries(self.spark, self.path)
        )
        return [
            folder for folder in entry_paths if folders.is_complete(self.spark, folder)
        ]

    def append(self, df: DataFrame) -> None:
        entry_id = len(self.entries())
        entry_df = df.select(*self.schema.names, lit(entry_id).alias(_LOG_ENTRY_COLUMN))
        write_table(entry_df, f"{self.path}/{entry_id}")

    def read(self) -> DataFrame:
        """Read all committed entries. Use :func:`get_latest_records` to drop superseded rows."""
        schema = StructType(
            [*self.schema, StructField(_LOG_ENTRY_COLUMN, IntegerType())]
        )
        return self.spark.read.schema(schema).parquet(*self.entries())


def get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return each key's rows from its latest log entry, falling back to its base table rows.

    Rows with a null key are always retained.
    """
    latest_entry = F.max(_LOG_ENTRY_COLUMN).over(Window.partitionBy(key))
    is_latest = isnull(key) | col(_LOG_ENTRY_COLUMN).eqNullSafe(col("_last"))
    return (
        df.withColumn("_last", latest_entry)
        .filter(is_latest)
        .drop(_LOG_ENTRY_COLUMN, "_last")
    )


class UpsertSession:
    """A writer's merge-on-read view of a base table and its upsert log.

    The base table has ``base_row_count`` rows. The session holds only the rows that may be read or
    replaced (``base_df``) and the keys that may be referenced (``base_keys_df``), so no step needs
    to scan the table itself.
    """

    def __init__(
        self,
        log: UpsertLog,
        key: str,
        base_df: DataFrame,
        base_keys_df: DataFrame,
        base_row_count: int,
    ):
        self.schema, self.key = log.schema, key
        self._log, self._logged = log, log.read()
        self._rows, self._keys = base_df, base_keys_df
        self._n_stored = self._n_rows = base_row_count
        self._has_unique_keys = find_primary_key_violations(
            base_df.select(key), key
        ).isEmpty()

    def count(self) -> int:
        return self._n_rows

    def keys_near(self, keys_df: DataFrame) -> DataFrame:
        """Return the table's keys found in ``keys_df``. May include duplicates and a few extra keys."""
        return prefilter_by_keys(
            self._keys.union(self._logged.select(self.key)), keys_df, self.key
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for ``keys_df``. May include rows for a few extra keys."""
        versions_df = union_by_name(
            prefilter_by_keys(df, keys_df, self.key)
            for df in (self._rows, self._logged)
        )
        return get_latest_records(versions_df, self.key)

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` by key. The change is durable once this method returns.

        The ``is_new`` column of ``updates_df`` must flag the rows that are inserts.
        """
        self._log.append(updates_df)
        self._logged = self._log.read()
        if self._has_unique_keys:
            self._n_rows += updates_df.filter(IS_NEW_COLUMN).count()
        else:
            current_df = get_latest_records(
                union_by_name([self._rows, self._logged]), self.key
            )
            self._n_rows = self._n_stored - self._rows.count() + current_df.count()
