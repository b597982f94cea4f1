"""Upserts into a range-partitioned Parquet table, rewriting only affected partitions, once each.

Spark's partition overwrite is not atomic: it deletes the partition and then moves the new files in,
so a crash in between would lose rows. An upsert therefore first writes both the changed rows and
the unchanged rows of the affected partitions to ``_staged``. Spark then overwrites those partitions
with the changed rows, and the files of unchanged rows are moved in alongside them. An interrupted
upsert is recovered the next time the table is used. Concurrent writers are not supported.

Upserts made through :meth:`KeyedTable.series` are logged to ``_logs`` and applied as one batch.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.types import LongType, StructField, StructType

from spokehouse.operators.key_ranges import (
    KeyRanges,
    range_start,
    compute_range_boundaries,
    get_target_range_size,
)
from spokehouse.operators.keys import prefilter_by_keys
from spokehouse.operators.skew import can_broadcast
from spokehouse.operators.stacking import union_by_name
from spokehouse.session import map_concurrently, run_concurrently
from spokehouse.sources import folders
from spokehouse.sources.parquet import (
    StagingArea,
    read_table,
    replace_folders,
    write_split,
    write_table,
)
from spokehouse.sources.upsert_log import UpsertLog, UpsertSession, get_latest_records

logger = logging.getLogger(__name__)

KEY_RANGE_COLUMN = "key_range"
_IS_DELETED_COLUMN = "is_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table at ``path``, range-partitioned by ``key``.

    If given, ``range_of`` maps keys to fixed ranges. Otherwise the key must be an id and its
    quantiles are the range boundaries. Each partition is then named after its starting id and is
    split when it grows too large.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    range_of: Callable[[Column], Column] | None = None

    def exists(self) -> bool:
        """Return whether a full write of the table has been committed."""
        return folders.is_complete(self.spark, self.path)

    def is_whole(self) -> bool:
        """Return whether the table exists with no pending upserts, so it is safe for any reader."""
        return self.exists() and not self._unfinished() and not self._open_logs()

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists():
            self.replace(df)

    def replace(self, df: DataFrame, keys_like: DataFrame | None = None) -> None:
        """Overwrite the table with ``df``.

        Pass ``keys_like`` to compute range boundaries from a DataFrame that is cheaper to scan.
        """
        keys = df if keys_like is None else keys_like
        starts = () if self.range_of else compute_range_boundaries(keys, self.key)
        write_table(self._with_range(df, starts), self.path, [KEY_RANGE_COLUMN])

    def read(self) -> DataFrame:
        """Read all rows. This first recovers interrupted upserts, so only the writer may call it."""
        return self._stored().drop(KEY_RANGE_COLUMN)

    def count(self) -> int:
        return self._stored().count()

    def keys_near(self, keys: DataFrame) -> DataFrame:
        """Return the stored keys that match ``keys``, possibly with a few false positives."""
        return self.read_near(keys).select(self.key)

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``, possibly with a few false positives.

        Partitions whose range covers none of the keys are pruned.
        """
        stored = self._stored()
        ranges = KeyRanges.of(
            keys, self.key, self._range_function(self._ranges_in(self.path))
        )
        candidates = stored.filter(
            col(KEY_RANGE_COLUMN).isin(*ranges.bounds) & ranges.could_match()
        )
        return prefilter_by_keys(candidates.drop(KEY_RANGE_COLUMN), keys, self.key)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read exactly the rows matching ``keys``, which may contain duplicates.

        The table is prefiltered, so few non-matching rows are shuffled.
        """
        return self.read_near(keys).join(
            keys.select(self.key).distinct(), self.key, "left_semi"
        )

    def upsert(self, df: DataFrame, change_id: str | None = None) -> None:
        """Insert or replace rows by key. ``df`` may be derived from this table.

        Pass a ``change_id`` to check for this upsert later with :meth:`has_applied`.
        """
        self.settle()
        self._change(df.withColumn(_IS_DELETED_COLUMN, lit(False)), change_id)

    @contextmanager
    def series(
        self, keys: DataFrame, referenced_keys: DataFrame
    ) -> Iterator[UpsertSession]:
        """Yield a session that batches upserts and rewrites the affected partitions on exit.

        Each upsert sees the earlier ones. Within the block, access the table only through the
        session, which can read and upsert rows for ``keys`` and check which ``referenced_keys``
        exist.
        """
        row_count = self.count()
        log_path = f"{self._logs}/{uuid.uuid4().hex}"
        with StagingArea() as staging, folders.staging_folder(self.spark, log_path):
            existing_rows, existing_references = run_concurrently(
                self.spark,
                lambda: staging.store(self.read_keys(keys), "rows"),
                lambda: staging.store(
                    self.read_keys(referenced_keys).select(self.key), "keys"
                ),
            )
            log = UpsertLog(self.spark, log_path, self.schema)
            yield UpsertSession(
                log, self.key, existing_rows, existing_references, row_count
            )
            self.settle()

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``. The staged tombstones contain only the key."""
        null_columns = {
            f.name: lit(None).cast(f.dataType)
            for f in self.schema
            if f.name != self.key
        }
        self.settle()
        self._change(
            keys.withColumns({**null_columns, _IS_DELETED_COLUMN: lit(True)}), None
        )

    def has_applied(self, change_id: str) -> bool:
        """Return whether the upsert ``change_id`` was already applied and must not be replayed."""
        self.settle()
        return self._is_marked(change_id)

    def settle(self) -> None:
        """Apply all pending staged or logged changes, leaving the table consistent."""
        for change_id in self._unfinished():
            logger.warning("finishing an interrupted upsert into %s", self.path)
            self._commit(change_id)
        for log_id, log in self._open_logs().items():
            self._change(
                get_latest_records(log.read(), self.key).withColumn(
                    _IS_DELETED_COLUMN, lit(False)
                ),
                log_id,
            )

    def _change(self, changes: DataFrame, change_id: str | None) -> None:
        stored = self._scan()
        change_id = change_id or uuid.uuid4().hex
        with folders.staging_folder(self.spark, self._staged) as staging_path:
            changes = write_table(
                changes.select(*self.schema.names, _IS_DELETED_COLUMN), staging_path
            )
            affected_starts, new_starts = self._plan_ranges(stored, changes)
            if affected_starts:
                affected_rows = stored.filter(
                    col(KEY_RANGE_COLUMN).isin(affected_starts)
                )
                changed_keys = changes.select(self.key)
                unchanged_rows = affected_rows.join(changed_keys, self.key, "left_anti")
                unchanged_rows = (
                    self._with_range(unchanged_rows, affected_starts | new_starts)
                    if new_starts
                    else unchanged_rows
                )
                if not can_broadcast(changed_keys):
                    # Rebalance to avoid small files: after a shuffle by key, every task would
                    # write a file to every partition.
                    unchanged_rows = unchanged_rows.hint("rebalance", KEY_RANGE_COLUMN)
                write_split(
                    unchanged_rows.select(*self.schema.names, KEY_RANGE_COLUMN),
                    f"{staging_path}/_kept",
                    KEY_RANGE_COLUMN,
                )
            for start in affected_starts | new_starts:
                folders.make_folder(
                    self.spark, f"{staging_path}/_kept/{KEY_RANGE_COLUMN}={start}"
                )
            folders.make_folder(self.spark, f"{staging_path}/_ready/{change_id}")
            self._commit(change_id)

    def _plan_ranges(
        self, stored: DataFrame, changes: DataFrame
    ) -> tuple[set[int], set[int]]:
        """Return the starts of the affected ranges and the split points for any oversized ones."""
        changes_with_range = self._with_range(changes, self._ranges_in(self.path))
        all_rows = union_by_name(
            [stored, changes_with_range.withColumn("is_change", lit(True))]
        )
        range_stats = (
            all_rows.groupBy(KEY_RANGE_COLUMN)
            .agg(F.count("*"), bool_or("is_change"))
            .collect()
        )
        target_size = get_target_range_size(sum(n_rows for _, n_rows, _ in range_stats))
        affected_sizes = {
            start: n_rows for start, n_rows, is_affected in range_stats if is_affected
        }
        oversized_starts = [
            start
            for start, n_rows in affected_sizes.items()
            if n_rows > 3 * target_size
        ]
        if self.range_of or not oversized_starts:
            return set(affected_sizes), set()
        return set(affected_sizes), compute_range_boundaries(
            all_rows.filter(col(KEY_RANGE_COLUMN).isin(oversized_starts)),
            self.key,
            target_size,
        )

    def _commit(self, change_id: str) -> None:
        """Commit a staged change. Each step is idempotent, so it is safe to retry after a crash."""
        unchanged_path = f"{self._staged}/_kept"
        ready_path = f"{self._staged}/_ready/{change_id}"
        starts = self._ranges_in(unchanged_path)
        partitions = [f"{KEY_RANGE_COLUMN}={start}" for start in starts]
        if partitions and not folders.is_complete(self.spark, ready_path):
            upserts = self.spark.read.parquet(self._staged).filter(
                ~col(_IS_DELETED_COLUMN)
            )
            replace_folders(
                self._with_range(upserts, starts),
                self.path,
                KEY_RANGE_COLUMN,
                partitions,
            )
            folders.mark_complete(self.spark, ready_path)

        def move_unchanged_files(partition: str) -> None:
            folders.move_files(
                self.spark, f"{unchanged_path}/{partition}", f"{self.path}/{partition}"
            )

        map_concurrently(self.spark, move_unchanged_files, partitions)
        folders.mark_complete(self.spark, f"{self.path}/_applied/{change_id}")

    @property
    def _staged(self) -> str:
        return f"{self.path}/_staged/change"

    @property
    def _logs(self) -> str:
        return f"{self.path}/_logs"

    def _ranges_in(self, folder: str) -> list[int]:
        parsed_names = (
            name.partition("=") for name in folders.entries(self.spark, folder)
        )
        return [
            int(value)
            for column, _, value in parsed_names
            if column == KEY_RANGE_COLUMN
        ]

    def _range_function(self, starts: Collection[int]) -> Callable[[Column], Column]:
        return self.range_of or partial(range_start, starts=starts)

    def _with_range(self, df: DataFrame, starts: Collection[int]) -> DataFrame:
        key_range = self._range_function(starts)(col(self.key)).cast("long")
        return df.select(*self.schema.names, key_range.alias(KEY_RANGE_COLUMN))

    def _stored(self) -> DataFrame:
        self.settle()
        return self._scan()

    def _scan(self) -> DataFrame:
        schema = StructType([*self.schema, StructField(KEY_RANGE_COLUMN, LongType())])
        return read_table(self.spark, self.path, schema)

    def _is_marked(self, change_id: str) -> bool:
        return folders.is_complete(self.spark, f"{self.path}/_applied/{change_id}")

    def _unfinished(self) -> list[str]:
        """Return the ids of changes that are fully staged but not marked applied (at most one)."""
        ready_ids = folders.entries(self.spark, f"{self._staged}/_ready")
        return [change_id for change_id in ready_ids if not self._is_marked(change_id)]

    def _open_logs(self) -> dict[str, UpsertLog]:
        """Return the non-empty upsert logs not marked applied (at most one), keyed by log id."""
        logs = {
            log_id: UpsertLog(self.spark, f"{self._logs}/{log_id}", self.schema)
            for log_id in folders.entries(self.spark, self._logs)
            if not self._is_marked(log_id)
        }
        return {log_id: log for log_id, log in logs.items() if log.entries()}
