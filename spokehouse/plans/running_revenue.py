"""Incremental revenue by industry, maintained by propagating deltas from order lines to customers.

Three state tables hold the latest record for each order line, order and customer. The last two also
hold aggregates over their child rows. A *step* upserts new records into the order line table and
propagates the delta between its old and new rows to each parent table in turn, so only the affected
keys are read and rewritten.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from spokehouse.functions.numbers import EXACT_DECIMAL, coalesce_zero
from spokehouse.operators.stacking import union_by_name
from spokehouse.retail import sales
from spokehouse.retail.sales import INDUSTRY_COLUMN
from spokehouse.schemas import CUSTOMER, ID, ORDER_ITEMS, ORDERS, RetailTable
from spokehouse.sources import folders
from spokehouse.sources.keyed_table import KeyedTable
from spokehouse.sources.parquet import read_table, write_table
from spokehouse.streaming.intake import Intake, Position

# Per-row aggregates: count of order lines or orders, count of lines with an amount, and revenue.
_SUM_COLUMN_TYPES = {"n": ID, "n_priced": ID, "revenue": EXACT_DECIMAL}


@dataclass(frozen=True)
class RunningRevenueState:
    """Aggregation state in ``folder``, built from ``intake``'s customer, order and line feeds."""

    intake: Intake
    folder: str

    def position(self) -> Position | None:
        """Return the end position of the latest step, even if that step has not completed."""
        n_steps = self._n_steps()
        return self._position_of(n_steps - 1) if n_steps else None

    def advance(self, position: Position) -> DataFrame:
        """Apply records up to ``position`` and return ``n_orders`` and revenue per industry."""
        spark, step = self.intake.spark, self._n_steps()
        if step and not folders.is_complete(
            spark, f"{self._step_folder(step - 1)}/totals"
        ):
            self._run(step - 1)
        position.save(spark, self._step_folder(step))
        folders.mark_complete(spark, self._step_folder(step))
        revenue = when(col("n_priced") > 0, col("revenue")).alias("total_revenue")
        return self._run(step).select(
            INDUSTRY_COLUMN, col("n").alias("n_orders"), revenue
        )

    def _run(self, step: int) -> DataFrame:
        """Run one step. Changes go to a write-ahead log first, so the step is safe to retry."""
        end = self._position_of(step)
        start = self._position_of(step - 1) if step else None

        def read_updates(table: RetailTable, *value_cols: Column | str) -> DataFrame:
            records = self.intake.lines(table, end, start).valid
            zero_sums = [
                lit(0).cast(dtype).alias(name)
                for name, dtype in _SUM_COLUMN_TYPES.items()
            ]
            latest = struct("file_date", "line_id", *value_cols).alias("latest")
            return records.select(table.key, latest, *zero_sums)

        revenue = col("latest.revenue")
        line_updates = read_updates(
            ORDER_ITEMS, "order_id", sales.line_revenue().alias("revenue")
        )
        line_changes = self._update(step, ORDER_ITEMS, line_updates).withColumns(
            {
                "n": lit(1),
                "n_priced": revenue.isNotNull().cast("int"),
                "revenue": revenue,
            }
        )
        customer_id_if_approved = when(sales.is_approved(), col("customer_id")).alias(
            "customer_id"
        )
        order_deltas = _change(line_changes, "order_id")
        order_changes = self._update(
            step,
            ORDERS,
            union_by_name(
                [read_updates(ORDERS, customer_id_if_approved), order_deltas]
            ),
        )
        customer_deltas = _change(
            order_changes.filter(col("n") > 0).withColumn("n", lit(1)), "customer_id"
        )
        customer_changes = self._update(
            step,
            CUSTOMER,
            union_by_name([read_updates(CUSTOMER, INDUSTRY_COLUMN), customer_deltas]),
        )

        totals = _change(customer_changes, INDUSTRY_COLUMN)
        if step:
            previous_path = f"{self._step_folder(step - 1)}/totals"
            totals = union_by_name(
                [totals, read_table(self.intake.spark, previous_path, totals.schema)]
            )
        totals = (
            totals.groupBy(INDUSTRY_COLUMN)
            .agg(*_build_sum_aggregates())
            .filter(col("n") > 0)
        )
        return write_table(totals, f"{self._step_folder(step)}/totals")

    def _update(self, step: int, table: RetailTable, updates: DataFrame) -> DataFrame:
        """Merge ``updates`` into a state table and return the affected rows.

        The result holds both the old and new versions; ``is_new`` marks the new ones.
        """
        spark = self.intake.spark
        updates = updates.filter(isnotnull(table.key))
        state_table = KeyedTable(
            spark, f"{self.folder}/{table.name}", updates.schema, table.key
        )
        state_table.create(updates.limit(0))
        changelog_path = f"{self._step_folder(step)}/{table.name}"
        if not folders.is_complete(spark, changelog_path):
            old_rows = state_table.read_keys(updates)
            latest = F.max("latest").alias("latest")
            new_rows = (
                union_by_name([old_rows, updates])
                .groupBy(table.key)
                .agg(latest, *_build_sum_aggregates())
            )
            write_table(
                union_by_name([old_rows, new_rows.withColumn("is_new", lit(True))]),
                changelog_path,
            )
        changes = read_table(
            spark,
            changelog_path,
            StructType([*updates.schema]).add("is_new", "boolean"),
        )
        state_table.upsert(changes.filter("is_new"))
        return changes

    def _step_folder(self, step: int) -> str:
        return f"{self.folder}/steps/{step}"

    def _position_of(self, step: int) -> Position:
        return Position.load(self.intake.spark, self._step_folder(step))

    def _n_steps(self) -> int:
        """Return the number of steps whose position has been committed."""
        n_started = len(folders.entries(self.intake.spark, f"{self.folder}/steps"))
        is_last_committed = folders.is_complete(
            self.intake.spark, self._step_folder(n_started - 1)
        )
        return n_started if is_last_committed else max(n_started - 1, 0)


def _build_sum_aggregates() -> list[Column]:
    return [
        coalesce_zero(F.sum(name)).cast(dtype).alias(name)
        for name, dtype in _SUM_COLUMN_TYPES.items()
    ]


def _change(changes: DataFrame, parent_key: str) -> DataFrame:
    """Return the net delta (new rows minus old rows) per ``parent_key``.

    Rows whose own feed record has not arrived yet (``latest`` is null) are skipped.
    """
    signed_sums = {
        name: when(col("is_new"), col(name)).otherwise(-col(name))
        for name in _SUM_COLUMN_TYPES
    }
    deltas = changes.filter(isnotnull("latest")).withColumns(signed_sums)
    return deltas.groupBy(col("latest")[parent_key].alias(parent_key)).agg(
        *_build_sum_aggregates()
    )
