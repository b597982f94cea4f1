"""Streaming jobs on the order feed: daily online order counts and the current state of each order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, struct

from spokehouse.functions.dates import month_start
from spokehouse.quality.conform import CheckedLines, create_empty_feed
from spokehouse.retail import sales
from spokehouse.schemas import ORDERS
from spokehouse.sources.daily_table import distinct_days
from spokehouse.sources.keyed_table import KeyedTable
from spokehouse.streaming.batches import BATCH_ID, StreamRun
from spokehouse.streaming.file_load import drain_feed

_DAILY_COUNTS_SCHEMA = "order_date date, order_count long, unique_customers long"
_COUNTED_IDS_SCHEMA = (
    f"order_date date, kind string, id long, {BATCH_ID} long, month date"
)

# State column -> source column for an order's first and last feed line. The feed position columns
# come first so that structs of these columns compare in delivery order.
_FIRST_LINE_COLUMNS = {
    "first_file_date": "file_date",
    "first_line_id": "line_id",
    "first_status": "order_status",
}
_LAST_LINE_COLUMNS = {
    "last_file_date": "file_date",
    "last_line_id": "line_id",
    **{name: name for name in ORDERS.columns[1:]},
}


def count_online_orders(run: StreamRun, *, late_after_days: int = 7) -> DataFrame:
    """Maintain daily distinct counts of approved online orders and customers in ``daily_counts``.

    A later cancellation does not retract a counted approval. Invalid lines and lines delivered more
    than ``late_after_days`` after their order date go to ``set_aside``. Lateness is derived from
    the line itself, because a watermark would make it depend on micro-batch boundaries.

    IDs are deduplicated against ``counted_ids``; each batch reads only the months it contains.
    """
    is_late = datediff("file_date", "order_date") > late_after_days

    def process_batch(lines: CheckedLines, batch_id: int) -> None:
        approved_df = lines.valid.filter(sales.is_approved_online())
        late_df = approved_df.filter(is_late).withColumn(
            "reason", lit("file_date: late")
        )
        run.append("set_aside", lines.quarantine(late_df), batch_id)

        on_time_df = approved_df.filter(~is_late).withColumn(
            "month", month_start("order_date")
        )
        ids_df = on_time_df.unpivot(
            ["month", "order_date"], ["order_id", "customer_id"], "kind", "id"
        )
        counted_ids_df = run.read("counted_ids", _COUNTED_IDS_SCHEMA).filter(
            (col(BATCH_ID) < batch_id)
            & col("month").isin(distinct_days(on_time_df, "month"))
        )
        new_ids_df = (
            ids_df.dropna().distinct().join(counted_ids_df, ids_df.columns, "left_anti")
        )
        increments_df = run.append(
            "counted_ids", new_ids_df, batch_id, ["month"]
        ).select(
            "order_date",
            (col("kind") == "order_id").cast("long").alias("order_count"),
            (col("kind") == "customer_id").cast("long").alias("unique_customers"),
        )
        run.add_to_totals("daily_counts", increments_df, ["order_date"], batch_id)

    drain_feed(run, ORDERS, process_batch)
    return run.read("daily_counts", _DAILY_COUNTS_SCHEMA)


def track_order_status(run: StreamRun) -> DataFrame:
    """Maintain one row per order in ``current_orders`` with its first line, last line and line count.

    Lines are ordered by ``file_date`` and ``line_id`` rather than processing time, so a
    late-arriving file never overwrites newer data. Invalid lines go to ``quarantine``.
    """
    schema = _to_order_states(create_empty_feed(run.spark, ORDERS).valid).schema
    state_table = KeyedTable(
        run.spark, f"{run.target}/current_orders", schema, "order_id"
    )

    def upsert_batch(lines: CheckedLines, batch_id: int) -> None:
        run.append("quarantine", lines.rejected, batch_id)
        states_df = _to_order_states(lines.valid)
        change_id = f"batch{batch_id}"
        if batch_id == 0:
            state_table.replace(_merge_order_states(states_df), keys_like=states_df)
        elif not state_table.has_applied(change_id):
            state_table.upsert(
                _merge_order_states(
                    states_df.unionByName(state_table.read_keys(states_df))
                ),
                change_id,
            )

    drain_feed(run, ORDERS, upsert_batch)
    return run.read("current_orders", schema).select(
        *ORDERS.columns,
        "first_status",
        "first_file_date",
        "last_file_date",
        "n_deliveries",
    )


def _to_order_states(lines_df: DataFrame) -> DataFrame:
    """Convert each feed line to an order state row with a delivery count of 1."""
    state_columns = [
        col(column).alias(name)
        for name, column in {**_FIRST_LINE_COLUMNS, **_LAST_LINE_COLUMNS}.items()
    ]
    return lines_df.select(
        "order_id", *state_columns, lit(1).cast("long").alias("n_deliveries")
    )


def _merge_order_states(states_df: DataFrame) -> DataFrame:
    return (
        states_df.groupBy("order_id")
        .agg(
            F.min(struct(*_FIRST_LINE_COLUMNS)).alias("first"),
            F.max(struct(*_LAST_LINE_COLUMNS)).alias("last"),
            F.sum("n_deliveries").alias("n_deliveries"),
        )
        .select("order_id", "first.*", "last.*", "n_deliveries")
    )
