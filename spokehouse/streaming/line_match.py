"""Join the order line stream to the order stream, regardless of which side arrives first.

Spark's stream-stream join is not used because it would buffer all pending lines of an order in one
task's state, drop files that arrive behind the watermark, and never emit the final days when the
feeds end. Instead, both streams are staged in tables partitioned by delivery date, and each day is
batch-joined once the feeds have advanced past it.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, lit, to_json

from spokehouse.operators.skew import (
    can_broadcast,
    count_frequent_keys,
    lookup,
    salted_join,
)
from spokehouse.operators.stacking import union_by_name, union_with_label
from spokehouse.quality.conform import validate_lines
from spokehouse.retail import sales
from spokehouse.schemas import LINE_METADATA_COLUMNS, ORDER_ITEMS, ORDERS
from spokehouse.session import cached
from spokehouse.sources import folders
from spokehouse.sources.daily_table import DailyTable
from spokehouse.sources.feed_files import parse_feed_batch, stream_feed_files
from spokehouse.sources.parquet import overwrite_partitions
from spokehouse.streaming.batches import BATCH_ID, StreamRun

_FEEDS = {"items": ORDER_ITEMS, "orders": ORDERS}
_ARRIVALS_SCHEMA = (
    "line_id long, file_date date, order_id long, order_status string, order_item_id long, "
    "revenue decimal(29,4)"
)
_MATCHES_SCHEMA = (
    "item_feed_line_id long, order_feed_line_id long, order_item_id long, order_id long, "
    "order_status string, revenue decimal(29,4)"
)


def match_order_lines(
    run: StreamRun, *, within_days: int = 3, ended: bool = False
) -> DataFrame:
    """Left-join valid order lines to orders within a time window and append them to ``matches``.

    A line matches every valid record of its order whose ``file_date`` is within ``within_days`` of
    its own. Unmatched lines appear once, with nulls. Lines are buffered until their join window
    closes or a run sets ``ended`` to flush them. If a late file affects days that were already
    published, those days are republished. Invalid lines go to ``quarantine``.
    """
    streams = {
        feed: stream_feed_files(run.spark, run.source, table, run.files_per_batch)
        for feed, table in _FEEDS.items()
    }
    matcher = _Matcher(run, within_days)
    run.drain(union_with_label(streams, "feed"), matcher.take_in)
    if ended:
        matcher.publish(
            set(matcher.arrivals("items").days()) - matcher.matches.published_days()
        )
    return run.read("matches", _MATCHES_SCHEMA)


def range_join_orders(
    items: DataFrame, orders: DataFrame, within_days: int
) -> DataFrame:
    """Left-join ``items`` to ``orders`` on ``order_id`` and file dates at most ``within_days`` apart.

    Handles skew on both sides. An order with many lines has its lines salted across tasks. For an
    order that was resent many times, the sides are swapped and its order records are salted instead.
    """
    items = items.withColumnRenamed("line_id", "item_feed_line_id")
    orders = orders.withColumnsRenamed(
        {"line_id": "order_feed_line_id", "file_date": "order_day"}
    )
    is_within_window = F.abs(datediff("order_day", "file_date")) <= within_days
    range_join = partial(
        lookup, key="order_id", spread_by="item_feed_line_id", where=is_within_window
    )

    hot_key_counts = (
        []
        if can_broadcast(orders)
        else count_frequent_keys(orders, "order_id").collect()
    )
    if not hot_key_counts:
        return range_join(items, orders, how="left")

    hot_keys = [row.order_id for row in hot_key_counts]
    is_hot = col("order_id").isin(hot_keys).eqNullSafe(True)
    hot_items_df = items.filter(is_hot)
    hot_orders_df = orders.filter(is_hot)
    hot_matched_df = salted_join(
        hot_orders_df,
        hot_items_df,
        "order_id",
        hot_keys,
        spread_by="order_feed_line_id",
        where=is_within_window,
    )
    order_days_df = hot_orders_df.select("order_id", "order_day").distinct()
    hot_unmatched_df = range_join(hot_items_df, order_days_df, how="left_anti")
    non_skewed_df = range_join(
        items.filter(~is_hot), orders.filter(~is_hot), how="left"
    )
    return union_by_name([non_skewed_df, hot_matched_df, hot_unmatched_df])


def _parse_batch(batch_df: DataFrame, sep: str) -> DataFrame:
    """Parse and validate a micro-batch, and union both feeds into a common schema."""

    def parse_and_validate(feed: str, *feed_columns: Column | str) -> DataFrame:
        table = _FEEDS[feed]
        raw_json = to_json("raw").alias("raw_fields")
        lines = validate_lines(
            parse_feed_batch(batch_df.filter(col("feed") == feed), table, sep), table
        )
        return lines.rows.select(
            *LINE_METADATA_COLUMNS, "order_id", *feed_columns, "reason", raw_json
        )

    items_df = parse_and_validate(
        "items", "order_item_id", sales.line_revenue().alias("revenue")
    )
    return union_with_label(
        {"items": items_df, "orders": parse_and_validate("orders", "order_status")},
        "feed",
    )


@dataclass(frozen=True)
class _Matcher:
    """Stages incoming lines by feed and day, and publishes the join results for each day."""

    run: StreamRun
    within_days: int

    @property
    def matches(self) -> DailyTable:
        return DailyTable(self.run.spark, f"{self.run.target}/matches", "file_date")

    def arrivals(self, feed: str) -> DailyTable:
        return DailyTable(
            self.run.spark, f"{self.run.target}/arrivals/feed={feed}", "day"
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch, publish newly closed days, and republish days that got late data."""
        is_valid = isnull("reason")
        with cached(_parse_batch(batch_df, self.run.sep)) as lines_df:
            self.run.append("quarantine", lines_df.filter(~is_valid), batch_id)
            valid_df = lines_df.filter(is_valid).drop("reason", "raw_fields")
            arrivals_df = valid_df.withColumns(
                {"day": col("file_date"), BATCH_ID: lit(batch_id)}
            )
            overwrite_partitions(
                arrivals_df, f"{self.run.target}/arrivals", ["feed", "day", BATCH_ID]
            )

        item_days = self.arrivals("items").days()
        order_days = self.arrivals("orders").days()
        closed_days = {
            day
            for day in item_days[:-1]
            if order_days and (order_days[-1] - day).days > self.within_days
        }
        published_days = self.matches.published_days()
        affected_days = self._days_in_batch("items", batch_id)
        affected_days |= self._near(
            published_days, self._days_in_batch("orders", batch_id)
        )
        self.publish((closed_days - published_days) | (published_days & affected_days))

    def publish(self, days: Collection[date]) -> None:
        """Recompute and overwrite the matches for order lines delivered on ``days``."""
        if not days:
            return
        items_df = self._read("items", days).drop("order_status")
        orders_df = self._read(
            "orders", self._near(self.arrivals("orders").days(), days)
        )
        matches_df = range_join_orders(
            items_df, orders_df.drop("order_item_id", "revenue"), self.within_days
        )
        self.matches.publish(matches_df, days)

    def _near(self, candidates: Collection[date], days: Collection[date]) -> set[date]:
        return {
            c
            for c in candidates
            if any(abs((c - d).days) <= self.within_days for d in days)
        }

    def _days_in_batch(self, feed: str, batch_id: int) -> set[date]:
        table = self.arrivals(feed)
        return {
            day
            for day in table.days()
            if folders.exists(
                self.run.spark, f"{table.folder(day)}/{BATCH_ID}={batch_id}"
            )
        }

    def _read(self, feed: str, days: Collection[date]) -> DataFrame:
        reader = self.run.spark.read.schema(_ARRIVALS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self.arrivals(feed).folder, sorted(days)))
