"""Streaming data quality monitors for per-store fault rates and orders with missing items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, when, window

from tillworks.datasets import ORDER_ITEMS, ORDERS, union_per_dataset
from tillworks.functions.calendar import month_number, utc_day, utc_midnight
from tillworks.functions.text import is_filled
from tillworks.lake import Lake
from tillworks.operators.joins import lookup
from tillworks.operators.rules import Dataset
from tillworks.operators.validation import REASON_COLUMN, check_fields
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.sources.batches import BatchFolders, KeyedTable
from tillworks.sources.ledger import KeyLedger
from tillworks.sources.raw import open_source
from tillworks.streaming.feed import Feed
from tillworks.streaming.replay import replay_loads

_WINDOWS_SCHEMA = "window_start date, window_end date, store_id string, total_rows bigint, faulty_rows bigint, fault_rate double"
_ORDER_SCHEMA = "order_id string, first_load_date date"


class StoreFaultMonitor:
    """Tracks each store's rate of invalid order rows over 28-day sliding windows that start every Monday.

    With a ``watermark_delay`` such as ``"90 days"``, Spark evicts state for older windows and drops their
    late rows. Without one, every window stays open, so backfilled partitions are still counted.
    """

    def __init__(self, lake: Lake, watermark_delay: str | None = None):
        self._area = lake.area("streams/store_faults")
        self._lateness = watermark_delay
        key_columns = ["window_start", "store_id"]
        shard = month_number("window_start")
        self._windows = KeyedTable(
            lake.spark, self._area.path("windows"), _WINDOWS_SCHEMA, key_columns, shard
        )

    def run(self, feed: Feed) -> None:
        orders_df = check_fields(feed.rows(ORDERS), ORDERS).select(
            utc_midnight("load_date").alias("loaded_at"),
            when(is_filled("store_id"), col("store_id")).alias("store_id"),
            REASON_COLUMN,
        )
        if self._lateness:
            orders_df = orders_df.withWatermark("loaded_at", self._lateness)
        # Windows align to 1970-01-01, a Thursday, so a four-day offset starts them on Mondays.
        counts_df = orders_df.groupBy(
            window("loaded_at", "28 days", "7 days", "4 days"), "store_id"
        ).agg(count("*").alias("total_rows"), count(REASON_COLUMN).alias("faulty_rows"))
        windows_df = counts_df.withColumns(
            {
                "window_start": utc_day("window.start"),
                "window_end": utc_day("window.end"),
                "fault_rate": col("faulty_rows") / col("total_rows"),
            }
        )
        feed.run(
            windows_df.drop("window"),
            self._area.path("checkpoint"),
            self._windows.upsert,
            mode="update",
        )

    def read(self) -> DataFrame:
        return self._windows.read()


class MissingItemsMonitor:
    """Emits one alert for each order that has no items within ``max_wait_days`` of its first load date.

    An alert is emitted only after both streams pass the order's deadline, so a lagging stream causes no
    false positives. Only pending orders and recent items are carried over between micro-batches.
    """

    def __init__(self, lake: Lake, max_wait_days: int = 14):
        spark = lake.spark
        area = lake.area("streams/missing_items")
        self._area, self._patience = area, max_wait_days
        self._orders = KeyLedger(area, ORDERS.name, _ORDER_SCHEMA, "order_id")
        self._undecided = BatchFolders(spark, area.path("undecided"), _ORDER_SCHEMA)
        self._recent_lines = BatchFolders(
            spark, area.path("recent_lines"), "order_id string, load_date date"
        )
        self._progress = BatchFolders(
            spark, area.path("progress"), "dataset string, load_date date"
        )
        self._alerts = BatchFolders(
            spark, area.path("alerts"), f"{_ORDER_SCHEMA}, deadline date"
        )

    def run(self, feed: Feed) -> None:
        feed.follow([ORDERS, ORDER_ITEMS], self._area, self._judge)

    def read(self) -> DataFrame:
        return self._alerts.read_all()

    def _judge(self, batch_id: str, batch_dfs: dict[Dataset, DataFrame]) -> None:
        has_id = is_filled("order_id")
        first_seen_df = (
            batch_dfs[ORDERS]
            .filter(has_id)
            .groupBy("order_id")
            .agg(F.min("load_date").alias("first_load_date"))
        )
        new_orders_df, watermarks = run_concurrently(
            lambda: self._orders.admit(batch_id, first_seen_df),
            lambda: self._advance(batch_id, batch_dfs),
        )
        new_items_df = (
            batch_dfs[ORDER_ITEMS].filter(has_id).select("order_id", "load_date")
        )
        items_df = new_items_df.unionByName(
            self._recent_lines.read_last(before=batch_id)
        ).distinct()
        orders_df = new_orders_df.unionByName(
            self._undecided.read_last(before=batch_id)
        )
        is_on_time = F.abs(datediff("load_date", "first_load_date")) <= self._patience
        unmatched_df = materialize(
            lookup(orders_df, items_df, "order_id", "left_anti", where=is_on_time)
        )

        deadline = date_add("first_load_date", self._patience)
        is_overdue = deadline < min(watermarks.values()).isoformat()
        is_within_retention = (
            date_add("load_date", self._patience) >= watermarks[ORDERS].isoformat()
        )
        run_concurrently(
            lambda: self._alerts.write(
                batch_id,
                unmatched_df.filter(is_overdue).withColumn("deadline", deadline),
            ),
            lambda: self._undecided.write(batch_id, unmatched_df.filter(~is_overdue)),
            lambda: self._recent_lines.write(
                batch_id, items_df.filter(is_within_retention)
            ),
        )

    def _advance(
        self, batch_id: str, batch_dfs: dict[Dataset, DataFrame]
    ) -> dict[Dataset, date]:
        """Store and return each stream's high watermark: the latest load date seen so far."""
        dates_df = union_per_dataset(
            lambda dataset: batch_dfs[dataset].select("load_date"), batch_dfs
        )
        dates_df = dates_df.unionByName(self._progress.read_last(before=batch_id))
        latest_df = self._progress.write(
            batch_id,
            dates_df.groupBy("dataset").agg(F.max("load_date").alias("load_date")),
        )
        watermarks = dict(latest_df.collect())
        return {
            dataset: watermarks.get(dataset.name, date.min) for dataset in batch_dfs
        }


def stream_store_fault_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders as a stream and return total and invalid row counts per store and 28-day window."""
    lake = Lake.temporary(spark)
    monitor = StoreFaultMonitor(lake)
    replay_loads(open_source(spark, data_dir), [ORDERS], lake, monitor.run)
    return monitor.read()


def stream_orders_missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders and order items as streams and return orders with no items within 14 days of their first load."""
    lake = Lake.temporary(spark)
    monitor = MissingItemsMonitor(lake)
    replay_loads(open_source(spark, data_dir), [ORDERS, ORDER_ITEMS], lake, monitor.run)
    return monitor.read()
