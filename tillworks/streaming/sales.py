"""Streaming jobs that update the sales fact table and its monthly totals as orders and order items arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit

from tillworks.datasets import DATASETS, ORDER_ITEMS, ORDERS
from tillworks.incremental.fact import IncrementalFactTable
from tillworks.lake import Lake
from tillworks.operators.frames import union_with_label
from tillworks.operators.rules import Dataset
from tillworks.scratch import scratch_scope
from tillworks.sources.batches import KeyedTable
from tillworks.sources.raw import RawSource, open_source
from tillworks.streaming.feed import Feed
from tillworks.streaming.replay import replay_loads

_TOTALS_KEY = ("order_year", "order_month", "category")
_TOTALS_SCHEMA = "order_year int, order_month int, category string, line_count bigint, units bigint, total_sales double"
# Sorts before every streaming batch ID.
_INITIAL_VERSION = "0"


class LiveFact:
    """Joins order items to their parent records in ``streams/fact_sales``. Unmatched items are buffered indefinitely.

    Datasets not listed in ``streamed`` are static and are read from ``source`` once, when the job starts.
    """

    area = "streams/fact_sales"

    def __init__(
        self, lake: Lake, source: RawSource, streamed: Sequence[Dataset] = DATASETS
    ):
        self._area = lake.area(self.area)
        self._streamed = streamed
        self._fact = IncrementalFactTable(self._area)
        with scratch_scope(lake.spark):
            self._fact.admit(
                _INITIAL_VERSION,
                {ds: source.read_anew(ds) for ds in DATASETS if ds not in streamed},
            )

    def run(self, feed: Feed) -> None:
        feed.follow(self._streamed, self._area, self._add)

    def _add(self, batch_id: str, batch_dfs: dict[Dataset, DataFrame]) -> None:
        self._fact.merge(batch_id, batch_dfs)

    def read(self) -> DataFrame:
        """Return the current fact table with ``matched_on``, the later of the item's and the order's load dates."""
        return self._fact.read().withColumn(
            "matched_on", greatest("load_date", "orders_load_date")
        )


class LiveCategorySales(LiveFact):
    """Also maintains monthly totals per category in ``streams/category_sales``, with no cutoff for late data."""

    area = "streams/category_sales"

    def __init__(
        self, lake: Lake, source: RawSource, streamed: Sequence[Dataset] = DATASETS
    ):
        super().__init__(lake, source, streamed)
        totals_path = self._area.path("totals")
        self._totals = KeyedTable(
            lake.spark, totals_path, _TOTALS_SCHEMA, _TOTALS_KEY, col("order_year")
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def _add(self, batch_id: str, batch_dfs: dict[Dataset, DataFrame]) -> None:
        metrics = {
            "line_count": lit(1),
            "units": col("quantity"),
            "total_sales": col("sales_amount"),
        }
        new_sales_df = (
            self._fact.merge(batch_id, batch_dfs)
            .withColumns(metrics)
            .select(*_TOTALS_KEY, *metrics)
        )
        totals_df = (
            union_with_label(
                "origin",
                {"stored": self._totals.read(before=batch_id), "batch": new_sales_df},
            )
            .groupBy(*_TOTALS_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in metrics),
                bool_or(col("origin") == "batch").alias("changed")
            )
        )
        self._totals.upsert(batch_id, totals_df.filter("changed").drop("changed"))


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders and order items as streams and return the sales fact table with each row's match date."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir)
    job = LiveFact(lake, source, streamed=[ORDERS, ORDER_ITEMS])
    replay_loads(source, [ORDERS, ORDER_ITEMS], lake, job.run)
    id_columns = ("order_item_id", "order_id", "product_id", "customer_id", "store_id")
    return job.read().select(
        *id_columns,
        "order_date",
        "category",
        "store_region",
        "sales_amount",
        "matched_on"
    )


def stream_monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay order items as a stream and return the line count, units and sales per month and category."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir)
    job = LiveCategorySales(lake, source, streamed=[ORDER_ITEMS])
    replay_loads(source, [ORDER_ITEMS], lake, job.run)
    return job.read()
