"""Store feed reliability checks: late-arriving orders and reporting gaps."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lead,
    log,
)

from tillworks.datasets import ORDERS
from tillworks.functions.numbers import sum_where
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import cumulative_histogram, exact_percentile
from tillworks.plans.retail import staged
from tillworks.scratch import materialize
from tillworks.sources.raw import open_source


def delivery_lags(orders_df: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Compute exact per-store statistics on the lag in days between order date and load date for staged orders."""
    lags_df = orders_df.select(
        "store_id", datediff("load_date", "order_date").alias("lag")
    )
    lag, row_count = col("lag"), col("rows")
    return (
        cumulative_histogram(lags_df, ["store_id"], "lag")
        .groupBy("store_id")
        .agg(
            F.sum(row_count).alias("order_count"),
            sum_where(lag > late_after_days, row_count).alias("late_orders"),
            sum_where(lag < 0, row_count).alias("future_orders"),
            exact_percentile("lag", 50).alias("median_lag"),
            exact_percentile("lag", 95).alias("p95_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def find_reporting_gaps(
    orders_df: DataFrame,
    min_expected_orders: float = 3,
    false_alarm_rate: float = 0.01,
    max_break_days: int = 90,
) -> DataFrame:
    """Find date ranges in which a store had no orders but at least ``min_expected_orders`` were expected.

    Gap length is measured in chain-wide orders, so holidays and low seasons are not reported as gaps. Expected orders
    are based on the store's share of chain-wide orders while it reported. ``alert`` flags gaps so long that only
    ``false_alarm_rate`` of stores would have one by chance. ``resumed_on`` is null for an ongoing gap.

    Late-arriving orders always count; only orders dated after their load are excluded. A chain-wide break of more than
    ``max_break_days`` starts a new trading period, evaluated separately, so an outlier date like 1970 creates no gap.
    """
    valid_orders_df = orders_df.filter(col("order_date") <= col("load_date"))
    daily_counts_df = materialize(
        valid_orders_df.groupBy("store_id", "order_date").agg(
            count("*").alias("orders")
        )
    )

    # These windows stay small because they hold only one row per calendar day.
    date_window = Window.orderBy("order_date")
    daily_total = F.sum("orders")
    chain_totals_df = daily_counts_df.groupBy("order_date").agg(
        (F.sum(daily_total).over(date_window) - daily_total).alias("at_opening"),
        F.sum(daily_total).over(date_window).alias("at_closing"),
        datediff("order_date", F.lag("order_date").over(date_window)).alias(
            "break_days"
        ),
    )
    chain_totals_df = chain_totals_df.withColumn(
        "period", count_if(col("break_days") > max_break_days).over(date_window)
    )
    chain_totals_df = chain_totals_df.withColumn(
        "at_end", F.max("at_closing").over(Window.partitionBy("period"))
    )
    store_window = Window.partitionBy("store_id", "period")
    store_date_window = store_window.orderBy("order_date")
    store_orders = F.sum("orders").over(store_window)
    chain_orders_in_gap = coalesce(
        lead("at_opening").over(store_date_window), "at_end"
    ) - col("at_closing")
    store_share = store_orders / (
        F.max("at_closing").over(store_window) - F.min("at_opening").over(store_window)
    )
    gaps_df = lookup(daily_counts_df, chain_totals_df, "order_date", "inner").select(
        "store_id",
        date_add("order_date", 1).alias("silent_from"),
        lead("order_date").over(store_date_window).alias("resumed_on"),
        (chain_orders_in_gap * store_share).alias("expected_orders"),
        (
            chain_orders_in_gap * store_share > log(store_orders / false_alarm_rate)
        ).alias("alert"),
    )
    return gaps_df.filter(col("expected_orders") >= min_expected_orders)


def store_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per store: median, 95th percentile, maximum, and counts of late and future-dated orders."""
    return delivery_lags(staged(open_source(spark, data_dir), ORDERS))


def store_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected gaps in each store's orders, such as when a till stops uploading."""
    return find_reporting_gaps(staged(open_source(spark, data_dir), ORDERS))


def kiosk_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected gaps in each store's kiosk orders. The kiosk feed uses the same validation rules as orders."""
    source = open_source(spark, data_dir)
    kiosk_dataset = replace(ORDERS, name="kiosk_orders")
    return find_reporting_gaps(staged(source, kiosk_dataset))
