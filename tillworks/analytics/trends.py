"""Sales trends. All windows run over daily or monthly aggregates, so partition size is bounded by the date range."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    last_day,
    lit,
    make_date,
    unix_date,
    when,
)

from tillworks.datasets import ORDERS
from tillworks.functions.numbers import sum_where
from tillworks.functions.text import normalize_upper
from tillworks.incremental.current_orders import get_latest_versions
from tillworks.operators.validation import staged_rows
from tillworks.plans.reports import total_sales
from tillworks.plans.retail import read_checked_rows, read_sales, sales
from tillworks.sources.raw import open_source

STATUSES = ("COMPLETED", "CANCELLED", "PENDING", "RETURNED")


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Compute monthly sales per store, with month-over-month and year-over-year ratios and a year-to-date total."""
    window = Window.partitionBy("store_id").orderBy(
        col("order_year") * 12 + col("order_month")
    )
    ytd_window = Window.partitionBy("store_id", "order_year").orderBy("order_month")

    def sales_ratio(lag_months: int) -> Column:
        return col("total_sales") / F.sum("total_sales").over(
            window.rangeBetween(-lag_months, -lag_months)
        )

    return total_sales(fact, "store_id", "order_year", "order_month").withColumns(
        {
            "month_ratio": sales_ratio(1),
            "year_ratio": sales_ratio(12),
            "ytd_sales": F.sum("total_sales").over(ytd_window),
        }
    )


def moving_averages(fact: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Compute sales and trailing averages over ``spans`` calendar days for each category and day with sales."""
    window = Window.partitionBy("category").orderBy(unix_date("order_date"))
    averages = {
        f"average_{days}d": F.sum("total_sales").over(window.rangeBetween(1 - days, 0))
        / days
        for days in spans
    }
    return total_sales(fact, "category", "order_date").withColumns(averages)


def compute_restatements(dated_sales: DataFrame, grace_days: int = 7) -> DataFrame:
    """Compute added sales and running totals per month and ``known_on`` date, flagging additions after month close."""
    increments = dated_sales.groupBy("order_year", "order_month", "known_on").agg(
        count("*").alias("added_rows"), F.sum("sales_amount").alias("added_sales")
    )
    running_sales = F.sum("added_sales").over(
        Window.partitionBy("order_year", "order_month").orderBy("known_on")
    )
    month_end = last_day(make_date("order_year", "order_month", lit(1)))
    return increments.withColumns(
        {
            "total_sales": running_sales,
            "is_restatement": datediff("known_on", month_end) > grace_days,
        }
    )


def pivot_sales_by_status(fact: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Pivot monthly sales by current order status, ignoring case and padding. Unknown statuses map to ``OTHER``."""
    status = when(
        normalize_upper("status").isin(*STATUSES), normalize_upper("status")
    ).otherwise("OTHER")
    statuses = current_orders.select("order_id", status.alias("status"))
    orders = total_sales(fact, "order_id", "order_year", "order_month").join(
        statuses, "order_id", "left"
    )
    status_aggs = [
        sum_where(col("status") == name, col("total_sales")).alias(
            f"{name.lower()}_sales"
        )
        for name in (*STATUSES, "OTHER")
    ]
    return orders.groupBy("order_year", "order_month").agg(*status_aggs)


def store_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly sales month over month and year over year, with a year-to-date total."""
    return monthly_growth(read_sales(spark, data_dir))


def daily_sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per category with 7-day and 28-day moving averages, counting days without sales as 0."""
    return moving_averages(read_sales(spark, data_dir))


def restate_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each month's sales total across loads, flagging data that arrived more than a week after month end."""
    return compute_restatements(sales(open_source(spark, data_dir)))


def sales_by_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly sales by latest order status, since the fact table includes cancelled and pending orders."""
    source = open_source(spark, data_dir)
    valid_orders = staged_rows(
        read_checked_rows(source, ORDERS.allowing_duplicates()), ORDERS
    )
    return pivot_sales_by_status(sales(source), get_latest_versions(valid_orders))
