"""Load monitoring: volume anomalies, rejection rate spikes and resent loads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    when,
)

from tillworks.datasets import ORDER_ITEMS, ORDERS, union_per_dataset
from tillworks.functions.numbers import sum_where
from tillworks.operators.rules import Dataset
from tillworks.operators.validation import REASON_COLUMN
from tillworks.plans.retail import read_checked_rows
from tillworks.sources.raw import open_source


def _multiply_counts(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals to avoid bigint overflow."""
    return left.cast("decimal(19, 0)") * right.cast("decimal(19, 0)")


def detect_load_anomalies(outcomes_df: DataFrame, baseline_loads: int = 8) -> DataFrame:
    """Compare each load of checked rows with a rolling baseline of the preceding loads of its ``dataset``.

    A load is flagged if its row count is above 1.5 times or below half the baseline mean, or its rejection rate
    is more than twice the baseline. Ratios are cross-multiplied, so values exactly at a threshold never alert.
    """
    loads_df = outcomes_df.groupBy("dataset", "load_date").agg(
        count("*").alias("total_rows"), count(REASON_COLUMN).alias("rejected_rows")
    )
    baseline_window = (
        Window.partitionBy("dataset")
        .orderBy("load_date")
        .rowsBetween(-baseline_loads, -1)
    )
    total = col("total_rows")
    rejected = col("rejected_rows")
    prior_loads, prior_total, prior_rejected = (
        agg.over(baseline_window) for agg in (count("*"), F.sum(total), F.sum(rejected))
    )
    is_volume_anomaly = (total * prior_loads * 2 > prior_total * 3) | (
        total * prior_loads * 2 < prior_total
    )
    is_rejection_spike = _multiply_counts(rejected, prior_total) > _multiply_counts(
        prior_rejected * 2, total
    )
    return loads_df.withColumns(
        {
            "baseline_rows": avg(total).over(baseline_window),
            "baseline_rate": prior_rejected / prior_total,
            "volume_alert": coalesce(is_volume_anomaly, lit(False)),
            "reject_alert": coalesce(is_rejection_spike, lit(False)),
        }
    )


def row_origins(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return ``load_date`` and the first-seen load date (``origin``) for each distinct row of each load.

    Duplicates are combined before the shuffle into a set of dates, whose size is bounded by the number of days.
    """
    load_dates_df = df.groupBy(*dataset.columns).agg(
        collect_set("load_date").alias("loads")
    )
    return load_dates_df.select(
        explode("loads").alias("load_date"), array_min("loads").alias("origin")
    )


def detect_resent_loads(origins_df: DataFrame) -> DataFrame:
    """Count previously seen distinct rows per ``dataset`` and load, and find the load that most originate from.

    ``main_origin_share`` is the fraction of that origin load's new rows that were resent. Detection uses this
    fraction rather than the later load's size, because duplicates usually arrive together with new rows.
    """
    row_count = col("count")
    is_resent = col("origin") < col("load_date")
    origin_new_rows = F.sum(when(~is_resent, row_count)).over(
        Window.partitionBy("dataset", "origin")
    )
    overlap_df = (
        origins_df.groupBy("dataset", "load_date", "origin")
        .count()
        .withColumn("share", row_count / origin_new_rows)
    )
    main_origin = F.max(when(is_resent, struct(row_count, "origin", "share")))
    return overlap_df.groupBy("dataset", "load_date").agg(
        F.sum(row_count).alias("distinct_rows"),
        sum_where(is_resent, row_count).alias("resent_rows"),
        main_origin["origin"].alias("main_origin"),
        main_origin["share"].alias("main_origin_share"),
        coalesce(main_origin["share"] > 0.5, lit(False)).alias("is_resend"),
    )


def load_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order and order item loads, flagging volume or rejection rate anomalies against the previous eight."""
    source = open_source(spark, data_dir)
    monitored_datasets = [ORDERS, ORDER_ITEMS]
    return detect_load_anomalies(
        union_per_dataset(
            lambda dataset: read_checked_rows(source, dataset).select(
                "load_date", REASON_COLUMN
            ),
            monitored_datasets,
        )
    )


def find_resent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's exact duplicates of earlier rows, flagging it as a resend if it repeats most of another load."""
    source = open_source(spark, data_dir)
    return detect_resent_loads(
        union_per_dataset(lambda dataset: row_origins(source.rows(dataset), dataset))
    )
