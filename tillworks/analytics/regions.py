"""Regional sales analytics: rollups, top products, distinct customers and order value quantiles."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_distinct,
    explode,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    when,
)

from tillworks.datasets import CUSTOMERS
from tillworks.functions.numbers import is_finite, round_to_cents
from tillworks.functions.sketches import distinct_sketch
from tillworks.incremental.customer_versions import build_scd2_history
from tillworks.lake import Lake
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import top_n_per_group
from tillworks.plans.reports import total_sales
from tillworks.plans.retail import read_sales, sales
from tillworks.plans.star import DIM_PRODUCTS, DIM_STORES, FACT_SALES, build_temp_star
from tillworks.scratch import materialize
from tillworks.session import tune_shuffle_partitions, with_small_tasks
from tillworks.sources.partitions import overwrite_folder
from tillworks.sources.raw import open_source

_ROLLUP_COLUMNS = ("store_region", "store_id", "category")
_REGION_MONTH_COLUMNS = ["store_region", "order_year", "order_month"]
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_sales_rollup(lake: Lake) -> DataFrame:
    """Roll up sales, units, orders and customers in the stored star schema by region, store and category.

    Each order has one customer, so rows are aggregated by order and then by customer. This turns both
    distinct counts into plain counts and avoids expanding the fact table once for each. The grouping keys
    are nearly unique per input row, so tasks are kept small, even when one product is in every basket.
    """
    spark = lake.spark
    lake = replace(lake, spark=with_small_tasks(lake.spark))
    fact = lake.table(FACT_SALES.name).drop("store_region", "category")
    tune_shuffle_partitions(lake.spark, fact.count())
    stores = lake.table(DIM_STORES.name).select(
        "store_id", col("region").alias("store_region")
    )
    products = lake.table(DIM_PRODUCTS.name).select("product_id", "category")
    depth = (len(_ROLLUP_COLUMNS) - bit_count(grouping_id())).alias("depth")
    aggs = [F.sum("total_sales").alias("total_sales"), F.sum("units").alias("units")]
    # Each order belongs to one store, so the order counts at depth 2 also roll up to depths 0 and 1.
    order_keys = ["store_region", "store_id", "customer_id", "order_id"]
    orders = (
        lookup(
            lookup(fact, stores, "store_id", "inner"), products, "product_id", "inner"
        )
        .withColumnsRenamed({"sales_amount": "total_sales", "quantity": "units"})
        .groupingSets([order_keys, [*order_keys, "category"]], *order_keys, "category")
        .agg(depth, *aggs)
    )
    customers = orders.groupBy("depth", *_ROLLUP_COLUMNS, "customer_id").agg(
        *aggs, F.count("*").alias("order_count")
    )
    depths = when(col("depth") == 2, lit([0, 1, 2])).otherwise(array("depth"))
    masked_keys = {
        name: when(col("depth") >= level, col(name))
        for level, name in enumerate(_ROLLUP_COLUMNS, start=1)
    }
    aggs.append(F.sum("order_count").alias("order_count"))
    totals = (
        customers.withColumn("depth", explode(depths))
        .withColumns(masked_keys)
        .groupBy("depth", *_ROLLUP_COLUMNS)
        .agg(*aggs, count_distinct("customer_id").alias("customer_count"))
    )
    return materialize(totals, spark)


def best_sellers(fact: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products per region and month, with their share of that group's total sales."""
    product_totals = materialize(
        total_sales(fact, *_REGION_MONTH_COLUMNS, "product_id", "product_name")
    )
    top_products = top_n_per_group(
        product_totals,
        _REGION_MONTH_COLUMNS,
        [round_to_cents("total_sales").desc(), "product_id"],
        count,
        "position",
    )
    region_totals = product_totals.groupBy(*_REGION_MONTH_COLUMNS).agg(
        F.sum("total_sales").alias("market")
    )
    share = (col("total_sales") / col("market")).alias("share")
    return top_products.join(region_totals, _REGION_MONTH_COLUMNS).select(
        *_REGION_MONTH_COLUMNS,
        "position",
        "product_id",
        "product_name",
        "total_sales",
        share
    )


def sales_by_home_state(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate monthly line counts and sales by customer state, using the SCD2 version valid on the order date.

    A customer's first version also applies to earlier orders. Sales are pre-aggregated by customer and day
    before the join, so even a hot key such as a walk-in account contributes only one row per day.
    """
    day = col("order_date")
    month_columns = ["order_year", "order_month"]
    daily_totals = fact.groupBy("customer_id", day, *month_columns).agg(
        F.count("*").alias("line_count"), F.sum("sales_amount").alias("total_sales")
    )
    has_started = (col("version") == 1) | (day >= col("valid_from"))
    has_expired = day >= col("valid_to")
    return (
        lookup(
            daily_totals,
            versions,
            "customer_id",
            where=has_started & (col("is_current") | ~has_expired),
        )
        .groupBy("state", *month_columns)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("total_sales").alias("total_sales"),
        )
    )


def write_customer_sketches(lake: Lake, fact: DataFrame) -> DataFrame:
    """Write the line count and an HLL sketch of customer IDs for each region and month."""
    sketches = fact.groupBy(
        "store_region", trunc("order_date", "month").alias("month")
    ).agg(
        F.count("*").alias("line_count"), distinct_sketch("customer_id").alias("sketch")
    )
    return overwrite_folder(
        sketches, lake.path("summaries", "customers_by_region_month")
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Cube line counts and estimated distinct customers by region and month, using only the sketches."""
    return sketches.cube("store_region", "month").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )


def order_value_quantiles(fact: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 order values per region, with a relative rank error of at most 1 / ``accuracy``."""
    order_totals = total_sales(
        fact.filter(is_finite("sales_amount")), "store_region", "order_id"
    )
    quantiles = percentile_approx(
        round_to_cents("total_sales"), list(_QUANTILES.values()), accuracy
    )
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return order_totals.groupBy("store_region").agg(
        F.count("*").alias("order_count"), *quantile_columns
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by region, store and category with all subtotals, for drill-down reports."""
    return compute_sales_rollup(
        build_temp_star(spark, data_dir, FACT_SALES, DIM_STORES, DIM_PRODUCTS)
    )


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each region and month."""
    return best_sellers(read_sales(spark, data_dir))


def sales_by_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the customer's state as of the order date, which the fact table doesn't store."""
    source = open_source(spark, data_dir)
    return sales_by_home_state(
        sales(source), build_scd2_history(source.rows(CUSTOMERS))
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct purchasing customers per region and month, with totals that count each customer once."""
    return estimate_distinct_customers(
        write_customer_sketches(Lake.temporary(spark), read_sales(spark, data_dir))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value in each region."""
    return order_value_quantiles(read_sales(spark, data_dir))
