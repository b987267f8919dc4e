"""Price analytics: list price comparison, outlier detection, elasticity and price-volume decomposition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    log,
    max_by,
    regr_sxx,
    regr_sxy,
    trunc,
    try_divide,
    when,
)

from tillworks.datasets import PRODUCTS
from tillworks.functions.numbers import is_finite, sum_where
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import cumulative_histogram, exact_percentile
from tillworks.operators.validation import filter_well_formed
from tillworks.plans.retail import read_sales, sales
from tillworks.scratch import materialize
from tillworks.sources.raw import open_source

_FLOAT_TOLERANCE = 1e-9


def build_price_history(raw_products: DataFrame) -> DataFrame:
    """Return one list price per product and load, effective from ``price_date`` until ``replaced_on``."""
    prices = (
        filter_well_formed(raw_products, PRODUCTS)
        .filter(is_finite("price"))
        .groupBy("product_id", col("load_date").alias("price_date"))
        .agg(max_by("price", "line_id").alias("list_price"))
    )
    replaced_on = lead("price_date").over(
        Window.partitionBy("product_id").orderBy("price_date")
    )
    return prices.select(
        "product_id", "list_price", "price_date", replaced_on.alias("replaced_on")
    )


def with_list_prices(fact: DataFrame, price_history: DataFrame) -> DataFrame:
    """Add the list price as of the order date and the paid-to-list ratio. Price periods must not overlap."""
    day = col("order_date")
    is_effective = (day >= col("price_date")) & (
        col("replaced_on").isNull() | (day < col("replaced_on"))
    )
    joined = lookup(fact, price_history, "product_id", where=is_effective).drop(
        "replaced_on"
    )
    return joined.withColumn("paid_ratio", col("unit_price") / col("list_price"))


def price_outliers(
    fact: DataFrame, factor: float = 4, min_sales: int = 10
) -> DataFrame:
    """Return sales priced more than a factor of ``factor`` above or below the product's exact lower median."""
    lines = materialize(
        fact.filter(is_finite("unit_price")).select(
            "order_item_id", "product_id", "unit_price"
        )
    )
    medians = (
        cumulative_histogram(lines, ["product_id"], "unit_price")
        .filter(col("group_rows") >= min_sales)
        .groupBy("product_id")
        .agg(exact_percentile("unit_price", 50).alias("median_price"))
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return lookup(
        lines, medians, "product_id", "inner", where=direction.isNotNull()
    ).withColumn("direction", direction)


def elasticities(fact: DataFrame) -> DataFrame:
    """Estimate price elasticity per category by regressing log units on log price, both demeaned per product.

    Each product's centred sums of squares and cross-products come from mergeable moments, so one pass is enough.
    """
    log_price = log("unit_price")
    log_units = log("quantity")
    product_stats = (
        fact.filter(is_finite("unit_price"))
        .groupBy("category", "product_id")
        .agg(
            count("*").alias("lines"),
            (F.min("unit_price") < F.max("unit_price")).alias("repriced"),
            regr_sxy(log_units, log_price).alias("xy"),
            regr_sxx(log_units, log_price).alias("xx"),
        )
    )
    slope = try_divide(F.sum("xy"), F.sum("xx"))
    return (
        product_stats.filter("repriced")
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            F.sum("lines").alias("line_count"),
            when(F.abs(slope) < _FLOAT_TOLERANCE, 0.0)
            .otherwise(slope)
            .alias("elasticity"),
        )
    )


def price_and_volume(fact: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month sales change into price, volume and assortment effects.

    A category with sales in only one of the two months gets 0 for the other. The fact table's first month is
    excluded because it has no baseline. Products sold in only one of the two months make up ``lapsed_sales``
    and ``new_sales``. For the rest, ``volume_index`` is the change in units at the previous month's prices
    (Laspeyres), and ``price_index`` is the change in prices weighted by the current month's units (Paasche).
    So total = (previous - lapsed) * volume * price + new.
    """
    product_totals = (
        fact.filter(is_finite("sales_amount"))
        .groupBy("category", "product_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum("sales_amount").alias("sales"))
    )
    # Emit each row twice: as the current period for its own month and as the previous period for the next.
    period_aggs = [
        F.sum(when(col("age") == month_offset, col(metric))).alias(f"{metric}_{period}")
        for month_offset, period in enumerate(("now", "before"))
        for metric in ("units", "sales")
    ]
    period_totals = (
        product_totals.withColumn("age", explode(lit([0, 1])))
        .groupBy("category", "product_id", add_months("month", "age").alias("month"))
        .agg(*period_aggs)
    )
    current_sales = col("sales_now")
    previous_sales = col("sales_before")
    sales_at_base_prices = F.sum(
        previous_sales / col("units_before") * col("units_now")
    )
    decomposition = period_totals.groupBy("category", "month").agg(
        coalesce(F.sum(previous_sales), lit(0)).alias("previous_sales"),
        sum_where(current_sales.isNull(), previous_sales).alias("lapsed_sales"),
        try_divide(
            sales_at_base_prices, sum_where(current_sales.isNotNull(), previous_sales)
        ).alias("volume_index"),
        try_divide(
            sum_where(previous_sales.isNotNull(), current_sales), sales_at_base_prices
        ).alias("price_index"),
        sum_where(previous_sales.isNull(), current_sales).alias("new_sales"),
        coalesce(F.sum(current_sales), lit(0)).alias("total_sales"),
    )
    decomposition = materialize(decomposition)
    min_month, max_month = decomposition.agg(F.min("month"), F.max("month")).first()
    return decomposition.filter((col("month") > min_month) & (col("month") < max_month))


def list_price_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the list price as of its order date, for measuring discounts."""
    source = open_source(spark, data_dir)
    lines = sales(source).select(
        "order_item_id", "product_id", "order_date", "unit_price"
    )
    return with_list_prices(lines, build_price_history(source.rows(PRODUCTS)))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales above four times or below a quarter of the product's median price, e.g. misplaced decimal points."""
    return price_outliers(read_sales(spark, data_dir))


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity: the percentage change in units per line for a 1% price increase."""
    return elasticities(read_sales(spark, data_dir))


def monthly_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly sales change into price, volume, and new or lapsed products."""
    return price_and_volume(read_sales(spark, data_dir))
