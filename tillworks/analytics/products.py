"""Product analytics: ABC classification and market basket analysis."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, size, try_divide, when

from tillworks.functions.numbers import is_finite, round_to_cents
from tillworks.operators.cooccurrence import (
    Baskets,
    frequent_itemsets,
    materialize_baskets,
    pair_counts,
    partner_counts,
)
from tillworks.operators.pagerank import basket_pagerank
from tillworks.operators.ranking import running_total
from tillworks.plans.reports import total_sales
from tillworks.plans.retail import read_sales
from tillworks.scratch import materialize
from tillworks.session import run_concurrently


def abc_classes(fact: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Return each product's cumulative sales share, and an ABC class based on the share of higher-ranked products."""
    totals = total_sales(fact.filter(is_finite("sales_amount")), "product_id")
    # Sum whole cents to avoid rounding error, so a product exactly on a threshold is classified correctly.
    cents = F.round(col("total_sales") * 100)
    rounded = totals.withColumn("total_sales", round_to_cents("total_sales"))
    ranked = running_total(
        rounded, [desc("total_sales"), "product_id"], cents, "so_far"
    )
    total = lit(ranked.agg(F.sum(cents)).first()[0]).cast("double")
    prior_scaled = (col("so_far") - cents) * 100
    abc_class = (
        when(prior_scaled < total * a_percent, "A")
        .when(prior_scaled < total * b_percent, "B")
        .otherwise("C")
    )
    share = try_divide("so_far", total)
    return ranked.select(
        "product_id",
        "total_sales",
        share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _select_basket_items(fact: DataFrame) -> DataFrame:
    return fact.select(col("order_id").alias("basket"), col("product_id").alias("item"))


def baskets(fact: DataFrame) -> DataFrame:
    """Materialize the distinct (order, product) pairs as ``basket`` and ``item`` columns."""
    return materialize(_select_basket_items(fact).distinct())


def build_grouped_baskets(fact: DataFrame) -> Baskets:
    """Materialize the same data as ``baskets``, with each normal-sized order's products grouped into one row."""
    return materialize_baskets(_select_basket_items(fact))


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def compute_pair_lift(basket_items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Compute lift for product pairs that co-occur in at least ``min_orders`` baskets."""
    pairs = pair_counts(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    lift = (
        col("pair_orders")
        / col("orders_a")
        * _count_baskets(basket_items)
        / col("orders_b")
    )
    return pairs.withColumn("lift", lift)


def find_frequent_bundles(
    basket_items: DataFrame, min_orders: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find itemsets of any size in at least ``min_orders`` baskets, with a minimum support of 1 / ``support_divisor``."""
    basket_count = _count_baskets(basket_items)
    return frequent_itemsets(
        basket_items, max(min_orders, ceil(basket_count / support_divisor))
    ).select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        try_divide("baskets", lit(basket_count)).alias("support"),
    )


def compute_product_pagerank(items: DataFrame | Baskets) -> DataFrame:
    """Compute each product's PageRank and degree (neighbour count) in the co-purchase graph."""
    items = materialize_baskets(items)
    scores, degrees = run_concurrently(
        lambda: basket_pagerank(items), lambda: materialize(partner_counts(items))
    )
    return scores.join(degrees, "item", "left").select(
        col("item").alias("product_id"),
        "score",
        coalesce("partners", lit(0)).alias("neighbours"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (the first 80% of sales), B (up to 95%) or C."""
    return abc_classes(read_sales(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together at least five times, with their lift."""
    return compute_pair_lift(baskets(read_sales(spark, data_dir)))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of products frequently bought in the same order, as bundle candidates."""
    return find_frequent_bundles(baskets(read_sales(spark, data_dir)))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank centrality in the co-purchase graph."""
    return compute_product_pagerank(build_grouped_baskets(read_sales(spark, data_dir)))
