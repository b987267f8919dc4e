"""Customer analytics: RFM scoring, cohort retention and entity resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    floor,
    lit,
    trunc,
    try_divide,
)

from tillworks.datasets import CUSTOMERS, ORDERS
from tillworks.functions.calendar import month_number
from tillworks.functions.numbers import is_finite, round_to_cents
from tillworks.functions.text import normalize_lower
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.operators.profiling import value_counts
from tillworks.operators.ranking import running_total
from tillworks.operators.spelling import one_edit_links
from tillworks.plans.retail import sales, staged
from tillworks.scratch import materialize
from tillworks.sources.raw import open_source


def compute_rfm_metrics(fact_df: DataFrame, as_of: date) -> DataFrame:
    """Compute days since last purchase, order count and total spend per customer from sales on or before `as_of`."""
    as_of_col = lit(as_of.isoformat()).cast("date")
    return (
        fact_df.filter(is_finite("sales_amount") & (col("order_date") <= as_of_col))
        .groupBy("customer_id")
        .agg(
            datediff(as_of_col, F.max("order_date")).alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            round_to_cents(F.sum("sales_amount")).alias("total_sales"),
        )
    )


def add_rfm_scores(rfm_df: DataFrame) -> DataFrame:
    """Add a quintile score (1-5) for each RFM metric, based on the fraction of customers with a strictly worse value."""
    metrics = {
        "recency": -col("recency_days"),
        "frequency": col("order_count"),
        "monetary": col("total_sales"),
    }
    scored_df = materialize(rfm_df).withColumns(
        {name: metric.cast("double") for name, metric in metrics.items()}
    )
    cumulative_df = running_total(
        value_counts(scored_df, list(metrics)),
        ["value"],
        col("rows"),
        "so_far",
        ["column_name"],
    )
    scaled_rank = try_divide((col("so_far") - col("rows")) * 5, lit(scored_df.count()))
    for name in metrics:
        score_lookup_df = cumulative_df.filter(col("column_name") == name).select(
            "value", floor(scaled_rank).cast("int") + 1
        )
        scored_df = lookup(scored_df, score_lookup_df.toDF(name, f"{name}_score"), name)
    return scored_df.drop(*metrics)


def cohort_retention(customers_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Compute active customer counts and retention rates by signup month and months since signup."""
    members_df = customers_df.select(
        "customer_id",
        "signup_date",
        trunc("signup_date", "month").alias("cohort_month"),
    )
    months_since = (month_number("order_date") - month_number("signup_date")).alias(
        "months_since"
    )
    active_df = (
        lookup(
            orders_df,
            members_df,
            "customer_id",
            "inner",
            where=col("order_date") >= col("signup_date"),
        )
        .groupBy("cohort_month", months_since)
        .agg(count_distinct("customer_id").alias("active_customers"))
    )
    cohort_sizes_df = members_df.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    return active_df.join(cohort_sizes_df, "cohort_month").withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def cluster_duplicate_customers(customers_df: DataFrame) -> DataFrame:
    """Cluster customers in the same city by transitively linking normalized names within edit distance 1."""
    city = normalize_lower("city").alias("scope")
    name = normalize_lower("customer_name").alias("text")
    normalized_df = materialize(customers_df.select("customer_id", city, name))
    # Collapse all customers with the same normalized city and name into a single graph node.
    nodes_df = (
        normalized_df.filter(col("scope") != "")
        .groupBy("scope", "text")
        .agg(F.min("customer_id").alias("node"))
    )
    components_df = connected_components(one_edit_links(nodes_df))
    clustered_df = lookup(
        normalized_df, lookup(nodes_df, components_df, "node"), ["scope", "text"]
    )
    members_df = materialize(
        clustered_df.select(
            "customer_id", coalesce("root", "node", "customer_id").alias("group_id")
        )
    )
    return lookup(
        members_df,
        members_df.groupBy("group_id").agg(count("*").alias("group_size")),
        "group_id",
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing customer on recency, frequency and monetary value as of the latest orders load date."""
    source = open_source(spark, data_dir)
    return add_rfm_scores(
        compute_rfm_metrics(sales(source), source.newest_load(ORDERS))
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each signup cohort that ordered in the signup month and each subsequent month."""
    source = open_source(spark, data_dir)
    return cohort_retention(staged(source, CUSTOMERS), staged(source, ORDERS))


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staged customers by fuzzy matching to find likely duplicates that key-based deduplication misses."""
    return cluster_duplicate_customers(staged(open_source(spark, data_dir), CUSTOMERS))
