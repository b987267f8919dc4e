"""Anomaly scoring for orders that pass validation but are outliers for their customer, store or season."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    weekofyear,
    when,
)

from tillworks.functions.numbers import is_finite
from tillworks.operators.joins import lookup
from tillworks.plans.retail import read_sales
from tillworks.scratch import materialize
from tillworks.session import tune_shuffle_partitions, with_small_tasks

_PEER_GROUP_KEYS = {"customer": "customer_id", "store": "store_id", "season": "week"}
# Pseudo-count of orders added to each peer group to shrink small groups towards the chain-wide distribution.
_PRIOR_ORDERS = 10
_NOT_FINITE_SCORE = 99.0


def _order_features() -> dict[str, Column]:
    """Return the feature expressions, transformed to have roughly symmetric distributions."""
    return {
        "value": when(is_finite("order_amount"), log("order_amount")),
        "lines": log("line_count"),
        "delay": asinh(datediff("load_date", "order_date")),
        "price": col("price"),
    }


def _peer_z_score(feature: str, peer_group: str) -> Column:
    """Return the leave-one-out z-score of an order's standardized feature within its peer group."""
    value = col(feature)
    moments = col(f"{peer_group}_{feature}")
    peer_count = moments.orders - 1 + _PRIOR_ORDERS
    mean = (moments.total - value) / peer_count
    return (value - mean) / sqrt(
        (moments.squares - value * value + _PRIOR_ORDERS) / peer_count - mean * mean
    )


def score_order_anomalies(fact: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each order in the fact table by its absolute z-score within each peer group.

    ``score`` is the maximum, so an order that is anomalous only for its customer is still detected. Store and season
    are ignored for a feature whose absolute customer z-score is below half of ``threshold``. ``reason`` names the
    feature: value, lines, delay, or the price of the line that deviates most from its product's median.
    Orders that score at least ``threshold``, or whose amount isn't finite, are marked ``flagged``.
    """
    features = _order_features()
    columns = (
        "order_id",
        "customer_id",
        "store_id",
        "order_date",
        "product_id",
        "sales_amount",
        "load_date",
    )
    log_price = when(is_finite("unit_price"), log("unit_price")).alias("price")
    # Use small tasks: each holds an aggregation group for nearly every input line, even for a product in every basket.
    lines = materialize(
        fact.select(*columns, log_price),
        with_small_tasks(fact.sparkSession),
        packed=True,
    )
    tune_shuffle_partitions(lines.sparkSession, lines.count())
    median_prices = lines.groupBy("product_id").agg(
        percentile_approx("price", 0.5).alias("usual")
    )
    price_deviation = col("price") - col("usual")
    baskets = (
        lookup(lines, median_prices, "product_id")
        .groupBy("order_id", "customer_id", "store_id", "order_date")
        .agg(
            count("*").alias("line_count"),
            F.sum("sales_amount").alias("order_amount"),
            F.min("load_date").alias("load_date"),
            F.max(struct(F.abs(price_deviation), price_deviation.alias("excess")))[
                "excess"
            ].alias("price"),
        )
    )
    orders = materialize(
        baskets.withColumns({**features, "week": weekofyear("order_date")})
    )
    feature_stats = orders.agg(
        *(struct(avg(name), stddev_pop(name)) for name in features)
    ).first()
    orders = orders.withColumns(
        {
            name: (col(name) - (mean or 0.0)) / (stddev or 1.0)
            for name, (mean, stddev) in zip(features, feature_stats)
        }
    )

    with_z_scores = orders
    for peer_group, key in _PEER_GROUP_KEYS.items():
        moments = (
            struct(
                count(name).alias("orders"),
                F.sum(name).alias("total"),
                F.sum(F.pow(name, 2)).alias("squares"),
            ).alias(f"{peer_group}_{name}")
            for name in features
        )
        with_z_scores = lookup(with_z_scores, orders.groupBy(key).agg(*moments), key)
        with_z_scores = with_z_scores.withColumns(
            {
                f"{peer_group}_{name}": _peer_z_score(name, peer_group)
                for name in features
            }
        )

    def build_finding(score: Column, reason: Column) -> Column:
        return struct(F.round(score, 6).alias("score"), reason.alias("reason"))

    findings = [
        when(
            col("value").isNull(),
            build_finding(lit(_NOT_FINITE_SCORE), lit("value is not finite")),
        )
    ]
    for name, peer_group in product(features, _PEER_GROUP_KEYS):
        z_score = col(f"{peer_group}_{name}")
        finding = build_finding(
            F.abs(z_score), when(z_score > 0, f"{name} high").otherwise(f"{name} low")
        )
        findings.append(
            finding
            if peer_group == "customer"
            else when(F.abs(f"customer_{name}") >= threshold / 2, finding)
        )
    peer_scores = (
        F.round(
            greatest(*(F.abs(f"{peer_group}_{name}") for name in features)), 6
        ).alias(f"{peer_group}_score")
        for peer_group in _PEER_GROUP_KEYS
    )
    scored = with_z_scores.withColumn("worst", greatest(*findings)).select(
        *baskets.drop("load_date", "price").columns,
        *peer_scores,
        "worst.*",
        (col("worst.score") >= threshold).alias("flagged"),
    )
    return materialize(scored, fact.sparkSession, packed=True)


def score_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score orders for anomalies in value, size, prices and load delay, and flag the outliers."""
    return score_order_anomalies(read_sales(spark, data_dir))
