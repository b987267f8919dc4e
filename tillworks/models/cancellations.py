"""Predicts order cancellations with logistic regression on store, customer, weekday and basket size."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    log1p,
    pmod,
    struct,
    weekday,
    when,
)

from tillworks.datasets import ORDER_ITEMS, ORDERS
from tillworks.operators.joins import lookup
from tillworks.plans.retail import sound_firsts, staged
from tillworks.scratch import materialize
from tillworks.sources.raw import open_source

_NUM_FOLDS = 5
# Pseudo-count of orders used to smooth each store's or customer's cancellation rate towards the global rate.
_PRIOR_ORDERS = 40


def _with_target_encoding(
    orders: DataFrame, train_df: DataFrame, key: str, global_rate: float
) -> DataFrame:
    """Add ``{key}_odds``, the smoothed log odds of cancellation among the key's training orders.

    The encoding is out-of-fold, so a training order's own label never leaks into its features.
    """
    out_of_fold_counts = [
        struct(
            count_if(out_of_fold & col("cancelled")).alias("cancelled"),
            count_if(out_of_fold).alias("orders"),
        )
        for out_of_fold in (col("fold") != fold for fold in range(_NUM_FOLDS + 1))
    ]
    counts = col("views")[col("fold")]
    rate = coalesce(
        (counts.cancelled + _PRIOR_ORDERS * global_rate)
        / (counts.orders + _PRIOR_ORDERS),
        lit(global_rate),
    )
    with_counts = lookup(
        orders,
        train_df.groupBy(key).agg(array(*out_of_fold_counts).alias("views")),
        key,
    )
    return with_counts.withColumn(f"{key}_odds", log(rate / (1 - rate))).drop("views")


def predict_cancellation_probabilities(
    orders: DataFrame, order_items: DataFrame, cutoff: date
) -> DataFrame:
    """Train on completed and cancelled orders before ``cutoff``, and score all orders on or after it."""
    is_cancelled = when(col("status") == "CANCELLED", True).when(
        col("status") == "COMPLETED", False
    )
    is_recent = col("order_date") >= cutoff.isoformat()
    # Recent orders get a separate fold, so their target encoding uses all training orders.
    fold = when(is_recent, _NUM_FOLDS).otherwise(
        pmod(F.hash("order_id"), lit(_NUM_FOLDS))
    )
    with_line_counts = lookup(
        orders,
        order_items.groupBy("order_id").agg(count("*").alias("lines")),
        "order_id",
    ).fillna({"lines": 0})
    examples = materialize(
        with_line_counts.withColumns({"cancelled": is_cancelled, "fold": fold}).filter(
            is_recent | col("cancelled").isNotNull()
        )
    )
    train_df = examples.filter(~is_recent)
    positives, total = train_df.agg(count_if("cancelled"), count("*")).first()
    global_rate = (positives + 1) / (total + 2)
    if positives in (0, total):
        return examples.filter(is_recent).select(
            "order_id", "cancelled", lit(global_rate).alias("probability")
        )

    for key in ("store_id", "customer_id"):
        examples = _with_target_encoding(examples, train_df, key, global_rate)
    weekday_dummies = (
        (weekday("order_date") == day).cast("double") for day in range(1, 7)
    )
    features = array(
        "store_id_odds",
        "customer_id_odds",
        log1p("lines"),
        least("lines", lit(10)),
        *weekday_dummies,
    )
    features_df = materialize(
        examples.select(
            "order_id", "order_date", "cancelled", features.alias("features")
        )
    )
    features_df = features_df.withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("cancelled").cast("int"),
        }
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
        features_df.filter(~is_recent)
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(features_df.filter(is_recent)).select(
        "order_id", "cancelled", probability
    )


def predict_order_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation probability and any known outcome for each staged order of the last eight weeks."""
    source = open_source(spark, data_dir)
    cutoff = source.newest_load(ORDERS) - timedelta(weeks=8)
    return predict_cancellation_probabilities(
        staged(source, ORDERS), sound_firsts(source, ORDER_ITEMS), cutoff
    )
