"""Reconcile order lines from the raw layer to the fact table and explain why lines are dropped."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from tillworks.datasets import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, STORES
from tillworks.functions.numbers import is_finite, sum_where
from tillworks.operators.rules import Dataset
from tillworks.operators.screening import sparse_lookup
from tillworks.operators.validation import (
    REASON_COLUMN,
    check,
    check_fields,
    first_arrivals,
    rejected_rows,
    staged_rows,
    cast_columns,
)
from tillworks.plans.retail import read_checked_rows
from tillworks.scratch import materialize
from tillworks.sources.raw import RawSource, open_source

_DROP_REASON_COLUMNS = ("missing_parent", "parent_id", "parent_reason")


def _checked_parent_keys(source: RawSource, parent: Dataset) -> DataFrame:
    """Return the id, foreign keys and ``error_reason`` of the first row for each id.

    Field rules take precedence over a parent's other rules. Applying them first avoids shuffling names and other text.
    """
    key_columns = [parent.id_column, *(rule.column for rule in parent.references)]
    df = check_fields(source.rows(parent), parent).select(
        *key_columns, *parent.arrival, col(REASON_COLUMN).alias("field_reason")
    )
    deduplicated_df = first_arrivals(df, parent).drop(*parent.arrival)
    checked_df = check(
        deduplicated_df,
        replace(parent, rules=tuple(parent.references)),
        source.parents(parent),
    )
    return checked_df.select(
        *key_columns, coalesce("field_reason", REASON_COLUMN).alias(REASON_COLUMN)
    )


def _with_rejected_parent(source: RawSource) -> DataFrame:
    """Return checked order lines with ``loss``, the first rejected parent among order, product, customer and store.

    Only rejected parents are joined, which usually keeps the lookups small.
    """

    def flag_rejected_parents(dataset: Dataset, role: str) -> DataFrame:
        drop_reason = struct(
            lit(role).alias("missing_parent"),
            col(dataset.id_column).alias("parent_id"),
            col(REASON_COLUMN).alias("parent_reason"),
        )
        return _checked_parent_keys(source, dataset).withColumn(
            role, when(col(REASON_COLUMN).isNotNull(), drop_reason)
        )

    def get_rejected_parents(parent: Dataset, role: str) -> DataFrame:
        return rejected_rows(flag_rejected_parents(parent, role)).select(
            parent.id_column, role
        )

    rejected_by_key = {
        "store_id": get_rejected_parents(STORES, "store"),
        "customer_id": get_rejected_parents(CUSTOMERS, "customer"),
    }
    orders_df = sparse_lookup(flag_rejected_parents(ORDERS, "order"), rejected_by_key)
    roles = ("order", "customer", "store")
    # Materialize to give the planner an accurate size, so the join can avoid shuffling the order lines.
    dropped_orders_df = materialize(
        orders_df.filter(coalesce(*roles).isNotNull()).select("order_id", *roles)
    )
    rejected_by_key = {
        "product_id": get_rejected_parents(PRODUCTS, "product"),
        "order_id": dropped_orders_df,
    }
    lines_df = sparse_lookup(read_checked_rows(source, ORDER_ITEMS), rejected_by_key)
    return lines_df.withColumn(
        "loss", coalesce("order", "product", "customer", "store")
    )


def _line_amount() -> Column:
    """Return quantity * price for a typed line, or null unless both are positive and the result is finite."""
    quantity = col("quantity")
    price = col("unit_price")
    return when(
        (quantity > 0) & (price > 0) & is_finite(quantity * price), quantity * price
    )


def find_dropped_lines(source: RawSource) -> DataFrame:
    """Return staged lines missing from the fact table, with ``missing_parent``, ``parent_id`` and ``parent_reason``."""
    lines_df = staged_rows(_with_rejected_parent(source), ORDER_ITEMS)
    return lines_df.filter(isnotnull("loss")).select(
        *ORDER_ITEMS.columns, "load_date", "loss.*"
    )


def fact_dropped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged order lines missing from the fact table, with the rejected parent and its rejection reason."""
    return find_dropped_lines(open_source(spark, data_dir)).select(
        "order_item_id", "load_date", *_DROP_REASON_COLUMNS
    )


def rejected_parent_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the lines and amount that each rejected parent excludes from the fact table, to prioritize fixes."""
    return (
        find_dropped_lines(open_source(spark, data_dir))
        .groupBy(*_DROP_REASON_COLUMNS)
        .agg(
            count("*").alias("held_lines"),
            coalesce(F.sum(_line_amount()), lit(0.0)).alias("held_amount"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )


def reconcile_raw_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and amounts per load by outcome: rejected, dropped after staging, or in the fact table."""
    lines_df = cast_columns(
        _with_rejected_parent(open_source(spark, data_dir)), ORDER_ITEMS
    )
    outcome = (
        when(col(REASON_COLUMN).isNotNull(), "rejected")
        .when(col("loss").isNotNull(), "dropped")
        .otherwise("fact")
    )
    outcome_conditions = {
        name: col("fate") == name for name in ("rejected", "dropped", "fact")
    }
    return (
        lines_df.select(
            "load_date", _line_amount().alias("amount"), outcome.alias("fate")
        )
        .groupBy("load_date")
        .agg(
            count("*").alias("raw_rows"),
            *(
                count_if(condition).alias(f"{name}_rows")
                for name, condition in outcome_conditions.items()
            ),
            *(
                sum_where(condition, col("amount")).alias(f"{name}_amount")
                for name, condition in outcome_conditions.items()
            ),
        )
    )
