"""Top-N rows, running totals and exact quantiles without sorting an entire group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    least,
    spark_partition_id,
    struct,
    when,
)

from tillworks.operators.joins import lookup
from tillworks.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a window group limit (up to 1,000) both before and after the shuffle, so the task
    for a skewed group receives at most ``n`` rows from each map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_row_per_group(
    df: DataFrame, group_by: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")


def running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` in the group up to and including the current row, ignoring nulls.

    ``order_by`` must order each group without ties.
    """
    partials = _running_aggregate(df, order_by, group_by, F.sum, amount)
    total = coalesce(col("_carry") + col("_in_slice"), "_in_slice")
    return partials.withColumn(output_col, total).drop("_carry", "_in_slice")


def running_min(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum ``value`` up to and including the current row, ignoring nulls."""
    partials = _running_aggregate(df, order_by, (), F.min, value)
    return partials.withColumn(output_col, least("_carry", "_in_slice")).drop(
        "_carry", "_in_slice"
    )


def _running_aggregate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    agg_func: Callable,
    value: Column,
) -> DataFrame:
    """Range-partition the rows and add two partial aggregates per group.

    ``_in_slice`` is the running aggregate within the row's partition; ``_carry`` covers all preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    join_key = struct(*group_by, "_slice")
    carry_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*group_by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    # Only a partition's first group can continue from an earlier one, so there is at most one carry per partition.
    carries = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(agg_func(value).alias("_subtotal"))
        .select(
            join_key.alias("_piece"),
            agg_func("_subtotal").over(carry_window).alias("_carry"),
        )
        .filter(col("_carry").isNotNull())
    )
    return (
        partitioned.withColumn("_in_slice", agg_func(value).over(running_window))
        .join(broadcast(carries), join_key == col("_piece"), "left")
        .drop("_slice", "_piece")
    )


def cumulative_histogram(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Count ``rows`` per group and value, with the cumulative count (``rows_so_far``) and group size (``group_rows``).

    Counts accumulate in ascending value order. Group columns and values must not be null.
    """
    histogram = df.groupBy(*group_by, value_col).agg(count("*").alias("rows"))
    cumulative = running_total(
        histogram, [value_col], col("rows"), "rows_so_far", group_by
    )
    group_sizes = cumulative.groupBy(*group_by).agg(F.sum("rows").alias("group_rows"))
    return lookup(cumulative, group_sizes, group_by, "inner")


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ``cumulative_histogram`` group to its nearest-rank percentile, at rank ceil(n * percent / 100)."""
    return F.min(
        when(col("rows_so_far") * 100 >= col("group_rows") * percent, col(value_col))
    )
