"""Format drift detection for raw columns, whether or not the new format fails validation.

A value's format mask (the ``form`` column) replaces each number with ``9`` and each word with ``a``,
so ``12,50`` becomes ``9,9``. Nulls have an empty mask. Each load's format distribution is compared
with a baseline of all previous loads.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    regexp_replace,
    sqrt,
    struct,
)

from tillworks.datasets import union_per_dataset
from tillworks.operators.joins import lookup
from tillworks.operators.profiling import value_counts
from tillworks.operators.rules import Dataset
from tillworks.scratch import materialize
from tillworks.sources.raw import open_source

_COLUMN_KEY = ["dataset", "column_name"]
_LOAD_KEY = [*_COLUMN_KEY, "load_date"]
# Minimum increase in standard errors, so that sampling noise in small loads doesn't trigger alerts.
_Z_THRESHOLD = 4


def _format_mask(column: str, is_date: bool) -> Column:
    """Build a column's format mask. Dates are masked per digit, since only field widths reveal the field order."""
    digit_pattern = "[0-9]" if is_date else "[0-9]+"
    return coalesce(
        regexp_replace(
            regexp_replace(column, digit_pattern, "9"), r"[\p{L}\p{M}]+", "a"
        ),
        lit(""),
    )


def count_formats(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the row count (``rows``) by ``load_date``, ``column_name`` and ``form``."""
    masks = {
        column: _format_mask(column, dataset.types.get(column) == "date")
        for column in dataset.columns
    }
    return value_counts(
        df.withColumns(masks), dataset.columns, ["load_date"]
    ).withColumnRenamed("value", "form")


def detect_format_drift(counts_df: DataFrame, min_increase: float = 0.1) -> DataFrame:
    """Return the drift and the format with the largest share increase per ``dataset``, column and load after the first.

    ``distance`` is the total variation distance: the share of rows that must change format to match the baseline.
    ``alert`` is set if a format's share rose by at least ``min_increase`` and the rise is statistically significant.
    """

    def sum_prior_loads(row_count: Column, *group_by: str) -> Column:
        prior_window = (
            Window.partitionBy(*group_by)
            .orderBy("load_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(row_count).over(prior_window), lit(0))

    counts_df = materialize(counts_df)
    row_count = col("rows")
    sizes_df = counts_df.groupBy(*_LOAD_KEY).agg(
        F.sum(row_count).alias("load_rows"),
        sum_prior_loads(F.sum(row_count), *_COLUMN_KEY).alias("history"),
    )
    formats_df = lookup(
        counts_df.withColumn(
            "before", sum_prior_loads(row_count, *_COLUMN_KEY, "form")
        ),
        sizes_df,
        _LOAD_KEY,
    ).filter("history > 0")

    share = row_count / col("load_rows")
    baseline_share = col("before") / col("history")
    share_delta = share - baseline_share
    top_increase = F.max(
        struct(
            share_delta.alias("change"),
            "form",
            share.alias("now"),
            baseline_share.alias("before"),
        )
    )
    max_std_error = 0.5 * sqrt(1 / col("load_rows") + 1 / col("history"))
    drift_df = formats_df.groupBy(*_LOAD_KEY, "load_rows", "history").agg(
        F.sum(greatest(share_delta, lit(0.0))).alias("distance"),
        top_increase["form"].alias("rising_form"),
        top_increase["now"].alias("share"),
        top_increase["before"].alias("earlier_share"),
        (
            top_increase["change"]
            >= greatest(lit(min_increase), max_std_error * _Z_THRESHOLD)
        ).alias("alert"),
    )
    return drift_df.drop("history")


def load_format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report format drift, and the format whose share grew most, for each raw column and load."""
    source = open_source(spark, data_dir)
    return detect_format_drift(
        union_per_dataset(lambda dataset: count_formats(source.rows(dataset), dataset))
    )
