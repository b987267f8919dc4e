"""Exact per-column statistics. Counts are pre-aggregated before the shuffle, so frequent values don't cause skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct

from tillworks.functions.sql import identifier


def value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per group, ``column_name`` and ``value``, including nulls. The columns must share a type."""
    unpivoted = df.unpivot(
        list(group_by),
        [identifier(column) for column in columns],
        "column_name",
        "value",
    )
    return unpivoted.groupBy(*group_by, "column_name", "value").agg(
        count("*").alias("rows")
    )


def column_counts(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, null count and distinct count in a single pass."""
    row_count = count("*")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            row_count.alias("row_count"),
            (row_count - count(identifier(name))).alias("null_count"),
            count_distinct(identifier(name)).alias("distinct_count"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))
