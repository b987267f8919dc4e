"""Exact profiling of raw columns, for review before adding or changing validation rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, struct, trim, when

from tillworks.datasets import union_per_dataset
from tillworks.functions.numbers import sum_where
from tillworks.operators.frames import union_all
from tillworks.operators.profiling import value_counts
from tillworks.sources.raw import open_source


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, blank, padded and distinct counts, maximum length and most frequent value for each text column."""
    value = col("value")
    count = col("rows")
    trimmed = trim("value")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value, count))
    )
    # Add a zero-count placeholder per column so that all columns appear even if the table is empty.
    placeholders_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("rows")
    )
    return (
        union_all([value_counts(df, columns), placeholders_df])
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_where(value.isNull(), count).alias("null_count"),
            sum_where(trimmed == "", count).alias("blank_count"),
            sum_where((trimmed != "") & (trimmed != value), count).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["rows"].alias("top_count"),
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all CSV columns of the five raw datasets."""
    source = open_source(spark, data_dir)
    return union_per_dataset(
        lambda dataset: profile_text_columns(source.scan(dataset), dataset.columns)
    )
