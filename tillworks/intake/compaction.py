"""Compact many small CSV uploads into a few Parquet files with one schema per dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from tillworks.datasets import DATASETS, union_per_dataset
from tillworks.functions.numbers import sum_where
from tillworks.lake import Lake
from tillworks.operators.profiling import value_counts
from tillworks.operators.rules import Dataset
from tillworks.session import map_concurrently
from tillworks.sources.landing import open_uploads
from tillworks.sources.partitions import overwrite_partitions
from tillworks.sources.uploads import Uploads


def compact(lake: Lake, uploads: Uploads) -> dict[Dataset, DataFrame]:
    """Write every record, unvalidated and with its source file and position, to ``compacted/DATASET/load_date=DAY``."""
    compacted_dfs = map_concurrently(
        lambda dataset: overwrite_partitions(
            uploads.rows(dataset), lake.path("compacted", dataset.name), "load_date"
        ),
        DATASETS,
    )
    return dict(zip(DATASETS, compacted_dfs))


def compute_control_totals(dfs: dict[Dataset, DataFrame]) -> DataFrame:
    """Count rows, nulls, distinct values and characters per column and load, for reconciliation with the source."""
    counts_df = union_per_dataset(
        lambda dataset: value_counts(dfs[dataset], dataset.columns, ["load_date"])
    )
    value, row_count = col("value"), col("rows")
    return counts_df.groupBy("dataset", "load_date", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        sum_where(value.isNull(), row_count).alias("null_count"),
        count(value).alias("distinct_count"),
        sum_where(value.isNotNull(), length(value) * row_count).alias("characters"),
    )


def compact_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all uploads and return control totals computed from the written files."""
    return compute_control_totals(
        compact(Lake.temporary(spark), open_uploads(spark, data_dir))
    )
