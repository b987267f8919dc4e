"""Register uploaded load folders in the catalog, and report on the contents of the resulting tables."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, isnull, lit, split

from tillworks.datasets import DATASETS, union_per_dataset
from tillworks.functions.numbers import sum_where
from tillworks.lake import Lake
from tillworks.operators.frames import union_all
from tillworks.operators.rules import Dataset
from tillworks.scratch import materialize
from tillworks.session import map_concurrently, with_settings
from tillworks.sources.catalog import crawl, raw_table
from tillworks.sources.landing import land_files, list_data_files, list_files
from tillworks.sources.uploads import (
    filter_data_files,
    read_upload_table,
    small_file_settings,
)

# Spark holds a scan's entire file listing in driver memory during planning, so limit the files per scan.
FILES_PER_SCAN = 50_000
_PARALLEL_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 1,
    "spark.sql.sources.ignoreDataLocality": "true",
}


def crawl_raw_area(lake: Lake) -> dict[Dataset, list[tuple[str, date]]]:
    """Add new partitions and columns to the five raw tables, and return each table's columns with their first load date."""
    return dict(zip(DATASETS, map_concurrently(partial(crawl, lake), DATASETS)))


def _batch_load_folders(lake: Lake) -> list[list[tuple[str, str]]]:
    """Group non-empty (dataset, load date) folders into batches of up to ``FILES_PER_SCAN`` files or one larger folder."""
    path_parts = split("file_path", "[/=]")
    # Safe to collect: one row per dataset and load date.
    file_counts = (
        list_files(lake.spark, lake.raw)
        .groupBy(path_parts[1], path_parts[3])
        .count()
        .collect()
    )
    batches, batch_file_count = [[]], 0
    for dataset, load_date, file_count in sorted(file_counts):
        if batch_file_count and batch_file_count + file_count > FILES_PER_SCAN:
            batches.append([])
            batch_file_count = 0
        batches[-1].append((dataset, load_date))
        batch_file_count += file_count
    return batches


def summarise_in_batches(
    lake: Lake, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``summarise`` to each raw table in batches of whole loads, and union the results, tagged by ``dataset``."""
    scan_lake = replace(
        lake,
        spark=with_settings(
            lake.spark, small_file_settings(lake.spark) | _PARALLEL_LISTING_CONF
        ),
    )
    raw_dfs = dict(
        zip(DATASETS, map_concurrently(partial(raw_table, scan_lake), DATASETS))
    )

    def summarise_batch(batch: list[tuple[str, str]], dataset: Dataset) -> DataFrame:
        load_dates = [
            expr(f"DATE '{load_date}'")
            for name, load_date in batch
            if name == dataset.name
        ]
        return summarise(raw_dfs[dataset].filter(col("load_date").isin(load_dates)))

    summary_dfs = []
    for batch in _batch_load_folders(lake):
        if summary_dfs:
            # Refresh the tables, or Spark would keep the file listings of previous batches cached.
            for dataset in DATASETS:
                scan_lake.spark.catalog.refreshTable(
                    scan_lake.table_name(f"raw_{dataset.name}")
                )
        summary_dfs.append(
            materialize(union_per_dataset(partial(summarise_batch, batch)), lake.spark)
        )
    return union_all(summary_dfs)


def build_column_inventory(
    lake: Lake, columns: dict[Dataset, list[tuple[str, date]]]
) -> DataFrame:
    """Return each crawled column's position, first load date, and row, null and distinct counts in its table."""
    entries = [
        (dataset.name, name, position, added_on)
        for dataset in DATASETS
        for position, (name, added_on) in enumerate(columns[dataset], 1)
    ]
    columns_df = lake.spark.createDataFrame(
        entries, "dataset string, column_name string, position int, added_on date"
    )

    def count_values(df: DataFrame) -> DataFrame:
        return (
            df.unpivot(["load_date"], None, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
        )

    batch_counts_df = summarise_in_batches(lake, count_values)
    value_counts_df = batch_counts_df.groupBy("dataset", "column_name", "value").agg(
        F.sum("count").alias("count")
    )
    stats_df = value_counts_df.groupBy("dataset", "column_name").agg(
        F.sum("count").alias("row_count"),
        sum_where(isnull("value"), col("count")).alias("null_count"),
        count("value").alias("distinct_count"),
    )
    return columns_df.join(stats_df, ["dataset", "column_name"], "left").fillna(0)


def build_folder_inventory(lake: Lake) -> DataFrame:
    """Return each load folder's file count, size in bytes, and record count in its catalog table."""
    files_by_folder = list_data_files(lake.spark, lake.raw).groupBy(
        "dataset", "load_date"
    )
    record_counts_df = summarise_in_batches(
        lake, lambda df: df.groupBy("load_date").count()
    )
    return (
        files_by_folder.agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
        .join(record_counts_df, ["dataset", "load_date"], "left")
        .select(
            "dataset",
            "load_date",
            "files",
            "bytes",
            coalesce("count", lit(0)).alias("records"),
        )
    )


def register_load_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw tables, land the uploads, crawl them, and list every folder that became queryable."""
    lake = Lake.temporary(spark)
    crawl_raw_area(lake)
    land_files(read_upload_table(spark, data_dir), lake.raw)
    crawl_raw_area(lake)
    return build_folder_inventory(lake)


def evolve_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the raw table schemas by crawling the earliest load and then the rest, and return the column inventory."""
    lake = Lake.temporary(spark)
    uploads_df = read_upload_table(spark, data_dir)
    earliest_date = filter_data_files(uploads_df).agg(F.min("load_date")).first()[0]
    is_earliest = get(split("file_path", "/"), 2).eqNullSafe(
        f"load_date={earliest_date}"
    )
    for batch_filter in (is_earliest, ~is_earliest):
        land_files(uploads_df.filter(batch_filter), lake.raw)
        columns = crawl_raw_area(lake)
    return build_column_inventory(lake, columns)
