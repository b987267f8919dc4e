"""Rebuilds the star schema and reports from existing staging data only, for example after a repair."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillworks.datasets import DATASETS, ORDER_ITEMS, ORDERS
from tillworks.lake import Lake
from tillworks.operators.screening import sparse_lookup
from tillworks.operators.validation import filter_valid_rows
from tillworks.plans.repair import run_repair
from tillworks.plans.reports import REPORTS, report_table
from tillworks.plans.star import (
    FACT_SALES,
    STAR_TABLES,
    register_staging,
    staging_schema,
)
from tillworks.plans.warehouse import WarehouseRun
from tillworks.session import map_concurrently
from tillworks.sources import folders
from tillworks.sources.raw import SourceError, open_source


def rebuild_star(lake: Lake, run_date: date) -> None:
    """Rebuild the dimensions, fact table and reports from one run date's staging folders.

    No raw data is read. All tables are written before any is published, so a failed write leaves the old ones in place.
    """
    staging_paths = {
        dataset: lake.run_outputs(dataset.name, run_date).staging
        for dataset in DATASETS
    }
    if incomplete_paths := [
        path
        for path in staging_paths.values()
        if not folders.is_complete(lake.spark, path)
    ]:
        raise SourceError(f"No finished staging in {incomplete_paths}")
    staged_dfs = {
        dataset: lake.spark.read.schema(staging_schema(dataset)).parquet(path)
        for dataset, path in staging_paths.items()
    }
    drafts = map_concurrently(
        lambda table: lake.draft(table, table.select(staged_dfs.get)), STAR_TABLES
    )
    fact = drafts[STAR_TABLES.index(FACT_SALES)]
    map_concurrently(
        lambda name: lake.draft(report_table(name), REPORTS[name](fact)), REPORTS
    )
    for table in (*STAR_TABLES, *map(report_table, REPORTS)):
        lake.publish(table)
    register_staging(lake, run_date)


def register_star_tables(lake: Lake) -> list[str]:
    """Register the published star tables and reports in this session's catalog and return their names."""
    return [
        table.name
        for table in (*STAR_TABLES, *map(report_table, REPORTS))
        if lake.attach(table)
    ]


def rebuild_star_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline, repair orders and order lines, and return the rebuilt fact table with recovered sales flagged."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir).as_csv(lake.raw)
    run_date = source.newest_load(*DATASETS)
    datasets_to_repair = (ORDERS, ORDER_ITEMS)
    WarehouseRun(lake, run_date, source).run()
    repair_results = map_concurrently(
        lambda dataset: run_repair(lake, dataset, run_date, source), datasets_to_repair
    )
    rebuild_star(lake, run_date)
    recovered_ids = {
        dataset.id_column: filter_valid_rows(result_df)
        .select(dataset.id_column, lit(True).alias(dataset.name))
        .distinct()
        for dataset, result_df in zip(datasets_to_repair, repair_results)
    }
    fact = sparse_lookup(lake.table(FACT_SALES.name), recovered_ids)
    is_recovered = coalesce(
        *(dataset.name for dataset in datasets_to_repair), lit(False)
    ).alias("recovered")
    id_columns = ("order_item_id", "order_id", "product_id", "customer_id", "store_id")
    return fact.select(
        *id_columns,
        "order_date",
        "category",
        "store_region",
        "sales_amount",
        is_recovered,
    )
