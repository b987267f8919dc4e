"""The star schema: five staging tables over one run's folders, four dimensions and the sales fact table."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dayofmonth,
    lit,
    month,
    year,
)

from tillworks.datasets import (
    CUSTOMERS,
    DATASETS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
)
from tillworks.lake import Lake, Table
from tillworks.operators.frames import union_with_label
from tillworks.operators.joins import lookup
from tillworks.operators.profiling import column_counts
from tillworks.operators.rules import Dataset
from tillworks.plans import retail
from tillworks.session import map_concurrently
from tillworks.sources.partitions import overwrite_folder
from tillworks.sources.raw import open_source

STAGING_COLUMNS = {
    PRODUCTS: "product_id string, product_name string, category string, price double",
    CUSTOMERS: "customer_id string, customer_name string, region string",
    STORES: "store_id string, store_name string, region string",
    ORDERS: "order_id string, customer_id string, store_id string, order_date date",
    ORDER_ITEMS: "order_item_id string, order_id string, product_id string, quantity int, unit_price double",
}

StagedRows = Callable[[Dataset], DataFrame]


def staging_name(dataset: Dataset) -> str:
    return f"staging_{dataset.name}"


def staging_schema(dataset: Dataset) -> str:
    return f"{STAGING_COLUMNS[dataset]}, load_date date"


def register_staging(
    lake: Lake, run_date: date, datasets: Iterable[Dataset] = DATASETS
) -> None:
    """Point the staging tables at the folders of one run. No data is copied."""
    for dataset in datasets:
        location = lake.run_outputs(dataset.name, run_date).staging
        lake.declare_table(staging_name(dataset), location, staging_schema(dataset))


@dataclass(frozen=True)
class StarTable(Table):
    """A star schema table and the query that builds it from staged rows."""

    inputs: tuple[Dataset, ...]
    select: Callable[[StagedRows], DataFrame]

    def build(self, lake: Lake, rows_of: StagedRows | None = None) -> DataFrame:
        """Create or replace the table, by default from the lake's staging tables."""
        rows_of = rows_of or (lambda dataset: lake.table(staging_name(dataset)))
        return lake.save_table(self, self.select(rows_of))


def _define_dimension(dataset: Dataset, *attributes: str) -> StarTable:
    """Define a dimension table. Staged ids are unique, so no shuffle is needed to deduplicate it."""
    return StarTable(
        f"dim_{dataset.name}",
        f"dim/{dataset.name}",
        (dataset,),
        lambda rows_of: rows_of(dataset).select(dataset.id_column, *attributes),
    )


def _build_order_dates(rows_of: StagedRows) -> DataFrame:
    order_dates = rows_of(ORDERS).select(col("order_date").alias("date")).distinct()
    return order_dates.withColumns(
        {"year": year("date"), "month": month("date"), "day": dayofmonth("date")}
    )


def _sales(rows_of: StagedRows) -> DataFrame:
    """Build the sales fact rows, sorted within partitions.

    The partitioned write already requires a sort by month. Also sorting by order id compresses ids and dates better.
    """
    sales = retail.join_sales(rows_of, wide=True).select(*retail.FACT_COLUMNS)
    return sales.sortWithinPartitions(
        "order_year", "order_month", "order_id", "order_item_id"
    )


DIM_PRODUCTS = _define_dimension(PRODUCTS, "product_name", "category")
DIM_CUSTOMERS = _define_dimension(CUSTOMERS, "customer_name", "region")
DIM_STORES = _define_dimension(STORES, "store_name", "region")
DIM_DATE = StarTable("dim_date", "dim/date", (ORDERS,), _build_order_dates)
FACT_SALES = StarTable(
    "fact_sales",
    "fact/sales",
    DATASETS,
    _sales,
    columns=retail.FACT_SCHEMA,
    partition_by=("order_year", "order_month"),
)
STAR_TABLES = (DIM_PRODUCTS, DIM_CUSTOMERS, DIM_STORES, DIM_DATE, FACT_SALES)


def order_totals(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Return staged orders with their basket size and value, using 0 for orders with no lines in the fact table."""
    basket_totals = fact.groupBy("order_id").agg(
        count("*").alias("line_count"),
        count_distinct("product_id").alias("product_count"),
        F.sum("quantity").alias("units"),
        F.sum("sales_amount").alias("order_amount"),
    )
    zero_filled = {name: coalesce(name, lit(0)) for name in basket_totals.columns[1:]}
    return lookup(
        orders.select(*ORDERS.columns), basket_totals, "order_id"
    ).withColumns(zero_filled)


def build_temp_staging(
    spark: SparkSession, data_dir: str, datasets: Iterable[Dataset] = DATASETS
) -> Lake:
    """Create a temporary lake with staging tables for the given datasets."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir)
    run_date = date.today()

    def stage_dataset(dataset: Dataset) -> None:
        overwrite_folder(
            retail.staged(source, dataset),
            lake.run_outputs(dataset.name, run_date).staging,
        )
        register_staging(lake, run_date, [dataset])

    map_concurrently(stage_dataset, datasets)
    return lake


def _build_temp_table(
    spark: SparkSession, data_dir: str, table: StarTable
) -> DataFrame:
    return table.build(build_temp_staging(spark, data_dir, table.inputs))


def build_temp_star(spark: SparkSession, data_dir: str, *tables: StarTable) -> Lake:
    """Create a temporary lake with the fact table or the product and store dimensions, without writing staging data."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir)
    map_concurrently(
        lambda table: table.build(
            lake, lambda dataset: retail.sound_firsts(source, dataset)
        ),
        tables,
    )
    return lake


def declare_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every declared column of the staging tables: its data type and its row, null and distinct counts."""
    lake = build_temp_staging(spark, data_dir)
    table_names = [staging_name(dataset) for dataset in DATASETS]
    return union_with_label(
        "table_name", {name: column_counts(lake.table(name)) for name in table_names}
    )


def build_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: id, name and category of every staged product."""
    return _build_temp_table(spark, data_dir, DIM_PRODUCTS)


def build_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension. The region is null unless the customer files include it."""
    return _build_temp_table(spark, data_dir, DIM_CUSTOMERS)


def build_dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension: id, name and region of every staged store."""
    return _build_temp_table(spark, data_dir, DIM_STORES)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: every date with a staged order, and its calendar fields."""
    return _build_temp_table(spark, data_dir, DIM_DATE)


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: staged order lines of any order status whose four parents are also staged."""
    return _build_temp_table(spark, data_dir, FACT_SALES)


def build_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order-level table: one row per staged order with its line count, product count, units and amount."""
    source = open_source(spark, data_dir)
    totals = order_totals(retail.staged(source, ORDERS), retail.sales(source))
    return Lake.temporary(spark).save_table(
        Table("order_totals", "fact/order_totals"), totals
    )
