"""Checked rows, staged rows and the sales fact table as lazy plans over raw data.

Use these for analyses that don't need persisted tables: Spark then reads and shuffles only the
columns that the analysis uses.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, month, year

from tillworks.datasets import (
    CUSTOMERS,
    DATASETS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
)
from tillworks.operators.joins import lookup
from tillworks.operators.popular import deferred_lookup
from tillworks.operators.rules import Dataset
from tillworks.operators.validation import (
    check,
    check_fields,
    first_arrivals,
    filter_valid_rows,
    valid_rows,
)
from tillworks.session import run_concurrently, map_concurrently
from tillworks.sources.raw import RawSource, open_source

FACT_COLUMNS = {
    "order_item_id": "string",
    "order_id": "string",
    "product_id": "string",
    "customer_id": "string",
    "store_id": "string",
    "order_date": "date",
    "order_year": "int",
    "order_month": "int",
    "quantity": "int",
    "unit_price": "double",
    "sales_amount": "double",
    "product_name": "string",
    "category": "string",
    "customer_name": "string",
    "customer_region": "string",
    "store_name": "string",
    "store_region": "string",
    "load_date": "date",
}
FACT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FACT_COLUMNS.items())

# The columns that each parent table adds to an order line.
_PARENT_COLUMNS = {
    ORDERS: ("customer_id", "store_id", "order_date"),
    PRODUCTS: ("product_name", "category"),
    CUSTOMERS: ("customer_name", "region AS customer_region"),
    STORES: ("store_name", "region AS store_region"),
}


def read_checked_rows(source: RawSource, dataset: Dataset) -> DataFrame:
    """Return every raw row with its ``error_reason``."""
    return check(source.rows(dataset), dataset, source.parents(dataset))


def sound_firsts(source: RawSource, dataset: Dataset) -> DataFrame:
    """Return typed rows that pass the field and duplicate rules. Foreign keys are not checked."""
    return filter_valid_rows(
        first_arrivals(check_fields(source.rows(dataset), dataset), dataset)
    )


def staged(source: RawSource, dataset: Dataset) -> DataFrame:
    """Return the rows that validation stages. Cheaper than ``read_checked_rows``, as rejected rows need no reason."""
    return valid_rows(source.rows(dataset), dataset, source.parents(dataset))


def join_sales(
    rows_of: Callable[[Dataset], DataFrame],
    how: str = "inner",
    extra_columns: Sequence[str] = (),
    wide: bool = False,
) -> DataFrame:
    """Join order lines with their four parent tables. ``rows_of`` must return typed rows, one per id.

    The result has ``FACT_COLUMNS`` plus ``known_on``, the latest load date of the five joined rows. Each
    parent's ``load_date`` and ``extra_columns`` are included with a prefix, as in ``orders_load_date``.

    Set ``wide`` when using all columns. For large tables, it defers the name lookups for the most frequent products
    and stores until after the last shuffle, at the cost of extra scans.
    """

    def select_attributes(dataset: Dataset) -> DataFrame:
        rows = rows_of(dataset)
        if dataset is ORDER_ITEMS:
            return rows.select(*dataset.columns, "load_date")
        # Customer files usually have no region column.
        if dataset is CUSTOMERS and "region" not in rows.columns:
            rows = rows.selectExpr("*", "string(NULL) AS region")
        prefixed_columns = (
            f"{column} AS {dataset.name}_{column}"
            for column in ("load_date", *extra_columns)
        )
        return rows.selectExpr(
            dataset.id_column, *_PARENT_COLUMNS[dataset], *prefixed_columns
        )

    def start_lookup(
        rows: DataFrame, parent_df: DataFrame, join_key: str
    ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        return (
            deferred_lookup(rows, parent_df, join_key, how)
            if wide
            else (lookup(rows, parent_df, join_key, how), lambda df: df)
        )

    customers, products, stores, orders, order_items = map_concurrently(
        select_attributes, DATASETS
    )
    # Join orders to stores and customers first, so the much larger order items table is shuffled at most twice.
    (orders, with_stores), (order_items, with_products) = run_concurrently(
        partial(start_lookup, orders, stores, "store_id"),
        partial(start_lookup, order_items, products, "product_id"),
    )
    joined_df = lookup(
        order_items, lookup(orders, customers, "customer_id", how), "order_id", how
    )
    return with_products(with_stores(joined_df)).withColumns(
        {
            "order_year": year("order_date"),
            "order_month": month("order_date"),
            "sales_amount": col("quantity") * col("unit_price"),
            "known_on": greatest(
                "load_date", *(f"{parent.name}_load_date" for parent in _PARENT_COLUMNS)
            ),
        }
    )


def sales(source: RawSource) -> DataFrame:
    """Apply ``join_sales`` to raw data. The inner joins with staged parents enforce the foreign-key rules."""
    return join_sales(partial(sound_firsts, source))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table computed from the raw data under ``data_dir``."""
    return sales(open_source(spark, data_dir)).select(*FACT_COLUMNS)
