"""Integrity checks for the stored star schema, useful after a partial rebuild or a manual correction."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, isnull, lit, struct

from tillworks.functions.numbers import sum_where
from tillworks.lake import Lake
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.plans.star import FACT_SALES, STAR_TABLES, build_temp_staging
from tillworks.session import map_concurrently

# Maps each dimension's columns to their names in the fact table. The key column must come first.
_FACT_COLUMNS_BY_DIMENSION = {
    "dim_products": {
        "product_id": "product_id",
        "product_name": "product_name",
        "category": "category",
    },
    "dim_customers": {
        "customer_id": "customer_id",
        "customer_name": "customer_name",
        "region": "customer_region",
    },
    "dim_stores": {
        "store_id": "store_id",
        "store_name": "store_name",
        "region": "store_region",
    },
    "dim_date": {"date": "order_date", "year": "order_year", "month": "order_month"},
}


def _count_failures(
    table: str, counts_df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return checked and failing row counts for each check, given grouped rows with a ``count`` column."""
    row_count = col("count")
    check_results = [
        struct(
            lit(table).alias("table_name"),
            lit(check_name).alias("check_name"),
            coalesce(F.sum(row_count), lit(0)).alias("checked_rows"),
            sum_where(condition, row_count).alias("failing_rows"),
        )
        for check_name, condition in failure_conditions.items()
    ]
    return counts_df.agg(array(*check_results).alias("findings")).select(
        inline("findings")
    )


def _check_primary_key(lake: Lake, table: str, key: str) -> DataFrame:
    is_null_or_duplicate = isnull(key) | (col("count") > 1)
    return _count_failures(
        table,
        lake.table(table).groupBy(key).count(),
        {f"{key} is a key": is_null_or_duplicate},
    )


def _check_sales_amounts(lake: Lake) -> DataFrame:
    is_mismatch = ~col("sales_amount").eqNullSafe(col("quantity") * col("unit_price"))
    counts_df = lake.table(FACT_SALES.name).groupBy(is_mismatch.alias("wrong")).count()
    return _count_failures(
        FACT_SALES.name,
        counts_df,
        {"sales_amount is quantity times unit_price": col("wrong")},
    )


def _check_references(lake: Lake, dimension: str) -> DataFrame:
    """Check the fact table's foreign key and denormalized columns against a dimension.

    The fact table is pre-aggregated on those columns before the join.
    """
    dim_columns = list(_FACT_COLUMNS_BY_DIMENSION[dimension])
    fact_columns = list(_FACT_COLUMNS_BY_DIMENSION[dimension].values())
    dim_df = lake.table(dimension).select(*dim_columns).toDF(*fact_columns)
    dim_df = dim_df.groupBy(fact_columns[0]).agg(
        F.min(struct(*fact_columns)).alias("member")
    )
    counts_df = lookup(
        lake.table(FACT_SALES.name).groupBy(*fact_columns).count(),
        dim_df,
        fact_columns[0],
    )
    failure_conditions = {
        f"{fact_columns[0]} is in {dimension}": isnull("member"),
        f"values agree with {dimension}": struct(*fact_columns) != col("member"),
    }
    return _count_failures(FACT_SALES.name, counts_df, failure_conditions)


def integrity_report(lake: Lake) -> DataFrame:
    """Return ``failing_rows`` for each star schema table and check. All counts are zero if the data is consistent."""
    primary_keys = {FACT_SALES.name: "order_item_id"} | {
        table: next(iter(columns))
        for table, columns in _FACT_COLUMNS_BY_DIMENSION.items()
    }
    return union_all(
        [
            *(
                _check_primary_key(lake, table, key)
                for table, key in primary_keys.items()
            ),
            *(
                _check_references(lake, dimension)
                for dimension in _FACT_COLUMNS_BY_DIMENSION
            ),
            _check_sales_amounts(lake),
        ]
    )


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and verify its primary keys, foreign keys, denormalized columns and sales amounts."""
    lake = build_temp_staging(spark, data_dir)
    map_concurrently(lambda table: table.build(lake), STAR_TABLES)
    return integrity_report(lake)
