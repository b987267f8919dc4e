"""A current-state orders table, in which resent orders are upserted by order ID."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillworks.datasets import ORDERS, get_parent_datasets
from tillworks.functions.calendar import month_number
from tillworks.lake import Lake
from tillworks.operators.joins import broadcast_if_few
from tillworks.operators.validation import (
    REASON_COLUMN,
    check,
    rejected_rows,
    staged_rows,
)
from tillworks.scratch import materialize
from tillworks.sources.batches import BatchFolders, KeyedTable
from tillworks.sources.merge_log import Merge, MergeLog
from tillworks.sources.raw import POSITION_TYPE, RawSource, open_source, raw_schema

_SCHEMA = (
    "order_id string, customer_id string, store_id string, order_date date, status string,"
    f" load_date date, first_load_date date, versions bigint, place {POSITION_TYPE}"
)
_QUARANTINE_SCHEMA = f"{raw_schema(ORDERS, numbered=False)}, place {POSITION_TYPE}, {REASON_COLUMN} string"
_UPDATE_COLUMNS = ("customer_id", "store_id", "order_date", "status")


def get_latest_versions(
    valid_df: DataFrame,
    tiebreak_col: str = "line_id",
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return each order's latest values, first load date and version count from typed rows and any ``existing_df``."""
    new_df = valid_df.withColumns(
        {"first_load_date": col("load_date"), "versions": lit(1)}
    )
    version_cols = ("load_date", tiebreak_col, *_UPDATE_COLUMNS)
    return (
        (new_df if existing_df is None else existing_df.unionByName(new_df))
        .groupBy("order_id")
        .agg(
            *(
                F.max(struct(*version_cols))[column].alias(column)
                for column in version_cols
            ),
            F.min("first_load_date").alias("first_load_date"),
            F.sum("versions").alias("versions"),
        )
    )


def _get_orders_table(lake: Lake) -> KeyedTable:
    """Return the orders table, sharded by first load month. Most resends are recent, so old shards rarely change."""
    location = lake.path("current", "orders")
    return KeyedTable(
        lake.spark, location, _SCHEMA, ["order_id"], month_number("first_load_date")
    )


def _get_quarantine_tables(lake: Lake) -> list[BatchFolders]:
    """Return the tables for each merge's rejected rows and for pending rows that still lack a parent record."""
    names = ("rejected_orders", "waiting_orders")
    return [
        BatchFolders(lake.spark, lake.path("current", name), _QUARANTINE_SCHEMA)
        for name in names
    ]


def current_orders(lake: Lake) -> DataFrame:
    return _get_orders_table(lake).read().drop("place")


def read_quarantined_orders(lake: Lake) -> DataFrame:
    rejected_table, pending_table = _get_quarantine_tables(lake)
    return rejected_table.read_all().unionByName(pending_table.read_last())


def merge_orders(lake: Lake, source: RawSource, through: date) -> None:
    """Merge unprocessed files up to and including ``through``, and quarantine their invalid rows.

    Rows with an unknown customer or store are revalidated on every merge and upserted once those records arrive.
    """
    orders_table, (rejected_table, pending_table) = _get_orders_table(
        lake
    ), _get_quarantine_tables(lake)
    is_orphan = col(REASON_COLUMN).isin([rule.reason for rule in ORDERS.references])

    def process_batch(merge: Merge) -> None:
        pending_df = pending_table.read_last(before=merge.label).drop(REASON_COLUMN)
        batch_df = (
            merge.rows(ORDERS).select(*pending_df.columns).unionByName(pending_df)
        )
        validated_df = materialize(
            check(batch_df, ORDERS.allowing_duplicates(), merge.source.parents(ORDERS))
        )
        rejected_table.write(
            merge.label, rejected_rows(validated_df).filter(~is_orphan)
        )
        pending_table.write(merge.label, validated_df.filter(is_orphan))

        valid_df = staged_rows(validated_df, ORDERS)
        ids_df = broadcast_if_few(valid_df.select("order_id").distinct())
        existing_df = materialize(
            orders_table.read(before=merge.label).join(ids_df, "order_id", "left_semi")
        )
        orders_table.upsert(
            merge.label,
            get_latest_versions(valid_df, "place", existing_df),
            removed=existing_df,
        )

    MergeLog(lake, "current_orders").merge_new_files(
        source, [ORDERS, *get_parent_datasets(ORDERS)], process_batch, through
    )


def upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the older loads, merge the newest, and return the latest valid version of each order."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir)
    for load_date in source.load_dates(ORDERS)[-2:]:
        merge_orders(lake, source, load_date)
    return current_orders(lake)
