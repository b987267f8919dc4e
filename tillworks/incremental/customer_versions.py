"""An SCD Type 2 customer dimension, so that address and name changes aren't dropped as duplicates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from tillworks.datasets import CUSTOMERS
from tillworks.functions.calendar import month_number
from tillworks.lake import Lake
from tillworks.operators.frames import empty_dataframe, union_all
from tillworks.operators.joins import broadcast_if_few, lookup
from tillworks.operators.ranking import first_row_per_group
from tillworks.operators.validation import filter_well_formed
from tillworks.scratch import materialize
from tillworks.sources.batches import KeyedTable
from tillworks.sources.merge_log import Merge, MergeLog
from tillworks.sources.raw import RawSource, open_source

_SCHEMA = (
    "customer_id string, version int, customer_name string, city string, state string,"
    " valid_from date, valid_to date, is_current boolean"
)
_TRACKED_COLUMNS = ("customer_name", "city", "state")


def compute_scd2_changes(raw_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the new versions found in ``raw_df`` and the versions in ``current_df`` that they expire.

    Customers are first deduplicated to their last row per load, so each window holds at most one row per day.
    """
    daily_df = first_row_per_group(
        filter_well_formed(raw_df, CUSTOMERS),
        ["customer_id", "load_date"],
        [desc("line_id")],
    )
    updates_df = daily_df.select(
        "customer_id", *_TRACKED_COLUMNS, col("load_date").alias("valid_from")
    )
    existing_df = current_df.select(
        "customer_id",
        *_TRACKED_COLUMNS,
        "valid_from",
        col("version").alias("stored_version")
    )
    timeline_df = union_all(
        [existing_df.join(updates_df, "customer_id", "left_semi"), updates_df]
    )

    window = Window.partitionBy("customer_id").orderBy("valid_from")
    attributes = struct(*_TRACKED_COLUMNS)
    changes_df = timeline_df.withColumn(
        "opens", ~attributes.eqNullSafe(lag(attributes).over(window))
    ).filter("opens")
    base_version = coalesce(first("stored_version").over(window), lit(1))
    versions_df = changes_df.withColumns(
        {
            "version": base_version + row_number().over(window) - 1,
            "valid_to": lead("valid_from").over(window),
        }
    )
    is_current = col("valid_to").isNull()
    return versions_df.filter(col("stored_version").isNull() | ~is_current).select(
        "customer_id",
        "version",
        *_TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        is_current.alias("is_current")
    )


def build_scd2_history(raw_df: DataFrame) -> DataFrame:
    """Build the full SCD Type 2 history from raw customer rows, without an existing table."""
    return compute_scd2_changes(raw_df, empty_dataframe(raw_df.sparkSession, _SCHEMA))


def _get_versions_table(lake: Lake) -> KeyedTable:
    location = lake.path("dim", "customer_history")
    return KeyedTable(
        lake.spark,
        location,
        _SCHEMA,
        ["customer_id", "version"],
        month_number("valid_from"),
    )


def stored_history(lake: Lake) -> DataFrame:
    return _get_versions_table(lake).read()


def merge_customers(lake: Lake, source: RawSource, through: date) -> None:
    """Merge unprocessed files up to and including ``through`` into the stored history.

    A backfilled row can split or renumber existing versions, so that customer's history is rebuilt from all loads.
    """
    table = _get_versions_table(lake)

    def process_batch(merge: Merge) -> None:
        batch_df = merge.rows(CUSTOMERS)
        existing_df = table.read(before=merge.label)
        if not merge.backfills(CUSTOMERS):
            table.upsert(
                merge.label,
                compute_scd2_changes(batch_df, existing_df.filter("is_current")),
            )
            return
        ids_df = broadcast_if_few(
            materialize(batch_df.select("customer_id").distinct())
        )
        full_source = merge.source.loaded(
            through=max(merge.merged_through, *merge.days[CUSTOMERS.name])
        )
        versions_df = build_scd2_history(
            lookup(full_source.rows(CUSTOMERS), ids_df, "customer_id", "left_semi")
        )
        table.upsert(
            merge.label,
            versions_df,
            removed=existing_df.join(ids_df, "customer_id", "left_semi"),
        )

    MergeLog(lake, "customer_history").merge_new_files(
        source, [CUSTOMERS], process_batch, through
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the older loads, merge the newest, and return every version of each customer."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir)
    for load_date in source.load_dates(CUSTOMERS)[-2:]:
        merge_customers(lake, source, load_date)
    return stored_history(lake)
