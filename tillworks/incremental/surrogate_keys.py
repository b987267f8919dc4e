"""Dense integer surrogate keys, assigned in first-seen order and stable across loads.

An ID gets its key when it first appears, whether or not its row is valid. An order that only becomes
valid when its customer arrives therefore already has a key, and no other key changes.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tillworks.datasets import CUSTOMERS, ORDERS, PRODUCTS, STORES, union_per_dataset
from tillworks.lake import Lake
from tillworks.operators.ranking import running_total
from tillworks.operators.rules import ARRIVAL_COLUMNS, Dataset
from tillworks.operators.validation import first_arrivals
from tillworks.plans.retail import staged
from tillworks.sources.batches import BatchFolders
from tillworks.sources.merge_log import Merge, MergeLog
from tillworks.sources.raw import RawSource, open_source

KEYED_DATASETS = (CUSTOMERS, PRODUCTS, STORES, ORDERS)
_BUSINESS_KEY_COLUMNS = ["dataset", "business_id"]


def get_surrogate_key_map(lake: Lake) -> BatchFolders:
    schema = "dataset string, business_id string, surrogate_key bigint"
    return BatchFolders(lake.spark, lake.path("dim", "surrogate_keys"), schema)


def _assign_new_keys(keys: BatchFolders, merge: Merge) -> None:
    existing_df = keys.scan(
        [keys.folder(label) for label in keys.labels(before=merge.label)]
    )

    def get_first_occurrences(dataset: Dataset) -> DataFrame:
        first_rows_df = first_arrivals(merge.rows(dataset), dataset)
        return first_rows_df.select(
            col(dataset.id_column).alias("business_id"), *ARRIVAL_COLUMNS
        )

    new_df = union_per_dataset(get_first_occurrences, KEYED_DATASETS).join(
        existing_df, _BUSINESS_KEY_COLUMNS, "left_anti"
    )
    numbered_df = running_total(
        new_df, ARRIVAL_COLUMNS, lit(1), "number", group_by=["dataset"]
    )
    # Safe to broadcast: one row per dataset.
    max_keys_df = broadcast(
        existing_df.groupBy("dataset").agg(F.max("surrogate_key").alias("used"))
    )
    surrogate_key = (col("number") + coalesce("used", lit(0))).alias("surrogate_key")
    keys.write(
        merge.label,
        numbered_df.join(max_keys_df, "dataset", "left").select(
            *_BUSINESS_KEY_COLUMNS, surrogate_key
        ),
    )


def extend_key_map(lake: Lake, source: RawSource, through: date) -> None:
    """Assign keys to new IDs in unprocessed files up to and including ``through``. Backfilled IDs get the next free keys."""
    MergeLog(lake, "surrogate_keys").merge_new_files(
        source,
        KEYED_DATASETS,
        partial(_assign_new_keys, get_surrogate_key_map(lake)),
        through,
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the key map, extend it with the newest load, and return keys for staged customers, products, stores and orders."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir)
    for load_date in source.load_dates(*KEYED_DATASETS)[-2:]:
        extend_key_map(lake, source, load_date)
    ids_df = union_per_dataset(
        lambda dataset: staged(source, dataset).select(
            col(dataset.id_column).alias("business_id")
        ),
        KEYED_DATASETS,
    )
    return ids_df.join(get_surrogate_key_map(lake).read_all(), _BUSINESS_KEY_COLUMNS)
