"""Update the sales fact table incrementally, deferring order lines until their parent records arrive."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType

from tillworks.datasets import DATASETS, ORDER_ITEMS, get_parent_datasets
from tillworks.lake import Lake
from tillworks.operators.rules import Dataset
from tillworks.operators.screening import is_large, sparse_lookup
from tillworks.operators.validation import REASON_COLUMN, check_fields, first_arrivals
from tillworks.plans.retail import FACT_COLUMNS, FACT_SCHEMA, join_sales
from tillworks.plans.star import STAGING_COLUMNS
from tillworks.scratch import materialize
from tillworks.session import map_concurrently
from tillworks.sources.batches import BatchFolders
from tillworks.sources.ledger import KeyLedger
from tillworks.sources.merge_log import Merge, MergeLog
from tillworks.sources.partitions import read_folder, overwrite_partitions
from tillworks.sources.raw import RawSource, open_source

_log = logging.getLogger(__name__)

_PARTITION_COLUMNS = ("order_year", "order_month", "batch")


def _first_row_schema(dataset: Dataset) -> str:
    return f"{STAGING_COLUMNS[dataset]}, load_date date, sound boolean"


def validate_first_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the first row per ID with its staging columns and ``sound``, which is true if it passes field validation."""
    validated_df = check_fields(raw_df, dataset).withColumn(
        "sound", isnull(REASON_COLUMN)
    )
    return first_arrivals(validated_df, dataset).to(
        StructType.fromDDL(_first_row_schema(dataset))
    )


def _first_row_ledger(lake: Lake, dataset: Dataset) -> KeyLedger:
    """Return the dataset's ledger. Nothing joins to earlier order lines, so only their ID and load date are stored."""
    schema = (
        f"{dataset.id_column} string, load_date date"
        if dataset is ORDER_ITEMS
        else _first_row_schema(dataset)
    )
    return KeyLedger(lake, dataset.name, schema, dataset.id_column)


def _with_parent_validity(
    dfs: Mapping[Dataset, DataFrame], dataset: Dataset
) -> DataFrame:
    """Set ``sound`` to false if the row or an ancestor is invalid, otherwise to null if an ancestor hasn't arrived."""
    lookup_dfs, validity_flags = {}, [col("sound")]
    for parent in get_parent_datasets(dataset):
        invalid_or_pending_df = _with_parent_validity(dfs, parent).filter(
            "sound IS NOT TRUE"
        )
        lookup_dfs[parent.id_column] = invalid_or_pending_df.select(
            parent.id_column, struct("sound").alias(parent.name)
        )
        validity_flags.append(isnull(parent.name) | col(parent.name)["sound"])
    joined_df = sparse_lookup(dfs[dataset], lookup_dfs) if lookup_dfs else dfs[dataset]
    return joined_df.withColumn("sound", reduce(and_, validity_flags)).select(
        *dfs[dataset].columns
    )


class IncrementalFactTable:
    """An append-only sales fact table, partitioned by order year, order month and batch.

    Only the first row per ID can be staged, so the ledgers of first rows are the only history needed.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self._location = lake.path("fact", "sales")
        self._ledgers = {
            dataset: _first_row_ledger(lake, dataset) for dataset in DATASETS
        }
        self.waiting = BatchFolders(
            lake.spark,
            lake.path("waiting", ORDER_ITEMS.name),
            _first_row_schema(ORDER_ITEMS),
        )

    def admit(
        self, label: str, raw_dfs: Mapping[Dataset, DataFrame]
    ) -> dict[Dataset, DataFrame]:
        """Record new IDs in the ledgers and return their first rows, materialized in scratch space."""

        def record_new_ids(dataset: Dataset) -> DataFrame:
            new_df, _ = self._ledgers[dataset].sift(
                label, validate_first_rows(raw_dfs[dataset], dataset)
            )
            return new_df

        return dict(zip(raw_dfs, map_concurrently(record_new_ids, raw_dfs)))

    def merge(self, label: str, raw_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
        """Merge new raw order lines and any parent records, and return the fact rows added.

        All writes are keyed by ``label``, so an interrupted merge can be retried. Pending
        order lines are written last and act as the commit marker.
        """
        new_dfs = self.admit(label, raw_dfs)
        pending_df = self.waiting.read_last(before=label).withColumn("sound", lit(True))
        lines_df = new_dfs[ORDER_ITEMS].filter("sound").unionByName(pending_df)
        dfs = {ORDER_ITEMS: lines_df, **self._ancestors(ORDER_ITEMS, lines_df)}
        joined_df = join_sales(lambda dataset: dfs[dataset].filter("sound"), wide=True)
        sales_df = joined_df.select(
            *FACT_COLUMNS, "orders_load_date", lit(label).alias("batch")
        )
        fact_df = overwrite_partitions(
            sales_df, self._location, *_PARTITION_COLUMNS, gather=not is_large(lines_df)
        )
        self.waiting.write(
            label, _with_parent_validity(dfs, ORDER_ITEMS).filter(isnull("sound"))
        )
        return fact_df.filter(col("batch") == label).select(*sales_df.columns)

    def overtaken(self, dataset: Dataset, df: DataFrame, before: str) -> DataFrame:
        """Return the IDs in ``df`` that an earlier batch already merged from the same or a later load date."""
        first_loads_df = df.groupBy(dataset.id_column).agg(
            F.min("load_date").alias("backfilled_into")
        )
        existing_df = (
            self._ledgers[dataset]
            .find(df, before)
            .join(first_loads_df, dataset.id_column)
        )
        return existing_df.filter("backfilled_into <= load_date").select(
            dataset.id_column
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed merges, including ``orders_load_date`` and ``batch``."""
        fact_df = read_folder(
            self._lake.spark,
            self._location,
            f"{FACT_SCHEMA}, orders_load_date date, batch string",
        )
        return fact_df.filter(col("batch") <= (self.waiting.last_label() or ""))

    def _ancestors(self, dataset: Dataset, df: DataFrame) -> dict[Dataset, DataFrame]:
        """Recursively look up the parents referenced by valid rows. ``sound`` is null if a parent hasn't arrived."""

        def resolve_parent(parent: Dataset) -> dict[Dataset, DataFrame]:
            parent_df = materialize(
                self._ledgers[parent].describe(df.filter("sound")), packed=True
            )
            return {parent: parent_df, **self._ancestors(parent, parent_df)}

        return reduce(
            or_, map_concurrently(resolve_parent, get_parent_datasets(dataset)), {}
        )


def get_incremental_fact(lake: Lake) -> IncrementalFactTable:
    return IncrementalFactTable(lake.area("incremental"))


def refresh_fact(lake: Lake, source: RawSource, through: date) -> None:
    """Merge unprocessed files from any load folder up to and including ``through``.

    The table is append-only, so a backfilled row can't replace one already merged. A warning logs the number of
    such IDs; ``backfill.CorrectedWarehouse`` maintains a fact table that does apply these replacements.
    """
    fact_table = get_incremental_fact(lake)

    def process_batch(merge: Merge) -> None:
        raw_dfs = dict(zip(DATASETS, map_concurrently(merge.rows, DATASETS)))
        for dataset in filter(merge.backfills, DATASETS):
            if count := fact_table.overtaken(
                dataset, raw_dfs[dataset], merge.label
            ).count():
                _log.warning(
                    "%d backfilled ids of %s were merged before and keep their rows",
                    count,
                    dataset.name,
                )
        fact_table.merge(merge.label, raw_dfs)

    MergeLog(lake, "fact").merge_new_files(source, DATASETS, process_batch, through)


def refresh_fact_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table as of three loads ago, merge each later load, and tag rows with the run that added them."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir)
    fact_table = get_incremental_fact(lake)
    run_date_by_batch = {}
    for load_date in source.load_dates(*DATASETS)[-4:]:
        refresh_fact(lake, source, load_date)
        run_date_by_batch.setdefault(
            fact_table.waiting.last_label() or "", load_date.isoformat()
        )
    fact_df = (
        fact_table.read()
        .replace(run_date_by_batch, subset="batch")
        .withColumn("added_on", col("batch").cast("date"))
    )
    return fact_df.select(
        "order_item_id",
        "order_id",
        "order_year",
        "order_month",
        "sales_amount",
        "added_on",
    )
