"""Validation job that splits raw rows into staging and rejected Parquet, with an audit record on success or failure."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillworks.datasets import (
    DATASETS_BY_NAME,
    CUSTOMERS,
    DATASETS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    DEPENDENCY_TIERS,
    get_parent_datasets,
)
from tillworks.lake import Lake, ValidationOutputs
from tillworks.operators.rules import Dataset
from tillworks.operators.validation import (
    REASON_COLUMN,
    check,
    uses_prefilter,
    rejected_rows,
    staged_rows,
)
from tillworks.plans.audit import ReasonCounts, read_records, run_audited
from tillworks.scratch import materialize, scratch_scope
from tillworks.session import run_concurrently, map_concurrently
from tillworks.sources import folders
from tillworks.sources.partitions import read_folder, overwrite_folder
from tillworks.sources.raw import (
    EMPTY_SOURCE,
    CsvFolders,
    RawSource,
    SourceError,
    open_source,
    raw_schema,
)

_log = logging.getLogger(__name__)


def count_by_reason(checked_df: DataFrame) -> ReasonCounts:
    """Count rows by rejection reason. Collects at most one row per rule, plus one for valid rows."""
    return dict(checked_df.groupBy(REASON_COLUMN).count().collect())


def write_outcomes(
    checked_df: DataFrame,
    dataset: Dataset,
    outputs: ValidationOutputs,
    allow_empty: bool = False,
    partition_by: Sequence[str] = (),
    rejected_only: Sequence[str] = (),
    screened: bool = False,
) -> ReasonCounts:
    """Write checked rows to the staging and rejected folders, and return row counts by reason.

    The rule results are materialized once in scratch space and reused for the counts and both writes,
    so an unreadable source fails before any existing output is overwritten.
    If ``screened`` is set, the prefiltered check has already done this, and rows are written by the
    tasks that scan them. Columns in ``rejected_only`` are dropped from staging.
    """
    with scratch_scope(checked_df.sparkSession):
        outcomes_df = checked_df if screened else materialize(checked_df, packed=True)
        reason_counts = count_by_reason(outcomes_df)
        if not reason_counts and not allow_empty:
            raise SourceError(EMPTY_SOURCE)
        rejected_df = (
            rejected_rows(outcomes_df)
            if screened
            else rejected_rows(outcomes_df).hint("rebalance")
        )
        run_concurrently(
            lambda: overwrite_folder(
                staged_rows(outcomes_df, dataset).drop(*rejected_only),
                outputs.staging,
                *partition_by,
            ),
            lambda: overwrite_folder(rejected_df, outputs.rejected, *partition_by),
        )
    return reason_counts


def run_validation(
    lake: Lake,
    dataset: Dataset,
    run_date: date,
    source: RawSource | None = None,
    allow_empty: bool = False,
) -> ValidationOutputs:
    """Validate all loads of one dataset, overwriting only the output folders for ``run_date``.

    ``source`` defaults to the lake's raw layer. Foreign keys are checked against raw parents, so a
    row may be staged even if its parent is rejected. Files without a CSV file name, such as
    backups, are counted in a warning and listed under ``skipped``.
    """
    source = source or CsvFolders(lake.spark, lake.raw)
    outputs = lake.run_outputs(dataset.name, run_date)

    def validate() -> ReasonCounts:
        with scratch_scope(lake.spark):
            raw_df = source.read_anew(dataset)
            checked_df = check(raw_df, dataset, source.parents(dataset))
            return write_outcomes(
                checked_df,
                dataset,
                outputs,
                allow_empty,
                screened=uses_prefilter(raw_df, dataset),
            )

    def report_skipped_files() -> None:
        skipped_df = source.skipped_files(dataset)
        folder = lake.path("skipped", dataset.name, f"run_date={run_date}")
        if skipped_df is not None and (
            (count := skipped_df.count()) or folders.exists(lake.spark, folder)
        ):
            overwrite_folder(skipped_df, folder)
            _log.warning(
                "Skipped %d files of %s that aren't CSV by their name; see %s",
                count,
                dataset.name,
                folder,
            )

    def run_job() -> ReasonCounts:
        return run_concurrently(validate, report_skipped_files)[0]

    source_path = source.location(dataset)
    run_audited(
        lake.spark,
        run_job,
        dataset=dataset.name,
        run_date=run_date,
        source=source_path,
        outputs=outputs,
    )
    return outputs


def run_validations(
    lake: Lake,
    run_date: date,
    source: RawSource | None = None,
    datasets: Sequence[Dataset] = DATASETS,
) -> dict[str, Exception]:
    """Validate datasets in dependency order, continuing after failures. Return the exceptions by dataset name."""
    source = source or CsvFolders(lake.spark, lake.raw)
    failures = {}

    def try_validate(dataset: Dataset) -> None:
        try:
            run_validation(lake, dataset, run_date, source)
        except Exception as error:
            failures[dataset.name] = error

    for tier in DEPENDENCY_TIERS:
        map_concurrently(
            try_validate,
            (dataset for dataset in datasets if DATASETS_BY_NAME[dataset.name] in tier),
        )
    return failures


def read_audit_records(
    lake: Lake, run_date: date, datasets: Iterable[Dataset] = DATASETS
) -> DataFrame:
    return read_records(
        lake.spark,
        (lake.run_outputs(dataset.name, run_date).audit for dataset in datasets),
    )


def read_outcomes(
    spark: SparkSession,
    outputs: ValidationOutputs,
    dataset: Dataset,
    schema: str | None = None,
) -> DataFrame:
    """Return the union of staged and rejected rows, with typed columns set to null on rejected rows.

    ``schema`` specifies the raw columns to include and defaults to the raw layer's schema.
    """
    rejected_schema = StructType.fromDDL(
        f"{schema or raw_schema(dataset, numbered=True)}, {REASON_COLUMN} string"
    )
    rejected_df = read_folder(spark, outputs.rejected, rejected_schema).select(
        *rejected_schema.names
    )
    rejected_df = rejected_df.withColumns(
        {column: lit(None).cast(dtype) for column, dtype in dataset.types.items()}
    )
    return rejected_df.unionByName(
        read_folder(spark, outputs.staging, rejected_df.schema).select(
            *rejected_schema.names
        )
    )


def _run_temp_validation(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Validate CSV folders into a temporary lake without modifying ``data_dir``."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir).as_csv(
        lake.raw, [dataset, *get_parent_datasets(dataset)]
    )
    return read_outcomes(
        spark, run_validation(lake, dataset, date.today(), source), dataset
    )


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customers with their outcomes. Checks blanks, signup date format, then duplicate IDs."""
    return _run_temp_validation(spark, data_dir, CUSTOMERS)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw products with their outcomes. Checks blanks, a positive numeric price, then duplicate IDs."""
    return _run_temp_validation(spark, data_dir, PRODUCTS)


def validate_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw stores with their outcomes. Checks blanks, then duplicate IDs."""
    return _run_temp_validation(spark, data_dir, STORES)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders with their outcomes. Checks blanks, date format, duplicate IDs, then customer and store keys."""
    return _run_temp_validation(spark, data_dir, ORDERS)


def validate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order items with their outcomes. Checks blanks, numbers, duplicate IDs, then order and product keys."""
    return _run_temp_validation(spark, data_dir, ORDER_ITEMS)


def validate_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all five datasets as of the latest load date and return their audit records."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir).as_csv(lake.raw)
    run_date = source.newest_load(*DATASETS)
    run_validations(lake, run_date, source)
    audit_df = read_audit_records(lake, run_date)
    return audit_df.drop(
        "job_name", "run_timestamp", "source_path", "staging_path", "rejected_path"
    )
