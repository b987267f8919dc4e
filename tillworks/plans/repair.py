"""Repairs dates, numbers and foreign keys in quarantined rows and appends the recovered rows to staging."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from tillworks.datasets import ORDER_ITEMS, ORDERS
from tillworks.functions.mending import (
    mend_count,
    mend_date,
    mend_price,
    normalize_foreign_key,
)
from tillworks.lake import Lake
from tillworks.operators.joins import lookup
from tillworks.operators.rules import Dataset
from tillworks.operators.screening import semi_join_keys
from tillworks.operators.validation import (
    REASON_COLUMN,
    check,
    first_arrivals,
    filter_valid_rows,
    rejected_rows,
    staged_rows,
    cast_columns,
)
from tillworks.plans.audit import ReasonCounts, run_audited
from tillworks.plans.validation import count_by_reason, run_validation
from tillworks.scratch import materialize
from tillworks.sources import folders
from tillworks.sources.partitions import overwrite_folder
from tillworks.sources.raw import CsvFolders, RawSource, open_source

_REPAIR_BY_TYPE = {"date": mend_date, "int": mend_count, "double": mend_price}


def _repaired_columns(dataset: Dataset) -> dict[str, Column]:
    foreign_keys = {
        rule.column: normalize_foreign_key(col(rule.column))
        for rule in dataset.references
    }
    return foreign_keys | {
        column: _REPAIR_BY_TYPE[dtype](col(column))
        for column, dtype in dataset.types.items()
    }


def repair_rows(rejected_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Normalize foreign keys and typed fields, keeping the original values in the ``raw`` struct."""
    repaired_columns = _repaired_columns(dataset)
    if not repaired_columns:
        raise ValueError(f"{dataset.name} has no reference, date or number to mend")
    return rejected_df.drop(REASON_COLUMN).withColumns(
        {"raw": struct(*repaired_columns), **repaired_columns}
    )


def revalidate(
    repaired_df: DataFrame,
    dataset: Dataset,
    staged_df: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Recompute ``error_reason`` for repaired rows.

    Among rows that share an id, the staged row takes precedence, followed by the earliest valid row.
    """
    key = dataset.id_column
    checked_df = materialize(check(repaired_df, dataset.allowing_duplicates(), parents))
    staged_matches = semi_join_keys(
        staged_df.select(key, col("line_id").alias("_staged_line")),
        filter_valid_rows(checked_df).select(key),
    )
    canonical_line_ids = (
        first_arrivals(filter_valid_rows(checked_df), dataset)
        .join(staged_matches, key, "left")
        .select(key, coalesce("_staged_line", "line_id").alias("_owner"))
    )
    reason = coalesce(
        REASON_COLUMN, when(col("_owner") != col("line_id"), dataset.unique.reason)
    )
    return (
        lookup(checked_df, canonical_line_ids, key)
        .withColumn(REASON_COLUMN, reason)
        .drop("_owner")
    )


def run_repair(
    lake: Lake, dataset: Dataset, run_date: date, source: RawSource | None = None
) -> DataFrame:
    """Repair the rejected rows of one run, and return each with its repaired values and new outcome.

    Writes the repair decisions first, then appends to staging, and rewrites the quarantine last. Rows
    that are already staged are not appended again, so a repair interrupted at any point is safe to retry.
    """
    spark = lake.spark
    outputs = lake.run_outputs(dataset.name, run_date)
    repair_area = lake.area("repairs")
    source = source or CsvFolders(spark, lake.raw)
    decisions_path = repair_area.path("decisions", dataset.name, f"run_date={run_date}")

    def load_or_compute_decisions(staged_df: DataFrame) -> DataFrame:
        # If a repair was interrupted while rewriting the quarantine, only its saved decisions still have all the rows.
        if not folders.is_complete(spark, outputs.rejected) and folders.is_complete(
            spark, decisions_path
        ):
            return spark.read.parquet(decisions_path)
        repaired_df = repair_rows(spark.read.parquet(outputs.rejected), dataset)
        return overwrite_folder(
            revalidate(repaired_df, dataset, staged_df, source.parents(dataset)),
            decisions_path,
        )

    def run_job() -> ReasonCounts:
        staged_df = spark.read.parquet(outputs.staging)
        decisions_df = load_or_compute_decisions(staged_df)
        key = dataset.id_column
        valid_df = staged_rows(decisions_df, dataset)
        recovered_df = valid_df.join(
            semi_join_keys(staged_df.select(key), valid_df.select(key)),
            key,
            "left_anti",
        )
        recovered_df.to(staged_df.schema).write.parquet(outputs.staging, "append")
        original_columns = {
            column: col("raw")[column]
            for column in decisions_df.select("raw.*").columns
        }
        overwrite_folder(
            rejected_rows(decisions_df).withColumns(original_columns).drop("raw"),
            outputs.rejected,
        )
        return count_by_reason(decisions_df)

    repair_outputs = replace(
        outputs, audit=repair_area.run_outputs(dataset.name, run_date).audit
    )
    run_audited(
        spark,
        run_job,
        job="repair",
        dataset=dataset.name,
        run_date=run_date,
        source=outputs.rejected,
        outputs=repair_outputs,
    )
    return cast_columns(spark.read.parquet(decisions_path), dataset).select(
        "line_id", *dataset.required, REASON_COLUMN
    )


def _run_temp_repair(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir)
    run_date = date.today()
    run_validation(lake, dataset, run_date, source, allow_empty=True)
    return run_repair(lake, dataset, run_date, source)


def repair_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected orders and return each with the rule it still violates, or null if it was recovered."""
    return _run_temp_repair(spark, data_dir, ORDERS)


def repair_rejected_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair decimal commas, counts like 2.0 and foreign keys in rejected order lines. Return each with its new outcome."""
    return _run_temp_repair(spark, data_dir, ORDER_ITEMS)
