"""Strict validation: prices must be finite, and foreign keys must reference staged parent rows.

This guarantees that every staged order line reaches the fact table and that no price is NaN or infinite.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tillworks.datasets import DEPENDENCY_TIERS, get_parent_datasets, union_per_dataset
from tillworks.lake import Lake
from tillworks.operators.rules import Dataset, Finite
from tillworks.operators.validation import REASON_COLUMN, check
from tillworks.plans.audit import ReasonCounts, run_audited
from tillworks.plans.retail import read_checked_rows
from tillworks.plans.validation import write_outcomes
from tillworks.session import map_concurrently
from tillworks.sources.raw import CsvFolders, RawSource, open_source


def _with_strict_rules(dataset: Dataset) -> Dataset:
    """Return the dataset with its field rules (which define its types), then finite-price and foreign-key rules."""
    finite_rules = [
        Finite(column) for column, dtype in dataset.types.items() if dtype == "double"
    ]
    return replace(
        dataset, rules=(*dataset.field_rules, *finite_rules, *dataset.references)
    )


def check_strictly(
    checked_df: DataFrame, dataset: Dataset, staged_parents: dict[str, DataFrame]
) -> DataFrame:
    """Apply the strict rules to already checked rows. ``strict_only`` flags rows that only the strict rules reject."""
    rechecked_df = check(
        checked_df.withColumnRenamed(REASON_COLUMN, "_ordinary"),
        _with_strict_rules(dataset),
        staged_parents,
    )
    strict_only = col("_ordinary").isNull() & col(REASON_COLUMN).isNotNull()
    return rechecked_df.withColumns(
        {
            REASON_COLUMN: coalesce("_ordinary", REASON_COLUMN),
            "strict_only": strict_only,
        }
    ).drop("_ordinary")


def run_strict_validations(
    lake: Lake,
    run_date: date,
    source: RawSource | None = None,
    allow_empty: bool = False,
) -> None:
    """Strictly validate all five datasets. Each dependency tier is checked against the rows staged by earlier tiers."""
    spark = lake.spark
    source = source or CsvFolders(spark, lake.raw)

    def read_staging(dataset: Dataset) -> DataFrame:
        return spark.read.parquet(lake.run_outputs(dataset.name, run_date).staging)

    def validate(dataset: Dataset) -> None:
        outputs = lake.run_outputs(dataset.name, run_date)
        source_path = source.location(dataset)

        def run_job() -> ReasonCounts:
            parents = {
                parent.name: read_staging(parent)
                for parent in get_parent_datasets(dataset)
            }
            checked_df = check_strictly(
                read_checked_rows(source, dataset), dataset, parents
            )
            return write_outcomes(
                checked_df, dataset, outputs, allow_empty, rejected_only=["strict_only"]
            )

        run_audited(
            spark,
            run_job,
            dataset=dataset.name,
            run_date=run_date,
            source=source_path,
            outputs=outputs,
        )

    for tier in DEPENDENCY_TIERS:
        map_concurrently(validate, tier)


def validate_against_staged_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass standard validation but fail strict validation, with their rejection reason."""
    lake = Lake.temporary(spark)
    run_date = date.today()
    run_strict_validations(
        lake, run_date, open_source(spark, data_dir), allow_empty=True
    )

    def read_strict_rejections(dataset: Dataset) -> DataFrame:
        rejected_df = spark.read.parquet(
            lake.run_outputs(dataset.name, run_date).rejected
        )
        return rejected_df.filter("strict_only").select(
            "line_id", col(dataset.id_column).alias("business_id"), REASON_COLUMN
        )

    return union_per_dataset(read_strict_rejections)
