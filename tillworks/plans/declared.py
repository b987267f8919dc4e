"""Validates any Parquet table from a JSON declaration of its columns, rules, key and parent tables."""

import json
from dataclasses import replace
from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tillworks.lake import Lake, ValidationOutputs
from tillworks.operators.frames import union_all
from tillworks.operators.rules import Dataset
from tillworks.operators.validation import REASON_COLUMN, check
from tillworks.plans.audit import ReasonCounts, run_audited
from tillworks.plans.validation import write_outcomes
from tillworks.sources.raw import read_table, require_columns, table_location


def run_declared_validation(
    lake: Lake, dataset: Dataset, data_dir: str, run_date: date
) -> ValidationOutputs:
    """Validate ``data_dir/NAME.parquet`` against parent tables in the same folder."""
    spark = lake.spark
    outputs = lake.run_outputs(dataset.name, run_date)

    def run_job() -> ReasonCounts:
        rows = require_columns(
            read_table(spark, data_dir, dataset.name), dataset.required
        )
        parents = {
            rule.parent: read_table(spark, data_dir, rule.parent)
            for rule in dataset.references
        }
        # Break ties in the declared order by file path and row index.
        tiebreakers = {
            "_file": col("_metadata.file_path"),
            "_row": col("_metadata.row_index"),
        }
        ordered_dataset = replace(dataset, arrival=(*dataset.arrival, *tiebreakers))
        return write_outcomes(
            check(rows.withColumns(tiebreakers), ordered_dataset, parents).drop(
                *tiebreakers
            ),
            dataset,
            outputs,
        )

    source_path = table_location(data_dir, dataset.name)
    run_audited(
        spark,
        run_job,
        dataset=dataset.name,
        run_date=run_date,
        source=source_path,
        outputs=outputs,
    )
    return outputs


def validate_declared_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ``lineitem`` table against ``lineitem.json`` and return row and order counts per outcome."""
    dataset = Dataset.declared(
        json.loads(files(__package__).joinpath("lineitem.json").read_text())
    )
    outputs = run_declared_validation(
        Lake.temporary(spark), dataset, data_dir, date.today()
    )
    output_df = union_all(
        spark.read.parquet(path) for path in (outputs.staging, outputs.rejected)
    )
    return output_df.groupBy(
        coalesce(REASON_COLUMN, lit("valid")).alias("outcome")
    ).agg(
        count("*").alias("row_count"), count_distinct("l_orderkey").alias("order_count")
    )
