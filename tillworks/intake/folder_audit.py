"""Treat each upload folder as the source of one run, and audit whether that run could start."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    format_string,
    lit,
    size,
    when,
)

from tillworks.datasets import DATASETS_BY_NAME
from tillworks.lake import Lake
from tillworks.plans.audit import (
    FAILED,
    SUCCESS,
    read_records,
    record_columns,
    write_records_by_date,
    timestamp_now,
)
from tillworks.scratch import materialize
from tillworks.session import map_concurrently
from tillworks.sources.landing import open_uploads
from tillworks.sources.raw import EMPTY_SOURCE, MISSING_COLUMNS, MISSING_PATH
from tillworks.sources.uploads import Uploads, missing_columns, get_required_columns


def compute_folder_outcomes(uploads: Uploads) -> DataFrame:
    """Return ``error_message`` and ``total_rows`` for every dataset on every date on which any file was loaded."""
    # Distinct subsets of the required columns, so this stays small regardless of the folder's file count.
    missing_sets = collect_set(when(col("header").isNotNull(), missing_columns()))
    actual_df = materialize(
        uploads.files.groupBy("dataset", "load_date").agg(
            missing_sets.alias("gaps"), F.sum("records").alias("records")
        )
    )
    expected_df = (
        actual_df.select("load_date")
        .distinct()
        .withColumn("dataset", explode(lit(list(DATASETS_BY_NAME))))
    )

    required = get_required_columns()
    missing = when(size("gaps") == 0, required).otherwise(
        array_intersect(required, flatten("gaps"))
    )
    error_message = (
        when(col("records").isNull(), MISSING_PATH)
        .when(
            size(missing) > 0,
            format_string(f"{MISSING_COLUMNS}['%s']", array_join(missing, "', '")),
        )
        .when(col("records") == 0, EMPTY_SOURCE)
    )
    total_rows = when(col("error_message").isNull(), col("records")).otherwise(0)
    outcomes_df = expected_df.join(
        actual_df, ["dataset", "load_date"], "left"
    ).withColumn("error_message", error_message)
    return outcomes_df.select(
        "dataset", "load_date", "error_message", total_rows.alias("total_rows")
    )


def audit_folders(lake: Lake, uploads: Uploads) -> DataFrame:
    """Write one audit record per folder, whether it passed or failed, and read the records back."""
    audit_lake = lake.area("upload_checks")
    audit_cols = record_columns(
        job_name=format_string("%s_source_check", "dataset"),
        dataset=col("dataset"),
        load_date=col("load_date"),
        run_timestamp=timestamp_now(),
        source_path=concat(
            lit(f"{lake.raw}/"), "dataset", lit("/load_date="), "load_date"
        ),
        total_rows=col("total_rows"),
        status=when(col("error_message").isNull(), SUCCESS).otherwise(FAILED),
        error_message=col("error_message"),
    )
    audit_df = materialize(compute_folder_outcomes(uploads).select(*audit_cols))
    map_concurrently(
        lambda name: write_records_by_date(
            audit_df.filter(col("dataset") == name), audit_lake, name
        ),
        DATASETS_BY_NAME,
    )
    return read_records(lake.spark, [audit_lake.path("audit")])


def audit_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per dataset and load date, whether the upload folder is missing, lacks columns, is empty or is usable."""
    audit_df = audit_folders(Lake.temporary(spark), open_uploads(spark, data_dir))
    return audit_df.select(
        "dataset",
        col("load_date").cast("date"),
        "status",
        "error_message",
        "total_rows",
    )
