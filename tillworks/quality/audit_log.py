"""Source health and rejection reason reports from a multi-site archive of audit records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    from_json,
    json_array_length,
    lit,
    regexp_extract,
    split,
    struct,
    substring,
    when,
)

from tillworks.lake import Lake
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import first_row_per_group
from tillworks.plans.audit import AUDIT_SCHEMA, SUCCESS
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.sources.partitions import overwrite_folder
from tillworks.sources.raw import read_table

_SUMMARY_ENTRY_PATTERN = r"(?s)\A(.*): ([0-9]{1,18})\z"


def parse_entries(archive_df: DataFrame) -> DataFrame:
    """Add the parsed ``record`` and a ``usable`` flag for well-formed JSON with a source, timestamp and status."""
    # The parser stops after the first value. Wrap the text in an array to detect truncation or trailing content.
    is_valid_json = json_array_length(concat(lit("["), "audit_json", lit(",0]"))) == 2
    record = col("record")
    has_required_fields = (
        record.source_path.isNotNull()
        & record.run_timestamp.isNotNull()
        & record.status.isNotNull()
    )
    parsed_df = archive_df.withColumn(
        "record", from_json("audit_json", AUDIT_SCHEMA, {"allowSingleQuotes": "false"})
    )
    return parsed_df.withColumn(
        "usable", coalesce(is_valid_json & has_required_fields, lit(False))
    )


def deduplicate_runs(entries_df: DataFrame) -> DataFrame:
    """Return the latest usable record for each source and run timestamp."""
    records_df = entries_df.filter("usable").select("entry_id", "record.*")
    return first_row_per_group(
        records_df, ["source_path", "run_timestamp"], [desc("entry_id")]
    )


def source_health(runs_df: DataFrame) -> DataFrame:
    """Return each source's run counts, latest run, latest success, and number of failures since that success."""
    is_success = col("status") == SUCCESS
    last_run = F.max(struct("run_timestamp", "status", "error_message"))
    last_success = F.max(
        when(is_success, struct("run_timestamp", "valid_rows", "invalid_rows"))
    )
    sources_df = runs_df.groupBy("source_path").agg(
        count("*").alias("runs"),
        count_if(~is_success).alias("failed_runs"),
        last_run.run_timestamp.alias("last_run"),
        last_run.status.alias("last_status"),
        last_run.error_message.alias("last_error"),
        last_success.run_timestamp.alias("last_success"),
        last_success.valid_rows.alias("valid_rows"),
        last_success.invalid_rows.alias("invalid_rows"),
    )
    failures_df = lookup(
        runs_df.filter(~is_success),
        sources_df.select("source_path", "last_success"),
        "source_path",
    )
    recent_failures_df = failures_df.filter(
        col("last_success").isNull() | (col("run_timestamp") > col("last_success"))
    )
    streaks_df = recent_failures_df.groupBy("source_path").agg(
        count("*").alias("failing_streak")
    )
    return sources_df.join(streaks_df, "source_path", "left").fillna(
        {"failing_streak": 0}
    )


def reasons_by_month(runs_df: DataFrame) -> DataFrame:
    """Return the successful run count, source count and peak row count by dataset, month and rejection reason.

    Row counts are not summed, because every run reprocesses all loads.
    """
    entry = explode(split("invalid_reason_summary", "; ")).alias("entry")
    entries_df = (
        runs_df.filter(col("status") == SUCCESS)
        .select("*", entry)
        .filter(col("entry").rlike(_SUMMARY_ENTRY_PATTERN))
    )
    group_keys = ("dataset", "run_month", "reason")
    per_source_df = (
        entries_df.withColumn("run_month", substring("run_timestamp", 1, 7))
        .withColumn("reason", regexp_extract("entry", _SUMMARY_ENTRY_PATTERN, 1))
        .groupBy(*group_keys, "source_path")
        .agg(
            count_distinct("run_timestamp").alias("runs"),
            F.max(
                regexp_extract("entry", _SUMMARY_ENTRY_PATTERN, 2).cast("bigint")
            ).alias("peak_rows"),
        )
    )
    return per_source_df.groupBy(*group_keys).agg(
        F.sum("runs").alias("runs"),
        count("*").alias("sources"),
        F.max("peak_rows").alias("peak_rows"),
    )


def review_archive(lake: Lake, archive_df: DataFrame) -> DataFrame:
    """Quarantine the unusable entries under ``rejected/audit_archive``, and return the health of each source."""
    entries_df = parse_entries(archive_df)
    unusable_df = entries_df.filter(~col("usable")).select(*archive_df.columns)
    runs_df, _ = run_concurrently(
        lambda: materialize(deduplicate_runs(entries_df)),
        lambda: overwrite_folder(unusable_df, lake.path("rejected", "audit_archive")),
    )
    return source_health(runs_df)


def review_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run status and consecutive failure count for each source in the audit archive."""
    return review_archive(
        Lake.temporary(spark), read_table(spark, data_dir, "audit_archive")
    )


def audit_reason_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly history of the rejection reasons in the audit archive."""
    return reasons_by_month(
        deduplicate_runs(parse_entries(read_table(spark, data_dir, "audit_archive")))
    )
