"""Audit records: each run's input and output paths, row counts and final status."""

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, from_json, lit, when

from tillworks.lake import Lake, ValidationOutputs

_log = logging.getLogger(__name__)

# The fields of an audit record, in stored order.
AUDIT_FIELDS = {
    "job_name": "string",
    "dataset": "string",
    "load_date": "string",
    "run_timestamp": "string",
    "source_path": "string",
    "staging_path": "string",
    "rejected_path": "string",
    "total_rows": "bigint",
    "valid_rows": "bigint",
    "invalid_rows": "bigint",
    "invalid_reason_summary": "string",
    "status": "string",
    "error_message": "string",
}
AUDIT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in AUDIT_FIELDS.items())
SUCCESS, FAILED = "SUCCESS", "FAILED"

# Row counts by rejection reason. Valid rows are counted under None.
ReasonCounts = Mapping[str | None, int]


def timestamp_now() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="seconds")


def figures(counts: ReasonCounts) -> dict[str, int | str]:
    """Return the total, valid and invalid row counts, and a ``reason: n; reason: n`` summary sorted by reason."""
    reasons = sorted(reason for reason in counts if reason is not None)
    return {
        "total_rows": sum(counts.values()),
        "valid_rows": counts.get(None, 0),
        "invalid_rows": sum(counts[reason] for reason in reasons),
        "invalid_reason_summary": "; ".join(
            f"{reason}: {counts[reason]}" for reason in reasons
        ),
    }


def metric_columns(counts: Mapping[str | None, Column]) -> dict[str, Column]:
    """Build ``figures`` as column expressions for a DataFrame of many runs. Reasons with no rows are omitted."""
    reasons = sorted(reason for reason in counts if reason is not None)
    total = sum(counts.values())
    entries = [
        when(counts[reason] > 0, concat(lit(f"{reason}: "), counts[reason]))
        for reason in reasons
    ]
    return {
        "total_rows": total,
        "valid_rows": counts[None],
        "invalid_rows": total - counts[None],
        "invalid_reason_summary": concat_ws("; ", *entries),
    }


def record_columns(**values: Column | str | date | None) -> list[Column]:
    """Return all audit fields as typed columns. Missing fields are null, and therefore omitted from the JSON."""
    return [
        lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in AUDIT_FIELDS.items()
    ]


def _strip_stack_frames(message: str) -> str:
    """Remove the indented stack frames from a JVM error, keeping its message and causes."""
    return "\n".join(line for line in message.splitlines() if not line.startswith("\t"))


def run_audited(
    spark: SparkSession,
    run_job: Callable[[], ReasonCounts],
    *,
    dataset: str,
    run_date: date,
    source: str,
    outputs: ValidationOutputs,
    job: str = "validation",
) -> None:
    """Run the job and write its audit record as a single JSON file. Errors are recorded, then re-raised."""
    run_metadata = {
        "job_name": f"{dataset}_{job}",
        "dataset": dataset,
        "load_date": run_date.isoformat(),
        "run_timestamp": timestamp_now(),
        "source_path": source,
        "staging_path": outputs.staging,
        "rejected_path": outputs.rejected,
    }

    def write_record(
        counts: ReasonCounts, status: str, error_message: str | None = None
    ) -> None:
        record_json = json.dumps(
            {
                **run_metadata,
                **figures(counts),
                "status": status,
                "error_message": error_message,
            }
        )
        record_df = spark.range(1, numPartitions=1).select(
            from_json(lit(record_json), AUDIT_SCHEMA).alias("record")
        )
        record_df.select("record.*").write.json(outputs.audit, "overwrite")
        _log.log(
            logging.INFO if status == SUCCESS else logging.ERROR, "%s", record_json
        )

    try:
        counts = run_job()
    except Exception as error:
        write_record({}, FAILED, _strip_stack_frames(str(error)))
        raise
    write_record(counts, SUCCESS)


def write_records_by_date(records: DataFrame, lake: Lake, dataset: str) -> None:
    """Write a dataset's audit records, one file per date partition. Other partitions are left untouched."""
    (
        records.withColumn("run_date", col("load_date"))
        .repartition("run_date")
        .write.partitionBy("run_date")
        .option("partitionOverwriteMode", "dynamic")
        .json(lake.path("audit", dataset), "overwrite")
    )


def read_records(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Recursively read all audit records under the given paths."""
    return spark.read.schema(AUDIT_SCHEMA).json(list(paths), recursiveFileLookup=True)
