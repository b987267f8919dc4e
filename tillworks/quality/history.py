"""Changes in validation outcomes over time due to late-arriving parent records."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillworks.datasets import ORDERS
from tillworks.functions.numbers import sum_where
from tillworks.lake import Lake
from tillworks.operators.joins import lookup
from tillworks.operators.rules import Dataset
from tillworks.operators.validation import REASON_COLUMN, check
from tillworks.plans import audit
from tillworks.plans.validation import run_validation, read_outcomes
from tillworks.session import run_concurrently
from tillworks.sources.raw import RawSource, open_source, raw_schema


def _outcome_deltas(source: RawSource, dataset: Dataset) -> DataFrame:
    """Return ``day``, ``error_reason`` and ``change``: 1 when a row enters an outcome, -1 when it leaves.

    Field and duplicate errors are final on the load date. Other rows pass the foreign key checks in
    order, each once the referenced parent has also been loaded.
    """
    checked_df = check(source.rows(dataset), dataset.without_references())
    parents = source.parents(dataset)
    is_valid = col(REASON_COLUMN).isNull()
    deltas = [(when(~is_valid, col("load_date")), col(REASON_COLUMN), 1)]
    reached_date = when(is_valid, col("load_date"))
    for rule in dataset.references:
        arrival_column = f"{rule.parent}_landed"
        first_loads_df = (
            parents[rule.parent]
            .groupBy(rule.column)
            .agg(F.min("load_date").alias(arrival_column))
        )
        checked_df = lookup(checked_df, first_loads_df, rule.column)
        passed_date = when(
            reached_date.isNotNull() & col(arrival_column).isNotNull(),
            greatest(reached_date, arrival_column),
        )
        deltas += [
            (reached_date, lit(rule.reason), 1),
            (passed_date, lit(rule.reason), -1),
        ]
        reached_date = passed_date
    deltas.append((reached_date, lit(None).cast("string"), 1))
    entries = [
        struct(
            day.alias("day"), reason.alias(REASON_COLUMN), lit(delta).alias("change")
        )
        for day, reason, delta in deltas
    ]
    return checked_df.select(inline(array(*entries))).filter(col("day").isNotNull())


def backfill_audit(lake: Lake, source: RawSource, dataset: Dataset) -> DataFrame:
    """Backfill the audit record that a run on each of the dataset's load dates would have written.

    All dates are computed in a single pass. No data rows are written, so the records have no output paths.
    """
    outcomes = [None, *(rule.reason for rule in dataset.rules)]
    net_changes = array(
        *(
            sum_where(col(REASON_COLUMN).eqNullSafe(outcome), col("change"))
            for outcome in outcomes
        )
    )
    daily_df = (
        _outcome_deltas(source, dataset)
        .groupBy("day")
        .agg(net_changes.alias("net"), F.sum("change").alias("new_rows"))
    )

    # An unpartitioned window is safe here: there is one row per day regardless of data volume.
    running_window = Window.orderBy("day")
    counts_df = daily_df.withColumn(
        "counts",
        array(
            *(F.sum(col("net")[i]).over(running_window) for i in range(len(outcomes)))
        ),
    )
    audit_columns = audit.record_columns(
        job_name=f"{dataset.name}_validation",
        dataset=dataset.name,
        load_date=col("day"),
        run_timestamp=audit.timestamp_now(),
        source_path=source.location(dataset),
        status=audit.SUCCESS,
        **audit.metric_columns(
            {outcome: col("counts")[i] for i, outcome in enumerate(outcomes)}
        ),
    )
    audit.write_records_by_date(
        counts_df.filter(col("new_rows") > 0).select(*audit_columns), lake, dataset.name
    )
    return audit.read_records(lake.spark, [lake.path("audit", dataset.name)])


def changed_outcomes(
    lake: Lake, dataset: Dataset, old_date: date, new_date: date
) -> DataFrame:
    """Return rows of the newer stored run that are missing from the older run or have a different outcome.

    Rows are joined on file and record number, which are stable across backfills, falling back to ``line_id``.
    """
    schema = (
        f"{raw_schema(dataset, numbered=True)}, source_file string, record_no bigint"
    )
    join_key = struct("load_date", "source_file", coalesce("record_no", "line_id"))

    def read_run_outcomes(run_date: date, outcome_column: str) -> DataFrame:
        outcomes_df = read_outcomes(
            lake.spark, lake.run_outputs(dataset.name, run_date), dataset, schema
        )
        return outcomes_df.withColumns(
            {
                outcome_column: coalesce(REASON_COLUMN, lit("staged")),
                "identity": join_key,
            }
        )

    old_df = read_run_outcomes(old_date, "old_outcome").select(
        "identity", "old_outcome"
    )
    joined_df = read_run_outcomes(new_date, "new_outcome").join(
        old_df, "identity", "left"
    )
    changed_df = joined_df.filter(~col("old_outcome").eqNullSafe(col("new_outcome")))
    return changed_df.select(
        "line_id", dataset.id_column, "load_date", "old_outcome", "new_outcome"
    )


def backfill_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and reason summary that the orders job would have reported on each past load date."""
    audit_df = backfill_audit(
        Lake.temporary(spark), open_source(spark, data_dir), ORDERS
    )
    run_date = col("load_date").cast("date").alias("run_date")
    return audit_df.select(
        run_date, "total_rows", "valid_rows", "invalid_rows", "invalid_reason_summary"
    )


def compare_validation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are new or changed outcome in the latest run, compared with a run four weeks earlier."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir)
    new_date = source.newest_load(ORDERS)
    old_date = new_date - timedelta(weeks=4)
    run_concurrently(
        lambda: run_validation(
            lake, ORDERS, old_date, source.loaded(through=old_date), allow_empty=True
        ),
        lambda: run_validation(lake, ORDERS, new_date, source, allow_empty=True),
    )
    return changed_outcomes(lake, ORDERS, old_date, new_date)
