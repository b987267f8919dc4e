"""Resumable end-to-end warehouse pipeline, from raw folders to reports."""

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by

from tillworks.datasets import DATASETS, DEPENDENCY_TIERS
from tillworks.lake import Lake, Table
from tillworks.operators.frames import empty_dataframe, union_with_label
from tillworks.operators.ranking import first_row_per_group
from tillworks.operators.rules import Dataset
from tillworks.plans.reports import REPORTS, report_table
from tillworks.plans.star import (
    FACT_SALES,
    STAR_TABLES,
    StarTable,
    register_staging,
    staging_name,
)
from tillworks.plans.validation import run_validation
from tillworks.session import map_concurrently
from tillworks.sources import folders
from tillworks.sources.catalog import declare_validated
from tillworks.sources.raw import CsvFolders, open_source

_log = logging.getLogger(__name__)

_LOG_SCHEMA = "start bigint, run_date string, attempt int, job_name string, target string, finished boolean"


def _read_run_log(lake: Lake) -> DataFrame:
    if not folders.exists(lake.spark, lake.path("runs")):
        return empty_dataframe(lake.spark, _LOG_SCHEMA)
    return lake.spark.read.schema(_LOG_SCHEMA).json(
        lake.path("runs"), recursiveFileLookup=True
    )


def latest_run_date(lake: Lake) -> date | None:
    """Return the run date of the most recently started run, or None if there are no runs."""
    latest_date = _read_run_log(lake).agg(max_by("run_date", "start")).first()[0]
    return date.fromisoformat(latest_date) if latest_date else None


@dataclass(frozen=True)
class _Job:
    """A pipeline job.

    ``write`` overwrites ``target`` and populates ``folders``; ``declare`` registers them in the session catalog.
    """

    name: str
    target: str
    folders: Callable[[], Iterable[str]]
    write: Callable[[], object]
    declare: Callable[[], object]


class WarehouseRun:
    """Orchestrates the validation, star schema and report jobs for one run date.

    Each attempt logs its planned jobs under ``runs``, then logs each job as it completes.
    A step starts only after all previous steps have succeeded, so no job reads partial output.
    """

    def __init__(
        self,
        lake: Lake,
        run_date: date,
        source: CsvFolders | None = None,
        reports: Iterable[str] = REPORTS,
    ):
        self.lake = lake
        self.run_date = run_date
        self._reports = list(reports)
        self._source = source or CsvFolders(lake.spark, lake.raw)
        self._steps = [
            *(
                [self._validation(dataset) for dataset in tier]
                for tier in DEPENDENCY_TIERS
            ),
            [self._star_table(table) for table in STAR_TABLES],
            [self._report(name) for name in self._reports],
        ]

    def run(self) -> None:
        """Run all jobs, overwriting any existing output for this run date."""
        self._attempt(self._steps)

    def resume(self) -> None:
        """Run the pending jobs of the first incomplete step, then all downstream steps. Other output is preserved."""
        completed_jobs = self.attach()
        for index, step in enumerate(self._steps):
            pending_jobs = [job for job in step if job.name not in completed_jobs]
            if pending_jobs:
                self._attempt([pending_jobs, *self._steps[index + 1 :]])
                return

    def attach(self) -> set[str]:
        """Register the tables of completed jobs in the session catalog and return the job names."""
        logged_jobs = {row.job_name for row in self.finished_jobs().collect()}
        completed_jobs = set()
        for job in chain.from_iterable(self._steps):
            if job.name in logged_jobs and all(
                folders.is_complete(self.lake.spark, folder) for folder in job.folders()
            ):
                job.declare()
                completed_jobs.add(job.name)
        return completed_jobs

    def finished_jobs(self) -> DataFrame:
        """Return ``job_name`` and ``attempt`` for this run date's completed jobs.

        Excludes completions whose output a later attempt has planned to overwrite.
        """
        latest_df = first_row_per_group(
            _read_run_log(self.lake),
            ["job_name", "target"],
            [desc("start"), desc("finished")],
        )
        return latest_df.filter(
            col("finished") & (col("run_date") == str(self.run_date))
        ).select("job_name", "attempt")

    def job_report(self) -> DataFrame:
        """Return the successful ``attempt`` and the output and rejected row counts for each job of a completed run."""
        outputs = self.outputs()
        output_by_job = {
            f"validate_{dataset.name}": outputs[staging_name(dataset)]
            for dataset in DATASETS
        }
        output_by_job |= {
            f"build_{name}": outputs[name] for name in self._built_tables()
        }
        rejected_by_job = {
            f"validate_{dataset.name}": outputs[f"rejected_{dataset.name}"]
            for dataset in DATASETS
        }

        def count_rows(dfs_by_job: dict[str, DataFrame], column: str) -> DataFrame:
            return union_with_label(
                "job_name",
                {
                    job: df.selectExpr(f"count(*) AS {column}")
                    for job, df in dfs_by_job.items()
                },
            )

        report_df = self.finished_jobs().join(
            count_rows(output_by_job, "row_count"), "job_name"
        )
        return report_df.join(
            count_rows(rejected_by_job, "rejected_rows"), "job_name", "left"
        )

    def outputs(self) -> dict[str, DataFrame]:
        """Return the output DataFrames of a completed run, keyed by name."""
        tables = {
            name: self.lake.table(name)
            for name in (*map(staging_name, DATASETS), *self._built_tables())
        }
        rejected_paths = [
            self.lake.run_outputs(dataset.name, self.run_date).rejected
            for dataset in DATASETS
        ]
        rejected_dfs = map_concurrently(
            lambda path: self.lake.spark.read.parquet(path), rejected_paths
        )
        return tables | {
            f"rejected_{dataset.name}": df
            for dataset, df in zip(DATASETS, rejected_dfs)
        }

    def summary(self) -> DataFrame:
        """Return the row count of each output and, where applicable, its total sales."""

        def summarize_output(name: str, df: DataFrame) -> DataFrame:
            amount_column = (
                "sales_amount"
                if name == FACT_SALES.name
                else "total_sales" if name in REPORTS else None
            )
            total_expr = (
                f"coalesce(sum({amount_column}), 0)"
                if amount_column
                else "double(NULL)"
            )
            return df.selectExpr(
                "count(*) AS row_count", f"{total_expr} AS total_sales"
            )

        return union_with_label(
            "output_name",
            {name: summarize_output(name, df) for name, df in self.outputs().items()},
        )

    def _built_tables(self) -> list[str]:
        return [*(table.name for table in STAR_TABLES), *self._reports]

    def _attempt(self, steps: list[list[_Job]]) -> None:
        spark = self.lake.spark
        start_id = 1 + max(
            map(int, folders.labels(spark, self.lake.path("runs"), "start")), default=0
        )
        last_attempt = (
            _read_run_log(self.lake)
            .filter(col("run_date") == str(self.run_date))
            .agg(F.max("attempt"))
            .first()[0]
        )
        run_metadata = {
            "start": start_id,
            "run_date": str(self.run_date),
            "attempt": (last_attempt or 0) + 1,
        }

        def write_run_log(name: str, jobs: Iterable[_Job], finished: bool) -> None:
            entries = (
                {
                    **run_metadata,
                    "job_name": job.name,
                    "target": job.target,
                    "finished": finished,
                }
                for job in jobs
            )
            json_lines = "\n".join(map(json.dumps, entries))
            folders.write_text(
                spark,
                self.lake.path("runs", f"start={start_id}", f"{name}.json"),
                json_lines,
            )

        def run_job(job: _Job) -> None:
            job.write()
            job.declare()
            write_run_log(job.name, [job], finished=True)
            _log.info(
                "Run of %s, attempt %d: finished %s",
                self.run_date,
                run_metadata["attempt"],
                job.name,
            )

        write_run_log("plan", chain.from_iterable(steps), finished=False)
        for step in steps:
            map_concurrently(run_job, step)

    def _validation(self, dataset: Dataset) -> _Job:
        outputs = self.lake.run_outputs(dataset.name, self.run_date)

        def register_tables() -> None:
            declare_validated(self.lake, dataset, self._source)
            register_staging(self.lake, self.run_date, [dataset])

        return _Job(
            f"validate_{dataset.name}",
            outputs.staging,
            lambda: (outputs.staging, outputs.rejected, outputs.audit),
            lambda: run_validation(self.lake, dataset, self.run_date, self._source),
            register_tables,
        )

    def _star_table(self, table: StarTable) -> _Job:
        return self._table_job(table, lambda: table.build(self.lake))

    def _report(self, name: str) -> _Job:
        lake, table = self.lake, report_table(name)
        return self._table_job(
            table,
            lambda: lake.save_table(table, REPORTS[name](lake.table(FACT_SALES.name))),
        )

    def _table_job(self, table: Table, write: Callable[[], object]) -> _Job:
        lake, name = self.lake, f"build_{table.name}"
        target = lake.path(table.folder)
        return _Job(
            name,
            target,
            lambda: [lake.published_folder(table)],
            write,
            lambda: lake.attach(table),
        )


def run_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in a temporary lake as of the latest load date and summarize all 18 outputs."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir).as_csv(lake.raw)
    warehouse = WarehouseRun(lake, source.newest_load(*DATASETS), source)
    warehouse.run()
    return warehouse.summary()
