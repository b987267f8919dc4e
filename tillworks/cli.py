"""The command line: ``python -m tillworks COMMAND ...``."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc
from pathlib import Path

from pyspark.sql import DataFrame

from tillworks.analytics.stored import FACT_ANALYSES
from tillworks.datasets import DATASETS_BY_NAME, DATASETS
from tillworks.incremental.backfill import merge_corrections
from tillworks.incremental.current_orders import merge_orders
from tillworks.incremental.customer_versions import merge_customers
from tillworks.incremental.fact import refresh_fact
from tillworks.incremental.surrogate_keys import extend_key_map
from tillworks.incremental.validation import load_validator, validate_load
from tillworks.intake.compaction import compact, compute_control_totals
from tillworks.intake.ingest import ingest_all_files, ingest_uploads
from tillworks.intake.inspection import validate_headers, write_malformed_lines
from tillworks.intake.registration import crawl_raw_area, build_folder_inventory
from tillworks.lake import Lake
from tillworks.operators.frames import union_with_label
from tillworks.operators.rules import Dataset, declared_rule
from tillworks.plans.audit import read_records
from tillworks.plans.declared import run_declared_validation
from tillworks.plans.rebuild import register_star_tables, rebuild_star
from tillworks.plans.repair import run_repair
from tillworks.plans.strict import run_strict_validations
from tillworks.plans.validation import run_validations
from tillworks.plans.warehouse import WarehouseRun, latest_run_date
from tillworks.quality.audit_log import source_health
from tillworks.quality.integrity import integrity_report
from tillworks.queries import find_queries
from tillworks.scratch import materialize
from tillworks.session import build_session
from tillworks.sources.landing import landed_uploads
from tillworks.sources.raw import CsvFolders, SourceError, open_source, require_path
from tillworks.streaming.crawler import Crawler
from tillworks.streaming.feed import Feed
from tillworks.streaming.monitors import MissingItemsMonitor, StoreFaultMonitor
from tillworks.streaming.sales import LiveCategorySales, LiveFact
from tillworks.streaming.validation import LoadWatcher, UploadWatcher

MERGES = {
    "fact": refresh_fact,
    "warehouse": merge_corrections,
    "orders": merge_orders,
    "customers": merge_customers,
    "keys": extend_key_map,
}
STREAMS = {
    "fact": LiveFact,
    "category-sales": LiveCategorySales,
    "store-faults": lambda lake, source: StoreFaultMonitor(lake),
    "missing-items": lambda lake, source: MissingItemsMonitor(lake),
    "job-events": lambda lake, source: Crawler(lake),
}


def _create_raw_source(lake: Lake, options: Namespace) -> CsvFolders:
    return CsvFolders(
        lake.spark, lake.raw, options.multiline, numbered=options.numbered
    )


def _attach_latest_run(lake: Lake, options: Namespace) -> None:
    if run_date := latest_run_date(lake):
        WarehouseRun(lake, run_date, _create_raw_source(lake, options)).attach()
    if not register_star_tables(lake) and run_date is None:
        raise SourceError(f"Nothing has been run in {lake.root} yet")


def _load_datasets(further_rules: Path | None) -> dict[str, Dataset]:
    """The datasets by name, each followed by the rules that the JSON file lists under its name."""
    declared = json.loads(further_rules.read_text("utf-8")) if further_rules else {}
    return DATASETS_BY_NAME | {
        name: DATASETS_BY_NAME[name].with_rules(*map(declared_rule, rules))
        for name, rules in declared.items()
    }


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=False)


def _output_audit_records(lake: Lake, folders: list[str], options: Namespace) -> None:
    shown = (
        "job_name",
        "status",
        "total_rows",
        "valid_rows",
        "invalid_rows",
        "invalid_reason_summary",
    )
    _write_or_show(
        read_records(lake.spark, folders).select(*shown).orderBy("job_name"), options
    )


def validate(lake: Lake, options: Namespace) -> int:
    """Split raw datasets into staging and rejected rows, and audit each run."""
    datasets = _load_datasets(options.rules)
    names = options.dataset or list(DATASETS_BY_NAME)
    failures = run_validations(
        lake,
        options.run_date,
        _create_raw_source(lake, options),
        [datasets[name] for name in names],
    )
    _output_audit_records(
        lake,
        [lake.run_outputs(name, options.run_date).audit for name in names],
        options,
    )
    for name, error in failures.items():
        print(f"{name}: {error}", file=sys.stderr)
    return 1 if failures else 0


def validate_strictly(lake: Lake, options: Namespace) -> None:
    """Validate all datasets into the strict area: finite prices, and references to staged parents only."""
    strict = lake.area("strict")
    run_strict_validations(strict, options.run_date, _create_raw_source(lake, options))
    _output_audit_records(
        lake,
        [strict.run_outputs(name, options.run_date).audit for name in DATASETS_BY_NAME],
        options,
    )


def validate_one_load(lake: Lake, options: Namespace) -> None:
    """Validate one load folder against the stored ids of the earlier ones."""
    source = _create_raw_source(lake, options)
    dataset = DATASETS_BY_NAME[options.dataset]
    day = options.load_date or source.newest_load(dataset)
    _output_audit_records(
        lake,
        [validate_load(load_validator(lake, source, dataset), source, day).audit],
        options,
    )


def validate_table(lake: Lake, options: Namespace) -> None:
    """Validate a Parquet table by a JSON declaration of its rules."""
    dataset = Dataset.declared(json.loads(options.declaration.read_text("utf-8")))
    _output_audit_records(
        lake,
        [
            run_declared_validation(
                lake, dataset, options.tables, options.run_date
            ).audit
        ],
        options,
    )


def audit(lake: Lake, options: Namespace) -> None:
    """Show from the stored audit records how each source's latest run went, and how long it has been failing."""
    require_path(lake.spark, lake.path("audit"))
    _write_or_show(
        source_health(read_records(lake.spark, [lake.path("audit")])).orderBy(
            "source_path"
        ),
        options,
    )


def run(lake: Lake, options: Namespace) -> None:
    """Validate everything, then build the star schema and the reports."""
    warehouse = WarehouseRun(lake, options.run_date, _create_raw_source(lake, options))
    if options.resume:
        warehouse.resume()
    else:
        warehouse.run()
    _write_or_show(warehouse.summary(), options)


def build(lake: Lake, options: Namespace) -> None:
    """Build the star schema and the reports from a run date's staging as it is, with any repaired rows."""
    rebuild_star(lake, options.run_date)
    counts = {
        name: lake.table(name).selectExpr("count(*) AS row_count")
        for name in register_star_tables(lake)
    }
    _write_or_show(union_with_label("table_name", counts), options)


def sql(lake: Lake, options: Namespace) -> None:
    """Run SQL on the raw, staging, star and report tables of the latest run."""
    if options.crawl:
        register_star_tables(lake)
        crawl_raw_area(lake)
    else:
        _attach_latest_run(lake, options)
    _write_or_show(lake.sql(options.statement), options)


def analyze(lake: Lake, options: Namespace) -> None:
    """Run an analysis on the stored sales fact of the latest run."""
    _attach_latest_run(lake, options)
    _write_or_show(FACT_ANALYSES[options.name](lake.table("fact_sales")), options)


def verify(lake: Lake, options: Namespace) -> int:
    """Check the keys, references and amounts of the stored star schema, and fail if any row breaks them."""
    _attach_latest_run(lake, options)
    report = materialize(integrity_report(lake))
    _write_or_show(report.orderBy("table_name", "check_name"), options)
    return 0 if report.filter("failing_rows > 0").isEmpty() else 1


def repair(lake: Lake, options: Namespace) -> None:
    """Mend the rejected rows of a run and move the recovered ones to its staging folder."""
    decisions = run_repair(
        lake,
        DATASETS_BY_NAME[options.dataset],
        options.run_date,
        _create_raw_source(lake, options),
    )
    _write_or_show(decisions.groupBy("error_reason").count(), options)


def crawl(lake: Lake, options: Namespace) -> None:
    """Register new load folders and columns with the raw tables, and list what they hold."""
    crawl_raw_area(lake)
    _write_or_show(
        build_folder_inventory(lake).orderBy("dataset", "load_date"), options
    )


def inspect_files(lake: Lake, options: Namespace) -> None:
    """List the raw files with a faulty header or no records, and quarantine lines that don't fit their header."""
    uploads = landed_uploads(lake.spark, lake.raw)
    write_malformed_lines(lake, uploads)
    _write_or_show(
        validate_headers(uploads).filter("verdict != 'ok'").orderBy("file_path"),
        options,
    )


def ingest(lake: Lake, options: Namespace) -> None:
    """Validate uploads whose headers differ, against each other and an older history."""
    outputs = ingest_uploads(
        lake,
        DATASETS_BY_NAME[options.dataset],
        open_source(lake.spark, options.history),
        options.run_date,
    )
    _output_audit_records(lake, [outputs.audit], options)


def ingest_all(lake: Lake, options: Namespace) -> None:
    """Validate every file of the load folders, whatever its ending, and show what became of each."""
    account = ingest_all_files(
        lake, open_source(lake.spark, options.history), options.run_date
    )
    _write_or_show(account.drop("landed_as").orderBy("file_path"), options)


def compact_files(lake: Lake, options: Namespace) -> None:
    """Rewrite the CSV files of the raw area as a few Parquet files."""
    _write_or_show(
        compute_control_totals(compact(lake, landed_uploads(lake.spark, lake.raw))),
        options,
    )


def merge(lake: Lake, options: Namespace) -> None:
    """Bring an incrementally kept table up to date with the files that it hasn't taken, in any load folder."""
    if changes := MERGES[options.table](
        lake, _create_raw_source(lake, options), options.through
    ):
        _write_or_show(changes, options)


def watch(lake: Lake, options: Namespace) -> None:
    """Process files as they land: validate a dataset, keep a live table, or crawl when a job reports success."""
    source = _create_raw_source(lake, options)
    if options.job in STREAMS:
        job = STREAMS[options.job](lake, source)
    else:
        watcher = UploadWatcher if options.any_header else LoadWatcher
        job = watcher(lake, DATASETS_BY_NAME[options.job], source)
    sizing = {
        "files_per_batch": options.files_per_batch,
        "state_partitions": options.state_partitions,
    }
    job.run(
        Feed(
            lake.spark,
            lake.raw,
            options.numbered,
            options.multiline,
            options.every,
            **sizing,
        )
    )


def query(lake: Lake, options: Namespace) -> None:
    """Run a named query. It reads the data root or extract and writes nothing there."""
    _write_or_show(find_queries()[options.name](lake.spark, lake.root), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillworks",
        description="Retail data validation and sales analytics on Spark.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")

    def command(action: Callable, dated: bool = False) -> ArgumentParser:
        sub = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        sub.set_defaults(action=action)
        sub.add_argument("root", help="the data root: any path that Spark can read")
        sub.add_argument(
            "--database",
            default=Lake.database,
            help="the catalog database of this root's tables",
        )
        sub.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted CSV fields",
        )
        sub.add_argument(
            "--numbered",
            action="store_true",
            help="the files start with a column of unique line_ids",
        )
        sub.add_argument("--master", help="the Spark master, if not set elsewhere")
        sub.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        sub.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="how many result rows to print",
        )
        sub.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet, instead of printing",
        )
        if dated:
            sub.add_argument(
                "--run-date",
                type=date.fromisoformat,
                default=date.today(),
                help="default: today",
            )
        return sub

    command(run, dated=True).add_argument(
        "--resume", action="store_true", help="skip the jobs that have finished"
    )
    command(build, dated=True)
    sub = command(sql)
    sub.add_argument("statement")
    sub.add_argument(
        "--crawl",
        action="store_true",
        help="take the raw tables from a crawl, which needs no run",
    )
    command(query).add_argument("name", choices=list(find_queries()), metavar="NAME")
    command(analyze).add_argument("name", choices=list(FACT_ANALYSES))
    command(verify)
    sub = command(validate, dated=True)
    sub.add_argument(
        "--dataset",
        action="append",
        choices=list(DATASETS_BY_NAME),
        help="default: all",
    )
    sub.add_argument(
        "--rules",
        type=Path,
        help="a JSON file of further rules, listed by dataset name",
    )
    command(audit)
    command(validate_strictly, dated=True)
    sub = command(validate_one_load)
    sub.add_argument("dataset", choices=list(DATASETS_BY_NAME))
    sub.add_argument("--load-date", type=date.fromisoformat, help="default: the newest")
    sub = command(validate_table, dated=True)
    sub.add_argument("declaration", type=Path)
    sub.add_argument(
        "tables", help="the folder with the table and its parents, each as NAME.parquet"
    )
    command(repair, dated=True).add_argument(
        "dataset", choices=[each.name for each in DATASETS if each.types]
    )
    command(crawl)
    command(inspect_files)
    sub = command(ingest, dated=True)
    sub.add_argument("dataset", choices=list(DATASETS_BY_NAME))
    sub.add_argument(
        "history", help="another data root, or an extract, with the earlier loads"
    )
    command(ingest_all, dated=True).add_argument(
        "history", help="a data root or an extract with the earlier loads"
    )
    command(compact_files)
    sub = command(merge)
    sub.add_argument("table", choices=list(MERGES))
    sub.add_argument(
        "--through",
        type=date.fromisoformat,
        default=date.max,
        help="the last load to take; default: all",
    )
    sub = command(watch)
    sub.add_argument("job", choices=[*DATASETS_BY_NAME, *STREAMS])
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for files this often",
    )
    sub.add_argument(
        "--files-per-batch",
        type=int,
        metavar="FILES",
        help="default: all that have landed",
    )
    sub.add_argument(
        "--state-partitions",
        type=int,
        default=Feed.state_partitions,
        help="tasks of a windowed total",
    )
    sub.add_argument(
        "--any-header",
        action="store_true",
        help="validate each file of the dataset by its own header",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in find_queries().items():
            print(f"{name}: {getdoc(function)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        return options.action(Lake(spark, options.root, options.database), options) or 0
    except SourceError as error:
        print(error, file=sys.stderr)
        return 1
