"""Tests for the validation job on CSV folders: outputs, audit records and error handling. All test data is synthetic."""

import gzip
import json
from datetime import date
from itertools import count, islice
from random import Random

import pytest

from tests.support import (
    get_file_mtimes,
    write_raw_csv,
    write_sample_load,
    collect_sorted_rows,
    week,
    write_extract,
)
from tillworks.datasets import CUSTOMERS, ORDERS, PRODUCTS, STORES
from tillworks.plans.audit import AUDIT_FIELDS
from tillworks.plans.repair import run_repair
from tillworks.plans.strict import run_strict_validations
from tillworks.plans.validation import (
    read_audit_records,
    run_validation,
    run_validations,
)
from tillworks.quality.history import backfill_audit, changed_outcomes
from tillworks.sources.raw import CsvFolders, SourceError, open_source

RUN_DATE = date(2025, 6, 1)


def audit(root, dataset, run_date=RUN_DATE) -> dict:
    (file,) = (root / "audit" / dataset / f"run_date={run_date}").glob("*.json")
    return json.loads(file.read_text())


def test_validation_casts_valid_rows_rejects_invalid_rows_and_writes_audit(
    spark, lake, tmp_path
):
    header = "signup_date,customer_id,customer_name,city,state,loyalty.tier"
    lines = [
        '2024-03-01,C1,"Voss, ""Ama"" \\",,East,gold',
        "1-3-2024,C2,Bo,Lund,East,",
        "2024-03-01,C2,Bo,Lund,East,",
    ]
    write_raw_csv(tmp_path, "customers", week(0), *lines, header=header)
    outputs = run_validation(lake, CUSTOMERS, RUN_DATE)

    (staged_row,) = spark.read.parquet(outputs.staging).collect()
    assert (staged_row.customer_name, staged_row.city, staged_row.signup_date) == (
        'Voss, "Ama" \\',
        None,
        date(2024, 3, 1),
    )
    assert (staged_row["loyalty.tier"], staged_row.load_date) == ("gold", week(0))
    assert collect_sorted_rows(
        spark.read.parquet(outputs.rejected), "signup_date", "error_reason"
    ) == [
        ("1-3-2024", "signup_date format invalid, expected yyyy-MM-dd"),
        ("2024-03-01", "duplicate customer_id"),
    ]
    record = audit(tmp_path, "customers")
    assert list(record) == list(AUDIT_FIELDS)[:-1]
    assert (record["load_date"], record["staging_path"], record["status"]) == (
        str(RUN_DATE),
        outputs.staging,
        "SUCCESS",
    )
    assert (record["total_rows"], record["valid_rows"], record["invalid_rows"]) == (
        3,
        1,
        2,
    )
    expected_summary = (
        "duplicate customer_id: 1; signup_date format invalid, expected yyyy-MM-dd: 1"
    )
    assert record["invalid_reason_summary"] == expected_summary


def test_deduplication_keeps_first_row_regardless_of_file_splits(
    spark, lake, tmp_path, many_tasks
):
    def make_store_lines(num_rows, name):
        return [f"S{i},{name},Lund,East,North" for i in range(num_rows)]

    write_raw_csv(
        tmp_path,
        "stores",
        week(1),
        *make_store_lines(300, "second"),
        *make_store_lines(400, "third"),
        name="a.csv",
    )
    write_raw_csv(
        tmp_path, "stores", week(1), *make_store_lines(500, "fourth"), name="b.csv"
    )
    write_raw_csv(
        tmp_path, "stores", week(0), *make_store_lines(5, "first"), name="z.csv"
    )
    staged_df = spark.read.parquet(run_validation(lake, STORES, RUN_DATE).staging)
    counts_by_name = dict(staged_df.groupBy("store_name").count().collect())
    assert counts_by_name == {"first": 5, "second": 295, "third": 100, "fourth": 100}


def test_extract_to_csv_round_trip_preserves_arbitrary_text(spark, lake, tmp_path):
    rng, alphabet = (
        Random(5),
        'ab ,,""\\\r\n\t#\0\N{BYTE ORDER MARK}\N{LINE SEPARATOR}\N{SHOPPING TROLLEY}',
    )
    texts = (
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 1, 2, 2, 3, 40])))
        for _ in count()
    )
    stores = [(*islice(texts, 5), week(i % 2)) for i in range(20_000)]
    extract = open_source(spark, write_extract(tmp_path / "extract", stores=stores))
    assert collect_sorted_rows(
        extract.as_csv(lake.raw, [STORES]).rows(STORES)
    ) == collect_sorted_rows(extract.rows(STORES))


@pytest.mark.parametrize("multiline", [False, True])
def test_header_is_read_from_first_non_blank_file(spark, lake, tmp_path, multiline):
    write_raw_csv(tmp_path, "stores", week(0)).write_text("")
    write_raw_csv(tmp_path, "stores", week(1)).write_text("\n\n")
    write_raw_csv(tmp_path, "stores", week(1), name="_partial.csv", header="store_id")
    write_raw_csv(
        tmp_path,
        "stores",
        week(2),
        "S1,Hall,Lund,East,North",
        name="export [2] {a}.csv",
    )
    assert collect_sorted_rows(
        CsvFolders(spark, lake.raw, multiline).scan(STORES), "region", "load_date"
    ) == [("North", week(2))]


def test_ignores_non_data_files_and_invalid_partition_paths(lake, tmp_path):
    write_raw_csv(tmp_path, "stores", week(0), "S1,Hall,Lund,East,North")
    for load_date, name in [
        (week(0), "old.csv.bak"),
        (week(0), "_tmp.csv"),
        ("2025-02-30", "part.csv"),
    ]:
        write_raw_csv(tmp_path, "stores", load_date, "x", header="junk", name=name)
    (tmp_path / "raw" / "stores" / "loose.csv").write_text("junk\nx\n")
    run_validation(lake, STORES, RUN_DATE)
    assert audit(tmp_path, "stores")["total_rows"] == 1


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (None, "Path does not exist"),
        (
            "",
            "Missing required columns: ['store_id', 'store_name', 'city', 'state', 'region']",
        ),
        (
            "Store_Id,store_name,city,state\nS1,Hall,Lund,East\n",
            "Missing required columns: ['store_id', 'region']",
        ),
        ("store_id,store_name,city,state,region\n", "Source file is empty"),
    ],
)
def test_invalid_source_writes_audit_record_and_raises(
    lake, tmp_path, content, message
):
    if content is not None:
        write_raw_csv(tmp_path, "stores", week(0)).write_text(content)
    with pytest.raises(SourceError) as exc_info:
        run_validation(lake, STORES, RUN_DATE)
    record = audit(tmp_path, "stores")
    assert str(exc_info.value).startswith(message)
    assert (record["status"], record["error_message"], record["total_rows"]) == (
        "FAILED",
        str(exc_info.value),
        0,
    )
    assert not (tmp_path / "staging").exists()


def test_inconsistent_column_order_fails_run(lake, tmp_path):
    write_raw_csv(tmp_path, "stores", week(0), "S1,Hall,Lund,East,North")
    write_raw_csv(
        tmp_path,
        "stores",
        week(1),
        "Depot,S2,Lund,East,North",
        header="store_name,store_id,city,state,region",
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        run_validation(lake, STORES, RUN_DATE)
    assert audit(tmp_path, "stores")["status"] == "FAILED"


def test_missing_parent_dataset_fails_only_dependent_jobs(lake, tmp_path):
    write_raw_csv(tmp_path, "stores", week(0), "S1,Hall,Lund,East,North")
    write_raw_csv(tmp_path, "orders", week(0), "O1,C1,S1,2025-01-02,COMPLETED")
    failures = run_validations(lake, RUN_DATE)
    assert "raw/customers" in str(failures["orders"])
    statuses = dict(
        collect_sorted_rows(read_audit_records(lake, RUN_DATE), "dataset", "status")
    )
    expected_failures = dict.fromkeys(
        ["customers", "products", "orders", "order_items"], "FAILED"
    )
    assert statuses == {**expected_failures, "stores": "SUCCESS"}


def test_order_status_column_is_optional(spark, lake, tmp_path):
    write_sample_load(tmp_path)
    write_raw_csv(
        tmp_path,
        "orders",
        week(0),
        "O1,C2,S1,2025-01-02",
        header="order_id,customer_id,store_id,order_date",
    )
    assert collect_sorted_rows(
        spark.read.parquet(run_validation(lake, ORDERS, RUN_DATE).staging),
        "order_id",
        "status",
    ) == [("O1", None)]


def test_rerun_overwrites_only_its_run_date_partition(spark, lake, tmp_path):
    write_raw_csv(tmp_path, "stores", week(0), "S1,Hall,Lund,East,North")
    run_validation(lake, STORES, week(0))
    run_validation(lake, STORES, RUN_DATE)
    mtimes_before = get_file_mtimes(
        tmp_path / "staging" / "stores" / f"run_date={week(0)}"
    )
    write_raw_csv(tmp_path, "stores", week(1), "S2,Depot,Lund,East,North")
    outputs = run_validation(lake, STORES, RUN_DATE)
    assert collect_sorted_rows(spark.read.parquet(outputs.staging), "store_id") == [
        ("S1",),
        ("S2",),
    ]
    assert audit(tmp_path, "stores")["valid_rows"] == 2
    assert (
        get_file_mtimes(tmp_path / "staging" / "stores" / f"run_date={week(0)}")
        == mtimes_before
    )


def test_repair_stages_recovered_orders_once_and_leaves_other_rejects_unchanged(
    spark, lake, tmp_path
):
    write_sample_load(tmp_path)
    write_raw_csv(
        tmp_path,
        "orders",
        week(1),
        "O4, c1,S1,09-01-2025,",
        "O4,C1,S1,2025-01-10,",
        "O5, c9,S1,9/1/25,",
    )
    outputs = run_validation(lake, ORDERS, RUN_DATE)
    for _ in range(2):
        run_repair(lake, ORDERS, RUN_DATE)
        staged_df = spark.read.parquet(outputs.staging).filter("order_id > 'O3'")
        assert collect_sorted_rows(
            staged_df, "order_id", "customer_id", "order_date"
        ) == [("O4", "C1", date(2025, 1, 9))]
        assert collect_sorted_rows(
            spark.read.parquet(outputs.rejected),
            "customer_id",
            "order_date",
            "error_reason",
        ) == [
            (" c9", "9/1/25", "order_date format invalid, expected yyyy-MM-dd"),
            ("C1", "2025-01-10", "duplicate order_id"),
        ]


def test_repair_recovers_from_interrupted_quarantine_rewrite_without_data_loss(
    spark, lake, tmp_path
):
    write_raw_csv(
        tmp_path,
        "products",
        week(0),
        'P1,Rake,Garden,"12,50"',
        "P2,Mug,Kitchen,tbd",
        "P3,Awl,Tools,3",
    )
    outputs = run_validation(lake, PRODUCTS, RUN_DATE)
    run_repair(lake, PRODUCTS, RUN_DATE)
    for file in get_file_mtimes(tmp_path / "rejected" / "products"):
        file.unlink()
    run_repair(lake, PRODUCTS, RUN_DATE)
    assert collect_sorted_rows(
        spark.read.parquet(outputs.staging), "product_id", "price"
    ) == [("P1", 12.5), ("P3", 3.0)]
    assert collect_sorted_rows(
        spark.read.parquet(outputs.rejected), "product_id", "price"
    ) == [("P2", "tbd")]


def test_audit_backfill_matches_actual_runs_and_is_idempotent(spark, lake, tmp_path):
    write_sample_load(tmp_path)
    write_raw_csv(
        tmp_path, "orders", week(1), "O4,C3,S2,2025-01-09,", "O1,C1,S1,2025-01-09,"
    )
    write_raw_csv(tmp_path, "customers", week(2), "C3,Cy Marl,Lund,East,2025-01-09")
    write_raw_csv(tmp_path, "orders", week(3), "O5,C3,S1,2025-01-21,")
    source = CsvFolders(spark, lake.raw)
    metrics = ("total_rows", "valid_rows", "invalid_reason_summary")
    for _ in range(2):
        assert backfill_audit(lake.area("backfill"), source, ORDERS).count() == 3
    for run_date in (week(1), week(3)):
        run_validation(lake, ORDERS, run_date, source.loaded(through=run_date))
        expected, backfilled = audit(tmp_path, "orders", run_date), audit(
            tmp_path / "backfill", "orders", run_date
        )
        assert [backfilled[name] for name in metrics] == [
            expected[name] for name in metrics
        ]


def test_reads_compressed_and_unusually_named_files_and_reports_skipped_files(
    spark, lake, tmp_path
):
    for i, name in enumerate(
        ["export 10:30.csv", "LOUD.CSV", "old+new.csv.bak", "packed.csv.gz"]
    ):
        file = write_raw_csv(
            tmp_path, "stores", week(i), f"S{i},Hall,Lund,East,North", name=name
        )
    file.write_bytes(gzip.compress(file.read_bytes()))
    staged_df = spark.read.parquet(run_validation(lake, STORES, RUN_DATE).staging)
    assert collect_sorted_rows(staged_df, "store_id", "source_file") == [
        ("S0", "export 10:30.csv"),
        ("S1", "LOUD.CSV"),
        ("S3", "packed.csv.gz"),
    ]
    skipped_df = spark.read.parquet(
        lake.path("skipped", "stores", f"run_date={RUN_DATE}")
    )
    assert collect_sorted_rows(skipped_df) == [(week(2), "old+new.csv.bak")]


def test_deduplicates_across_files_with_colliding_line_ids(spark, lake, tmp_path):
    for name in ("a", "b"):
        header = ",".join(["line_id", *STORES.columns])
        write_raw_csv(
            tmp_path,
            "stores",
            week(0),
            f"1,S1,{name},Lund,East,North",
            name=f"{name}.csv",
            header=header,
        )
    staged_df = spark.read.parquet(run_validation(lake, STORES, RUN_DATE).staging)
    assert collect_sorted_rows(staged_df, "store_name", "sent_line_id") == [("a", "1")]


def test_changed_outcomes_reports_only_backfilled_row(lake, tmp_path):
    write_sample_load(tmp_path)
    write_raw_csv(tmp_path, "orders", week(1), "O4,C1,S1,soon,", "O5,C1,S1,2025-01-09,")
    run_validation(lake, ORDERS, week(1))
    write_raw_csv(
        tmp_path, "orders", week(0), "O6,C1,S1,2025-01-02,", name="backfill.csv"
    )
    run_validation(lake, ORDERS, RUN_DATE)
    changes_df = changed_outcomes(lake, ORDERS, week(1), RUN_DATE)
    assert collect_sorted_rows(
        changes_df, "order_id", "old_outcome", "new_outcome"
    ) == [("O6", None, "staged")]


def test_strict_validation_drops_helper_column_and_fails_on_empty_source(
    spark, lake, tmp_path
):
    write_sample_load(tmp_path)
    write_raw_csv(tmp_path, "orders", week(0))
    with pytest.raises(SourceError, match="Source file is empty"):
        run_strict_validations(lake, RUN_DATE)
    assert (
        "strict_only"
        not in spark.read.parquet(lake.run_outputs("stores", RUN_DATE).staging).columns
    )
