"""End-to-end warehouse tests on a synthetic retail dataset small enough to verify by hand."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    get_file_mtimes,
    write_raw_csv,
    write_sample_load,
    collect_sorted_rows,
    week,
)
from tillworks.cli import main
from tillworks.datasets import STORES
from tillworks.plans.rebuild import rebuild_star
from tillworks.plans.reports import REPORTS
from tillworks.plans.star import DIM_DATE, DIM_PRODUCTS, FACT_SALES, register_staging
from tillworks.plans.validation import read_audit_records, run_validation
from tillworks.plans.warehouse import WarehouseRun
from tillworks.quality.integrity import integrity_report
from tillworks.sources.raw import SourceError

RUN_DATE = date(2025, 6, 1)


def test_run_builds_tables_queryable_from_later_session(spark, lake, tmp_path):
    write_sample_load(tmp_path)
    assert (
        main(
            [
                "run",
                str(tmp_path),
                "--run-date",
                str(RUN_DATE),
                "--database",
                lake.database,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        lake.table("fact_sales"),
        "order_item_id",
        "order_year",
        "sales_amount",
        "store_region",
    ) == [
        ("L1", 2024, 20.0, "North"),
        ("L2", 2024, 2.5, "North"),
        ("L3", 2025, 8.0, "North"),
    ]
    assert collect_sorted_rows(lake.table("monthly_sales_trend")) == [
        (2024, 12, 22.5),
        (2025, 1, 8.0),
    ]
    assert collect_sorted_rows(lake.table("top_products")) == [
        ("Mug", 10.5, 2),
        ("Rake", 20.0, 1),
    ]
    assert collect_sorted_rows(lake.table("dim_customers")) == [
        ("C1", "Ama Voss", None)
    ]
    assert (
        lake.table("raw_order_items").count(),
        lake.table("staging_order_items").count(),
    ) == (5, 4)

    statement = (
        "SELECT category, SUM(sales_amount) FROM fact_sales GROUP BY 1 ORDER BY 2 DESC"
    )
    result_path = str(tmp_path / "result")
    assert (
        main(
            [
                "sql",
                str(tmp_path),
                statement,
                "--database",
                f"{lake.database}_new",
                "--output",
                result_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(result_path)) == [
        ("Garden", 20.0),
        ("Kitchen", 10.5),
    ]

    classes_path = str(tmp_path / "classes")
    assert (
        main(
            [
                "analyze",
                lake.root,
                "product_abc_classes",
                "--database",
                lake.database,
                "--output",
                classes_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(classes_path), "product_id", "total_sales"
    ) == [("P1", 20.0), ("P2", 10.5)]


def test_failed_run_skips_build_and_resumes_from_failed_job(lake, tmp_path):
    write_sample_load(tmp_path)
    write_raw_csv(tmp_path, "orders", week(0), "O1", header="order_id")
    with pytest.raises(SourceError):
        WarehouseRun(lake, RUN_DATE, reports=()).run()
    assert (
        not (tmp_path / "dim").exists()
        and not (tmp_path / "staging" / "order_items").exists()
    )

    customer_mtimes = get_file_mtimes(tmp_path / "staging" / "customers")
    write_raw_csv(tmp_path, "orders", week(0), "O1,C1,S1,2024-12-30,COMPLETED")
    restarted_lake = replace(lake, database=f"{lake.database}_new")
    resumed_run = WarehouseRun(restarted_lake, RUN_DATE, reports=())
    resumed_run.resume()
    attempts = dict(resumed_run.finished_jobs().collect())
    assert [
        attempts[job]
        for job in ("validate_stores", "validate_orders", "build_fact_sales")
    ] == [1, 2, 2]
    assert get_file_mtimes(tmp_path / "staging" / "customers") == customer_mtimes
    assert (
        collect_sorted_rows(read_audit_records(lake, RUN_DATE), "status")
        == [("SUCCESS",)] * 5
    )
    assert restarted_lake.table("fact_sales").count() == 2

    all_mtimes = get_file_mtimes(tmp_path)
    resumed_run.resume()
    assert get_file_mtimes(tmp_path) == all_mtimes

    # Starting a run for another date invalidates this date's build jobs, since it may overwrite the star schema tables.
    write_raw_csv(tmp_path, "stores", week(0), "S1", header="store_id")
    with pytest.raises(SourceError):
        WarehouseRun(restarted_lake, week(30), reports=()).run()
    assert all(
        job.startswith("validate_") for job, _ in resumed_run.finished_jobs().collect()
    )


def test_staging_tables_point_to_last_registered_run(lake, tmp_path):
    for i in (0, 1):
        write_raw_csv(tmp_path, "stores", week(i), f"S{i},Hall,Lund,East,North")
        run_validation(lake, STORES, week(i))
    for i, expected in (
        (0, [("S0", week(0))]),
        (1, [("S0", week(0)), ("S1", week(1))]),
    ):
        register_staging(lake, week(i), [STORES])
        assert (
            collect_sorted_rows(lake.table("staging_stores"), "store_id", "load_date")
            == expected
        )


def test_each_integrity_violation_fails_corresponding_check(lake, tmp_path):
    write_sample_load(tmp_path)
    WarehouseRun(lake, RUN_DATE, reports=()).run()
    assert main(["verify", lake.root, "--database", lake.database]) == 0

    fact_df = lake.table("fact_sales")
    corrupted_duplicate_df = fact_df.filter("order_item_id = 'L1'").withColumn(
        "sales_amount", lit(1.0)
    )
    corrupted_tables = {
        FACT_SALES: fact_df.union(corrupted_duplicate_df),
        DIM_PRODUCTS: lake.table("dim_products").replace("Kitchen", None),
        DIM_DATE: lake.table("dim_date").filter("year = 2024"),
    }
    for table, df in corrupted_tables.items():
        lake.save_table(table, df)
    assert collect_sorted_rows(
        integrity_report(lake).filter("failing_rows > 0"), "check_name", "failing_rows"
    ) == [
        ("order_date is in dim_date", 1),
        ("order_item_id is a key", 2),
        ("sales_amount is quantity times unit_price", 1),
        ("values agree with dim_products", 2),
    ]
    assert main(["verify", lake.root, "--database", lake.database]) == 1


def test_rebuild_includes_repaired_rows_and_leaves_tables_unchanged_on_failure(
    lake, tmp_path, monkeypatch, capsys
):
    write_sample_load(tmp_path)
    write_raw_csv(tmp_path, "order_items", week(1), 'L6,O2,P1,1,"7,50"')
    cli_args = ["--run-date", str(RUN_DATE), "--database", lake.database]
    assert main(["build", lake.root, *cli_args]) == 1
    for command in (
        ["validate", lake.root],
        ["build", lake.root],
        ["repair", lake.root, "order_items"],
    ):
        assert main([*command, *cli_args]) == 0

    mtimes_by_layer = {
        layer: get_file_mtimes(tmp_path / layer)
        for layer in ("staging", "rejected", "audit")
    }
    write_raw_csv(tmp_path, "orders", week(0), "unreadable", header="archived")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(REPORTS, "top_products", lambda fact_df: 1 / 0)
        rebuild_star(lake, RUN_DATE)
    assert collect_sorted_rows(lake.table("fact_sales"), "order_item_id") == [
        ("L1",),
        ("L2",),
        ("L3",),
    ]

    for _ in range(2):
        rebuild_star(lake, RUN_DATE)
        assert collect_sorted_rows(lake.table("monthly_sales_trend")) == [
            (2024, 12, 22.5),
            (2025, 1, 15.5),
        ]
    january_df = lake.sql(
        "SELECT order_item_id FROM fact_sales WHERE order_year = 2025 AND order_month = 1"
    )
    january_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*order_month", capsys.readouterr().out)
    assert collect_sorted_rows(january_df) == [("L3",), ("L6",)]
    assert mtimes_by_layer == {
        layer: get_file_mtimes(tmp_path / layer) for layer in mtimes_by_layer
    }
