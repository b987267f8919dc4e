"""Tests for the command-line interface, using synthetic files."""

import json
import os

from tests.support import (
    get_file_mtimes,
    write_raw_csv,
    write_sample_load,
    collect_sorted_rows,
    week,
)
from tillworks.cli import main


def test_validate_exits_nonzero_and_reports_cause(spark, tmp_path, capsys):
    assert main(["validate", str(tmp_path), "--dataset", "stores"]) == 1
    captured = capsys.readouterr()
    assert "FAILED" in captured.out and "stores: Path does not exist" in captured.err


def test_query_reads_csv_directories_without_modifying_them(spark, tmp_path, capsys):
    write_sample_load(tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)
    assert main(["query", str(tmp_path), "fact_dropped_items"]) == 0
    (line,) = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|L")
    ]
    assert [cell.strip() for cell in line.split("|")[1:5]] == [
        "L4",
        str(week(0)),
        "customer",
        "C2",
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_list_shows_description_for_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["sales_by_category"] == "Total sales per product category."
    assert "None" not in descriptions.values()


def test_custom_rules_apply_after_standard_rules(spark, tmp_path, capsys):
    write_raw_csv(
        tmp_path,
        "products",
        week(0),
        "P1,Rake,Garden,NaN",
        "P2,Mug,garden,2",
        "P2,Mug,garden,2",
        "P3,Awl,Garden,3",
    )
    rules = [
        {"rule": "finite", "column": "price"},
        {"rule": "one_of", "column": "category", "values": ["Garden"]},
    ]
    (tmp_path / "rules.json").write_text(json.dumps({"products": rules}))
    assert (
        main(
            [
                "validate",
                str(tmp_path),
                "--dataset",
                "products",
                "--rules",
                str(tmp_path / "rules.json"),
            ]
        )
        == 0
    )
    summary = "category is not an allowed value: 1; duplicate product_id: 1; price must be finite: 1"
    assert summary in capsys.readouterr().out


def test_inspect_files_lists_invalid_files_and_quarantines_malformed_lines(
    spark, tmp_path
):
    write_raw_csv(tmp_path, "stores", week(0), "S1,Hall,Lund,East,North", "S2,Hall")
    write_raw_csv(tmp_path, "stores", week(0), name="nothing.csv").write_text("")
    assert (
        main(["inspect-files", str(tmp_path), "--output", str(tmp_path / "faulty")])
        == 0
    )
    invalid_files = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "faulty")), "file_path", "verdict"
    )
    assert invalid_files == [
        (f"raw/stores/load_date={week(0)}/nothing.csv", "missing columns")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected" / "malformed_lines")), "raw_line"
    ) == [("S2,Hall",)]


def test_sql_reports_error_before_first_run(spark, tmp_path, capsys):
    assert main(["sql", str(tmp_path), "SELECT * FROM fact_sales"]) == 1
    assert "Nothing has been run" in capsys.readouterr().err


def test_audit_counts_runs_and_failures(spark, tmp_path):
    for run_index, header in enumerate([None, "store_id"]):
        write_raw_csv(
            tmp_path, "stores", week(0), "S1,Hall,Lund,East,North", header=header
        )
        main(
            [
                "validate",
                str(tmp_path),
                "--dataset",
                "stores",
                "--run-date",
                str(week(run_index)),
            ]
        )
    assert main(["audit", str(tmp_path), "--output", str(tmp_path / "health")]) == 0
    health_df = spark.read.parquet(str(tmp_path / "health"))
    assert collect_sorted_rows(health_df, "runs", "failed_runs", "valid_rows") == [
        (2, 1, 1)
    ]


def test_watch_orders_uploads_by_modification_time(spark, lake, tmp_path):
    write_raw_csv(tmp_path, "stores", week(0), "S1,Late,Lund,East,North")
    reordered_header = "region,state,city,store_name,store_id"
    os.utime(
        write_raw_csv(
            tmp_path,
            "stores",
            week(1),
            "North,East,Lund,Early,S1",
            header=reordered_header,
        ),
        (1e9, 1e9),
    )
    assert (
        main(
            ["watch", lake.root, "stores", "--any-header", "--database", lake.database]
        )
        == 0
    )
    staged_df = spark.read.parquet(
        lake.path("streams", "uploaded_stores", "staging", "stores")
    )
    assert collect_sorted_rows(staged_df, "store_id", "store_name") == [("S1", "Early")]
