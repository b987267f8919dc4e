"""Large outputs are written compactly and without an extra shuffle. All test data is synthetic."""

import pyarrow.parquet as pq

from tests.support import write_raw_csv, write_sample_load, collect_sorted_rows, week
from tillworks.datasets import DATASETS, ORDER_ITEMS, PRODUCTS, STORES
from tillworks.incremental.fact import IncrementalFactTable
from tillworks.lake import Table
from tillworks.plans import star, validation
from tillworks.scratch import materialize
from tillworks.sources.raw import CsvFolders, open_source


def test_large_partitioned_table_is_written_without_repartitioning(
    spark, lake, all_large
):
    df = materialize(spark.range(0, 8, 1, 2).selectExpr("id", "int(id % 2) AS month"))
    lake.save_table(
        Table(
            "things", "things", columns="id bigint, month int", partition_by=("month",)
        ),
        df,
    )
    assert len(lake.table("things").inputFiles()) == 4
    assert collect_sorted_rows(lake.table("things")) == collect_sorted_rows(df)


def test_checked_rows_are_materialized_with_zstd(spark, lake, monkeypatch):
    files = []
    monkeypatch.setattr(
        validation,
        "count_by_reason",
        lambda df: files.extend(df.inputFiles()) or {None: 1},
    )
    checked_df = spark.sql("SELECT 'S1' AS store_id, string(NULL) AS error_reason")
    validation.write_outcomes(checked_df, STORES, lake.outputs("stores", "trial"))
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_large_sales_batch_is_not_repartitioned_by_month(
    spark, lake, tmp_path, monkeypatch
):
    write_sample_load(tmp_path)
    monkeypatch.setattr("tillworks.incremental.fact.is_large", lambda df: True)
    monkeypatch.delattr("tillworks.sources.partitions.by_partition")
    fact = IncrementalFactTable(lake)
    source = CsvFolders(spark, lake.raw)
    fact.merge("1", {dataset: source.rows(dataset) for dataset in DATASETS})
    assert collect_sorted_rows(fact.read(), "order_item_id", "order_month") == [
        ("L1", 12),
        ("L2", 12),
        ("L3", 1),
    ]


def test_large_validation_skips_intermediate_materialization(
    spark, lake, tmp_path, all_large, monkeypatch
):
    write_sample_load(tmp_path)
    monkeypatch.delattr(validation, "materialize")
    outputs = validation.run_validation(lake, ORDER_ITEMS, week(0))
    assert collect_sorted_rows(
        spark.read.parquet(outputs.staging), "order_item_id"
    ) == [("L1",), ("L2",), ("L3",), ("L4",)]
    assert collect_sorted_rows(
        spark.read.parquet(outputs.rejected), "error_reason"
    ) == [("invalid order_id foreign key",)]
    assert collect_sorted_rows(
        validation.read_audit_records(lake, week(0), [ORDER_ITEMS]),
        "valid_rows",
        "invalid_rows",
    ) == [(4, 1)]


def test_large_sales_batch_is_written_once_and_defers_only_resolvable_lines(
    spark, lake, tmp_path, all_large
):
    write_sample_load(tmp_path)
    write_raw_csv(
        tmp_path, "orders", week(1), "O4,C9,S1,2025-01-08,", "O5,C2,S9,2025-01-08,"
    )
    write_raw_csv(
        tmp_path,
        "order_items",
        week(1),
        "L6,O4,P1,1,10",
        "L7,O5,P1,1,10",
        "L8,O9,P3,1,10",
        "L9,O1,P9,1,10",
    )
    fact = IncrementalFactTable(lake)
    source = CsvFolders(spark, lake.raw)
    inserted_df = fact.merge(
        "01", {dataset: source.rows(dataset) for dataset in DATASETS}
    )
    assert all("/fact/sales/" in file for file in inserted_df.inputFiles())
    assert collect_sorted_rows(inserted_df, "order_item_id", "product_name") == [
        ("L1", "Rake"),
        ("L2", "Mug"),
        ("L3", "Mug"),
    ]
    assert collect_sorted_rows(fact.waiting.read_last(), "order_item_id") == [
        ("L5",),
        ("L6",),
        ("L9",),
    ]
    write_raw_csv(tmp_path, "products", week(2), "P9,Pail,Garden,4")
    late_source = CsvFolders(spark, lake.raw).only([week(2)])
    inserted_df = fact.merge(
        "02",
        {dataset: late_source.rows(dataset) for dataset in (PRODUCTS, ORDER_ITEMS)},
    )
    assert collect_sorted_rows(inserted_df, "order_item_id", "product_name") == [
        ("L9", "Pail")
    ]
    assert collect_sorted_rows(fact.waiting.read_last(), "order_item_id") == [
        ("L5",),
        ("L6",),
    ]


def test_large_fact_table_files_are_sorted_by_order_id(spark, small_shop, monkeypatch):
    monkeypatch.setattr("tillworks.lake.is_large", lambda df: True)
    fact_df = star.build_temp_star(spark, small_shop, star.FACT_SALES).table(
        star.FACT_SALES.name
    )
    order_ids_per_file = [
        pq.read_table(file, columns=["order_id"])["order_id"].to_pylist()
        for file in fact_df.inputFiles()
    ]
    assert max(map(len, order_ids_per_file)) > 20 and order_ids_per_file == list(
        map(sorted, order_ids_per_file)
    )


def test_order_items_ledger_stores_only_keys_and_load_metadata(
    spark, lake, tmp_path, all_large
):
    write_raw_csv(tmp_path, "order_items", week(0), "L1,O1,P1,2,10")
    write_raw_csv(tmp_path, "order_items", week(1), "L1,O1,P1,3,10", "L2,O1,P1,4,10")
    fact = IncrementalFactTable(lake)
    source = CsvFolders(spark, lake.raw)
    for week_index, expected in [(0, ("L1", 2)), (1, ("L2", 4)), (1, ("L2", 4))]:
        admitted = fact.admit(
            str(week_index),
            {ORDER_ITEMS: source.only([week(week_index)]).rows(ORDER_ITEMS)},
        )
        assert collect_sorted_rows(
            admitted[ORDER_ITEMS], "order_item_id", "quantity"
        ) == [expected]
    ledger_schemas = {
        tuple(pq.read_schema(file).names)
        for file in (tmp_path / "ledger").rglob("*.parquet")
    }
    assert ledger_schemas == {("order_item_id", "load_date", "label")}


def test_large_extract_is_exported_to_csv_without_shuffle(
    spark, lake, odd_shop, all_large, monkeypatch
):
    monkeypatch.delattr("tillworks.sources.raw.spread")
    extract = open_source(spark, odd_shop)
    source_df = extract.rows(ORDER_ITEMS)
    csv_source = extract.as_csv(lake.raw, [ORDER_ITEMS])
    assert collect_sorted_rows(
        csv_source.rows(ORDER_ITEMS), *source_df.columns
    ) == collect_sorted_rows(source_df)
