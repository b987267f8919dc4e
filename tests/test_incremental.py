"""Tests for incremental tables: late-arriving parents, repeated merges and partial merges. All rows are synthetic."""

import pytest

from tests.support import (
    assert_same_table,
    duckdb_table,
    write_raw_csv,
    write_sample_load,
    collect_sorted_rows,
    week,
)
from tillworks.crosscheck import load_sql_statements
from tillworks.datasets import DATASETS
from tillworks.incremental.current_orders import (
    current_orders,
    merge_orders,
    read_quarantined_orders,
)
from tillworks.incremental.customer_versions import merge_customers, stored_history
from tillworks.incremental.fact import get_incremental_fact, refresh_fact
from tillworks.incremental.surrogate_keys import extend_key_map, get_surrogate_key_map
from tillworks.plans.audit import read_records
from tillworks.sources.raw import CsvFolders, open_source


@pytest.mark.parametrize(
    ("merge", "table", "name"),
    [
        (merge_orders, current_orders, "upsert_latest_orders"),
        (merge_customers, stored_history, "customer_history"),
    ],
)
def test_merge_is_idempotent_and_independent_of_batching(
    spark, lake, odd_shop, merge, table, name
):
    source = open_source(spark, odd_shop)
    load_dates = source.load_dates(*DATASETS)
    for load_date in (
        load_dates[0],
        load_dates[5],
        load_dates[5],
        load_dates[2],
        load_dates[-1],
    ):
        merge(lake, source, load_date)
    assert_same_table(
        table(lake).toArrow(), duckdb_table(odd_shop, load_sql_statements()[name])
    )


def test_surrogate_keys_are_stable_across_loads(spark, lake, odd_shop):
    source = open_source(spark, odd_shop)
    extend_key_map(lake, source, week(3))
    initial_keys = collect_sorted_rows(get_surrogate_key_map(lake).read_all())
    for _ in range(2):
        extend_key_map(lake, source, week(20))
    extend_key_map(lake.area("at_once"), source, week(20))
    final_keys = collect_sorted_rows(get_surrogate_key_map(lake).read_all())
    assert set(initial_keys) < set(final_keys)
    assert final_keys == collect_sorted_rows(
        get_surrogate_key_map(lake.area("at_once")).read_all()
    )


def write_late_arriving_files(root) -> None:
    """Write the missing customer for order O7 and backfill partitions that have already been merged."""
    write_raw_csv(
        root,
        "customers",
        week(1),
        "C7,Di Orr,Lund,East,2024-03-01",
        "C1,Ama Voss,Orby,East,2024-03-01",
        name="z.csv",
    )
    write_raw_csv(
        root,
        "orders",
        week(0),
        "O8,C1,S1,2025-01-03,PENDING",
        "O9,C1,S1,2025-01-04,",
        name="z.csv",
    )
    write_raw_csv(root, "order_items", week(0), "L7,O7,P1,1,10", name="z.csv")


@pytest.mark.parametrize(
    ("merge", "read", "rows"),
    [
        (merge_orders, current_orders, 6),
        (merge_customers, stored_history, 4),
        (refresh_fact, lambda lake: get_incremental_fact(lake).read().drop("batch"), 5),
        (
            extend_key_map,
            lambda lake: get_surrogate_key_map(lake).read_all().drop("surrogate_key"),
            13,
        ),
    ],
)
def test_incremental_merge_with_late_arriving_files_matches_full_load(
    spark, lake, tmp_path, merge, read, rows
):
    write_sample_load(tmp_path)
    write_raw_csv(
        tmp_path,
        "orders",
        week(5),
        "O7,C7,S1,2025-02-07,PENDING",
        "O8,C1,S1,2025-01-03,RETURNED",
    )
    write_raw_csv(tmp_path, "customers", week(5), "C1,Ama Voss,Lund,East,2024-03-01")
    source = CsvFolders(spark, lake.raw)
    full_load_lake = lake.area("at_once")
    merge(lake, source, week(5))
    write_late_arriving_files(tmp_path)
    for target in (lake, full_load_lake):
        merge(target, source, week(5))
    assert (
        collect_sorted_rows(read(lake)) == collect_sorted_rows(read(full_load_lake))
        and read(lake).count() == rows
    )
    assert read_quarantined_orders(lake).isEmpty()
