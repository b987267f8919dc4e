"""Test that queries return the same results on the large-table code paths."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_table,
    duckdb_table,
    collect_sorted_rows,
    week,
    write_extract,
)
from tillworks.crosscheck import load_sql_statements
from tillworks.quality.reconciliation import reconcile_raw_to_fact
from tillworks.queries import find_queries

QUERY_NAMES = [
    "build_fact_sales",
    "fact_dropped_items",
    "reconcile_raw_to_fact",
    "repair_rejected_order_items",
]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql_when_all_tables_are_large(
    spark, odd_shop, all_large, name
):
    assert_same_table(
        find_queries()[name](spark, odd_shop).toArrow(),
        duckdb_table(odd_shop, load_sql_statements()[name]),
    )


def test_reconciliation_materializes_parent_keys_but_not_attributes(
    spark, tmp_path, all_large, monkeypatch
):
    # Synthetic data in which every parent record is loaded twice. The first rows for C2, P2 and O3 are invalid.
    first_load, second_load = week(0), week(1)
    parents = {
        "customers": [
            ("C1", "Ama Voss", "Lund", "East", "2024-03-01"),
            ("C2", "Bo Quill", "Lund", "East", "soon"),
        ],
        "products": [("P1", "Rake", "Garden", "10"), ("P2", "Awl", "Tools", "-1")],
        "stores": [("S1", "Lund Hall", "Lund", "East", "North")],
        "orders": [
            (f"O{i}", f"C{i}", "S1", "2025-01-02", "COMPLETED") for i in (1, 2, 3)
        ],
    }
    foreign_keys = [
        ("O1", "P1"),
        ("O1", "P2"),
        ("O2", "P1"),
        ("O3", "P1"),
        ("O9", "P1"),
    ]
    order_items = [
        (f"L{i}", *keys, "1", str(2**i), first_load)
        for i, keys in enumerate(foreign_keys)
    ]
    duplicated_parents = {
        name: [(*row, load) for row in rows for load in (first_load, second_load)]
        for name, rows in parents.items()
    }
    data_dir = write_extract(
        tmp_path / "shop", order_items=order_items, **duplicated_parents
    )
    monkeypatch.setattr(
        "tillworks.scratch._application_folder", lambda spark: str(tmp_path / "scratch")
    )
    assert collect_sorted_rows(reconcile_raw_to_fact(spark, data_dir)) == [
        (first_load, 5, 1, 3, 1, 16.0, 14.0, 1.0)
    ]
    stored_columns = {
        name
        for file in (tmp_path / "scratch").rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert "customer_id" in stored_columns
    assert not stored_columns & {
        "customer_name",
        "product_name",
        "store_name",
        "city",
        "category",
        "order_date",
        "status",
    }
