"""Hand-computed results for boundary values, ties, missing months, NaN and null groups. All test data is synthetic.

Each example lists its input and the rows that the query must return, in ascending order with nulls first.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_rows, week, write_extract
from tillworks.queries import find_queries

W0 = week(0)
W1 = week(1)
W2 = week(2)
W5 = week(5)
INVALID_DATE_REASON = "order_date format invalid, expected yyyy-MM-dd"
EXAMPLES = {}


def example(
    query: str, expected: list[tuple], where: str = "true", **tables: list
) -> None:
    """Register a test case. Tables default to one valid row: customer C1, product P1, store S1, order O1 (2025-01-02)."""
    defaults = dict(
        customers=[customer("C1")],
        products=[product("P1")],
        stores=[store("S1")],
        orders=[order("O1")],
    )
    EXAMPLES[query] = defaults | tables, where, expected


def customer(key, loaded=W0, *, name="Ama", state="East", signup="2024-03-01"):
    return key, name, "Lund", state, signup, loaded


def product(key, loaded=W0, *, category="Garden", price="10"):
    return key, "Rake", category, price, loaded


def store(key, loaded=W0, *, region="North"):
    return key, "Hall", "Lund", "East", region, loaded


def order(
    key, order_date="2025-01-02", loaded=W0, *, by="C1", at="S1", status="COMPLETED"
):
    return key, by, at, str(order_date), status, loaded


def line(key, order_id="O1", price="10", loaded=W0, *, item="P1", units="1"):
    return key, order_id, item, units, str(price), loaded


def make_upload(dataset: str, load_date: date, name: str, content: str) -> dict:
    return dict(
        file_path=f"raw/{dataset}/load_date={load_date}/{name}",
        uploaded_at=datetime(2025, 3, 1),
        content=content,
    )


def make_daily_sales(amounts_by_date: dict[str, float]) -> dict[str, list]:
    """Build one order with a single line item for each date."""
    order_items = [line(day, day, amount) for day, amount in amounts_by_date.items()]
    return {
        "orders": [order(day, day) for day in amounts_by_date],
        "order_items": order_items,
    }


def make_audit_entry(
    entry_id: int,
    run_date: str,
    source_path: str,
    summary: str,
    status: str = "SUCCESS",
) -> dict:
    run = {
        "job_name": "job",
        "dataset": "orders",
        "source_path": source_path,
        "run_timestamp": f"{run_date}T10:00:00",
    }
    return {
        "entry_id": entry_id,
        "audit_json": json.dumps(
            run | {"status": status, "invalid_reason_summary": summary}
        ),
    }


def make_line_item(
    order_key: int,
    line_number: int | None,
    part_key: int,
    quantity: float,
    ship_day: int | None,
) -> dict:
    keys = {"l_orderkey": order_key, "l_linenumber": line_number, "l_partkey": part_key}
    return keys | {
        "l_quantity": quantity,
        "l_extendedprice": 1.0,
        "l_shipdate": ship_day and datetime(2025, 1, ship_day),
    }


# Intake and audit

example(
    "audit_failed_runs",
    csv_uploads=[
        make_upload(
            "stores", W0, "a.csv", "store_id,store_name,city,state,region\nS1\nS1"
        ),
        make_upload("stores", W0, "b.csv", ""),
        make_upload("products", W0, "a.csv", "product_id,Product_Name,category\nP1"),
        make_upload(
            "orders", W0, "a.csv", "order_id,customer_id,store_id,order_date\n \n"
        ),
        make_upload("customers", W0, "a.csv.bak", "customer_id\nC1"),
    ],
    expected=[
        ("customers", W0, "FAILED", "Path does not exist", 0),
        ("order_items", W0, "FAILED", "Path does not exist", 0),
        ("orders", W0, "FAILED", "Source file is empty", 0),
        (
            "products",
            W0,
            "FAILED",
            "Missing required columns: ['product_name', 'price']",
            0,
        ),
        ("stores", W0, "SUCCESS", None, 2),
    ],
)
example(
    "crawl_column_types",
    csv_uploads=[
        make_upload(
            "stores",
            W0,
            "a.csv",
            "a,b,c,d\n" + "1,1,2025-01-31, \n" * 8 + "2,1.5,2025-02-30\nx,x",
        )
    ],
    expected=[
        ("stores", "a", 1, 10, 9, 9, 0, "int"),
        ("stores", "b", 1, 10, 8, 9, 0, "double"),
        ("stores", "c", 1, 9, 0, 0, 8, "string"),
        ("stores", "d", 1, 0, 0, 0, 0, "string"),
    ],
)
example(
    "find_repeated_uploads",
    csv_uploads=[
        make_upload("stores", W1, "a.csv", "h\n1\n2"),
        make_upload("stores", W0, "z.csv", "h\n1\n2"),
        make_upload("stores", W1, "other_line_ends.csv", "h\r\n1\r\n2"),
        make_upload("orders", W1, "other_dataset.csv", "h\n1\n2"),
        *(
            make_upload("stores", load_date, "no_records.csv", "h")
            for load_date in (W0, W1)
        ),
    ],
    expected=[
        (
            f"raw/stores/load_date={W1}/a.csv",
            "stores",
            f"raw/stores/load_date={W0}/z.csv",
            2,
            7,
        )
    ],
)
example(
    "audit_reason_history",
    audit_archive=[
        *[
            make_audit_entry(
                1,
                "2025-01-01",
                "north",
                "late, or: lost: 5; no count; late, or: lost: 2",
            )
        ]
        * 2,
        make_audit_entry(2, "2025-01-31", "south", "late, or: lost: 3"),
        make_audit_entry(
            3, "2025-01-15", "east", "late, or: lost: 99", status="FAILED"
        ),
        make_audit_entry(4, "2025-02-01", "north", "blank: 1; negative: -1"),
    ],
    expected=[
        ("orders", "2025-01", "late, or: lost", 2, 2, 5),
        ("orders", "2025-02", "blank", 1, 1, 1),
    ],
)
example(
    "compare_validation_runs",
    customers=[customer("C1"), customer("C2", W2)],
    orders=[
        order("O1"),
        order("O2", by="C2"),
        order("O3", loaded=W1),
        order("O1", loaded=W5),
    ],
    expected=[
        (1, "O2", W0, "invalid customer_id foreign key", "staged"),
        (3, "O1", W5, None, "duplicate order_id"),
    ],
)

# Validation and merges

example(
    "validate_against_staged_parents",
    customers=[customer("C1"), customer("C2", name=" ")],
    products=[product("P1"), product("P2", price="NaN")],
    orders=[order("O1"), order("O2", by="C2")],
    order_items=[
        line("L1"),
        line("L2", "O2", "Infinity"),
        line("L3", "O2", item="P2"),
        line("L4", item="P2"),
    ],
    expected=[
        ("order_items", 1, "L2", "unit_price must be finite"),
        ("order_items", 2, "L3", "invalid order_id foreign key"),
        ("order_items", 3, "L4", "invalid product_id foreign key"),
        ("orders", 1, "O2", "invalid customer_id foreign key"),
        ("products", 1, "P2", "price must be finite"),
    ],
)
example(
    "validate_declared_dataset",
    lineitem=[
        make_line_item(1, 1, 1, 1.0, None),
        make_line_item(1, 1, 1, 0.0, 9),
        make_line_item(1, 2, 1, nan, 1),
        make_line_item(1, None, 1, 1.0, 1),
        make_line_item(1, 3, 2, 1.0, 1),
        *(make_line_item(2, line_number, 2, 1.0, 1) for line_number in (1, 2)),
    ],
    expected=[
        ("duplicate l_orderkey, l_linenumber", 1, 1),
        ("invalid l_orderkey foreign key", 2, 1),
        ("invalid l_partkey foreign key", 1, 1),
        ("l_linenumber is null or blank", 1, 1),
        ("l_quantity must be greater than 0", 1, 1),
        ("valid", 1, 1),
    ],
)
example(
    "upsert_latest_orders",
    orders=[
        order("O1", "2025-01-03", W1, status=""),
        order("O1"),
        order("O1"),
        order("O1", "soon", W2),
    ],
    expected=[("O1", "C1", "S1", date(2025, 1, 3), None, W1, W0, 3)],
)
example(
    "customer_history",
    customers=[
        customer("C1", state="Overwritten"),
        customer("C1", state=None),
        customer("C1", W1, state=""),
        customer("C1", W2),
        customer("C1", W5, state=None),
    ],
    expected=[
        ("C1", 1, "Ama", "Lund", None, W0, W2, False),
        ("C1", 2, "Ama", "Lund", "East", W2, W5, False),
        ("C1", 3, "Ama", "Lund", None, W5, None, True),
    ],
)
example(
    "build_order_totals",
    customers=[customer("C1"), customer("C2", name="")],
    orders=[order("O1"), order("O2", by="C2", status=None)],
    order_items=[
        line("L1", units="2"),
        line("L2", price=0.5),
        line("L2"),
        line("L3", "O2"),
    ],
    expected=[
        ("O1", "C1", "S1", date(2025, 1, 2), "COMPLETED", 2, 1, 3, 20.5),
        ("O2", "C2", "S1", date(2025, 1, 2), None, 0, 0, 0, 0),
    ],
)

# Quality

example(
    "rejection_reason_counts",
    orders=[
        order("O1"),
        order("O1", "soon"),
        order("O2", "2025-02-30"),
        order("O1"),
        order("O1", loaded=W1),
    ],
    expected=[
        ("orders", W0, "duplicate order_id", 1, 0.25, 3),
        ("orders", W0, INVALID_DATE_REASON, 2, 0.5, 1),
        ("orders", W1, "duplicate order_id", 1, 1, 4),
    ],
)
example(
    "orphan_keys",
    customers=[customer("C1"), customer("C1"), customer("c1")],
    orders=[
        order("O1", by=" c1"),
        order("O1", "soon", W2, by=" c1"),
        order("O2", by=" ", at="S9"),
    ],
    expected=[
        ("orders.customer_id", " c1", 2, W0, W2, "C1"),
        ("orders.store_id", "S9", 1, W0, W0, None),
    ],
)
example(
    "unreferenced_parents",
    customers=[customer("C1"), customer("C2", W1), customer("C3", name=None)],
    orders=[order("O1", status="CANCELLED"), order("O2", "soon", by="C2")],
    order_items=[line("L1", units="0")],
    expected=[("customers", "C2", W1), ("orders", "O1", W0), ("products", "P1", W0)],
)
example(
    "late_parent_waits",
    customers=[customer("C1", W5), customer("C1", W2, name=None)],
    orders=[
        order("O1"),
        order("O1", "soon", W1),
        order("O2", loaded=W2),
        order("O3", by="never"),
    ],
    expected=[("orders.customer_id", "C1", W2, 2, 14)],
)
example(
    "duplicate_key_conflicts",
    products=[
        product("P1", W1, price="2"),
        product("P1", price="2.0"),
        product("P2", category=None),
        product("P2", category=""),
        *[product(" ")] * 2,
    ],
    expected=[
        ("products", "P1", 2, 2, 2, ["price"], 1),
        ("products", "P2", 2, 1, 1, [], 2),
    ],
)
example(
    "lost_keys",
    orders=[
        order("O1", loaded=W2),
        order("O1", "soon"),
        order("O1", loaded=W1, by="unknown"),
        order("O2"),
        order("O2", "soon"),
        order("O3", "soon"),
    ],
    expected=[("orders", "O1", 1, INVALID_DATE_REASON, 2, W1)],
)
example(
    "raw_column_profile",
    stores=[
        store("S1", region=region)
        for region in (None, "", " ", "b", "b", " 😀😀", " 😀😀")
    ],
    where="column_name IN ('region', 'quantity')",
    expected=[
        ("order_items", "quantity", 0, 0, 0, 0, 0, None, None, None),
        ("stores", "region", 7, 2, 1, 2, 3, 3, " 😀😀", 2),
    ],
)
example(
    "reconcile_raw_to_fact",
    products=[product("P1"), product("P2", price="-1")],
    order_items=[
        line("L1", units="2"),
        line("L1"),
        line("L2", price=3, item="P2"),
        line("L3", "O1", "NaN", W1),
    ],
    expected=[(W0, 3, 1, 1, 1, 10, 3, 20), (W1, 1, 0, 0, 1, 0, 0, 0)],
)
example(
    "rejected_parent_impact",
    products=[product("P1"), product("P2", price="0")],
    orders=[order("O1"), order("O2", "soon")],
    order_items=[
        line("L1", "O2", item="P2"),
        line("L2", item="P2"),
        line("L3", "O1", "Infinity", W1, item="P2"),
    ],
    expected=[
        ("order", "O2", INVALID_DATE_REASON, 1, 10, W0, W0),
        ("product", "P2", "price must be > 0", 2, 10, W0, W1),
    ],
)
example(
    "load_quality_alerts",
    orders=[
        order(
            f"{load_date}-{i}", "soon" if i < num_rejected else "2025-01-02", load_date
        )
        for load_date, num_rows, num_rejected in ((W0, 4, 1), (W1, 6, 3), (W2, 2, 2))
        for i in range(num_rows)
    ],
    expected=[
        ("orders", W0, 4, 1, None, None, False, False),
        ("orders", W1, 6, 3, 4, 0.25, False, False),
        ("orders", W2, 2, 2, 5, 0.4, True, True),
    ],
)
example(
    "store_delivery_lag",
    orders=[order(f"O{lag}", W0 - timedelta(lag)) for lag in (-1, 0, 7, 8)],
    expected=[("S1", 4, 1, 1, 0, 8, 8)],
)

# Analytics

example(
    "list_price_at_order_date",
    products=[
        product("P1"),
        product("P1", price="20"),
        product("P1", W1, price="NaN"),
        product("P1", W2, price="5"),
    ],
    **make_daily_sales({"2025-01-05": 10, "2025-01-19": 10, "2025-01-20": 10}),
    expected=[
        ("2025-01-05", "P1", date(2025, 1, 5), 10, None, None, None),
        ("2025-01-19", "P1", date(2025, 1, 19), 10, 20, W0, 0.5),
        ("2025-01-20", "P1", W2, 10, 5, W2, 2),
    ],
)
example(
    "unit_price_outliers",
    products=[product("P1"), product("P2")],
    order_items=[
        *(
            line(f"L{i}", price=price)
            for i, price in enumerate([1.9, 2, 8, 8, 8, 9, 9, 9, 32, 33, "NaN"])
        ),
        *(
            line(f"M{i}", price=price, item="P2")
            for i, price in enumerate([*[1] * 8, 99, "NaN"])
        ),
    ],
    expected=[("L0", "P1", 1.9, 8, "low"), ("L9", "P1", 33, 8, "high")],
)
example(
    "category_price_elasticity",
    products=[product("P1", category=None), product("P2"), product("P3")],
    order_items=[
        line("L1", price=1, units="4"),
        line("L2", price=2),
        *(line(f"M{price}", price=price, item="P2") for price in (3, 7)),
        *(line(f"N{units}", units=units, item="P3") for units in "19"),
    ],
    expected=[(None, 1, 2, -2), ("Garden", 1, 2, 0)],
)
example(
    "monthly_price_volume",
    **make_daily_sales(
        {"2025-01-09": 10, "2025-03-09": 4, "2025-04-09": 5, "2025-04-10": 7}
    ),
    expected=[
        ("Garden", date(2025, 2, 1), 10, 10, None, None, 0, 0),
        ("Garden", date(2025, 3, 1), 0, 0, None, None, 4, 4),
        ("Garden", date(2025, 4, 1), 4, 0, 2, 1.5, 0, 12),
    ],
)
example(
    "restate_monthly_sales",
    products=[product("P1"), product("P2", date(2025, 2, 8))],
    order_items=[line("L1", loaded=date(2025, 2, 7)), line("L2", price=5, item="P2")],
    expected=[
        (2025, 1, date(2025, 2, 7), 1, 10, 10, False),
        (2025, 1, date(2025, 2, 8), 1, 5, 15, True),
    ],
)
example(
    "store_monthly_growth",
    **make_daily_sales(
        {"2024-03-31": 5, "2024-12-31": 4, "2025-01-01": 6, "2025-03-01": 10}
    ),
    expected=[
        ("S1", 2024, 3, 5, None, None, 5),
        ("S1", 2024, 12, 4, None, None, 9),
        ("S1", 2025, 1, 6, 1.5, None, 6),
        ("S1", 2025, 3, 10, None, 2, 16),
    ],
)
example(
    "daily_sales_moving_average",
    **make_daily_sales(
        {"2025-01-01": 28, "2025-01-07": 56, "2025-01-08": 84, "2025-01-29": 112}
    ),
    expected=[
        ("Garden", date(2025, 1, 1), 28, 4, 1),
        ("Garden", date(2025, 1, 7), 56, 12, 3),
        ("Garden", date(2025, 1, 8), 84, 20, 6),
        ("Garden", date(2025, 1, 29), 112, 16, 9),
    ],
)
example(
    "sales_by_order_status",
    orders=[
        order("O1"),
        order("O1", "2025-02-01", W5, status=" returned"),
        order("O2", status=None),
    ],
    order_items=[line("L1"), line("L2", "O2", "Infinity")],
    expected=[(2025, 1, 0, 0, 0, 10, inf)],
)
example(
    "sales_rollup",
    products=[product("P1"), product("P2", category=None)],
    order_items=[line("L1", units="2"), line("L2", price=1, item="P2")],
    expected=[
        (0, None, None, None, 21, 3, 1, 1),
        (1, "North", None, None, 21, 3, 1, 1),
        (2, "North", "S1", None, 21, 3, 1, 1),
        (3, "North", "S1", None, 1, 1, 1, 1),
        (3, "North", "S1", "Garden", 20, 2, 1, 1),
    ],
)
example(
    "top_products_per_region",
    products=[product("P1"), product("P2")],
    orders=[order("O1"), order("O2", "2025-02-01")],
    order_items=[
        line("L1", price=4.999),
        line("L2", price=5.001, item="P2"),
        line("L3", "O2"),
        line("L4", "O2", "NaN", item="P2"),
    ],
    expected=[
        ("North", 2025, 1, 1, "P1", "Rake", 4.999, 0.4999),
        ("North", 2025, 1, 2, "P2", "Rake", 5.001, 0.5001),
        ("North", 2025, 2, 1, "P2", "Rake", nan, nan),
        ("North", 2025, 2, 2, "P1", "Rake", 10, nan),
    ],
)
example(
    "sales_by_customer_state",
    customers=[
        customer("C1"),
        customer("C1", W1, state="Faulty", name=None),
        customer("C1", W2, state=None),
    ],
    **make_daily_sales({"2025-01-02": 1, "2025-01-19": 2, "2025-01-20": 4}),
    expected=[(None, 2025, 1, 1, 4), ("East", 2025, 1, 2, 3)],
)
example(
    "customer_rfm_scores",
    customers=[customer(key) for key in ("C1", "C2", "C3")],
    orders=[
        order("O1"),
        order("O2", W0),
        order("O3", by="C2"),
        order("O4", by="C3"),
        order("O5", W1, by="C3"),
    ],
    order_items=[
        line(f"L{i}", f"O{i}", price) for i, price in enumerate([1, 1, 2.004, 3, 9], 1)
    ],
    expected=[
        ("C1", 0, 2, 2, 4, 4, 1),
        ("C2", 4, 1, 2, 1, 1, 1),
        ("C3", 4, 1, 3, 1, 1, 4),
    ],
)
example(
    "signup_cohort_retention",
    customers=[customer(key, signup="2024-12-15") for key in ("C1", "C2", "C3", "C4")],
    orders=[
        order("O1", "2024-12-15"),
        order("O2", "2024-12-31"),
        order("O3", "2024-12-14", by="C2"),
        *(order(key, "2025-02-01", by=key) for key in ("C1", "C2")),
    ],
    expected=[(date(2024, 12, 1), 0, 1, 4, 0.25), (date(2024, 12, 1), 2, 2, 4, 0.5)],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected example. They run concurrently because a single query leaves most cores idle."""
    root = tmp_path_factory.mktemp("examples")
    queries = find_queries()

    def run_example(query: str) -> list[tuple]:
        tables, where, _ = EXAMPLES[query]
        data_dir = write_extract(root / query, **tables)
        extra_tables = {
            name: tables[name]
            for name in ("csv_uploads", "audit_archive", "lineitem")
            if name in tables
        }
        for name, rows in {
            "orders": [{"o_orderkey": 1}],
            "part": [{"p_partkey": 1}],
            **extra_tables,
        }.items():
            pq.write_table(pa.Table.from_pylist(rows), f"{data_dir}/{name}.parquet")
        return collect_sorted_rows(queries[query](spark, data_dir).filter(where))

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_example, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(results, query):
    expected = [
        tuple(pytest.approx(value, nan_ok=True) for value in row)
        for row in EXAMPLES[query][2]
    ]
    assert results[query].result() == expected
