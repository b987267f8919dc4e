"""Test that delivery checks detect anomalies injected into a synthetic load history, with no false positives."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    assert_same_table,
    duckdb_table,
    collect_sorted_rows,
    week,
    write_extract,
)
from tillworks.crosscheck import load_sql_statements
from tillworks.quality.drift import load_format_drift
from tillworks.quality.loads import find_resent_loads
from tillworks.quality.stores import kiosk_reporting_gaps, store_reporting_gaps


def make_daily_orders(num_weeks: int) -> list[tuple]:
    """Generate five orders per day for each of four stores, loaded on the following Monday."""
    return [
        (
            f"O{day}-{store}-{order_index}",
            "C1",
            f"S{store}",
            str(week(0) + timedelta(day)),
            "COMPLETED",
            week(day // 7 + 1),
        )
        for day in range(num_weeks * 7)
        for store in range(4)
        for order_index in range(5)
    ]


@pytest.mark.parametrize("new_rows_beside", [0, 200])
def test_resent_load_is_traced_to_original_load(spark, tmp_path, new_rows_beside):
    orders = make_daily_orders(3) + [
        (f"N{n}", "C1", "S1", "2025-03-04", None, week(9))
        for n in range(new_rows_beside)
    ]
    orders += [(*row[:-1], week(9)) for row in orders if row[-1] == week(2)] + [
        (*orders[0][:-1], week(3))
    ]
    loads_df = find_resent_loads(spark, write_extract(tmp_path, orders=orders))
    assert collect_sorted_rows(
        loads_df, "load_date", "resent_rows", "main_origin", "is_resend"
    ) == [
        (week(1), 0, None, False),
        (week(2), 0, None, False),
        (week(3), 1, week(1), False),
        (week(9), 140, week(2), True),
    ]


def test_format_drift_alerts_on_day_first_dates_but_not_on_single_row_outlier(
    spark, tmp_path
):
    orders = make_daily_orders(2) + [("O1-1-1", "C1", "S1", "soon", None, week(4))]
    orders += [
        (
            f"O9-9-{n}",
            "C1",
            "S1",
            ["21-01-2025", "2025-01-21"][n % 2],
            "PENDING",
            week(3),
        )
        for n in range(100)
    ]
    alerts_df = load_format_drift(spark, write_extract(tmp_path, orders=orders)).filter(
        "alert"
    )
    assert collect_sorted_rows(
        alerts_df, "column_name", "load_date", "rising_form", "distance"
    ) == [("order_date", week(3), "99-99-9999", 0.5)]


def test_reporting_gaps_flag_outages_but_not_holidays_late_loads_or_outlier_dates(
    spark, tmp_path
):
    def is_missing(store_id: str, order_date: str) -> bool:
        is_holiday = str(week(1)) <= order_date < str(week(2))
        is_outage = str(week(3)) <= order_date < str(week(4))
        return (
            is_holiday
            or (store_id == "S1" and is_outage)
            or (store_id == "S2" and order_date >= str(week(5)))
        )

    # All orders from S1 (the store with the outage) and one week of orders from S3 arrive over a year late.
    orders = [
        (
            *row[:-1],
            row[-1]
            + timedelta(400 * (row[2] == "S1" or (row[2], row[-1]) == ("S3", week(3)))),
        )
        for row in make_daily_orders(6)
        if not is_missing(row[2], row[3])
    ]
    orders += [
        (f"X{order_date}", "C1", "S2", order_date, None, week(1))
        for order_date in ("1970-01-01", "2052-01-01")
    ]
    data_dir = write_extract(
        tmp_path,
        customers=[("C1", "Ama Voss", None, None, "2024-03-01", week(0))],
        stores=[
            (f"S{store}", "Hall", None, None, "North", week(0)) for store in range(4)
        ],
        orders=orders,
    )
    assert collect_sorted_rows(
        store_reporting_gaps(spark, data_dir),
        "store_id",
        "silent_from",
        "resumed_on",
        "alert",
    ) == [
        ("S1", week(3), week(4), True),
        ("S2", week(5), None, True),
    ]


def test_kiosk_reporting_gaps_match_store_reference_sql(spark, small_shop, tmp_path):
    for path in Path(small_shop).glob("*.parquet"):
        (tmp_path / path.name).symlink_to(
            path.with_stem("raw_kiosk_orders") if path.stem == "raw_orders" else path
        )
    expected = duckdb_table(
        str(tmp_path), load_sql_statements()["store_reporting_gaps"]
    )
    assert expected.num_rows > 0
    assert_same_table(kiosk_reporting_gaps(spark, small_shop).toArrow(), expected)
