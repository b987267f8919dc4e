"""Crawls and inventories never list all files in one process. Test files are synthetic, some deliberately malformed."""

from tests.support import write_raw_csv, collect_sorted_rows, week
from tillworks.intake import registration


def crawl_two_full_scans(lake, tmp_path, monkeypatch):
    monkeypatch.setattr(registration, "FILES_PER_SCAN", 4)
    for i in range(6):
        write_raw_csv(
            tmp_path,
            "stores",
            week(i // 2),
            f"S{i},Lund",
            "S0,",
            header="id,city",
            name=f"{i}.csv",
        )
    return registration.crawl_raw_area(lake)


def test_column_inventory_counts_distinct_values_across_scans(
    lake, tmp_path, monkeypatch
):
    inventory_df = registration.build_column_inventory(
        lake, crawl_two_full_scans(lake, tmp_path, monkeypatch)
    )
    column_stats = collect_sorted_rows(
        inventory_df, "column_name", "row_count", "null_count", "distinct_count"
    )
    assert column_stats == [("city", 12, 6, 1), ("id", 12, 0, 6)]


def test_folder_inventory_counts_records_in_batches(lake, tmp_path, monkeypatch):
    crawl_two_full_scans(lake, tmp_path, monkeypatch)
    scans = []
    original_materialize = registration.materialize
    monkeypatch.setattr(
        registration,
        "materialize",
        lambda *args: scans.append(original_materialize(*args)) or scans[-1],
    )
    assert (
        collect_sorted_rows(
            registration.build_folder_inventory(lake), "files", "records"
        )
        == [(2, 4)] * 3
    )
    assert [collect_sorted_rows(scan, "load_date") for scan in scans] == [
        [(week(0),), (week(1),)],
        [(week(2),)],
    ]
