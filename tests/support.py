"""Helpers for writing small test inputs and comparing results."""

import math
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillworks.crosscheck import with_shared_relations
from tillworks.datasets import DATASETS_BY_NAME, DATASETS


def week(offset: int) -> date:
    """Return the synthetic load date (a Monday) for the given week offset."""
    return date(2025, 1, 6) + timedelta(weeks=offset)


def write_extract(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the five raw tables as Parquet.

    Each input row holds its CSV fields followed by its load date. The row index becomes ``line_id``.
    """
    output_dir.mkdir(parents=True, exist_ok=True)
    for dataset in DATASETS:
        string_fields = [(column, pa.string()) for column in dataset.columns]
        schema = pa.schema(
            [("line_id", pa.int64()), *string_fields, ("load_date", pa.date32())]
        )
        rows = [
            dict(zip(schema.names, (line_id, *row)))
            for line_id, row in enumerate(tables.get(dataset.name, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], schema),
            output_dir / f"raw_{dataset.name}.parquet",
        )
    return str(output_dir)


def write_raw_csv(
    root: Path,
    dataset: str,
    load_date: date | str,
    *lines: str,
    name: str = "part.csv",
    header: str | None = None,
):
    """Write a CSV file to its ``load_date`` partition. The header defaults to the dataset's columns."""
    file = root / "raw" / dataset / f"load_date={load_date}" / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(
        "".join(
            f"{line}\r\n"
            for line in (header or ",".join(DATASETS_BY_NAME[dataset].columns), *lines)
        ).encode()
    )
    return file


def write_sample_load(root: Path) -> None:
    """Write one load of synthetic shop data.

    Items L1 to L3 reach the fact table; L4 is staged, but its customer is rejected.
    """
    load_date = week(0)
    write_raw_csv(
        root,
        "customers",
        load_date,
        "C1,Ama Voss,Lund,East,2024-03-01",
        "C2,Bo Quill,Lund,East,01-03-2024",
    )
    write_raw_csv(
        root,
        "products",
        load_date,
        "P1,Rake,Garden,10",
        "P2,Mug,Kitchen,2.5",
        "P3,Awl,Tools,-1",
    )
    write_raw_csv(root, "stores", load_date, "S1,Lund Hall,Lund,East,North")
    write_raw_csv(
        root,
        "orders",
        load_date,
        "O1,C1,S1,2024-12-30,COMPLETED",
        "O2,C1,S1,2025-01-02,CANCELLED",
        "O3,C2,S1,2025-01-03,",
    )
    write_raw_csv(
        root,
        "order_items",
        load_date,
        "L1,O1,P1,2,10",
        "L2,O1,P2,1,2.5",
        "L3,O2,P2,4,2",
        "L4,O3,P1,1,10",
        "L5,O9,P1,1,10",
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return each file's modification time, for checking that a job did not modify it."""
    mtimes = {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }
    assert mtimes, f"nothing below {directory}"
    return mtimes


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only ``columns`` if given."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def duckdb_table(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(query).to_arrow_table()


def duckdb_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the shared relations, such as ``sales``, and return its rows."""
    return _rows(duckdb_table(data_dir, with_shared_relations(query)))


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order.

    Floats are compared with a tolerance to allow for differences in summation order.
    """
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(
            _rows(table),
            key=lambda row: [
                str(value) for value in row if not isinstance(value, float)
            ],
        )
        for table in (actual, expected)
    )
    assert [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_values_match, a, b))
    ][:3] == []
    assert len(actual_rows) == len(expected_rows)
