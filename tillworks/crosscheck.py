"""DuckDB reference SQL for cross-checking the results of the Spark queries.

Each SQL file is named after its query and lives in the ``sql`` folder next to the query's code. It reads
the tables of a Parquet extract as views, and may use the CTEs defined in the shared files.
"""

from importlib.resources import files

_SHARED_SQL_FILES = (
    "plans/sql/shared/validated_rows.sql",
    "plans/sql/shared/repaired_rows.sql",
    "intake/sql/shared/uploaded_records.sql",
)


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to make it self-contained."""
    ctes = ",\n".join(
        files(__package__).joinpath(path).read_text("utf-8")
        for path in _SHARED_SQL_FILES
    )
    return f"WITH\n{ctes}SELECT * FROM (\n{query})"


def load_sql_statements() -> dict[str, str]:
    """Return self-contained SQL statements keyed by query name."""
    folders = (entry / "sql" for entry in files(__package__).iterdir())
    sql_files = (
        entry
        for folder in folders
        if folder.is_dir()
        for entry in folder.iterdir()
        if entry.is_file()
    )
    return {
        sql_file.name.removesuffix(".sql"): with_shared_relations(
            sql_file.read_text("utf-8")
        )
        for sql_file in sorted(sql_files, key=lambda sql_file: sql_file.name)
    }
