"""DuckDB reference SQL for the corpus queries that can be expressed in SQL. Each file is named after its query."""

from collections.abc import Callable
from importlib.resources import files


def load_query_sql(query: Callable) -> str:
    return files(__package__).joinpath(f"{query.__name__}.sql").read_text("utf-8")
