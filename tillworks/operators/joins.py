"""Skew-tolerant equi-joins for when one key accounts for a large share of the left side."""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from tillworks.functions.sql import identifier

MAX_BROADCAST_ROWS = 1_000_000


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join on columns with matching names and types, where ``right`` has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition of ``left`` across tasks, but only if both
    sides come directly from a shuffle and nothing downstream relies on the join's partitioning. A
    plain join next to a ``groupBy``, window or other join on the same key reuses their shuffle and
    loses that optimization. Also joining on a hash of the key, seeded by the join type and right-side
    columns, gives the join its own partitioning, so skew handling always applies. It speeds up
    sorting too, since IDs tend to share a long common prefix.

    No join hint is set: Spark broadcasts a side when its size is below the session's threshold.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    left_keys = [identifier(key) for key in keys]
    right_keys = list(aliases.values())
    seed = crc32(f"{how} {right.columns}".encode())
    hash_condition = " = ".join(
        f"(xxhash64({', '.join(side)}) ^ {seed})" for side in (left_keys, right_keys)
    )
    condition = expr(
        " AND ".join(
            [hash_condition, *(f"{a} = {b}" for a, b in zip(left_keys, right_keys))]
        )
    )
    joined = left.join(
        right.withColumnsRenamed(aliases),
        condition if where is None else condition & where,
        how,
    )
    return joined.drop(*right_keys)


def mark_present(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``: true if the row has a match in ``keys`` on all key columns, otherwise null."""
    return lookup(
        rows, keys.distinct().selectExpr("*", f"true AS {flag_col}"), keys.columns
    )


def broadcast_if_few(
    stored: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``max_rows`` rows."""
    return broadcast(stored) if stored.count() <= max_rows else stored
