"""Join a large table to a dimension that is too large to broadcast, without shuffling rows with hot keys.

Dimension rows for a bounded number of hot keys are broadcast, and all other keys use a regular join. The choice of hot
keys affects only performance. The table is scanned three times, so it should be cheap to compute.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count

from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.operators.screening import is_large
from tillworks.scratch import materialize

POPULAR_KEYS = 400_000


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return at most ``POPULAR_KEYS`` values of ``key``, each strictly more frequent than any excluded value."""
    key_counts = materialize(
        rows.groupBy(key).agg(count("*").alias("_rows")), packed=True
    )
    remaining = POPULAR_KEYS
    # Safe to collect: n rows have fewer than sqrt(2 * n) distinct key frequencies.
    for frequency, num_keys in sorted(
        key_counts.groupBy("_rows").count().collect(), reverse=True
    ):
        remaining -= num_keys
        if remaining < 0:
            return key_counts.filter(col("_rows") > frequency).select(key)
    return key_counts.select(key)


def deferred_lookup(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a left or inner ``lookup`` with null dimension columns for hot keys, and a function that fills them in.

    The function needs no shuffle. Applying it after any further joins keeps those values out of their shuffles.
    """
    if not is_large(rows):
        return lookup(rows, dimension, key, how), lambda joined: joined
    hot_dimension = materialize(
        lookup(dimension, broadcast(find_hot_keys(rows, key)), key, "left_semi"),
        packed=True,
    )
    hot_keys = broadcast(hot_dimension.select(key))
    aliases = {name: f"_late_{name}" for name in dimension.columns if name != key}

    def fill_deferred_columns(joined: DataFrame) -> DataFrame:
        enriched = lookup(
            joined, broadcast(hot_dimension.withColumnsRenamed(aliases)), key
        )
        return enriched.withColumns(
            {name: coalesce(name, alias) for name, alias in aliases.items()}
        ).drop(*aliases.values())

    cold_joined = lookup(lookup(rows, hot_keys, key, "left_anti"), dimension, key, how)
    return (
        union_all([cold_joined, lookup(rows, hot_keys, key, "left_semi")]),
        fill_deferred_columns,
    )
