"""Bloom filter pre-filtering for selective joins, so that only a large table's candidate rows are shuffled.

A broadcast Bloom filter of bounded size selects the matching rows plus some false positives. An exact join follows,
so the filter affects only performance. The table is scanned more than once, so it should be cheap to compute.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tillworks.functions.sql import identifier
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.scratch import materialize
from tillworks.sources import folders

# Up to this size, shuffling a table is cheaper than the extra jobs needed to avoid the shuffle.
LARGE_BYTES = 8 << 20
_MIN_FILE_BYTES = 16 << 10
# Cap the filter at 16 MB. Beyond that, extra keys only send more false positives to the exact join.
MAX_FILTER_WORDS = 2_000_000
_KEYS_PER_WORD = 4
# Hashes don't compress in a shuffle. At this width, collisions are far rarer than the largest filter's false positives.
_HASH_BITS = 40
# Each key sets four bits of one 64-bit word. Probing more makes the scan's generated code too large to JIT-compile.
_BIT_POSITIONS = [f"shiftright(_places, {offset})" for offset in (0, 6, 12, 18)]

FIRST_KEY = "_first_key"


def is_large(rows: DataFrame) -> bool:
    """Return whether the input files total more than ``LARGE_BYTES``, without opening them."""
    sizes = (
        max(folders.file_bytes(rows.sparkSession, uri), _MIN_FILE_BYTES)
        for uri in rows.inputFiles()
    )
    return any(total > LARGE_BYTES for total in accumulate(sizes))


def materialize_if_text(rows: DataFrame) -> DataFrame:
    """Materialize text input as Parquet to avoid parsing it again on every scan."""
    return (
        rows
        if all(uri.endswith(".parquet") for uri in rows.inputFiles())
        else materialize(rows, packed=True)
    )


def key_hash(key: Sequence[str]) -> Column:
    """Return a ``hash`` of the key's column names and values, so that one filter can serve several join keys."""
    return shiftrightunsigned(
        xxhash64(lit(",".join(key)), *map(identifier, key)), 64 - _HASH_BITS
    ).alias("hash")


def hash_keys_like(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Compute ``key_hash`` for ``keys`` after casting them to the types in ``rows``, as the hash is type-sensitive."""
    dtypes = dict(rows.dtypes)
    casts = {
        name: col(identifier(name)).try_cast(dtypes[name])
        for name, dtype in keys.dtypes
        if dtype != dtypes[name]
    }
    return keys.withColumns(casts).select(key_hash(keys.columns))


def bloom_split(
    rows: DataFrame, keys: Sequence[Sequence[str]], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidates, whose ``key_hash`` for some key may be in ``hashes``, and definite non-matches.

    Candidates get a ``FIRST_KEY`` column: the zero-based index of their first key that passes the Bloom filter.
    """
    hashes = materialize(hashes)
    num_words = min(hashes.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)

    def add_bit_positions(df: DataFrame, hash_col: Column) -> DataFrame:
        return df.withColumns(
            {
                "_word": shiftrightunsigned(hash_col, 1) % num_words,
                "_places": F.hash(hash_col),
            }
        )

    bitmask = expr(
        f"bit_or({' | '.join(f'shiftleft(1L, {bit})' for bit in _BIT_POSITIONS)})"
    )
    bloom_filter = materialize(
        add_bit_positions(hashes, col("hash"))
        .groupBy("_word")
        .agg(bitmask)
        .toDF("_filled_word", "_bits")
    )
    all_bits_set = " & ".join(
        f"shiftright(coalesce(_bits, 0L), {bit})" for bit in _BIT_POSITIONS
    )
    marked = rows.withColumn(FIRST_KEY, lit(-1))
    for position, key in reversed(list(enumerate(keys))):
        probed = add_bit_positions(marked, key_hash(key)).join(
            broadcast(bloom_filter), expr("_word = _filled_word"), "left"
        )
        first_key_expr = (
            f"if(({all_bits_set} & 1) = 1, {position}, {FIRST_KEY}) AS {FIRST_KEY}"
        )
        marked = probed.selectExpr(*map(identifier, rows.columns), first_key_expr)
    return marked.filter(f"{FIRST_KEY} >= 0"), marked.filter(f"{FIRST_KEY} < 0").drop(
        FIRST_KEY
    )


def lookup_sequentially(
    candidates: DataFrame, lookups: Sequence[tuple[str | Sequence[str], DataFrame]]
) -> DataFrame:
    """Apply a left ``lookup`` for each key passed to ``bloom_split``, in the same order.

    A row skips the shuffles for keys before its ``FIRST_KEY``, so the key that matches the most rows should come last.
    """
    joined = []
    for position, (key, lookup_df) in enumerate(lookups):
        new_candidates = candidates.filter(f"{FIRST_KEY} = {position}").drop(FIRST_KEY)
        joined = [lookup(union_all([*joined, new_candidates]), lookup_df, key)]
    return joined[0]


def _bloom_split_by_keys(
    rows: DataFrame, *key_dfs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return bloom_split(
        rows,
        [keys.columns for keys in key_dfs],
        union_all(hash_keys_like(rows, keys) for keys in key_dfs),
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to a relatively small, materialized set of keys, on all columns of ``keys``."""
    candidates, _ = split_candidates(rows, keys)
    return lookup(candidates, keys.distinct(), keys.columns, "left_semi")


def split_candidates(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into candidates that may match the materialized ``keys`` and definite non-matches.

    A small table is not split, and is returned as ``(rows, None)``.
    """
    if not is_large(rows):
        return rows, None
    candidates, non_candidates = _bloom_split_by_keys(rows, keys)
    return candidates.drop(FIRST_KEY), non_candidates


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to a relatively small, materialized set of distinct keys."""
    candidates, non_candidates = split_candidates(rows, keys)
    unmatched = lookup(candidates, keys, keys.columns, "left_anti")
    return unmatched if non_candidates is None else unmatched.union(non_candidates)


def sparse_lookup(rows: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Apply a left ``lookup`` of each DataFrame on its key column, where only a small fraction of rows match.

    The DataFrame that matches the most rows should come last.
    """
    if is_large(rows):
        materialized = [
            (column, materialize(lookup_df, packed=True))
            for column, lookup_df in lookups.items()
        ]
        key_dfs = (
            lookup_df.select(identifier(column)) for column, lookup_df in materialized
        )
        candidates, non_candidates = _bloom_split_by_keys(
            materialize_if_text(rows), *key_dfs
        )
        return union_all(
            [lookup_sequentially(candidates, materialized), non_candidates]
        )
    for column, lookup_df in lookups.items():
        rows = lookup(rows, lookup_df, column)
    return rows
