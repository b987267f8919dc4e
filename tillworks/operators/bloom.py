"""A split-block Bloom filter stored as a table, so it can scale beyond a single machine.

Each key hashes to one block of eight 64-bit words and sets one bit in each (Putze, Sanders and
Singler, 2007). At two bytes per key, the false positive rate is about 0.1%. There are no false
negatives.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillworks.operators.joins import lookup

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 32


def _block(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bits(key: str) -> list[Column]:
    """Return one single-bit mask per word, each derived from six bits of a second hash."""
    second_hash = xxhash64(key, lit(1))
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    )
    return [call_function("shiftleft", one, position) for position in bit_positions]


def build_bloom_filter(rows: DataFrame, key: str, expected_keys: int) -> DataFrame:
    """Build a Bloom filter on ``key``: one row per non-empty block, with the total block count in ``blocks``."""
    num_blocks = expected_keys // _KEYS_PER_BLOCK + 1
    words = (bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, _bits(key)))
    blocks_df = rows.groupBy(_block(key, num_blocks).alias("block")).agg(*words)
    return blocks_df.withColumn("blocks", lit(num_blocks).cast("bigint"))


def _probe(rows: DataFrame, key: str, stored_filter: DataFrame, how: str) -> DataFrame:
    (num_blocks,) = stored_filter.select("blocks").first() or (1,)
    all_bits_set = reduce(
        and_,
        (
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, _bits(key))
        ),
    )
    with_block = rows.withColumn("block", _block(key, num_blocks))
    return lookup(
        with_block, stored_filter.drop("blocks"), "block", how, where=all_bits_set
    ).drop("block")


def surely_absent(rows: DataFrame, key: str, stored_filter: DataFrame) -> DataFrame:
    """Return the rows whose key is definitely not in the filter."""
    return _probe(rows, key, stored_filter, "left_anti")


def possibly_present(rows: DataFrame, key: str, stored_filter: DataFrame) -> DataFrame:
    """Return the rows whose key may be in the filter. Complement of ``surely_absent``."""
    return _probe(rows, key, stored_filter, "left_semi")
