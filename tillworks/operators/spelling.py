"""Link strings at edit distance 1 without pairwise comparison.

Each string is expanded into patterns with a wildcard replacing each character, or inserted before each
character or at the end. Two distinct strings share a pattern if and only if they differ by one insertion,
deletion or substitution. All strings with the same pattern are therefore connected, so one edge from each
to the smallest node is enough.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from tillworks.operators.frames import spread

# Text outside the wildcard's chunk is hashed once per chunk rather than per position, which keeps long strings cheap.
_CHUNK_LENGTH = 64


def _digest(*parts: Column) -> Column:
    """Return a 128-bit hash. For a trillion patterns, the probability of any collision is below 1 in 10^14."""
    return struct(
        *(xxhash64(lit(half), *parts).alias(half) for half in ("high", "low"))
    )


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges between ``node`` values that connect all strings in a scope at edit distance 1, in code points.

    ``texts`` must have the columns ``node``, ``scope`` and ``text``, with one row per scope and text.
    """
    text = col("text")
    inserted = col("inserted")
    start = col("start")
    wildcard_pos = col("gap")
    last_pos = length(text) + inserted - 1
    chunk_chars = _CHUNK_LENGTH - inserted
    chunks = (
        spread(texts, "node")
        .withColumn("inserted", explode(lit([0, 1])))
        .filter(last_pos >= 0)
        .withColumn("start", explode(sequence(lit(0), last_pos, lit(_CHUNK_LENGTH))))
        .select(
            "node",
            "inserted",
            _digest(
                col("scope"), left(text, start), substr(text, start + chunk_chars + 1)
            ).alias("outside"),
            substr(text, start + 1, chunk_chars).alias("text"),
        )
    )
    pattern_hash = _digest(
        col("outside"),
        left(text, wildcard_pos),
        substr(text, wildcard_pos + 2 - inserted),
    )
    positions = chunks.withColumn("gap", explode(sequence(lit(0), last_pos)))
    patterns = positions.withColumn("pattern", pattern_hash).select("node", "pattern.*")
    # Strings sharing a pattern differ only at the wildcard, so the alphabet size bounds each window partition.
    edges = patterns.select(
        "node", F.min("node").over(Window.partitionBy("high", "low")).alias("hub")
    )
    return edges.filter(col("node") != col("hub"))
