"""Exact top-k inner product search using impact-ordered indexes.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard,
searches it with one block of queries and emits only the per-shard top k. Nothing is collected or broadcast.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
)

from tillworks.llm.impact_index import ImpactIndex
from tillworks.llm.tables import deduplicate_by_id, read_table
from tillworks.llm.tasks import ship_library
from tillworks.operators.frames import spread
from tillworks.operators.ranking import top_n_per_group
from tillworks.scratch import materialize

QUANTISATION_SCALE = 1024
NUM_NEIGHBOURS = 10
SHARD_COMPONENTS = 1 << 19
# Below this squared norm, the inner product of any two vectors fits in 64 bits.
_MAX_SQUARED_NORM = float(1 << 62)


def quantise_embeddings(
    embeddings: DataFrame, scale: int = QUANTISATION_SCALE
) -> DataFrame:
    """Quantise each ``embedding`` component x to floor(scale * x), returning ``vec_id`` and ``vector``.

    Deduplicates by id and drops null ids, null vectors, vectors with null or non-finite components, and vectors
    large enough to overflow a score.
    """
    deduped_df = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, component: acc + component * component
    )
    valid_df = deduped_df.filter(squared_norm < _MAX_SQUARED_NORM)
    return valid_df.select(
        "vec_id", transform(scaled, lambda component: floor(component)).alias("vector")
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_shard(
    count: int, skip_own: bool, shard: pa.Table, block: pa.Table
) -> pa.Table:
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (shard, block)
    )
    index = ImpactIndex(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dim))
    results = [np.zeros((3, 0), np.int64)]
    for query_id, query in zip(
        block["vec_id"].to_numpy(), _to_matrix(block["vector"], dim)
    ):
        ids, scores = index.search(query, count, query_id if skip_own else None)
        results.append(np.stack((np.full(len(ids), query_id), ids, scores)))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def find_top_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = NUM_NEIGHBOURS,
    skip_own: bool = True,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return up to ``count`` neighbours per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must come from ``quantise_embeddings``. Ties are broken by the smaller id, and shorter vectors are
    zero-padded. With ``skip_own``, the vector with the same id as the query is excluded.
    """
    ship_library(vectors.sparkSession)
    num_shards, num_blocks = (
        (df.agg(F.sum(size("vector") + 1)).first()[0] or 0) // shard_components + 1
        for df in (vectors, queries)
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        replicated_df = df.select(
            col("vec_id").alias("vec_id"),
            col("vector").alias("vector"),
            pmod(F.hash("vec_id"), lit(num_partitions)).alias(partition_col),
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
        )
        return spread(replicated_df, "shard", "block").groupBy("shard", "block")

    search = partial(_search_shard, count, skip_own)
    cogrouped = partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).cogroup(
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
    )
    candidates_df = cogrouped.applyInArrow(
        lambda shard, block: search(shard, block),
        "query_id long, vec_id long, score long",
    )
    return top_n_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    ).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    vectors = materialize(
        quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    )
    return find_top_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
