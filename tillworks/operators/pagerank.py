"""PageRank over the item co-occurrence graph of a set of baskets, without building the edge list.

An item sends a contribution to each of its baskets and receives the basket total minus its own contribution. Baskets
are partitioned into blocks and items into shards. An item has one *slot* in each block it occurs in, regardless of how
many baskets contain it there. Slots are indexed once, so each iteration shuffles only arrays of amounts: one amount per
slot in each direction.

A large basket is never collected into an array. It is a single slot shared by its items, in a block with a negative ID.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    spark_partition_id,
    transform,
    xxhash64,
)

from tillworks.operators.cooccurrence import Baskets, materialize_baskets
from tillworks.operators.frames import empty_dataframe, union_all
from tillworks.operators.joins import lookup
from tillworks.scratch import materialize

BLOCK_MEMBERS = 8_000_000
SHARD_SEATS = 1_000_000
# Minimum number of rows that justifies an extra task when idle cores are available.
_MIN_ROWS_PER_TASK = 30_000
_ITERATIONS_PER_PLAN = 10
_MESSAGE_SCHEMA = "shard int, block int, amounts array<double>"

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def basket_pagerank(
    members: DataFrame | Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item``, given one row per ``basket`` and item. Scores sum to 1.

    The edge weight between two items is the number of baskets they share. The score of a dangling
    item (one with no edges) is distributed evenly across all items.
    """
    small, large = materialize_baskets(members)
    item_type = dict(large.dtypes)["item"]
    blocks = _build_blocks(small, item_type)
    memberships = (
        blocks.filter("slot IS NOT NULL")
        .drop("members", "sizes")
        .unionByName(_large_basket_memberships(large))
    )
    shards = _build_shards(memberships, item_type)
    weights = shards.select(explode("weights").alias("weight"))
    num_items, num_dangling = weights.agg(
        count("*"), count_if(col("weight") == 0)
    ).first()
    uniform_score = 1 / max(num_items, 1)

    contents = blocks.filter("slot IS NULL").select("block", "members", "sizes")
    routes = shards.filter("block IS NOT NULL").select("block", "shard", "slots")
    by_block = union_all([contents, routes]).groupBy("block")
    by_shard = shards.drop("items", "slots").groupBy("shard")

    def run_iteration(messages: DataFrame, base_score: float) -> DataFrame:
        cogrouped = by_shard.cogroup(messages.groupBy("shard"))
        contributions = cogrouped.applyInArrow(
            lambda shard, incoming: _scatter_scores(
                shard, base_score + damping * _sum_incoming_messages(shard, incoming)
            ),
            _MESSAGE_SCHEMA,
        )
        return by_block.cogroup(contributions.groupBy("block")).applyInArrow(
            _propagate_block, _MESSAGE_SCHEMA
        )

    # Dangling items receive only the base score, so a single scalar tracks them all.
    messages, base_score = (
        empty_dataframe(small.sparkSession, _MESSAGE_SCHEMA),
        uniform_score,
    )
    for iteration in range(1, iterations + 1):
        messages = run_iteration(messages, base_score)
        base_score = (1 - damping + damping * num_dangling * base_score) * uniform_score
        if iteration % _ITERATIONS_PER_PLAN == 0:
            messages = materialize(messages)

    def compute_scores(shard: pa.Table, incoming: pa.Table) -> pa.Table:
        return pa.table(
            {
                "item": pc.list_flatten(shard["items"]),
                "score": base_score + damping * _sum_incoming_messages(shard, incoming),
            }
        )

    cogrouped = shards.drop("slots").groupBy("shard").cogroup(messages.groupBy("shard"))
    return cogrouped.applyInArrow(compute_scores, f"item {item_type}, score double")


def _num_partitions(df: DataFrame, num_rows: int, rows_per_partition: int) -> int:
    min_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_TASK
    )
    return max(num_rows // rows_per_partition + 1, min_partitions)


def _build_blocks(small: DataFrame, item_type: str) -> DataFrame:
    """Partition the small baskets into blocks.

    Each block has one row with its basket ``sizes`` and the slots of their ``members``, plus one membership row per
    ``item``: its ``slot``, its total edge ``weight`` there, and ``draws``, the multiplier for the amount it receives.
    """
    num_blocks = _num_partitions(
        small, small.agg(F.sum(size("items"))).first()[0] or 0, BLOCK_MEMBERS
    )
    # Baskets with the same MinHash share an item, and so a slot. Range partitioning co-locates them unless there are too many.
    min_hash = xxhash64(array_min(transform("items", lambda item: xxhash64(item))))
    partitioned = small.withColumn(
        "anchor", shiftright(min_hash, 40)
    ).repartitionByRange(num_blocks, "anchor", "basket")
    schema = f"block int, slot long, item {item_type}, weight double, draws long, members array<int>, sizes array<int>"
    indexed = partitioned.select(
        spark_partition_id().alias("block"), "items"
    ).mapInArrow(_index_slots, schema)
    return materialize(indexed, packed=True)


def _large_basket_memberships(large: DataFrame) -> DataFrame:
    """Build membership rows for large baskets, plus a correction slot per item that subtracts its own contributions."""
    slot_id = monotonically_increasing_id()
    basket_slots = materialize(
        large.groupBy("basket")
        .agg((count("*") - 1.0).alias("weight"))
        .withColumn("slot", slot_id)
    )
    correction_slots = materialize(
        large.groupBy("item")
        .agg((-count("*")).alias("draws"))
        .withColumn("slot", -1 - slot_id)
    )
    memberships = (
        lookup(large, basket_slots, "basket", "inner")
        .drop("basket")
        .withColumn("draws", lit(1))
    )
    block = -1 - pmod(
        F.hash("slot"), lit(_num_partitions(large, large.count(), BLOCK_MEMBERS))
    )
    return memberships.unionByName(
        correction_slots.withColumn("weight", lit(0.0))
    ).withColumn("block", block)


def _build_shards(seats: DataFrame, item_type: str) -> DataFrame:
    """Hash-partition the membership rows in ``seats`` into shards by item.

    Each shard has one row with its ``items`` and their ``weights``, plus one routing row per block with the ``slots``
    used there. For each membership in that block, ``places`` indexes into the items and ``ports`` into the slots.
    """
    shard = pmod(
        F.hash("item"), lit(_num_partitions(seats, seats.count(), SHARD_SEATS))
    )
    route_schema = "block int, slots array<long>, places array<int>, ports array<int>, draws array<long>"
    schema = (
        f"shard int, items array<{item_type}>, weights array<double>, {route_schema}"
    )
    indexed = (
        seats.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(_index_items, schema)
    )
    return materialize(indexed, packed=True)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _iter_row_arrays(
    table: pa.Table, *columns: str
) -> Iterator[tuple[np.ndarray, ...]]:
    return zip(
        *((cell.values.to_numpy() for cell in table[column]) for column in columns)
    )


def _sort_non_null(table: pa.Table, column: str) -> pa.Table:
    """Drop rows where ``column`` is null and sort the rest by it."""
    return table.filter(pc.is_valid(table[column])).sort_by(column)


def _index_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    baskets = pa.Table.from_batches(batch_list)
    block = baskets["block"][0]
    sizes = pc.list_value_length(baskets["items"]).to_numpy()
    encoded = pc.list_flatten(baskets["items"]).dictionary_encode().combine_chunks()
    members = encoded.indices.to_numpy()
    neighbor_counts = np.repeat(sizes - 1, sizes)
    weights = np.bincount(members, neighbor_counts)
    memberships = {
        "block": pa.repeat(block, len(weights)),
        "slot": np.arange(len(weights), dtype=np.int64),
        "item": encoded.dictionary,
        "weight": weights,
        "draws": (weights > 0).astype(np.int64),
    }
    contents = {
        "block": pa.repeat(block, 1),
        "members": [members[neighbor_counts > 0]],
        "sizes": [sizes[sizes > 1]],
    }
    yield from pa.concat_tables(
        [pa.table(memberships), pa.table(contents)], promote_options="default"
    ).to_batches()


def _index_items(seats: pa.Table) -> pa.Table:
    shard = seats["shard"][0]
    encoded = seats["item"].combine_chunks().dictionary_encode()
    items = {
        "shard": pa.repeat(shard, 1),
        "items": pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        ),
        "weights": [
            np.bincount(encoded.indices.to_numpy(), seats["weight"].to_numpy())
        ],
    }
    connected = seats.append_column("place", encoded.indices).filter(
        pc.not_equal(seats["draws"], 0)
    )
    aggregations = [(name, "list") for name in ("slot", "place", "draws")]
    blocks = connected.group_by("block", use_threads=False).aggregate(aggregations)
    unique_slots = [
        np.unique(slots, return_inverse=True)
        for (slots,) in _iter_row_arrays(blocks, "slot_list")
    ]
    routes = {
        "shard": pa.repeat(shard, len(blocks)),
        "block": blocks["block"],
        "slots": pa.array([slots for slots, _ in unique_slots], pa.list_(pa.int64())),
        "places": blocks["place_list"],
        "ports": pa.array(
            [slot_idx.astype(np.int32) for _, slot_idx in unique_slots],
            pa.list_(pa.int32()),
        ),
        "draws": blocks["draws_list"],
    }
    return pa.concat_tables(
        [pa.table(items), pa.table(routes)], promote_options="default"
    )


def _sum_incoming_messages(shard: pa.Table, messages: pa.Table) -> np.ndarray:
    """Sum the amounts that each item in a shard receives from its slots."""
    received = np.zeros(len(_flatten_to_numpy(shard["weights"])))
    routes = _iter_row_arrays(
        _sort_non_null(shard, "block"), "places", "ports", "draws"
    )
    for (item_idx, slot_idx, multipliers), (amounts,) in zip(
        routes, _iter_row_arrays(messages.sort_by("block"), "amounts")
    ):
        np.add.at(received, item_idx, amounts[slot_idx] * multipliers)
    return received


def _scatter_scores(shard: pa.Table, scores: np.ndarray) -> pa.Table:
    """Build one message per block with the contributions of the shard's items, summed by slot."""
    routes = _sort_non_null(shard, "block")
    contributions = scores / np.maximum(_flatten_to_numpy(shard["weights"]), 1)
    amounts = [
        np.bincount(slot_idx, contributions[item_idx])
        for item_idx, slot_idx in _iter_row_arrays(routes, "places", "ports")
    ]
    return routes.select(["shard", "block"]).append_column(
        "amounts", pa.array(amounts, pa.list_(pa.float64()))
    )


def _propagate_block(block: pa.Table, paid: pa.Table) -> pa.Table:
    """Replace each incoming contribution in ``paid`` with the amount that its slot sends back to the shard."""
    if not len(paid):
        return paid
    paid = paid.sort_by("shard")
    slots = _flatten_to_numpy(_sort_non_null(block, "shard")["slots"])
    amounts = _flatten_to_numpy(paid["amounts"])
    if paid["block"][0].as_py() < 0:
        _, baskets = np.unique(slots, return_inverse=True)
        outgoing = np.bincount(baskets, amounts)[baskets]
    else:
        members = _flatten_to_numpy(block["members"])
        sizes = _flatten_to_numpy(block["sizes"])
        contributions = np.bincount(slots, amounts)[members]
        baskets = np.add.reduceat(contributions, np.cumsum(sizes) - sizes)
        outgoing = np.bincount(members, np.repeat(baskets, sizes) - contributions)[
            slots
        ]
    by_shard = pa.ListArray.from_arrays(
        paid["amounts"].combine_chunks().offsets, outgoing
    )
    return paid.select(["shard", "block"]).append_column("amounts", by_shard)
