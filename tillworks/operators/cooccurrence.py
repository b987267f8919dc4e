"""Exact item co-occurrence counts. The input has one row per ``basket`` and ``item``.

A basket of n items yields O(n^2) pairs, so a few large baskets would dominate the cost. Their pairs are therefore
generated only where they can't be pruned, and the remaining co-occurrences are counted with lookups. Baskets that are
expanded are split into tiles of bounded size. Results are exact regardless of the number and size of the baskets.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.operators.frames import spread, union_all
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.screening import (
    semi_join_keys,
    split_candidates,
    anti_join_keys,
)
from tillworks.scratch import materialize
from tillworks.session import with_settings, with_small_tasks

# Items per tile. Baskets with more items are treated as large.
TILE_SIZE = 256
_PAIR_COLUMNS = ["item", "partner"]
# Keep scan partitions small: a stored row takes a few bytes, but its pairs take about 50 times that in a hash table.
_SMALL_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "4m"}


class Baskets(NamedTuple):
    """Materialized baskets: ``small`` has one row per basket with sorted ``items``, ``large`` one per basket item."""

    small: DataFrame
    large: DataFrame


def materialize_baskets(members: DataFrame | Baskets, tile: int = TILE_SIZE) -> Baskets:
    """Deduplicate and materialize baskets for reuse across operators. Duplicates count towards the size threshold."""
    if isinstance(members, Baskets):
        return members
    spark = with_settings(with_small_tasks(members.sparkSession), _SMALL_SCAN_SETTINGS)
    members = materialize(members.select("basket", "item").dropna(), spark, packed=True)
    large_keys = materialize(
        members.groupBy("basket").count().filter(col("count") > tile).select("basket")
    )
    items = sort_array(collect_set("item")).alias("items")
    small_baskets = (
        anti_join_keys(members, large_keys)
        .repartition("basket")
        .groupBy("basket")
        .agg(items)
    )
    return Baskets(
        materialize(small_baskets, packed=True),
        materialize(semi_join_keys(members, large_keys).distinct(), packed=True),
    )


def _with_basket_sizes(members: DataFrame) -> DataFrame:
    """Add the basket ``size`` to each row and drop single-item baskets."""
    sizes = (
        members.groupBy("basket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return lookup(members, sizes, "basket", "inner")


def _explode_pairs(df: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per ``item`` and each ``partner`` that follows it in the array."""
    exploded = df.select("items", posexplode("items").alias("place", "item"))
    return exploded.select(
        "item",
        explode(F.slice("items", col("place") + 2, size("items"))).alias("partner"),
    )


def _meetings(members: DataFrame, tile: int) -> DataFrame:
    """Return each pair (``item`` < ``partner``) once per shared basket. ``size`` must be at least the basket size."""
    tile_id = pmod(xxhash64("item"), ceil(col("size") / tile)).alias("tile")
    items = sort_array(collect_list("item")).alias("items")
    tiles = materialize(members.groupBy("basket", "size", tile_id).agg(items))
    within_tile_pairs = _explode_pairs(tiles)

    large_basket_tiles = tiles.filter(col("size") > tile)
    earlier_tile_id = explode(sequence(lit(0), col("tile") - 1)).alias("tile")
    later_tiles = large_basket_tiles.filter("tile > 0").select(
        "basket", col("items").alias("others"), earlier_tile_id
    )
    tile_pairs = lookup(later_tiles, large_basket_tiles, ["basket", "tile"], "inner")
    cross_tile_pairs = (
        spread(tile_pairs)
        .select(explode("items").alias("one"), "others")
        .withColumn("other", explode("others"))
    )
    return within_tile_pairs.union(
        cross_tile_pairs.select(least("one", "other"), greatest("one", "other"))
    )


def item_counts(members: DataFrame, min_count: int) -> DataFrame:
    """Count ``baskets`` per ``item``, keeping the items that occur in at least ``min_count`` baskets."""
    return (
        members.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_count)
    )


def pair_counts(members: DataFrame, min_count: int, tile: int = TILE_SIZE) -> DataFrame:
    """Count shared ``baskets`` per pair (``item`` < ``partner``), keeping the pairs with at least ``min_count``.

    ``item_baskets`` and ``partner_baskets`` are the basket counts of the individual items.
    """
    frequent_items = materialize(item_counts(members, min_count))
    with_sizes = materialize(
        _with_basket_sizes(lookup(members, frequent_items, "item", "left_semi"))
    )
    large_members = with_sizes.filter(col("size") > tile)

    # A frequent pair's smallest shared basket can't be among the ``min_count - 1`` largest of either item, so that many
    # large baskets can be pruned per item and the pair is still generated as a candidate.
    largest_baskets = top_n_per_group(
        large_members, ["item"], [desc("size"), "basket"], min_count - 1, "rank"
    )
    pruned = materialize(largest_baskets.select("basket", "item"))
    retained = materialize(
        large_members.select("basket", "item").join(
            pruned, ["basket", "item"], "left_anti"
        )
    )
    cooccurrences = _meetings(
        union_all(
            [with_sizes.filter(col("size") <= tile), _with_basket_sizes(retained)]
        ),
        tile,
    )
    large_counts = large_members.groupBy("item").agg(count("*").alias("room"))
    partial_counts = cooccurrences.groupBy(*_PAIR_COLUMNS).count()
    with_bounds = lookup(
        lookup(partial_counts, large_counts, "item"),
        large_counts.toDF("partner", "theirs"),
        "partner",
    )
    may_be_frequent = col("count") + least("room", "theirs") >= min_count
    candidates = materialize(
        with_bounds.fillna(0, ["room", "theirs"])
        .filter(may_be_frequent)
        .select(*_PAIR_COLUMNS, "count")
    )

    def probe_pruned(side: str, other_side: str, other_members: DataFrame) -> DataFrame:
        probes = lookup(candidates, pruned.toDF("basket", side), side, "inner")
        other_keys = other_members.select("basket", col("item").alias(other_side))
        return lookup(probes, other_keys, ["basket", other_side], "left_semi").select(
            *_PAIR_COLUMNS, lit(1).alias("count")
        )

    all_counts = union_all(
        [
            candidates,
            probe_pruned("item", "partner", large_members),
            probe_pruned("partner", "item", retained),
        ]
    )
    pairs = (
        all_counts.groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("baskets"))
        .filter(col("baskets") >= min_count)
    )
    for side in _PAIR_COLUMNS:
        pairs = lookup(pairs, frequent_items.toDF(side, f"{side}_baskets"), side)
    return pairs


def partner_counts(members: DataFrame | Baskets, tile: int = TILE_SIZE) -> DataFrame:
    """Count the distinct co-occurring items (``partners``) per ``item``. Items with none are omitted."""
    small_baskets, large_members = materialize_baskets(members, tile)

    # Items in the same set of large baskets share a 128-bit hash signature. Pair signatures rather than items.
    hash_halves = (
        bit_xor(xxhash64("basket", lit(half))).alias(half) for half in ("high", "low")
    )
    signatures = materialize(
        large_members.groupBy("item").agg(struct(*hash_halves).alias("kind"))
    )
    basket_signatures = (
        lookup(large_members, signatures, "item")
        .select("basket", col("kind").alias("item"))
        .distinct()
    )
    signature_pairs = materialize(
        _meetings(_with_basket_sizes(basket_signatures), tile).distinct()
    )
    symmetric_pairs = signature_pairs.toDF("kind", "other").union(
        signature_pairs.select("partner", "item")
    )
    signature_pairs = symmetric_pairs.union(
        signatures.select("kind", "kind").distinct()
    )
    by_signature = lookup(
        signature_pairs, signatures.groupBy(col("kind").alias("other")).count(), "other"
    ).groupBy("kind")
    large_counts = lookup(
        signatures, by_signature.agg((F.sum("count") - 1).alias("gain")), "kind"
    ).select("item", "gain")

    # Pairs that also share a large basket would be double-counted. Only candidates are shuffled for the signature join.
    small_pairs = _explode_pairs(small_baskets)
    candidates = split_candidates(
        split_candidates(small_pairs, signatures.select("item"))[0],
        signatures.selectExpr("item AS partner"),
    )[0].distinct()
    candidates = lookup(
        lookup(candidates, signatures, "item", "inner"),
        signatures.toDF("partner", "other"),
        "partner",
        "inner",
    )
    both_items = explode(array(*_PAIR_COLUMNS))
    overlap_corrections = lookup(
        candidates, signature_pairs, ["kind", "other"], "left_semi"
    ).select(both_items, lit(-1))
    small_counts = small_pairs.distinct().select(both_items, lit(1))
    all_counts = large_counts.union(small_counts).union(overlap_corrections)
    return (
        all_counts.groupBy("item")
        .agg(F.sum("gain").alias("partners"))
        .filter("partners > 0")
    )


def frequent_itemsets(members: DataFrame, min_count: int) -> DataFrame:
    """Return every itemset in at least ``min_count`` baskets, as sorted ``items`` with a ``baskets`` count.

    Itemsets are extended one item at a time, in ascending order of item frequency, and only with items known to
    co-occur frequently. Baskets are probed for these candidates, never expanded into all their subsets.
    """
    pairs = materialize(pair_counts(members, min_count))
    rarer_first = when(
        col("item_baskets") <= col("partner_baskets"), array("item", "partner")
    )
    level = pairs.select(
        rarer_first.otherwise(array("partner", "item")).alias("items"), "baskets"
    )
    successors = level.select(
        col("items")[0].alias("last"), col("items")[1].alias("item")
    )
    levels = [
        item_counts(members, min_count).select(array("item").alias("items"), "baskets"),
        level,
    ]

    def extend_itemsets(occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
        probes = lookup(occurrences, candidates, "items", "inner")
        matches = lookup(probes, members, ["basket", "item"], "left_semi")
        return matches.select(
            "basket", array_append("items", col("item")).alias("items")
        )

    singletons = members.select("basket", array("item").alias("items"))
    occurrences = extend_itemsets(
        singletons, successors.select(array("last").alias("items"), "item")
    )
    while True:
        extensions = lookup(
            level.select("items", element_at("items", -1).alias("last")),
            successors,
            "last",
            "inner",
        )
        sibling = array_append(array_remove("items", col("last")), col("item")).alias(
            "sibling"
        )
        frequent_siblings = level.select(col("items").alias("sibling"))
        candidates = materialize(
            lookup(
                extensions.select("items", "item", sibling),
                frequent_siblings,
                "sibling",
                "left_semi",
            )
        )
        if candidates.isEmpty():
            return union_all(levels).withColumn("items", sort_array("items"))
        occurrences = materialize(extend_itemsets(occurrences, candidates))
        level = (
            occurrences.groupBy("items")
            .agg(count("*").alias("baskets"))
            .filter(col("baskets") >= min_count)
        )
        levels.append(level)
