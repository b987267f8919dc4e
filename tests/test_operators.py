"""Compare the generic operators with brute-force reference implementations on small random inputs."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.brute_force import components, is_one_edit_apart, pagerank, partners
from tests.support import collect_sorted_rows
from tillworks.operators import cooccurrence
from tillworks.operators.bloom import build_bloom_filter, surely_absent
from tillworks.operators.components import connected_components
from tillworks.operators.cooccurrence import (
    frequent_itemsets,
    pair_counts,
    partner_counts,
)
from tillworks.operators.pagerank import basket_pagerank
from tillworks.operators.ranking import (
    cumulative_histogram,
    exact_percentile,
    running_min,
    running_total,
)
from tillworks.operators.spelling import one_edit_links
from tillworks.scratch import materialize


def create_basket_items_df(spark, baskets):
    rows = [(f"B{i}", item) for i, basket in enumerate(baskets) for item in basket]
    return materialize(
        spark.createDataFrame(rows, "basket string, item string").coalesce(1)
    )


def random_baskets(sizes, items=60):
    rng = Random(5)
    return [{f"I{i}" for i in rng.sample(range(items), size)} for size in sizes]


def test_running_total_carries_across_partitions_and_resets_per_group(
    spark, many_tasks
):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), position, rng.randint(-5, 5))
        for position in range(400)
    ]
    df = spark.createDataFrame(rows, "team string, place int, amount int")
    totals, expected = Counter(), []
    for team, position, amount in reversed(rows):
        totals[team] += amount
        expected.append((position, totals[team]))
    result_df = running_total(df, [desc("place")], col("amount"), "total", ["team"])
    assert collect_sorted_rows(result_df, "place", "total") == sorted(expected)


def test_running_min_skips_all_null_partitions(spark, many_tasks):
    values = [None] * 50 + [7] + [None] * 200 + [9, 3] + [None] * 50
    result_df = running_min(
        spark.createDataFrame(enumerate(values), "place int, v int"),
        ["place"],
        col("v"),
        "low",
    )
    expected = accumulate(
        values,
        lambda acc, value: min(
            (v for v in (acc, value) if v is not None), default=None
        ),
    )
    assert collect_sorted_rows(result_df, "place", "low") == list(enumerate(expected))


def test_percentiles_are_exact(spark, many_tasks):
    rng = Random(2)
    groups = {
        "hot": [rng.randrange(300) for _ in range(1000)],
        "pair": [4, 2],
        "single": [9],
    }
    df = spark.createDataFrame(
        [(name, v) for name, values in groups.items() for v in values],
        "name string, v int",
    )
    percentile_exprs = (exact_percentile("v", percent) for percent in (50, 95))
    result_df = (
        cumulative_histogram(df, ["name"], "v").groupBy("name").agg(*percentile_exprs)
    )
    assert collect_sorted_rows(result_df) == [
        (name, *np.percentile(groups[name], [50, 95], method="inverted_cdf"))
        for name in groups
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = Random(3)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *pairwise(range(200, 260)),
        (300, 300),
    ]
    edges += [(499, leaf) for leaf in range(400, 499)] + [
        tuple(rng.sample(range(500, 700), 2)) for _ in range(120)
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    assert actual == {
        node: root for node, root in components(edges).items() if node != root
    }


def test_one_edit_links_are_valid_and_match_brute_force_components(spark):
    rng = Random(4)
    alphabet = "ab:\N{SHOPPING TROLLEY}"
    texts = {"".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(150)}
    for length in (63, 64, 65, 128, 200):
        for position in {0, 62, 63, 64, length - 1, length}:
            base = "".join(rng.choices(alphabet, k=length))
            prefix, suffix = base[:position], base[position:]
            edited = rng.choice(
                [f"{prefix}x{suffix}", f"{prefix}x{suffix[1:]}", prefix + suffix[1:]]
            )
            texts |= {base, edited, f"{prefix}yzy{suffix}"}
    nodes = [
        (node, "Orby" if node % 9 == 0 else "Lund", text)
        for node, text in enumerate(sorted(texts))
    ]
    expected_edges = {
        (b[0], a[0])
        for a, b in combinations(nodes, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    }
    edges = set(
        collect_sorted_rows(
            one_edit_links(
                spark.createDataFrame(nodes, "node int, scope string, text string")
            )
        )
    )
    assert edges <= expected_edges
    assert components(edges) == components(expected_edges)


@pytest.mark.parametrize(
    "large",
    [[], [60, 50, 40, 35, 30, 20], [60] + [9] * 80],
    ids=["none", "few", "many"],
)
def test_pair_and_partner_counts_are_exact_across_basket_sizes(spark, large):
    baskets = [
        *random_baskets(large),
        *random_baskets([1, 2, 3, 4] * 150, items=90),
        {"alone"},
    ]
    basket_items_df = create_basket_items_df(spark, baskets)
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 3)
    assert (
        expected
        and collect_sorted_rows(
            pair_counts(basket_items_df, 3, tile=4), "item", "partner", "baskets"
        )
        == expected
    )
    assert dict(partner_counts(basket_items_df, tile=4).collect()) == {
        item: n for item, n in partners(baskets).items() if n
    }


def test_huge_basket_is_not_exploded_into_pairs(spark):
    item_count = 200_000
    huge_basket_df = spark.range(item_count).selectExpr(
        "'huge' AS basket", "string(id) AS item"
    )
    basket_items_df = huge_basket_df.union(
        create_basket_items_df(spark, [{"1", "2"}, {"1", "2", "new"}])
    )
    assert collect_sorted_rows(
        pair_counts(basket_items_df, 3), "item", "partner", "baskets"
    ) == [("1", "2", 3)]
    assert collect_sorted_rows(
        partner_counts(basket_items_df).groupBy("partners").count()
    ) == [(2, 1), (item_count - 1, item_count - 2), (item_count, 2)]


def test_many_large_baskets_are_not_exploded_into_pairs(spark, monkeypatch):
    large_baskets_df = spark.range(200 * 3000).selectExpr(
        "concat('large', id DIV 3000) AS basket", "string(id) AS item"
    )
    small_baskets_df = spark.range(200 * 3000).selectExpr(
        "concat('small', id DIV 2) AS basket", "string(id) AS item"
    )
    generate_pairs = cooccurrence._meetings
    generated_counts = []

    def spy_generate_pairs(basket_items_df, tile):
        generated_counts.append(
            (pairs_df := generate_pairs(basket_items_df, tile)).count()
        )
        return pairs_df

    monkeypatch.setattr(cooccurrence, "_meetings", spy_generate_pairs)
    assert collect_sorted_rows(
        pair_counts(large_baskets_df.union(small_baskets_df), 2)
        .groupBy("baskets")
        .count()
    ) == [(2, 300_000)]
    assert collect_sorted_rows(
        partner_counts(large_baskets_df).groupBy("partners").count()
    ) == [(2999, 600_000)]
    assert sum(generated_counts) == 300_000


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = random_baskets([1, 2, 3, 5, 6] * 12 + [9], items=9)
    counts = defaultdict(int)
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for itemset in combinations(sorted(basket), size):
                counts[itemset] += 1
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 5
    )
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert (
        collect_sorted_rows(
            frequent_itemsets(create_basket_items_df(spark, baskets), 5)
        )
        == expected
    )


def test_pagerank_matches_power_iteration_on_explicit_edges(spark):
    baskets = [*random_baskets([1, 2, 2, 3, 25] * 4), {"alone"}, {"alone"}, {"apart"}]
    scores = dict(
        basket_pagerank(create_basket_items_df(spark, baskets), iterations=7).collect()
    )
    assert scores == pytest.approx(pagerank(baskets, iterations=7), rel=1e-10)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr("id", "concat('SO', id) AS key")
    bloom_filter_df = materialize(
        build_bloom_filter(keys_df.filter("id < 20000"), "key", 20_000)
    )
    absent_stats = (
        surely_absent(keys_df, "key", bloom_filter_df)
        .agg(F.min("id"), F.count("*"))
        .first()
    )
    assert absent_stats[0] >= 20_000 and absent_stats[1] > 20_000 * 0.995
    assert (
        surely_absent(
            keys_df, "key", build_bloom_filter(keys_df.limit(0), "key", 0)
        ).count()
        == 40_000
    )
