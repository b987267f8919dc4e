"""PageRank scores and neighbour counts are exact regardless of block partitioning. All test data is synthetic."""

from random import Random

import pytest

from tests.brute_force import pagerank, partners
from tillworks.analytics.products import compute_product_pagerank
from tillworks.operators.cooccurrence import materialize_baskets
from tillworks.operators.pagerank import basket_pagerank
from tillworks.scratch import materialize


def test_pagerank_is_exact_with_many_blocks_large_baskets_and_duplicates(
    spark, all_large, monkeypatch
):
    monkeypatch.setattr("tillworks.operators.pagerank.BLOCK_MEMBERS", 20)
    monkeypatch.setattr("tillworks.operators.pagerank.SHARD_SEATS", 25)
    rng = Random(4)
    baskets = [
        [f"P{i}" for i in rng.sample(range(60), size)]
        for size in [1, 2, 2, 3, 4, 12] * 6
    ]
    baskets += [["alone"], ["apart"] * 9, ["P1", "P2", "P1"], ["P1", "P3"] * 5]
    rows = [(str(i), item) for i, basket in enumerate(baskets) for item in basket]
    ranked_rows = compute_product_pagerank(
        materialize_baskets(
            spark.createDataFrame(rows, "basket string, item string"), tile=5
        )
    ).collect()
    deduplicated_baskets = list(map(set, baskets))
    assert {row.product_id: row.score for row in ranked_rows} == pytest.approx(
        pagerank(deduplicated_baskets, iterations=20), rel=1e-10
    )
    assert {row.product_id: row.neighbours for row in ranked_rows} == partners(
        deduplicated_baskets
    )


def test_iteration_shuffles_one_value_per_item_and_block(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df, **kwargs):
        materialized_dfs.append(materialize(df, **kwargs))
        return materialized_dfs[-1]

    monkeypatch.setattr("tillworks.operators.pagerank._ITERATIONS_PER_PLAN", 1)
    monkeypatch.setattr("tillworks.operators.pagerank.materialize", spy_materialize)
    scores_df = basket_pagerank(
        spark.range(9000).selectExpr("id DIV 3 AS basket", "id % 10 AS item"),
        iterations=1,
    )
    assert sum(len(row.amounts) for row in materialized_dfs[-1].collect()) == 10
    assert dict(scores_df.collect()) == pytest.approx(dict.fromkeys(range(10), 0.1))


def test_pagerank_returns_no_rows_for_empty_input(spark):
    assert (
        compute_product_pagerank(
            spark.range(0).selectExpr("string(id) AS basket", "string(id) AS item")
        ).collect()
        == []
    )
