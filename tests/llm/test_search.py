import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import stored
from tests.support import collect_sorted_rows
from tillworks.llm import search
from tillworks.llm.impact_index import ImpactIndex


def brute_force_neighbours(embeddings: dict) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(1024 * component) for component in vector]
        for vec_id, vector in embeddings.items()
    }
    expected = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 100 == 0):
        candidates = {
            vec_id: vector for vec_id, vector in vectors.items() if vec_id != query_id
        }
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in candidates.items()
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:10], 1)
        ]
    return expected


def neighbours(spark, rows, **options) -> list[tuple]:
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    embeddings_df = embeddings_df.selectExpr("*", "1 AS vector", "2 AS rank")
    vectors = search.quantise_embeddings(embeddings_df)
    return collect_sorted_rows(
        search.find_top_neighbours(
            vectors, vectors.filter("vec_id % 100 = 0"), **options
        )
    )


@given(
    st.integers(0, 10_000),
    st.sampled_from([1, 3, 1000, 10**8]),
    st.sampled_from([0.1, 1.0]),
    st.integers(1, 12),
)
def test_index_search_is_exact_with_ties_negatives_and_zeros(
    seed, max_magnitude, density, top_k
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-max_magnitude, max_magnitude + 1, (200, 8)) * (
        rng.random((200, 8)) < density
    )
    ids = rng.permutation(200)
    expected = sorted(
        (-score, vec_id) for vec_id, score in zip(ids[1:], vectors[1:] @ vectors[0])
    )[:top_k]
    actual = ImpactIndex(ids, vectors).search(vectors[0], top_k, ids[0])
    assert [(-score, vec_id) for vec_id, score in zip(*actual)] == expected


def test_search_terminates_early_on_skewed_impacts():
    vectors = np.random.default_rng(0).exponential(3, (5000, 64)).astype(np.int64) ** 3
    index = ImpactIndex(np.arange(5000), vectors)
    assert (
        index.search(vectors[0], 10)[1].tolist()
        == sorted(vectors @ vectors[0], reverse=True)[:10]
    )
    assert 0 < index.postings_read <= np.count_nonzero(vectors) / 2


def test_nearest_neighbours_match_brute_force(spark, medium_shop):
    expected = brute_force_neighbours(
        dict(stored(medium_shop, "embeddings", "vec_id", "embedding"))
    )
    assert (
        collect_sorted_rows(search.nearest_embeddings(spark, medium_shop)) == expected
    )


@pytest.mark.parametrize("shard_components", [search.SHARD_COMPONENTS, 8])
def test_edge_case_rows_with_single_and_multiple_shards(spark, shard_components):
    tied_vectors = {vec_id: [0.25, 0.25] for vec_id in range(90, 110)}
    valid_vectors = {
        0: [0.5, -0.0001],
        -100: [1.0],
        200: [],
        7: [0.0, -2.0, 9.0],
        **tied_vectors,
    }
    invalid_rows = [
        (300, None),
        (1, [1.0, None]),
        (2, [math.nan]),
        (400, [-math.inf]),
        (3, [1e300]),
        (None, [9.0]),
    ]
    rows = [*valid_vectors.items(), *invalid_rows, (7, valid_vectors[7])]
    assert neighbours(
        spark, rows, shard_components=shard_components
    ) == brute_force_neighbours(valid_vectors)


@pytest.mark.parametrize("vectors", [{}, {0: [1.0]}, {1: [1.0]}, {0: [1.0], 1: [-1.0]}])
def test_fewer_vectors_than_top_k(spark, vectors):
    assert neighbours(spark, list(vectors.items())) == brute_force_neighbours(vectors)
