import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WHITESPACE_TOKEN_PATTERN,
    collect_by_id,
    create_docs_df,
    lower,
    random_words,
    stored,
)
from tests.support import collect_sorted_rows
from tillworks.llm import incidence, jaccard, tables


def shingles(text: str | None, size: int) -> frozenset:
    words = WHITESPACE_TOKEN_PATTERN.findall(lower(text))
    return frozenset(
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(sets: dict, threshold_percent: int) -> dict:
    pairs = ((a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and sets[b])
    overlaps = {(a, b): len(sets[a] & sets[b]) for a, b in pairs}
    similarities = {
        (a, b): Fraction(n, len(sets[a]) + len(sets[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if 100 * similarity >= threshold_percent
    }


def brute_force_components(
    texts: dict, shingle_size: int, threshold_percent: int
) -> dict:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in brute_force_similar_pairs(shingle_sets, threshold_percent):
        if components[left_id] is not components[right_id]:
            components.update(
                dict.fromkeys(
                    merged := components[left_id] | components[right_id], merged
                )
            )
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in texts
    }


def make_chained_near_duplicates(count: int) -> dict:
    """Generate chains of near duplicates by mutating earlier texts, leaving many pairs just below the threshold."""
    rng = random.Random(5)
    texts = [random_words(seed, size, 40) for seed, size in enumerate((12, 30, 60, 60))]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = random_words(
                rng.random(), rng.randrange(3), 40
            )
        texts.append(words)
    return dict(zip(rng.sample(range(-50, 10_000), count), map(" ".join, texts)))


def collect_components(df) -> dict:
    return {doc_id: tuple(row) for doc_id, row in collect_by_id(df).items()}


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((150, 5000)) < rng.random(5000) ** 3
    sets = pa.array([np.flatnonzero(row) for row in matrix])
    assert (
        incidence.overlap_counts(sets) == np.triu(matrix.astype(float) @ matrix.T, 1)
    ).all()


def test_components_match_brute_force(spark, medium_shop):
    expected = brute_force_components(
        dict(stored(medium_shop, "documents", "doc_id", "text")), 3, 90
    )
    assert collect_components(jaccard.near_copy_groups(spark, medium_shop)) == expected


@pytest.mark.parametrize(
    ("size", "percent", "tile_entries"), [(3, 90, 1500), (2, 70, 4000)]
)
def test_small_tiles_preserve_transitive_matches(
    spark, many_tasks, size, percent, tile_entries
):
    texts = make_chained_near_duplicates(400)
    components_df = jaccard.find_similar_components(
        create_docs_df(spark, texts.items()), size, percent / 100, tile_entries
    )
    assert collect_components(components_df) == brute_force_components(
        texts, size, percent
    )


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark):
    texts = make_chained_near_duplicates(250)
    min_id_by_set = {
        shingles(texts[doc_id], 3): doc_id for doc_id in sorted(texts, reverse=True)
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}, 80
    )
    expected |= {
        (min_id, doc_id): 1
        for doc_id, text in texts.items()
        if (min_id := min_id_by_set[shingles(text, 3)]) != doc_id
    }
    actual = collect_sorted_rows(
        jaccard.find_similar_pairs(
            create_docs_df(spark, texts.items()), 3, 0.8, tile_entries=5000
        )
    )
    assert actual == sorted(
        (*pair, float(similarity)) for pair, similarity in expected.items()
    )


def test_clusters_large_near_duplicate_group_with_linear_work(spark, monkeypatch):
    base_words = random_words(1, 80)
    rows_processed = spark.sparkContext.accumulator(0)
    original_spanning_links = incidence.spanning_links

    def spanning_links_spy(threshold, block):
        rows_processed.add(block.num_rows)
        return original_spanning_links(threshold, block)

    monkeypatch.setattr(jaccard.incidence, "spanning_links", spanning_links_spy)
    docs = create_docs_df(
        spark, [" ".join([*base_words, f"own{i}"]) for i in range(3000)]
    )
    assert (
        jaccard.find_similar_components(docs, tile_entries=10_000)
        .filter("component_id = 0")
        .count()
        == 3000
    )
    assert 3000 <= rows_processed.value < 3 * 3000


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, 0])
def test_edge_case_rows_and_threshold_boundary(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    long_doc = random_words(1, 100_000)
    short_doc = random_words(2, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "SOLO",
        "two words",
        "two  Words",
        " ".join(long_doc),
        " ".join(long_doc[5000:]),
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                " ".join(short_doc),
                " ".join(short_doc[:11]),
                " ".join(short_doc[2:]),
            ]
        )
    )
    docs = create_docs_df(
        spark, [*texts.items(), (3, "solo"), (0, None), (None, "solo")]
    )
    expected = brute_force_components(texts, 3, 90)
    assert collect_components(jaccard.find_similar_components(docs, 3, 0.9)) == expected
    deduplicated_df = jaccard.drop_near_duplicates(docs, 3, 0.9)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (doc_id, texts[doc_id])
        for doc_id, _, root in expected.values()
        if doc_id == root
    ]


def test_accepts_empty_table_and_rejects_invalid_threshold(spark):
    assert jaccard.drop_near_duplicates(create_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        jaccard.find_similar_components(create_docs_df(spark, []), threshold=0)
