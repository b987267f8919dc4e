"""Check the two graph queries against brute-force implementations, on typical and edge-case data."""

from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest

from tests.brute_force import components, is_one_edit_apart, pagerank, partners
from tests.support import duckdb_rows, collect_sorted_rows
from tillworks.analytics.customers import customer_duplicate_groups
from tillworks.analytics.products import product_copurchase_rank


def normalize_text(text: str | None) -> str:
    return (
        (text or "")
        .strip(" ")
        .translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_customer_duplicate_groups_match_brute_force(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    staged_rows = duckdb_rows(
        data_dir, "SELECT customer_id, city, customer_name FROM staged_customers"
    )
    customers = [
        (customer_id, normalize_text(city), normalize_text(name))
        for customer_id, city, name in staged_rows
    ]
    same_city_pairs = (
        (a, b) for a, b in combinations(customers, 2) if a[1] == b[1] != ""
    )
    roots = components(
        (a[0], b[0]) for a, b in same_city_pairs if is_one_edit_apart(a[2], b[2])
    )
    groups = {
        customer_id: roots.get(customer_id, customer_id)
        for customer_id, _, _ in customers
    }
    group_sizes = Counter(groups.values())
    assert max(group_sizes.values()) > 2
    assert collect_sorted_rows(customer_duplicate_groups(spark, data_dir)) == sorted(
        (c, g, group_sizes[g]) for c, g in groups.items()
    )


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop"])
def test_product_copurchase_rank_matches_brute_force(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    baskets = [
        set(items)
        for (items,) in duckdb_rows(
            data_dir, "SELECT list(product_id) FROM sales GROUP BY order_id"
        )
    ]
    rows = product_copurchase_rank(spark, data_dir).collect()
    assert {row.product_id: row.score for row in rows} == pytest.approx(
        pagerank(baskets, iterations=20), rel=1e-9
    )
    assert {row.product_id: row.neighbours for row in rows} == partners(baskets)
