"""Prefiltering a large table avoids shuffles without changing results. All test data is synthetic."""

import pytest

from tests.support import collect_sorted_rows
from tests.test_scale import get_final_plan
from tillworks.datasets import ORDER_ITEMS
from tillworks.operators import joins, screening, validation
from tillworks.operators.joins import lookup
from tillworks.operators.validation import check, first_arrivals, valid_rows
from tillworks.scratch import materialize
from tillworks.sources.raw import open_source

VALIDATORS = {
    "check": lambda df, parents: check(
        df, ORDER_ITEMS, parents, seen=df.filter("line_id % 7 = 0")
    ),
    "first_arrivals": lambda df, parents: first_arrivals(df, ORDER_ITEMS),
    "valid_rows": lambda df, parents: valid_rows(df, ORDER_ITEMS, parents),
}


@pytest.fixture
def joined_lines(monkeypatch) -> list[int]:
    """Record how many full order item rows are passed to each lookup join."""
    row_counts = []

    def spy_lookup(left_df, *args):
        if "line_id" in left_df.columns:
            row_counts.append(left_df.count())
        return lookup(left_df, *args)

    for module in (joins, screening, validation):
        monkeypatch.setattr(module, "lookup", spy_lookup)
    return row_counts


def make_sequential_order_items(spark, item_id_expr: str = "id"):
    """Materialize order items with line IDs 0 to 3,999 and matching order and product IDs."""
    id_exprs = (
        f"string({item_id_expr}) AS order_item_id",
        "string(id) AS order_id",
        "string(id) AS product_id",
    )
    literal_exprs = (
        "'1' AS quantity",
        "'2' AS unit_price",
        "DATE '2025-01-06' AS load_date",
    )
    return materialize(
        spark.range(0, 4000, 1, 2).selectExpr(
            "id AS line_id", *id_exprs, *literal_exprs
        )
    )


@pytest.mark.parametrize("judge", VALIDATORS)
def test_large_table_validation_gives_same_results_without_shuffle(
    spark, odd_shop, request, judge
):
    source = open_source(spark, odd_shop)
    df = source.rows(ORDER_ITEMS)
    parents = source.parents(ORDER_ITEMS)
    expected_df = VALIDATORS[judge](df, parents)
    request.getfixturevalue("all_large")
    actual_df = VALIDATORS[judge](df, parents)
    assert "Exchange hashpartitioning" not in get_final_plan(actual_df)
    assert actual_df.dtypes == expected_df.dtypes and repr(
        collect_sorted_rows(actual_df)
    ) == repr(collect_sorted_rows(expected_df))


@pytest.mark.parametrize("words", [1, screening.MAX_FILTER_WORDS])
def test_saturated_filter_passes_more_candidates_but_loses_no_matches(
    spark, all_large, monkeypatch, words
):
    monkeypatch.setattr(screening, "MAX_FILTER_WORDS", words)
    df = materialize(
        spark.range(0, 5000, 1, 2).selectExpr("id", "nullif(string(id), '50') AS key")
    )
    lookup_df = spark.range(0, 9000, 50, 1).selectExpr(
        "nullif(string(id), '100') AS key", "-id AS note"
    )
    assert collect_sorted_rows(
        screening.sparse_lookup(df, {"key": lookup_df})
    ) == collect_sorted_rows(lookup(df, lookup_df, "key"))
    candidates_df, _ = screening.split_candidates(df, lookup_df.select("key"))
    assert (candidates_df.count() < 200) == (words > 1)


def test_key_hashes_fit_in_40_bits_and_collisions_cause_no_false_rejections(
    spark, odd_shop, request, monkeypatch
):
    source = open_source(spark, odd_shop)
    df = source.rows(ORDER_ITEMS)
    parents = source.parents(ORDER_ITEMS)
    assert all(
        0 <= value < 1 << 40
        for (value,) in df.select(screening.key_hash(["order_item_id"])).collect()
    )
    expected = repr(collect_sorted_rows(check(df, ORDER_ITEMS, parents)))
    request.getfixturevalue("all_large")
    monkeypatch.setattr(screening, "_HASH_BITS", 6)
    assert repr(collect_sorted_rows(check(df, ORDER_ITEMS, parents))) == expected


def test_checked_candidates_are_materialized_with_zstd(spark, odd_shop, all_large):
    source = open_source(spark, odd_shop)
    checked_df = check(source.rows(ORDER_ITEMS), ORDER_ITEMS.without_references())
    checked_files = [
        file
        for file in checked_df.inputFiles()
        if "error_reason" in spark.read.parquet(file).columns
    ]
    assert checked_files and all(
        file.endswith(".zstd.parquet") for file in checked_files
    )


def test_rows_skip_sparse_lookups_before_their_first_match(
    spark, all_large, joined_lines
):
    items_df = make_sequential_order_items(spark)
    products_df = spark.range(0, 4000, 200).selectExpr(
        "string(id) AS product_id", "id AS product"
    )
    orders_df = spark.range(1000).selectExpr("string(id) AS order_id", "id AS order")
    actual_df = screening.sparse_lookup(
        items_df, {"product_id": products_df, "order_id": orders_df}
    )
    expected_df = lookup(
        lookup(items_df, products_df, "product_id"), orders_df, "order_id"
    )
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)
    assert 1015 <= sum(joined_lines) < 1200


def test_duplicate_only_rows_skip_foreign_key_joins_and_rule_precedence_is_preserved(
    spark, all_large, joined_lines
):
    parents = {
        "orders": spark.range(4000)
        .filter("id % 400 != 1")
        .selectExpr("string(id) AS order_id"),
        "products": spark.range(4000)
        .filter("id % 200 != 1")
        .selectExpr("string(id) AS product_id"),
    }
    checked_df = check(
        make_sequential_order_items(spark, "if(id < 1000, id DIV 2, id)"),
        ORDER_ITEMS,
        parents,
    )
    assert dict(collect_sorted_rows(checked_df, "line_id", "error_reason")) == {
        **dict.fromkeys(range(4000)),
        **dict.fromkeys(range(1, 4000, 200), "invalid product_id foreign key"),
        **dict.fromkeys(range(1, 4000, 400), "invalid order_id foreign key"),
        **dict.fromkeys(range(1, 1000, 2), "duplicate order_item_id"),
    }
    assert checked_df.count() == 4000 and 1015 <= sum(joined_lines) < 1400
