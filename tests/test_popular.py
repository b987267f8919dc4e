"""Broadcasting hot keys avoids shuffling their rows without changing results. All test data is synthetic."""

import pytest

from tests.support import collect_sorted_rows
from tillworks.operators import popular
from tillworks.operators.joins import lookup
from tillworks.scratch import materialize


@pytest.mark.parametrize(
    ("how", "limit", "spared"),
    [("inner", 0, 0), ("inner", 3, 50), ("left", 3, 50), ("left", 99, 56)],
)
def test_deferred_lookup_matches_regular_lookup(
    spark, all_large, monkeypatch, how, limit, spared
):
    monkeypatch.setattr(popular, "POPULAR_KEYS", limit)
    key_expr = "CASE WHEN id < 50 THEN '0' WHEN id < 70 THEN 'unknown' WHEN id >= 88 THEN string(id) END AS key"
    df = materialize(spark.range(0, 100, 1, 2).selectExpr("id", key_expr))
    lookup_df = spark.range(0, 100, 2, 1).selectExpr(
        "string(id) AS key", "-id AS name", "nullif(id, 0) AS note"
    )
    partial_df, complete_lookup = popular.deferred_lookup(df, lookup_df, "key", how)
    expected = collect_sorted_rows(lookup(df, lookup_df, "key", how))
    assert collect_sorted_rows(complete_lookup(partial_df)) == expected
    assert len(set(collect_sorted_rows(partial_df)) - set(expected)) == spared
