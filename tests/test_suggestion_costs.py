"""Rule suggestion avoids counting every distinct ID. All test data is synthetic."""

import json

from tests.support import week
from tillworks.datasets import ORDER_ITEMS
from tillworks.models import rule_suggestions
from tillworks.operators.validation import filter_well_formed


def test_ids_are_counted_by_pattern_only(spark, monkeypatch, all_large):
    materialized_dfs = []
    original_materialize = rule_suggestions.materialize

    def materialize_spy(*args, **kwargs):
        materialized_dfs.append(original_materialize(*args, **kwargs))
        return materialized_dfs[-1]

    monkeypatch.setattr(rule_suggestions, "materialize", materialize_spy)
    id_exprs = (
        f"'A' || string(id) AS {name}"
        for name in ("order_item_id", "order_id", "product_id")
    )
    literal_exprs = (
        "'1' AS quantity",
        "'2' AS unit_price",
        f"DATE '{week(0)}' AS load_date",
    )
    raw_df = spark.range(999, 2000, 1, 2).selectExpr(
        "id AS line_id", *id_exprs, *literal_exprs
    )
    rules_df = rule_suggestions.suggest_rules(
        raw_df, filter_well_formed(raw_df, ORDER_ITEMS), raw_df, ORDER_ITEMS, week(1)
    )
    pattern_rules = rules_df.filter("rule = 'matches'").collect()
    actual = [
        (json.loads(row.declaration)["pattern"], row.sales_lines_lost, row.example)
        for row in pattern_rules
    ]
    assert actual == [("[A-Z][0-9]{4}", 1, "A999")] * 3
    assert {row.past_support for row in pattern_rules} == {1 - 1 / 1001}
    assert [df.count() for df in materialized_dfs if "value" in df.columns] == [6]
