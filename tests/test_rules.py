"""Tests for parsing, each validation rule type, and rule precedence. All test data is synthetic."""

from datetime import date
from math import inf, isnan

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import collect_sorted_rows, week
from tillworks.datasets import ORDER_ITEMS, ORDERS, PRODUCTS
from tillworks.functions.mending import mend_count, mend_price, parse_date_leniently
from tillworks.functions.parsing import parse_column
from tillworks.operators.rules import Dataset, Unique, declared_rule
from tillworks.operators.validation import (
    with_broken_rules,
    check,
    rejected_rows,
    staged_rows,
)
from tillworks.sources.raw import raw_schema


def evaluate_expression(spark, expression, texts) -> dict:
    return dict(
        spark.createDataFrame([(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def raw(spark, dataset, *rows):
    """Create a raw DataFrame for a single load, assigning line IDs in input order."""
    numbered_rows = [(line_id, *row, week(0)) for line_id, row in enumerate(rows)]
    return spark.createDataFrame(numbered_rows, raw_schema(dataset, numbered=True))


def ids(spark, column, *values):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def collect_error_reasons(checked_df) -> list:
    return [
        reason
        for _, reason in collect_sorted_rows(checked_df, "line_id", "error_reason")
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_is_independent_of_ansi_mode(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    integers = {"+2": 2, "002": 2, "\t4 ": 4, "-2147483648": -(2**31)}
    integers |= dict.fromkeys(
        ["1.5", "2.0", "1e3", "2147483648", "two", "\N{FULLWIDTH DIGIT THREE}", "\x013"]
    )
    integers |= dict.fromkeys(["", None])
    assert evaluate_expression(spark, parse_column("text", "int"), integers) == integers
    doubles = {
        "12.5": 12.5,
        " +3 ": 3.0,
        "1e3": 1000.0,
        "5d": 5.0,
        "infinity": inf,
        "1,000": None,
        "12,50": None,
    }
    assert (
        evaluate_expression(spark, parse_column("text", "double"), doubles) == doubles
    )
    dates = dict.fromkeys(
        [
            "2025-02-29",
            "2025-1-5",
            " 2025-01-05",
            "2025-01-05\n",
            "2025-01-05 10:00:00",
            "0000-01-01",
        ]
    )
    dates |= {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    assert evaluate_expression(spark, parse_column("text", "date"), dates) == dates


def test_lenient_date_parser_accepts_only_four_formats(spark):
    dates = dict.fromkeys(
        ["2025-1-5", "2025/01/05", "05-01-2025", " 2025-01-05 23:59:59 "],
        date(2025, 1, 5),
    )
    dates |= dict.fromkeys(
        [
            "2025/1/5",
            "5-1-2025",
            "31-02-2025",
            "2025-01-05 24:00:00",
            "2025-01-05T10:00:00",
            "2025",
        ]
    )
    assert evaluate_expression(spark, parse_date_leniently(col("text")), dates) == dates


def test_numeric_strings_are_normalized_only_when_unambiguous(spark):
    prices = {
        "12,50": "12.50",
        " 7,5 ": "7.5",
        "1,250.00": "1250.00",
        "12,345,678.9": "12345678.9",
    }
    prices |= {
        text: text
        for text in ("1,250", "1.250,00", "12,34.5", ",50", "tbd", " 3.5", None)
    }
    assert evaluate_expression(spark, mend_price(col("text")), prices) == prices
    counts = {"2.0": "2", " 10.00": "10"} | {
        text: text for text in ("1.5", "2.", "1e3", "two", "100", None)
    }
    assert evaluate_expression(spark, mend_count(col("text")), counts) == counts


def test_order_item_error_reason_comes_from_first_failing_rule(spark):
    cases = [
        ((" ", None, None, None, None), "order_item_id is null or blank"),
        (("L1", "", None, None, None), "order_id is null or blank"),
        (("L1", "O9", None, None, None), "product_id is null or blank"),
        (("L1", "O9", "P9", "  ", None), "quantity is null or blank"),
        (("L1", "O9", "P9", "1.5", None), "unit_price is null or blank"),
        (("L1", "O9", "P9", "1.5", "x"), "invalid quantity data type"),
        (("L1", "O9", "P9", "0", "x"), "quantity must be greater than 0"),
        (("L1", "O9", "P9", "1", "x"), "invalid unit_price data type"),
        (("L1", "O9", "P9", "1", "-0.0"), "unit_price must be greater than 0"),
        (("L1", "O9", "P9", "1", "2"), "duplicate order_item_id"),
        (("L2", "o1", "P9", "1", "2"), "invalid order_id foreign key"),
        (("L3", "O1", "P1 ", "1", "2"), "invalid product_id foreign key"),
        ((" L1", "O1", "P1", "1", "2"), None),
        (("\t", "O1", "P1", "1", "NaN"), None),
    ]
    raw_df = raw(spark, ORDER_ITEMS, *(row for row, _ in cases))
    parents = {
        "orders": ids(spark, "order_id", "O1", "O1", None),
        "products": ids(spark, "product_id", "P1", " "),
    }
    assert collect_error_reasons(check(raw_df, ORDER_ITEMS, parents)) == [
        reason for _, reason in cases
    ]
    violations = dict(
        collect_sorted_rows(
            with_broken_rules(raw_df, ORDER_ITEMS, parents), "line_id", "broken"
        )
    )
    assert (violations[0], violations[5], violations[13]) == (
        [1, 2, 3, 4, 5],
        [6, 8, 10, 11, 12],
        [],
    )


def test_staged_rows_are_typed_and_rejected_rows_stay_raw(spark):
    raw_df = raw(
        spark,
        PRODUCTS,
        ("P1", "Rake", None, "nan"),
        ("P2", "Mug", "Kitchen", "-1"),
        ("P3", "Awl", "", " "),
    )
    checked_df = check(raw_df.withColumn("supplier.code", lit("kept")), PRODUCTS)
    (staged_row,) = staged_rows(checked_df, PRODUCTS).collect()
    assert isnan(staged_row.price) and staged_row["supplier.code"] == "kept"
    assert collect_sorted_rows(rejected_rows(checked_df), "price", "error_reason") == [
        (" ", "price is null"),
        ("-1", "price must be > 0"),
    ]


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["O1", "O2", " ", None]), st.booleans(), st.integers(0, 2)
        ),
        min_size=5,
    )
)
def test_only_first_occurrence_of_key_can_pass_validation(spark, records):
    rows = [
        (
            -i,
            order_id,
            "C1",
            "S1",
            "2025-01-01" if has_valid_date else "later",
            None,
            week(load_week),
        )
        for i, (order_id, has_valid_date, load_week) in enumerate(records)
    ]
    expected, seen = set(), {" ", None}
    for line_id, order_id, _, _, order_date, _, _ in sorted(
        rows, key=lambda row: (row[-1], row[0])
    ):
        if order_id not in seen and order_date != "later":
            expected.add(line_id)
        seen.add(order_id)
    orders_df = spark.createDataFrame(rows, raw_schema(ORDERS, numbered=True))
    checked_rows = check(orders_df, ORDERS.without_references()).collect()
    assert len(checked_rows) == len(rows)
    assert {row.line_id for row in checked_rows if row.error_reason is None} == expected


@pytest.mark.parametrize(
    ("rule", "kind", "passing", "failing"),
    [
        ({"rule": "finite"}, "double", ["1e300", None], ["NaN", "-Infinity"]),
        (
            {"rule": "between", "low": 1, "high": 2.5},
            "double",
            ["1", "2.5"],
            ["0.9", "NaN"],
        ),
        (
            {"rule": "between", "low": "2025-01-01", "high": "2025-01-31"},
            "date",
            ["2025-01-31"],
            ["2025-02-01"],
        ),
        (
            {"rule": "recent", "days": 5},
            "date",
            ["2025-01-01", "2025-01-06"],
            ["2024-12-31", "2025-01-07"],
        ),
        (
            {"rule": "matches", "pattern": r"A\d|B'"},
            None,
            ["A1", "B'", " "],
            ["A12", "xB'", "A1\n"],
        ),
        (
            {"rule": "one_of", "values": ["it's", "a\\", "${x}"]},
            None,
            ["it's", "a\\", "${x}", None],
            ["IT'S"],
        ),
        ({"rule": "one_of", "values": ["${env:HOME}"]}, None, ["${env:HOME}"], ["x"]),
    ],
)
def test_declared_field_rules(spark, rule, kind, passing, failing):
    type_rules = [{"rule": "parses", "column": "a b", "type": kind}] if kind else []
    rules = [*type_rules, {**rule, "column": "a b", "message": "it's off"}]
    dataset = Dataset.declared({"name": "things", "columns": ["a b"], "rules": rules})
    raw_df = raw(spark, dataset, *((value,) for value in passing + failing))
    assert collect_error_reasons(check(raw_df, dataset)) == [None] * len(passing) + [
        "it's off"
    ] * len(failing)


def test_foreign_key_matches_parent_key_of_different_type(spark):
    rule = {
        "rule": "references",
        "column": "shelf",
        "parent": "shelves",
        "parent_column": "id",
    }
    dataset = Dataset.declared(
        {"name": "things", "columns": ["shelf"], "rules": [rule]}
    )
    df = spark.createDataFrame([(0, 2), (1, 7)], "line_id long, shelf int")
    assert collect_error_reasons(check(df, dataset, {"shelves": spark.range(3)})) == [
        None,
        "invalid shelf foreign key",
    ]


def test_invalid_rule_declarations_raise_value_error():
    with pytest.raises(ValueError, match="Unknown rule 'shiny'"):
        declared_rule({"rule": "shiny", "column": "a"})
    with pytest.raises(ValueError, match="Unknown type 'money'"):
        declared_rule({"rule": "parses", "column": "a", "type": "money"})
    with pytest.raises(ValueError, match="more than one key"):
        ORDERS.with_rules(Unique(("status",)))
