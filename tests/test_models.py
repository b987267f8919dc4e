"""Models outperform simple baselines on holdout data, avoid data leakage, and handle edge cases."""

import json
from collections import Counter
from datetime import timedelta
from math import isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    duckdb_rows,
    duckdb_table,
    collect_sorted_rows,
    week,
    write_extract,
)
from tillworks.crosscheck import load_sql_statements
from tillworks.datasets import DATASETS_BY_NAME, ORDER_ITEMS, ORDERS
from tillworks.models.cancellations import (
    predict_cancellation_probabilities,
    predict_order_cancellation,
)
from tillworks.models.categories import fill_missing_categories
from tillworks.models.demand import forecast_category_demand, forecast_demand
from tillworks.models.rule_suggestions import suggest_validation_rules
from tillworks.models.segments import segment_customers, with_segments
from tillworks.models.unusual_orders import score_unusual_orders, score_order_anomalies
from tillworks.operators.rules import declared_rule
from tillworks.plans.retail import read_checked_rows, staged
from tillworks.scratch import materialize
from tillworks.sources.raw import open_source

LATEST_LOAD_DATE_SQL = "(SELECT max(load_date) FROM raw_orders)"


def test_category_model_meets_holdout_accuracy_threshold(spark, medium_shop):
    rows = fill_missing_categories(spark, medium_shop).collect()
    products = duckdb_rows(
        medium_shop,
        "SELECT product_id, category FROM staged_products ORDER BY load_date, line_id",
    )
    labelled_ids = [
        product_id for product_id, category in products if (category or "").strip(" ")
    ]
    holdout_rows = [row for row in rows if row.role == "holdout"]
    assert {row.product_id for row in holdout_rows} == set(
        labelled_ids[-(len(labelled_ids) // 5) :]
    )
    assert len(rows) - len(holdout_rows) == len(products) - len(labelled_ids)
    assert (
        np.mean([row.predicted_category == row.category for row in holdout_rows]) >= 0.6
    )


def test_category_model_ignores_holdout_labels_and_uses_majority_class_for_unseen_words(
    spark, tmp_path
):
    examples = [
        ("Red Rake", "Garden"),
        ("Hose", "Garden"),
        ("Red Mug", "Kitchen"),
        ("Spade", "Garden"),
        ("Kite", "Toys"),
    ]
    examples += [("big MUG", " "), ("Kite", None), ("42", "")]
    products = [(f"P{i}", *example, "1", week(0)) for i, example in enumerate(examples)]
    result_df = fill_missing_categories(
        spark, write_extract(tmp_path, products=products)
    )
    assert collect_sorted_rows(
        result_df, "product_id", "role", "predicted_category"
    ) == [
        ("P4", "holdout", "Garden"),
        ("P5", "missing", "Kitchen"),
        ("P6", "missing", "Garden"),
        ("P7", "missing", "Garden"),
    ]


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, medium_shop):
    predictions = predict_order_cancellation(spark, medium_shop).toPandas()
    recent_count_sql = f"SELECT count(*) FROM staged_orders WHERE order_date >= {LATEST_LOAD_DATE_SQL} - 56"
    assert [(len(predictions),)] == duckdb_rows(medium_shop, recent_count_sql)
    labelled = predictions.dropna(subset="cancelled")
    cancelled = labelled.cancelled.astype(bool)
    auc = (
        labelled.probability.rank()[cancelled].mean() - (cancelled.sum() + 1) / 2
    ) / (~cancelled).sum()
    assert auc >= 0.62
    assert labelled.probability.mean() == pytest.approx(cancelled.mean(), abs=0.05)


def test_holdout_statuses_do_not_leak_into_cancellation_model(spark, odd_shop):
    source = open_source(spark, odd_shop)
    cutoff = week(6)
    orders_df = materialize(staged(source, ORDERS))
    items_df = materialize(staged(source, ORDER_ITEMS))
    relabelled_df = orders_df.withColumn(
        "status", when(col("order_date") < cutoff, col("status")).otherwise("CANCELLED")
    )
    baseline_probs, relabelled_probs, single_class_probs = (
        dict(
            collect_sorted_rows(
                predict_cancellation_probabilities(df, items_df, cutoff),
                "order_id",
                "probability",
            )
        )
        for df in (
            orders_df,
            relabelled_df,
            orders_df.withColumn("status", lit("COMPLETED")),
        )
    )
    assert baseline_probs and baseline_probs == pytest.approx(
        relabelled_probs, abs=1e-6
    )
    assert single_class_probs.keys() == baseline_probs.keys() and all(
        0 < prob < 0.05 for prob in single_class_probs.values()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_shop):
    rows = forecast_category_demand(spark, medium_shop).collect()
    daily_totals = duckdb_rows(
        medium_shop,
        "SELECT category, order_date, sum(quantity)::BIGINT FROM sales GROUP BY ALL",
    )
    units = Counter({(category, day): total for category, day, total in daily_totals})
    start = min(row.order_date for row in rows)
    assert all(row.actual_units == units[row.category, row.order_date] for row in rows)
    naive_forecast = [
        units[row.category, start + timedelta((row.order_date - start).days % 7 - 7)]
        for row in rows
    ]
    model_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert model_error < sum(
        abs(naive_units - row.actual_units)
        for naive_units, row in zip(naive_forecast, rows)
    )


def test_forecast_extends_weekly_seasonality_and_ignores_holdout_sales(spark):
    pattern = [10, 0, 30, 40, 50, 90, 70]
    start = week(5)
    days = [start + timedelta(offset) for offset in range(-17, 28)]
    sales = [
        ("Garden", day, pattern[day.weekday()] if day < start else 999) for day in days
    ]
    sales += [("New", start, 5), (" ", days[0], 5), (None, days[0], 5)]
    forecast_df = forecast_demand(
        spark.createDataFrame(sales, "category string, order_date date, quantity int"),
        start,
    )
    assert collect_sorted_rows(forecast_df) == [
        ("Garden", day, 999, pytest.approx(pattern[day.weekday()])) for day in days[17:]
    ]


def test_forecast_is_robust_to_bulk_order_outlier(spark):
    start = week(8)
    sales = [
        ("Garden", start - timedelta(days_ago), 10**6 if days_ago == 9 else 20)
        for days_ago in range(1, 57)
    ]
    forecast_df = forecast_demand(
        spark.createDataFrame(sales, "category string, order_date date, quantity int"),
        start,
    )
    assert (
        collect_sorted_rows(forecast_df, "forecast_units")
        == [(pytest.approx(20),)] * 28
    )


def test_segments_have_lower_inertia_than_spend_quintiles(spark, medium_shop):
    rfm_scores = duckdb_table(
        medium_shop, load_sql_statements()["customer_rfm_scores"]
    ).to_pandas()
    feature_cols = ["recency_days", "order_count", "total_sales"]
    customers = (
        segment_customers(spark, medium_shop)
        .toPandas()
        .merge(rfm_scores, on=["customer_id", *feature_cols])
    )
    log_features = np.log1p(customers[feature_cols])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert len(customers) == len(rfm_scores) and set(customers.segment) == set(range(5))
    assert compute_inertia(customers.segment) <= 0.8 * compute_inertia(
        customers.monetary_score
    )


@pytest.mark.parametrize(
    ("spends", "expected"),
    [([], []), ([5.0] * 3, [0] * 3), ([1.0, 1.0, 90.0], [0, 0, 1])],
)
def test_segmentation_handles_fewer_points_than_clusters(spark, spends, expected):
    schema = "recency_days int, order_count long, total_sales double"
    features_df = spark.createDataFrame([(0, 1, spend) for spend in spends], schema)
    assert [
        segment
        for _, segment in collect_sorted_rows(
            with_segments(features_df), "total_sales", "segment"
        )
    ] == expected


def get_products_by_customer(data_dir: str, comparison: str) -> dict[str, set[str]]:
    query = f"SELECT customer_id, list(product_id) FROM sales WHERE order_date {comparison} {LATEST_LOAD_DATE_SQL} - 56 GROUP BY ALL"
    return {
        customer_id: set(product_ids)
        for customer_id, product_ids in duckdb_rows(data_dir, query)
    }


def test_injected_anomalies_get_highest_scores(spark):
    rng = Random(1)

    def make_order_lines(
        order_id, customer_id, line_count=2, amount=None, delay_days=3, price=None
    ):
        load_date = week(0) + timedelta(rng.randrange(60))
        default_amount = rng.uniform(8, 16) * (10 if customer_id == "C0" else 1)
        price = price or (3, 2, 4)[delay_days % 3]
        return [
            (
                order_id,
                customer_id,
                "S1",
                load_date - timedelta(delay_days),
                amount or default_amount,
                load_date,
                "P1",
                price,
            )
        ] * line_count

    lines = [
        line
        for n in range(900)
        for line in make_order_lines(
            f"O{n}", f"C{n % 30}", rng.randint(1, 4), None, n % 7 + 1
        )
    ]
    lines += make_order_lines("costly", "C1", amount=900.0) + make_order_lines(
        "bulk", "C2", line_count=200, amount=0.1
    )
    lines += make_order_lines("future", "C3", delay_days=-9000) + make_order_lines(
        "broken", "C4", amount=float("nan")
    )
    lines += make_order_lines("rich", "C0", amount=120.0) + make_order_lines(
        "modest", "C5", amount=120.0
    )
    lines += make_order_lines("slipped", "C6", price=300) + make_order_lines(
        "lavish", "C7", amount=210.0
    )
    columns = "order_id customer_id store_id order_date sales_amount load_date product_id unit_price".split()
    scored_orders = {
        row.order_id: row
        for row in score_order_anomalies(
            spark.createDataFrame(lines, columns)
        ).collect()
    }
    assert {
        order_id: row.reason for order_id, row in scored_orders.items() if row.flagged
    } == {
        "broken": "value is not finite",
        "future": "delay low",
        "bulk": "lines high",
        "costly": "value high",
        "slipped": "price high",
        "lavish": "value high",
    }
    assert (
        scored_orders["lavish"].customer_score
        >= 4
        > max(scored_orders["lavish"].store_score, scored_orders["lavish"].season_score)
    )
    assert not any(
        row.flagged
        for order_id, row in scored_orders.items()
        if order_id.startswith("O")
    )
    assert (
        scored_orders["modest"].customer_score
        > 3 * scored_orders["rich"].customer_score
    )


def test_every_fact_table_order_gets_finite_anomaly_score(spark, odd_shop):
    scores = dict(
        collect_sorted_rows(score_unusual_orders(spark, odd_shop), "order_id", "score")
    )
    assert scores.keys() == {
        order_id for (order_id,) in duckdb_rows(odd_shop, "SELECT order_id FROM sales")
    }
    assert all(isfinite(score) and score >= 0 for score in scores.values())


def test_suggested_rules_detect_injected_errors(spark, tmp_path):
    products = [
        (
            f"P-{n:04}",
            "Rake" * (n % 9 + 1),
            ["Garden", "Bath"][n % 2],
            f"{5 + n % 20}",
            week(0),
        )
        for n in range(400)
    ]
    products += [
        ("p-0400", "Rake", "garden", "9", week(0)),
        ("P-401", "Rake", None, "2400", week(1)),
    ]
    rules_df = suggest_validation_rules(
        spark, write_extract(tmp_path, products=products)
    ).where("flagged_rows > 0")
    assert collect_sorted_rows(
        rules_df, "column_name", "rule", "flagged_rows", "flagged_newest", "example"
    ) == [
        ("category", "not_blank", 1, 1, None),
        ("category", "one_of", 1, 0, "garden"),
        ("price", "between", 1, 1, "2400.0"),
        ("product_id", "matches", 2, 1, "P-401"),
    ]


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop"])
def test_applying_suggested_rule_rejects_reported_row_count(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    suggestions_by_type = {
        row.rule: row
        for row in suggest_validation_rules(spark, data_dir)
        .orderBy("flagged_rows")
        .collect()
    }
    assert suggestions_by_type
    for suggestion in suggestions_by_type.values():
        rule = declared_rule(json.loads(suggestion.declaration))
        checked_df = read_checked_rows(
            open_source(spark, data_dir),
            DATASETS_BY_NAME[suggestion.dataset].with_rules(rule),
        )
        assert (
            checked_df.where(col("error_reason") == rule.reason).count()
            == suggestion.flagged_rows
        )
        assert suggestion.past_support >= 0.95


def test_suggested_rules_allow_rare_valid_values(spark, medium_shop):
    rows = suggest_validation_rules(spark, medium_shop).collect()
    suggestions = {(row.dataset, row.column_name, row.rule): row for row in rows}

    def get_allowed_values(dataset: str, column: str) -> set[str]:
        return set(
            json.loads(suggestions[dataset, column, "one_of"].declaration)["values"]
        )

    assert "Online" in get_allowed_values(
        "stores", "region"
    ) and "Checkout" in get_allowed_values("products", "category")
    assert get_allowed_values("orders", "status") == {
        "COMPLETED",
        "CANCELLED",
        "PENDING",
        "RETURNED",
    }
    assert len(get_allowed_values("customers", "state")) > 20
    ((sales_count,),) = duckdb_rows(medium_shop, "SELECT count(*) FROM sales")
    assert (
        0
        < max(row.sales_lines_lost for row in suggestions.values())
        < 0.05 * sales_count
    )
