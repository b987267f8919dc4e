"""Tests for query plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, when

from tests.support import write_raw_csv, week
from tillworks.datasets import ORDER_ITEMS, STORES
from tillworks.operators.joins import broadcast_if_few, lookup
from tillworks.operators.validation import check, first_arrivals
from tillworks.plans.reports import monthly_report
from tillworks.plans.retail import read_sales
from tillworks.scratch import materialize, scratch_scope
from tillworks.session import run_concurrently
from tillworks.sources import folders
from tillworks.sources.raw import CsvFolders

ROWS = 300_000


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def cluster_like(settings):
    """Scale Spark's size thresholds down to match the test data."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )


def make_skewed_order_items(spark, column: str, value: str | None):
    """Create skewed order items by setting `column` to `value` in every third row."""
    id_exprs = (
        f"string(id) AS {name}" for name in ("order_item_id", "order_id", "product_id")
    )
    df = spark.range(0, ROWS, 1, 16).selectExpr(
        "id AS line_id",
        *id_exprs,
        "'1' AS quantity",
        "'2' AS unit_price",
        "DATE '2025-01-06' AS load_date",
    )
    return df.withColumn(
        column, when(col("line_id") % 3 == 0, value).otherwise(col(column))
    )


@pytest.mark.parametrize(
    ("column", "value"),
    [("order_item_id", "N/A"), ("order_id", None), ("product_id", "7")],
)
def test_validation_splits_skewed_partition(spark, cluster_like, column, value):
    keys_df = spark.range(ROWS).selectExpr(
        "string(id) AS order_id", "string(id) AS product_id"
    )
    checked_df = check(
        make_skewed_order_items(spark, column, value),
        ORDER_ITEMS,
        {"orders": keys_df, "products": keys_df},
    )
    partition_counts_df = checked_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), count("error_reason")
    )
    plan = get_final_plan(partition_counts_df)
    assert "skew=true" in plan and "Window" not in plan
    assert max(row.rows for row in partition_counts_df.collect()) < ROWS / 10


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, cluster_like):
    items_df = make_skewed_order_items(spark, "product_id", "bag")
    first_lines_df = items_df.groupBy("product_id").agg(F.min("line_id").alias("first"))
    spans_df = (
        lookup(items_df, first_lines_df, "product_id")
        .groupBy("product_id")
        .agg(expr("max(line_id - first) AS span"))
    )
    assert "skew=true" in get_final_plan(spans_df.agg(F.max("span")))


def test_consecutive_lookups_on_same_key_both_use_skew_join(spark, cluster_like):
    items_df = make_skewed_order_items(spark, "product_id", "7")
    for name in ("price", "weight"):
        items_df = lookup(
            items_df,
            spark.range(ROWS).selectExpr("string(id) AS product_id", f"id AS {name}"),
            "product_id",
        )
    assert (
        get_final_plan(
            items_df.agg(F.sum("line_id"), F.sum("price"), F.sum("weight"))
        ).count("skew=true")
        == 2
    )


def test_hot_key_in_both_batch_and_history_is_split_across_partitions(
    spark, cluster_like
):
    items_df = make_skewed_order_items(spark, "order_item_id", "N/A")
    checked_df = check(
        items_df,
        ORDER_ITEMS.without_references(),
        seen=items_df.filter("line_id % 3 = 0 OR line_id = 1"),
    )
    partition_counts = (
        checked_df.groupBy(spark_partition_id())
        .agg(count("*"), count("error_reason"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_counts) < ROWS / 10
    assert (
        sum(rejected_count for _, _, rejected_count in partition_counts)
        == ROWS // 3 + 1
    )


def test_duplicate_keys_are_dropped_before_shuffle(spark):
    plan = get_final_plan(
        first_arrivals(
            make_skewed_order_items(spark, "order_item_id", "N/A"), ORDER_ITEMS
        )
        .groupBy()
        .count()
    )
    assert re.search(
        r"Exchange hashpartitioning\(order_item_id.*\n.*WindowGroupLimit .* Partial",
        plan,
    )


def test_report_prunes_columns_and_avoids_python_udfs(spark, small_shop):
    plan = get_final_plan(monthly_report(read_sales(spark, small_shop)))
    scanned_columns = " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    assert plan.count("FileScan") == 5
    assert (
        not re.search(r"\b(city|state|status|category)#", scanned_columns)
        and "Python" not in plan
    )


def test_load_date_range_prunes_file_listing(spark, lake, tmp_path):
    files = [
        write_raw_csv(tmp_path, "stores", week(i), "S1,Hall,Lund,East,North")
        for i in range(3)
    ]
    scan_df = (
        CsvFolders(spark, lake.raw).loaded(after=week(0), through=week(1)).scan(STORES)
    )
    assert [path.endswith(str(files[1])) for path in scan_df.inputFiles()] == [True]


def test_broadcast_hint_applies_only_within_row_limit(spark, cluster_like):
    def get_join_plan(max_rows: int) -> str:
        return get_final_plan(
            spark.range(5).join(broadcast_if_few(spark.range(10), max_rows), "id")
        )

    assert "Broadcast" in get_join_plan(10) and "Broadcast" not in get_join_plan(9)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def write_scratch_file() -> str:
        return materialize(spark.range(1, numPartitions=1)).inputFiles()[0]

    existing_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [write_scratch_file(), *run_concurrently(write_scratch_file)]
    assert [
        folders.exists(spark, file)
        for file in (existing_file, *scoped_files, write_scratch_file())
    ] == [True, False, False, True]
