"""Low-cost approximate key checks that use sketches instead of exact counts and joins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
)

from tillworks.datasets import (
    ORDER_ITEMS,
    ORDERS,
    union_per_dataset,
    union_per_foreign_key,
)
from tillworks.functions.sketches import distinct_sketch
from tillworks.functions.text import is_filled
from tillworks.lake import Lake
from tillworks.operators.bloom import build_bloom_filter, surely_absent
from tillworks.operators.rules import Dataset
from tillworks.sources.partitions import overwrite_folder
from tillworks.sources.raw import open_source

# A frequent-items sketch of this size has a count error below 0.1% of the total row count.
_TRACKED_ITEMS = 3000
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.0075
) -> DataFrame:
    """Return non-blank values estimated to occur in at least ``min_share`` of the rows. Only sketches are shuffled."""
    merge_group = spark_partition_id() % _MERGE_GROUPS
    values_df = df.select(
        when(is_filled(column), col(column)).alias("value"),
        merge_group.alias("merge_group"),
    )
    max_items_tracked = lit(_TRACKED_ITEMS)
    partial_sketches_df = values_df.groupBy("merge_group").agg(
        call_function("approx_top_k_accumulate", "value", max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Merging zero sketches raises an error. Group by a constant so that empty input produces no rows instead.
    merged_sketch_df = partial_sketches_df.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("table_rows"),
    )
    top_items = call_function("approx_top_k_estimate", "sketch", max_items_tracked)
    estimates_df = merged_sketch_df.select(
        inline(top_items).alias("hot_id", "estimated_rows"), "table_rows"
    )
    return estimates_df.filter(
        col("hot_id").isNotNull()
        & (col("estimated_rows") >= col("table_rows") * min_share)
    )


def write_id_bloom_filter(lake: Lake, dataset: Dataset, df: DataFrame) -> DataFrame:
    """Write a Bloom filter of the dataset's ids under ``summaries``, so later loads can be checked against it."""
    id_column = dataset.id_column
    bloom_filter_df = build_bloom_filter(
        df.filter(is_filled(id_column)), id_column, expected_keys=df.count()
    )
    return overwrite_folder(
        bloom_filter_df, lake.path("summaries", f"{dataset.name}_ids")
    )


def approx_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct id counts. A load that adds few new ids indicates a redelivery."""
    source = open_source(spark, data_dir)

    def read_ids(dataset: Dataset) -> DataFrame:
        id_column = col(dataset.id_column)
        return source.scan(dataset).select(
            "load_date", when(is_filled(id_column), id_column).alias("id")
        )

    load_sketches_df = (
        union_per_dataset(read_ids)
        .groupBy("dataset", "load_date")
        .agg(count("id").alias("keyed_rows"), distinct_sketch("id").alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("dataset").orderBy("load_date")
    )
    estimates = {
        "load_keys": hll_sketch_estimate("sketch"),
        "total_keys": hll_sketch_estimate(cumulative_sketch),
    }
    return load_sketches_df.withColumns(estimates).drop("sketch")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hot keys in each foreign key column. Includes every id with at least 1% of the rows and none below 0.5%."""
    source = open_source(spark, data_dir)
    return union_per_foreign_key(
        lambda child, parent: find_heavy_hitters(source.scan(child), parent.id_column)
    )


def approx_order_reference_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines whose order is definitely missing. Bloom filter false positives hide about 0.1% of such orders."""
    source = open_source(spark, data_dir)
    bloom_filter_df = write_id_bloom_filter(
        Lake.temporary(spark), ORDERS, source.scan(ORDERS)
    )
    lines_df = (
        source.rows(ORDER_ITEMS)
        .filter(is_filled("order_id"))
        .select("line_id", "order_id", "load_date")
    )
    return surely_absent(lines_df, "order_id", bloom_filter_df)
