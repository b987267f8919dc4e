"""Reports on rejected rows: counts by load and reason, all rule violations per row, and samples for inspection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    map_from_arrays,
    posexplode,
    xxhash64,
)

from tillworks.datasets import ORDER_ITEMS, union_per_dataset
from tillworks.lake import Lake
from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.rules import Dataset
from tillworks.operators.validation import (
    REASON_COLUMN,
    with_broken_rules,
    rejected_rows,
)
from tillworks.plans.retail import read_checked_rows
from tillworks.scratch import materialize
from tillworks.sources.partitions import overwrite_folder
from tillworks.sources.raw import RawSource, open_source


def find_violations(source: RawSource, dataset: Dataset) -> DataFrame:
    """Return one row per raw row and violated rule. ``is_first`` flags the violation that validation reports."""
    df = with_broken_rules(source.rows(dataset), dataset, source.parents(dataset))
    reasons = lit([rule.reason for rule in dataset.rules])
    return df.select("line_id", posexplode("broken").alias("place", "rule_no")).select(
        "line_id",
        "rule_no",
        reasons[col("rule_no") - 1].alias(REASON_COLUMN),
        (col("place") == 0).alias("is_first"),
    )


def write_rejected_sample(
    lake: Lake, source: RawSource, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Write up to ``sample_size`` rejected rows per dataset and reason under ``samples``, with their raw values.

    The rows with the smallest hashes are selected, so the sample is uniform and depends only on the seed
    and the line ids, not on file layout or partitioning.
    """

    def read_rejected_rows(dataset: Dataset) -> DataFrame:
        raw_values = map_from_arrays(
            lit(list(dataset.columns)), array(*dataset.columns)
        ).alias("raw_values")
        return rejected_rows(read_checked_rows(source, dataset)).select(
            "line_id", "load_date", REASON_COLUMN, raw_values
        )

    rejected_df = materialize(union_per_dataset(read_rejected_rows))
    group_columns = ["dataset", REASON_COLUMN]
    sample_df = top_n_per_group(
        rejected_df,
        group_columns,
        [xxhash64(lit(seed), "line_id"), "line_id"],
        sample_size,
        "draw",
    )
    group_sizes_df = rejected_df.groupBy(*group_columns).agg(
        count("*").alias("group_rows")
    )
    return overwrite_folder(
        sample_df.join(group_sizes_df, group_columns),
        lake.path("samples", "rejected_rows"),
    )


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by dataset, load and reason, with their share of that load."""
    source = open_source(spark, data_dir)
    checked_df = union_per_dataset(
        lambda dataset: read_checked_rows(source, dataset).select(
            "load_date", REASON_COLUMN, "line_id"
        )
    )
    counts_df = checked_df.groupBy("dataset", "load_date", REASON_COLUMN).agg(
        count("*").alias("rejected_rows"),
        (
            count("*")
            / F.sum(count("*")).over(Window.partitionBy("dataset", "load_date"))
        ).alias("share"),
        F.min("line_id").alias("first_line_id"),
    )
    return rejected_rows(counts_df)


def all_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rule violation for each order line, so the data producer can fix them all at once."""
    return find_violations(open_source(spark, data_dir), ORDER_ITEMS)


def sample_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 rejected rows per dataset and reason, with each group's size."""
    sample_df = write_rejected_sample(
        Lake.temporary(spark), open_source(spark, data_dir)
    )
    return sample_df.select(
        "dataset", "line_id", "load_date", REASON_COLUMN, "group_rows"
    )
