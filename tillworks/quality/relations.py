"""Referential integrity checks: orphan keys, late-arriving parents and unreferenced parents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from tillworks.datasets import DATASETS, union_per_foreign_key
from tillworks.functions.text import normalize_upper, is_filled
from tillworks.operators.joins import lookup
from tillworks.operators.rules import Dataset
from tillworks.plans.retail import staged
from tillworks.scratch import materialize
from tillworks.session import map_concurrently
from tillworks.sources.raw import open_source


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return each orphan key with its row count, load date range and any parent id that matches once normalized."""
    referenced_ids_df = (
        child_df.filter(is_filled(join_key))
        .groupBy(join_key)
        .agg(
            count("*").alias("child_rows"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )
    parent_ids_df = parent_df.filter(is_filled(join_key)).select(join_key).distinct()
    normalized_key = normalize_upper(join_key).alias("folded")
    orphans_df = (
        referenced_ids_df.join(parent_ids_df, join_key, "left_anti")
        .select("*", normalized_key)
        .withColumnRenamed(join_key, "missing_id")
    )
    suggestions_df = parent_ids_df.groupBy(normalized_key).agg(
        F.min(join_key).alias("suggested_id")
    )
    return lookup(orphans_df, suggestions_df, "folded").drop("folded")


def find_late_arriving_parents(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return each late-arriving parent with the number of child rows loaded before it and the longest wait in days."""
    first_loads_df = (
        parent_df.filter(is_filled(join_key))
        .groupBy(join_key)
        .agg(F.min("load_date").alias("parent_load_date"))
    )
    early_children_df = lookup(
        child_df,
        first_loads_df,
        join_key,
        "inner",
        where=col("load_date") < col("parent_load_date"),
    )
    return early_children_df.groupBy(
        col(join_key).alias("parent_id"), "parent_load_date"
    ).agg(
        count("*").alias("waiting_rows"),
        datediff("parent_load_date", F.min("load_date")).alias("max_wait_days"),
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw foreign key values with no parent, suggesting any parent id that differs only in case or padding."""
    source = open_source(spark, data_dir)
    return union_per_foreign_key(
        lambda child, parent: find_orphan_keys(
            source.scan(child), source.scan(parent), parent.id_column
        )
    )


def late_parent_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List parents loaded after rows that reference them, to help choose a grace period for those rows."""
    source = open_source(spark, data_dir)
    return union_per_foreign_key(
        lambda child, parent: find_late_arriving_parents(
            source.scan(child), source.scan(parent), parent.id_column
        )
    )


def unreferenced_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged customers and stores with no staged order, and staged orders and products with no staged line."""
    source = open_source(spark, data_dir)

    def materialize_staged_keys(dataset: Dataset) -> DataFrame:
        key_columns = (dataset.id_column, *(rule.column for rule in dataset.references))
        return materialize(staged(source, dataset).select(*key_columns, "load_date"))

    keys_by_dataset = dict(
        zip(DATASETS, map_concurrently(materialize_staged_keys, DATASETS))
    )

    def find_unreferenced(child: Dataset, parent: Dataset) -> DataFrame:
        join_key = parent.id_column
        unreferenced_df = keys_by_dataset[parent].join(
            keys_by_dataset[child].select(join_key).distinct(), join_key, "left_anti"
        )
        return unreferenced_df.select(
            lit(parent.name).alias("dataset"),
            col(join_key).alias("parent_id"),
            "load_date",
        )

    return union_per_foreign_key(find_unreferenced).drop("relation")
