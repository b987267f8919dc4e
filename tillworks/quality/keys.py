"""Duplicate business key analysis: exact duplicates, conflicting versions and blocked corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    struct,
    when,
)

from tillworks.datasets import union_per_dataset
from tillworks.functions.text import is_filled
from tillworks.operators.joins import lookup
from tillworks.operators.rules import ARRIVAL_COLUMNS, Dataset
from tillworks.operators.validation import REASON_COLUMN, check_fields
from tillworks.sources.raw import open_source


def _aggregate_duplicate_ids(
    df: DataFrame, dataset: Dataset, *aggregates: Column
) -> DataFrame:
    """Aggregate rows by duplicate ID. Most IDs are unique, so a cheap count filters them out first."""
    key = dataset.id_column
    duplicate_ids_df = (
        df.filter(is_filled(key))
        .groupBy(key)
        .count()
        .filter(col("count") > 1)
        .select(key)
    )
    return (
        lookup(df, duplicate_ids_df, key, "left_semi")
        .groupBy(col(key).alias("business_id"))
        .agg(*aggregates)
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has more than one distinct value in the column, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)


def find_key_conflicts(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the row, load and distinct version counts for each duplicate ID, and the columns that differ."""
    attributes = [column for column in dataset.columns if column != dataset.id_column]
    differing_columns = array_compact(
        array(*(when(_has_multiple_values(column), column) for column in attributes))
    )
    return _aggregate_duplicate_ids(
        df,
        dataset,
        count("*").alias("copies"),
        count_distinct("load_date").alias("loads"),
        count_distinct(struct(*attributes)).alias("versions"),
        differing_columns.alias("differing_columns"),
        F.min(struct(*ARRIVAL_COLUMNS))["line_id"].alias("first_line_id"),
    )


def find_blocked_corrections(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return IDs whose first row fails a field rule while a later row passes all field rules."""
    reason = col(REASON_COLUMN)
    duplicates_df = _aggregate_duplicate_ids(
        check_fields(df, dataset),
        dataset,
        F.min(struct(*ARRIVAL_COLUMNS, reason.alias("fault"))).alias("first"),
        F.min(when(reason.isNull(), struct(*ARRIVAL_COLUMNS))).alias("clean"),
    )
    return duplicates_df.filter(
        col("first.fault").isNotNull() & col("clean").isNotNull()
    ).select(
        "business_id",
        col("first.line_id").alias("first_line_id"),
        col("first.fault").alias("first_reason"),
        col("clean.line_id").alias("clean_line_id"),
        col("clean.load_date").alias("clean_load_date"),
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate IDs of every dataset. One version means exact duplicates; more indicate a conflict."""
    source = open_source(spark, data_dir)
    return union_per_dataset(
        lambda dataset: find_key_conflicts(source.rows(dataset), dataset)
    )


def lost_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs that never reach staging because their correction is rejected as a duplicate of an invalid first row."""
    source = open_source(spark, data_dir)
    return union_per_dataset(
        lambda dataset: find_blocked_corrections(source.rows(dataset), dataset)
    )
