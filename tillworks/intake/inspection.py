"""Validate and profile uploaded files before any of their rows are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    sha2,
    size,
    struct,
    when,
)

from tillworks.functions.parsing import parse_column
from tillworks.functions.text import is_filled
from tillworks.lake import Lake
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.scratch import materialize
from tillworks.sources.landing import open_uploads
from tillworks.sources.partitions import overwrite_partitions
from tillworks.sources.uploads import (
    Uploads,
    get_expected_columns,
    field,
    missing_columns,
    read_upload_table,
)

# Candidate types for inference, narrowest first, mapped to their count columns.
_TYPE_COUNT_COLUMNS = {"int": "integers", "double": "numbers", "date": "dates"}
_TYPE_THRESHOLD_PERCENT = 90


def validate_headers(uploads: Uploads) -> DataFrame:
    """Return each file's missing columns, extra columns and verdict. Extra columns alone don't fail validation."""
    expected_cols = get_expected_columns()
    extra_cols = F.filter(
        "header", lambda name: (name != "") & ~array_contains(expected_cols, name)
    )
    verdict = (
        when(size("missing_columns") > 0, "missing columns")
        .when(col("records") == 0, "empty")
        .when(
            array_intersect("header", expected_cols)
            != array_intersect(expected_cols, "header"),
            "reordered",
        )
        .otherwise("ok")
    )
    return uploads.files.withColumn("missing_columns", missing_columns()).select(
        "file_path",
        "dataset",
        "missing_columns",
        coalesce(extra_cols, array()).alias("extra_columns"),
        "records",
        verdict.alias("verdict"),
    )


def write_malformed_lines(lake: Lake, uploads: Uploads) -> DataFrame:
    """Quarantine repeated headers and records with the wrong field count, partitioned by dataset and load date."""
    header_field_count = size("header")
    record_field_count = size("fields")
    rejection_reason = (
        when(col("line") == col("header_line"), "repeated header")
        .when(record_field_count < header_field_count, "too few fields")
        .when(record_field_count > header_field_count, "too many fields")
    )
    lines_df = uploads.records.select(
        "file_path",
        "record_no",
        rejection_reason.alias("problem"),
        header_field_count.alias("header_fields"),
        record_field_count.alias("record_fields"),
        col("line").alias("raw_line"),
        "dataset",
        "load_date",
    )
    malformed_df = lines_df.filter(col("problem").isNotNull())
    return overwrite_partitions(
        malformed_df, lake.path("rejected", "malformed_lines"), "dataset", "load_date"
    )


def find_duplicate_files(uploads: Uploads) -> DataFrame:
    """Find files in an upload table that duplicate an earlier file in the same dataset. Shuffles digests, not content."""
    sort_key = struct("load_date", "file_path")
    digest = sha2("content", 256).alias("digest")
    non_empty_df = uploads.files.filter(col("records") > 0)
    files_df = materialize(
        non_empty_df.select("file_path", "dataset", "load_date", "records", digest)
    )
    originals_df = files_df.groupBy("dataset", "digest").agg(
        F.min(sort_key).alias("original")
    )
    return lookup(
        files_df,
        originals_df,
        ["dataset", "digest"],
        "inner",
        where=sort_key > col("original"),
    ).select(
        "file_path",
        "dataset",
        col("original.file_path").alias("original_path"),
        "records",
        datediff("load_date", "original.load_date").alias("days_apart"),
    )


def profile_column_types(uploads: Uploads) -> DataFrame:
    """For each dataset and column, count the values that parse as each type and infer the column type."""
    column_name = explode(array_except("header", lit([""]))).alias("column_name")
    values_df = uploads.records.select("*", column_name).select(
        "dataset", "column_name", field(col("column_name")).alias("value")
    )
    headers_df = uploads.files.select("dataset", column_name, "file_path")
    counts_df = (
        union_all([values_df, headers_df])
        .groupBy("dataset", "column_name")
        .agg(
            count("file_path").alias("files"),
            count_if(is_filled("value")).alias("filled"),
            *(
                count(parse_column("value", data_type)).alias(count_col)
                for data_type, count_col in _TYPE_COUNT_COLUMNS.items()
            ),
        )
    )
    non_blank_count = col("filled")
    candidate_types = [
        when(
            (non_blank_count > 0)
            & (col(count_col) * 100 >= non_blank_count * _TYPE_THRESHOLD_PERCENT),
            data_type,
        )
        for data_type, count_col in _TYPE_COUNT_COLUMNS.items()
    ]
    return counts_df.withColumn(
        "inferred_type", coalesce(*candidate_types, lit("string"))
    )


def check_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded file with its verdict: missing columns, empty, reordered or ok."""
    return validate_headers(open_uploads(spark, data_dir))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine repeated headers and lines with the wrong field count, and return their file, position and text."""
    return write_malformed_lines(
        Lake.temporary(spark), open_uploads(spark, data_dir)
    ).drop("dataset", "load_date")


def find_repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate uploads, each with its original file and the number of days between their loads."""
    return find_duplicate_files(Uploads.from_table(read_upload_table(spark, data_dir)))


def crawl_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's uploaded columns and infer the type that matches at least 90% of non-blank values."""
    return profile_column_types(open_uploads(spark, data_dir))
