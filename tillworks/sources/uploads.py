"""Parse uploaded CSV files using each file's own header.

Uploads come from many senders, so column order, line endings and quoting vary between files.
They are read either from ``load_date=`` partitions or from a table with one row per file.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_remove,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    regexp_extract,
    replace,
    sequence,
    size,
    substring_index,
    transform,
    url_decode,
    when,
)

from tillworks.datasets import DATASETS_BY_NAME, DATASETS
from tillworks.functions.csv_text import get_field_by_name, split_fields, split_lines
from tillworks.functions.parsing import parse_column
from tillworks.functions.text import is_filled
from tillworks.operators.frames import spread
from tillworks.operators.joins import lookup
from tillworks.operators.rules import Dataset
from tillworks.scratch import materialize
from tillworks.session import with_settings
from tillworks.sources import folders
from tillworks.sources.positions import (
    BLOCK,
    FILE,
    PLACE,
    block_sizes,
    materialize_positions,
    with_blocks,
)
from tillworks.sources.raw import RAW_LOCAL_FS_OPTIONS, read_table

_DATA_FILE_PATH_PATTERN = (
    rf"\Araw/({'|'.join(DATASETS_BY_NAME)})/load_date=([^/]*)/[^_./][^/]*\z"
)
_FILE_COLUMNS = ("file_path", "dataset", "load_date", "header_line", "header")
_PAGE_LINES = 5000
TEXT_READ_OPTIONS = {
    **RAW_LOCAL_FS_OPTIONS,
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": True,
}
REJECTED_FILE_SCHEMA = (
    "file_path string, dataset string, load_date date, missing_columns array<string>"
)


def small_file_settings(spark: SparkSession) -> dict[str, str | int]:
    """Return Spark settings for scanning many small files. By default, a task reads 32 files and lists only one."""
    return {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }


def filter_data_files(files_df: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Filter to paths matching ``raw/DATASET/load_date=DAY/NAME.csv`` and add ``dataset`` and ``load_date``.

    Excludes hidden and temporary files, names with a different ``suffix``, unknown datasets and invalid dates.
    """
    dataset, load_date = (
        regexp_extract("file_path", _DATA_FILE_PATH_PATTERN, group) for group in (1, 2)
    )
    df = files_df.filter(col("file_path").endswith(suffix)).withColumns(
        {"dataset": dataset, "load_date": load_date}
    )
    return df.withColumn("load_date", parse_column("load_date", "date")).filter(
        isnotnull("load_date")
    )


def _lookup_columns_by_dataset(
    columns_by_dataset: dict[str, tuple[str, ...]],
) -> Column:
    entries = (
        lit(item)
        for dataset, columns in columns_by_dataset.items()
        for item in (dataset, list(columns))
    )
    return create_map(*entries)[col("dataset")]


def get_expected_columns() -> Column:
    """Return the expected column names for each row's dataset, in order."""
    return _lookup_columns_by_dataset(
        {dataset.name: dataset.columns for dataset in DATASETS}
    )


def get_required_columns() -> Column:
    return _lookup_columns_by_dataset(
        {dataset.name: dataset.required for dataset in DATASETS}
    )


def missing_columns() -> Column:
    """Return the required columns missing from the row's header, or all of them if the header is null."""
    required = get_required_columns()
    return coalesce(array_except(required, "header"), required)


def field(name: Column | str) -> Column:
    """Return a record's field by header name, or null if it is missing or empty."""
    return get_field_by_name(name, col("header"), col("fields"))


def map_fields_to_columns(
    dataset: Dataset, reserved_columns: Iterable[str] = ()
) -> list[Column]:
    """Map fields to the dataset's columns. Other fields, except ``reserved_columns``, go into ``extra_columns``."""
    known = lit([*reserved_columns, *dataset.columns])
    extra_names = when(col("header") == known, array()).otherwise(
        array_except(array_compact("header"), known)
    )
    extra_names = array_remove(extra_names, "")
    extra_columns = map_from_arrays(extra_names, transform(extra_names, field))
    return [
        *(field(column).alias(column) for column in dataset.columns),
        extra_columns.alias("extra_columns"),
    ]


def get_scanned_files(lines_df: DataFrame) -> DataFrame:
    """Return the data files with at least one line, even a blank one, in a ``with_blocks`` text scan."""
    return filter_data_files(
        lines_df.select(FILE)
        .distinct()
        .select(_extract_raw_path(col(FILE)).alias("file_path"))
    )


@dataclass(frozen=True)
class Uploads:
    """Data files and their records. Both DataFrames have ``file_path``, ``dataset``, ``load_date`` and the header.

    ``files`` adds a ``records`` count. ``records`` adds ``record_no``, ``line`` and ``fields``.
    Blank lines are skipped. The first non-blank line is the header, and each subsequent line is a record.
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def from_table(
        cls, uploads_df: DataFrame, chunk_size: int = _PAGE_LINES
    ) -> "Uploads":
        """Parse uploads from rows of ``file_path`` and ``content``. ``files`` retains the input columns.

        Each file is split into chunks of ``chunk_size`` lines, so that large files are parsed in parallel.
        """
        split_df = (
            filter_data_files(uploads_df)
            .withColumn("lines", split_lines(col("content")))
            .withColumn("header_line", get("lines", 0))
            .withColumn("header", split_fields(col("header_line")))
        )
        files_df = split_df.withColumn(
            "records", greatest(size("lines") - 1, lit(0)).cast("bigint")
        ).drop("lines")
        start = explode(sequence(lit(0), size("lines"), lit(chunk_size))).alias("start")
        chunks_df = split_df.select("*", start).withColumn(
            "lines", F.slice("lines", col("start") + 1, chunk_size)
        )
        lines_df = spread(chunks_df, "file_path", "start").select(
            "*", posexplode("lines").alias("place", "line")
        )
        record_no = (col("start") + col("place")).alias("record_no")
        return cls(
            files_df, _parse_records(lines_df.select(*_FILE_COLUMNS, record_no, "line"))
        )

    @classmethod
    def from_lines(
        cls, spark: SparkSession, text_df: DataFrame, suffix: str = ".csv"
    ) -> "Uploads":
        """Parse a ``with_blocks`` text scan, which splits large files. Files without a header are omitted."""
        lines_df = materialize_positions(
            text_df.withColumnRenamed("value", "line").filter(is_filled("line")), spark
        )
        running_window = Window.partitionBy(FILE).orderBy(BLOCK)
        blocks_df = block_sizes(
            lines_df, min_by("line", PLACE).alias("_first_line")
        ).withColumns(
            {
                "file_path": _extract_raw_path(col(FILE)),
                "header_line": first("_first_line").over(running_window),
                "_shift": F.sum("_rows").over(running_window)
                - col("_rows")
                - col("_start"),
            }
        )
        blocks_df = materialize(
            filter_data_files(blocks_df, suffix).withColumn(
                "header", split_fields(col("header_line"))
            )
        )
        files_df = blocks_df.groupBy(*_FILE_COLUMNS).agg(
            (F.sum("_rows") - 1).alias("records")
        )
        record_no = (col(PLACE) + col("_shift")).alias("record_no")
        numbered_df = lookup(lines_df, blocks_df, [FILE, BLOCK], "inner").select(
            *_FILE_COLUMNS, record_no, "line"
        )
        return cls(files_df, _parse_records(numbered_df))

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        raw_dir: str,
        datasets: Iterable[Dataset] = DATASETS,
        suffix: str = ".csv",
    ) -> "Uploads":
        """Parse files ending in ``suffix`` from the partitions under ``raw_dir``, decompressing them if needed."""
        partition_dirs = [
            f"{raw_dir}/{folder}"
            for folder in list_load_folders(spark, raw_dir, datasets)
        ]
        reader = with_settings(spark, small_file_settings(spark)).read.options(
            **TEXT_READ_OPTIONS
        )
        return cls.from_lines(
            spark,
            with_blocks(reader.text(partition_dirs, pathGlobFilter=f"*{suffix}")),
            suffix,
        )

    def rows(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's records with columns resolved by name and unknown ones in the ``extra_columns`` map."""
        dataset_df = self.records.filter(col("dataset") == dataset.name)
        return dataset_df.select(
            "file_path", "record_no", "load_date", *map_fields_to_columns(dataset)
        )

    def accepted(self) -> "Uploads":
        """Return only the uploads whose header has every required column."""
        has_required_columns = size(missing_columns()) == 0
        return Uploads(
            self.files.filter(has_required_columns),
            self.records.filter(has_required_columns),
        )


def _parse_records(lines_df: DataFrame) -> DataFrame:
    records_df = lines_df.filter(col("record_no") > 0)
    return records_df.withColumns(
        {
            "record_no": col("record_no").cast("bigint"),
            "fields": split_fields(col("line")),
        }
    )


def _extract_raw_path(uri: Column) -> Column:
    """Extract ``raw/DATASET/FOLDER/NAME`` from a file URI without decoding plus signs as spaces."""
    encoded = replace(substring_index(uri, "/", -3), lit("+"), lit("%2B"))
    return concat(lit("raw/"), url_decode(encoded))


def build_record_schema(dataset: Dataset) -> str:
    """Return the DDL schema of ``Uploads.rows``, excluding ``extra_columns``."""
    columns = (f"`{column}` string" for column in dataset.columns)
    return ", ".join(
        ["file_path string", "record_no bigint", "load_date date", *columns]
    )


def find_rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the files that lack required columns, along with the missing column names."""
    checked_df = files_df.select(
        "file_path", "dataset", "load_date", missing_columns().alias("missing_columns")
    )
    return checked_df.filter(size("missing_columns") > 0)


def list_load_folders(
    spark: SparkSession, raw_dir: str, datasets: Iterable[Dataset]
) -> list[str]:
    """List the datasets' ``load_date=`` partition directories, relative to ``raw_dir``."""
    names = [dataset.name for dataset in datasets]
    return [
        f"{name}/load_date={day}"
        for name in names
        for day in folders.load_dates(spark, f"{raw_dir}/{name}")
    ]


def read_upload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing zone table, which holds each file's ``file_path``, ``uploaded_at`` and ``content``."""
    return read_table(spark, data_dir, "csv_uploads")
