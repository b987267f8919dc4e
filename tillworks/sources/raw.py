"""Raw layer sources: CSV files partitioned by ``load_date``, or a Parquet extract of the same data.

Both return the same rows: ``line_id``, the CSV columns as strings (empty strings become null), and ``load_date``.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import KW_ONLY, dataclass, field, replace
from datetime import date
from threading import RLock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from pyspark.sql.types import StructField, StructType

from tillworks.datasets import DATASETS, get_parent_datasets
from tillworks.functions.sql import identifier
from tillworks.operators.frames import empty_dataframe, spread, union_all
from tillworks.operators.rules import Dataset
from tillworks.operators.screening import is_large
from tillworks.session import map_concurrently, with_small_tasks
from tillworks.sources import folders
from tillworks.sources.positions import FILE_NAME_SQL, number_lines, with_blocks

# Quotes inside quoted fields are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"header": True, "escape": '"'}
CSV_PARSE_OPTIONS = {
    **CSV_DIALECT,
    # The default is NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # Allocating the default buffer of a million characters takes longer than reading a small file.
    "inputBufferSize": 32_768,
}
# Regex and glob for data files: a case-insensitive .csv extension with an optional compression suffix.
DATA_FILE_PATTERN = r"\.[cC][sS][vV](\.(gz|bz2|deflate|zst))?$"
DATA_FILE_GLOB = "*.[cC][sS][vV]{,.gz,.bz2,.deflate,.zst}"
# Skip checksum lookups: Hadoop's local file system can't build a checksum path for a file name containing a colon.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# Fail the read when a header doesn't match the schema, instead of loading values into the wrong columns.
CSV_READ_OPTIONS = {
    **CSV_PARSE_OPTIONS,
    **RAW_LOCAL_FS_OPTIONS,
    "enforceSchema": False,
    "pathGlobFilter": DATA_FILE_GLOB,
}
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 2_000_000,
    "zlib.compress.level": "BEST_SPEED",
}

# Audit messages for source-level failures.
MISSING_PATH = "Path does not exist"
MISSING_COLUMNS = "Missing required columns: "
EMPTY_SOURCE = "Source file is empty"

POSITION_TYPE = "struct<file: string, line: bigint>"
# The reader adds these columns, so input columns with the same names are renamed to avoid collisions.
_RESERVED_COLUMN_RENAMES = {
    name: f"sent_{name}" for name in ("line_id", "source_file", "record_no")
}


class SourceError(Exception):
    """Raised when a source is missing, lacks a required column, or is empty."""


def require_path(spark: SparkSession, path: str) -> None:
    if not folders.exists(spark, path):
        raise SourceError(f"{MISSING_PATH}: {path}")


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``SourceError`` if a required column is missing. The check is case-sensitive."""
    present = set(df.columns)
    missing = [column for column in required if column not in present]
    if missing:
        raise SourceError(f"{MISSING_COLUMNS}{missing}")
    return df


def raw_schema(dataset: Dataset, numbered: bool, load_date_type: str = "date") -> str:
    """Return the DDL schema for raw rows, with a leading ``line_id`` column if the files are ``numbered``."""
    columns = [f"{identifier(column)} string" for column in dataset.columns]
    return ", ".join(
        [
            *(["line_id bigint"] if numbered else []),
            *columns,
            f"load_date {load_date_type}",
        ]
    )


@dataclass
class RawSource(ABC):
    """Base class for raw data sources, optionally filtered to ``after < load_date <= through``.

    Each dataset's files are listed once, so all jobs in a run see the same files. A ``numbered`` source guarantees
    a ``line_id`` column of unique integers in upload order.
    """

    spark: SparkSession
    root: str
    _: KW_ONLY
    after: date = date.min
    through: date = date.max
    days: frozenset[date] | None = None
    numbered: bool = False
    _scans: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _rows: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _locks: dict[str, RLock] = field(default_factory=dict, init=False, repr=False)

    @abstractmethod
    def location(self, dataset: Dataset) -> str:
        """Return the dataset's path as it appears in audit records."""

    @abstractmethod
    def load_dates(self, *datasets: Dataset) -> list[date]:
        """Return the datasets' distinct load dates in ascending order. At most one per day, so the list is small."""

    @abstractmethod
    def as_csv(self, root: str, datasets: Iterable[Dataset] = DATASETS) -> "CsvFolders":
        """Return a CSV source for the datasets, exporting them to ``root`` if they are in another format."""

    @abstractmethod
    def files(self, dataset: Dataset) -> DataFrame:
        """Return the ``load_date`` and ``source_file`` name of each non-empty data file."""

    @abstractmethod
    def skipped_files(self, dataset: Dataset) -> DataFrame | None:
        """Like ``files``, but for visible non-data files, which aren't read. Return None if there can't be any."""

    @abstractmethod
    def identified(self, dataset: Dataset) -> DataFrame:
        """Return rows with ``source_file`` and ``place``, a per-load sort key that is stable as new files arrive."""

    @abstractmethod
    def _open(self, dataset: Dataset) -> DataFrame:
        """List the dataset's files and return a scan of them."""

    def scan(self, dataset: Dataset) -> DataFrame:
        """Return unvalidated rows with the files' own schema, which may lack ``line_id``."""
        with self._locks.setdefault(dataset.name, RLock()):
            if dataset.name not in self._scans:
                self._scans[dataset.name] = self._open(dataset)
            return self._scans[dataset.name]

    def rows(self, dataset: Dataset) -> DataFrame:
        """Return the memoized result of ``read_anew``."""
        with self._locks.setdefault(dataset.name, RLock()):
            if dataset.name not in self._rows:
                self._rows[dataset.name] = self.read_anew(dataset)
            return self._rows[dataset.name]

    def parents(self, dataset: Dataset) -> dict[str, DataFrame]:
        """Return all raw rows of each parent dataset, keyed by dataset name."""
        parents = get_parent_datasets(dataset)
        scans = map_concurrently(self.scan, parents)
        return {
            parent.name: require_columns(scan, [parent.id_column])
            for parent, scan in zip(parents, scans)
        }

    def newest_load(self, *datasets: Dataset) -> date:
        """Return the latest load date, or today if nothing has been loaded."""
        return max(self.load_dates(*datasets), default=date.today())

    def loaded(self, after: date | None = None, through: date | None = None) -> Self:
        """Return a copy of this source further filtered to ``after < load_date <= through``."""
        return replace(
            self,
            after=max(self.after, after or date.min),
            through=min(self.through, through or date.max),
        )

    def only(self, load_dates: Iterable[date]) -> Self:
        """Return a copy of this source filtered to the given load dates."""
        return replace(self, days=frozenset(load_dates))

    def relisted(self) -> Self:
        """Return a copy of this source that lists its files again to pick up new ones."""
        return replace(self)

    def rows_to_copy(self, dataset: Dataset) -> DataFrame:
        """Return the rows in partitions small enough to sort by load date without spilling."""
        return self.rows(dataset)

    def read_anew(self, dataset: Dataset) -> DataFrame:
        """Read all of the dataset's columns plus ``line_id``. May materialize a copy in the current scratch scope.

        An existing ``line_id`` is kept if it holds unique integers. Otherwise rows are numbered by file and line,
        and ``source_file`` and ``record_no`` are added.
        """
        df = require_columns(self.scan(dataset), dataset.required)
        return _normalize_columns(
            df if self.numbered or _has_unique_line_ids(df) else self._renumbered(df),
            dataset,
        )

    def _renumbered(self, df: DataFrame) -> DataFrame:
        return number_lines(
            with_blocks(df).withColumnsRenamed(_RESERVED_COLUMN_RENAMES), self.spark
        )


def _has_unique_line_ids(df: DataFrame) -> bool:
    if "line_id" not in df.columns:
        return False
    id_counts_df = df.groupBy(col("line_id").try_cast("bigint").alias("number")).count()
    return id_counts_df.filter("number IS NULL OR count > 1").isEmpty()


def _normalize_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    column_exprs = {
        column: expr("string(NULL)")
        for column in dataset.optional
        if column.lower() not in dtypes
    }
    if dtypes["line_id"] != "bigint":
        column_exprs["line_id"] = expr("bigint(line_id)")
    return df.withColumns(column_exprs) if column_exprs else df


def _with_position(df: DataFrame, file_expr: str, line_expr: str) -> DataFrame:
    return df.withColumn(
        "place", expr(f"struct({file_expr} AS file, {line_expr} AS line)")
    )


@dataclass
class CsvFolders(RawSource):
    """Reads plain or compressed ``root/DATASET/load_date=DAY/*.csv`` files, with one shared header per dataset.

    ``multiline`` allows line breaks inside quoted fields, but makes files unsplittable: each is read by one task.
    """

    multiline: bool = False

    def location(self, dataset: Dataset) -> str:
        return f"{self.root.rstrip('/')}/{dataset.name}"

    def load_dates(self, *datasets: Dataset) -> list[date]:
        all_dates = {
            day
            for dataset in datasets
            for day in folders.load_dates(self.spark, self.location(dataset))
        }
        selected_dates = all_dates if self.days is None else all_dates & self.days
        return sorted(day for day in selected_dates if self.after < day <= self.through)

    def as_csv(self, root: str, datasets: Iterable[Dataset] = DATASETS) -> "CsvFolders":
        return self

    def files(self, dataset: Dataset) -> DataFrame:
        return self._listing(dataset).filter(
            col("source_file").rlike(DATA_FILE_PATTERN)
        )

    def skipped_files(self, dataset: Dataset) -> DataFrame:
        return self._listing(dataset).filter(
            ~col("source_file").rlike(DATA_FILE_PATTERN)
        )

    def identified(self, dataset: Dataset) -> DataFrame:
        if not self.load_dates(dataset):
            return empty_dataframe(
                self.spark,
                f"{raw_schema(dataset, numbered=True)}, source_file string, place {POSITION_TYPE}",
            )
        df = require_columns(self.scan(dataset), dataset.required)
        if self.numbered:
            return _with_position(
                _normalize_columns(
                    df.withColumn("source_file", expr(FILE_NAME_SQL)), dataset
                ),
                "''",
                "line_id",
            )
        return _with_position(
            _normalize_columns(self._renumbered(df), dataset),
            "source_file",
            "record_no",
        )

    def _folders(self, dataset: Dataset) -> list[str]:
        return [
            f"{self.location(dataset)}/load_date={day}"
            for day in self.load_dates(dataset)
        ]

    def _listing(self, dataset: Dataset) -> DataFrame:
        if not (partition_dirs := self._folders(dataset)):
            return empty_dataframe(self.spark, "load_date date, source_file string")
        df = self.spark.read.load(
            partition_dirs,
            "binaryFile",
            **RAW_LOCAL_FS_OPTIONS,
            basePath=self.location(dataset),
        )
        # File contents aren't read, so a single task can handle many files.
        return df.selectExpr("load_date", f"{FILE_NAME_SQL} AS source_file").coalesce(
            len(partition_dirs) // 100 + 1
        )

    def _open(self, dataset: Dataset) -> DataFrame:
        path = self.location(dataset)
        require_path(self.spark, path)
        partition_dirs = self._folders(dataset)
        if not partition_dirs:
            return empty_dataframe(self.spark, raw_schema(dataset, numbered=True))
        header_fields = self._header(partition_dirs)
        if not header_fields:
            return empty_dataframe(self.spark, "load_date date")
        reader = self.spark.read.options(
            **CSV_READ_OPTIONS, basePath=path, multiLine=self.multiline
        )
        return reader.csv(partition_dirs, StructType(header_fields))

    def _header(self, partition_dirs: list[str]) -> list[StructField]:
        """Return string fields from the first file with a header. Spark's own inference would list all files twice."""
        for partition_dir in partition_dirs:
            for path in folders.iter_non_empty_files(
                self.spark, partition_dir, DATA_FILE_PATTERN
            ):
                if (
                    fields := self.spark.read.options(**CSV_READ_OPTIONS)
                    .csv(folders.escape_glob(path))
                    .schema.fields
                ):
                    return fields
        return []


@dataclass
class ParquetExtract(RawSource):
    """Reads ``root/raw_DATASET.parquet``, a single table containing all loads of a dataset.

    Extracts are immutable, so filtered copies of this source share its ``tables`` cache.
    Each load is treated as a single unnamed file.
    """

    numbered: bool = field(default=True, kw_only=True)
    tables: dict[str, DataFrame] = field(default_factory=dict, kw_only=True, repr=False)

    def location(self, dataset: Dataset) -> str:
        return table_location(self.root, f"raw_{dataset.name}")

    def load_dates(self, *datasets: Dataset) -> list[date]:
        dates_df = union_all(
            df.select("load_date") for df in map_concurrently(self.scan, datasets)
        ).distinct()
        return sorted(row.load_date for row in dates_df.collect())

    def as_csv(self, root: str, datasets: Iterable[Dataset] = DATASETS) -> CsvFolders:
        csv_source = CsvFolders(self.spark, root, multiline=True, numbered=True)

        def export_dataset(dataset: Dataset) -> None:
            write_load_folders(self.rows_to_copy(dataset), csv_source.location(dataset))
            csv_source.scan(dataset)

        map_concurrently(export_dataset, datasets)
        return csv_source

    def rows_to_copy(self, dataset: Dataset) -> DataFrame:
        df = self.rows(dataset)
        return (
            replace(self, spark=with_small_tasks(self.spark), tables={}).rows(dataset)
            if is_large(df)
            else df
        )

    def files(self, dataset: Dataset) -> DataFrame:
        return self.identified(dataset).select("load_date", "source_file").distinct()

    def skipped_files(self, dataset: Dataset) -> None:
        return None

    def identified(self, dataset: Dataset) -> DataFrame:
        return _with_position(
            self.rows(dataset).withColumn("source_file", lit("")), "''", "line_id"
        )

    def _open(self, dataset: Dataset) -> DataFrame:
        if dataset.name not in self.tables:
            self.tables[dataset.name] = _empty_text_as_null(
                read_table(self.spark, self.root, f"raw_{dataset.name}")
            )
        df = self.tables[dataset.name]
        if self.days is not None:
            df = df.filter(
                col("load_date").isin([day.isoformat() for day in self.days])
            )
        if (self.after, self.through) == (date.min, date.max):
            return df
        return df.filter(
            f"load_date > DATE '{self.after}' AND load_date <= DATE '{self.through}'"
        )


def _empty_text_as_null(df: DataFrame) -> DataFrame:
    is_string = {identifier(name): dtype == "string" for name, dtype in df.dtypes}
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if is_str else name
            for name, is_str in is_string.items()
        )
    )


def raw_area(spark: SparkSession, data_dir: str) -> str | None:
    """Return the ``raw`` directory under ``data_dir``, or None if there is none, which indicates an extract."""
    raw_dir = f"{data_dir.rstrip('/')}/raw"
    return raw_dir if folders.exists(spark, raw_dir) else None


def open_source(spark: SparkSession, data_dir: str) -> RawSource:
    """Return a CSV source if ``data_dir`` has a ``raw`` directory, otherwise a Parquet extract source."""
    raw_dir = raw_area(spark, data_dir)
    return CsvFolders(spark, raw_dir) if raw_dir else ParquetExtract(spark, data_dir)


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``data_dir/NAME.parquet``."""
    path = table_location(data_dir, name)
    require_path(spark, path)
    return spark.read.parquet(path)


def write_load_folders(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Append scanned rows as CSV partitioned by ``load_date``, preserving each load's read parallelism.

    Only small tables, which have too few input partitions, are first repartitioned across the cores.
    """
    output_df = df if is_large(df) else spread(df, "load_date", spark_partition_id())
    output_df.write.partitionBy("load_date").options(**CSV_WRITE_OPTIONS).csv(
        path, "append", compression
    )
