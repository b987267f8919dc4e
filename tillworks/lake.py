"""The directory layout of a data lake and the catalog tables registered on top of it."""

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import identifier, literal
from tillworks.operators.screening import is_large
from tillworks.scratch import scratch_path
from tillworks.sources import folders
from tillworks.sources.partitions import overwrite_folder


@dataclass(frozen=True)
class ValidationOutputs:
    """The three output paths of a dataset's validation run."""

    staging: str
    rejected: str
    audit: str


@dataclass(frozen=True)
class Table:
    """A Parquet table that is fully replaced on each write. Partitioned tables must declare ``columns``.

    Its folder has two blue-green slots. Data is written to the inactive slot, then a version marker switches readers to it.
    """

    name: str
    folder: str
    _: KW_ONLY
    columns: str | None = None
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Lake:
    """A data lake root with ``raw``, ``staging``, ``rejected``, ``audit``, ``dim`` and ``fact`` layers."""

    spark: SparkSession
    root: str
    database: str = "retail"

    def __post_init__(self):
        # The catalog would resolve a relative path against its own directory, not the working directory.
        object.__setattr__(self, "root", folders.qualify_path(self.spark, self.root))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in scratch space with its own database, for trial runs."""
        return cls(spark, scratch_path(spark, "lake"), f"retail_{uuid4().hex[:12]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def area(self, name: str) -> "Lake":
        """Return a lake rooted at a subdirectory, to isolate a job's output from that of full runs."""
        return replace(self, root=self.path(name))

    @property
    def raw(self) -> str:
        return self.path("raw")

    def outputs(self, dataset: str, folder: str) -> ValidationOutputs:
        return ValidationOutputs(
            *(
                self.path(layer, dataset, folder)
                for layer in ("staging", "rejected", "audit")
            )
        )

    def run_outputs(self, dataset: str, run_date: date) -> ValidationOutputs:
        """Return a run's output paths, named ``run_date=`` to avoid shadowing the ``load_date`` column."""
        return self.outputs(dataset, f"run_date={run_date}")

    def table_name(self, name: str) -> str:
        """Return the qualified table name, creating the database if needed."""
        return f"{self._created_database()}.{identifier(name)}"

    def sql(self, statement: str) -> DataFrame:
        """Make this lake's database the session's current one, and run SQL that uses unqualified table names."""
        self.spark.sql(f"USE {self._created_database()}")
        return self.spark.sql(statement)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{identifier(self.database)}.{identifier(name)}")

    def save_table(self, table: Table, df: DataFrame) -> DataFrame:
        """Create or replace a table. On failure, the table keeps its previous data."""
        written_df = self.draft(table, df)
        self.publish(table)
        return written_df

    def draft(self, table: Table, df: DataFrame) -> DataFrame:
        """Write the table's next version and read it back. Other readers can't see it until ``publish``."""
        folder = self._slot(table, self._version(table) + 1)
        # Repartitioning a large table's wide rows would shuffle as much data as all the joins that produce them.
        should_repartition = bool(table.partition_by) and not is_large(df)
        return overwrite_folder(
            df, folder, *table.partition_by, gather=should_repartition
        ).select(*df.columns)

    def publish(self, table: Table) -> None:
        folders.make_folder(
            self.spark,
            self.path(
                table.folder, "_published", f"version={self._version(table) + 1}"
            ),
        )
        self.attach(table)

    def published_folder(self, table: Table) -> str:
        return self._slot(table, self._version(table))

    def attach(self, table: Table) -> bool:
        """Register the table in this session's catalog, if it has ever been published."""
        if version := self._version(table):
            self.declare_table(
                table.name,
                self._slot(table, version),
                table.columns,
                table.partition_by,
            )
        return version > 0

    def declare_table(
        self,
        name: str,
        location: str,
        columns: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Register an external table over existing Parquet files. Columns missing from the files read as null."""
        table = self.table_name(name)
        definition = f"{f'({columns})' if columns else ''} USING parquet LOCATION {literal(location)}"
        if partition_by:
            # Each partition has its own location, so register them all on a staging table and then swap it in.
            staging_table = self.table_name(f"{name}_next")
            statements = [
                f"DROP TABLE IF EXISTS {staging_table}",
                f"CREATE TABLE {staging_table} {definition} PARTITIONED BY ({', '.join(partition_by)})",
                f"ALTER TABLE {staging_table} RECOVER PARTITIONS",
                f"DROP TABLE IF EXISTS {table}",
                f"ALTER TABLE {staging_table} RENAME TO {table}",
            ]
        else:
            statements = [
                f"CREATE TABLE IF NOT EXISTS {table} {definition}",
                f"ALTER TABLE {table} SET LOCATION {literal(location)}",
            ]
        for statement in statements:
            self.spark.sql(statement)
        return self.table(name)

    def _version(self, table: Table) -> int:
        return max(
            map(
                int,
                folders.labels(
                    self.spark, self.path(table.folder, "_published"), "version"
                ),
            ),
            default=0,
        )

    def _slot(self, table: Table, version: int) -> str:
        return self.path(table.folder, f"slot-{version % 2}")

    def _created_database(self) -> str:
        database = identifier(self.database)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(self.path('catalog'))}"
        )
        return database
