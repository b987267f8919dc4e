"""Idempotent Parquet writes: a rerun overwrites only its own output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillworks.operators.frames import empty_dataframe
from tillworks.scratch import PARQUET_WRITE_OPTIONS
from tillworks.sources import folders

_MIN_SLOTS = 64


def read_folder(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet data under ``folder``, or return an empty DataFrame if the folder doesn't exist."""
    return (
        spark.read.schema(schema).parquet(folder)
        if folders.exists(spark, folder)
        else empty_dataframe(spark, schema)
    )


def overwrite_folder(
    df: DataFrame, folder: str, *partition_by: str, gather: bool = True
) -> DataFrame:
    """Overwrite the entire folder with ``df`` and read it back.

    With ``gather=False`` the pre-write shuffle is skipped, so each task writes a file to every partition it has rows for.
    """
    _overwrite_writer(df, partition_by, "static", gather).parquet(folder)
    return read_folder(df.sparkSession, folder, df.schema)


def overwrite_partitions(
    df: DataFrame, folder: str, *partition_by: str, gather: bool = True
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite) and read back the whole folder."""
    _overwrite_writer(df, partition_by, "dynamic", gather).parquet(folder)
    return read_folder(df.sparkSession, folder, df.schema)


def by_partition(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance ``df`` so that small partitions are written as one file each and large ones are split across tasks."""
    # With too few shuffle partitions, several months would hash to one while others stay empty. AQE coalesces small ones.
    num_partitions = max(
        _MIN_SLOTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.hint("rebalance", num_partitions, *partition_by)


def _overwrite_writer(
    df: DataFrame, partition_by: Sequence[str], overwrite_mode: str, gather: bool
) -> DataFrameWriter:
    output_df = by_partition(df, *partition_by) if partition_by and gather else df
    writer = output_df.write.partitionBy(*partition_by) if partition_by else df.write
    # Ids rarely repeat within a file, so they compress better without dictionary encoding.
    id_encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name in df.columns
        if name.endswith("_id")
    }
    return writer.mode("overwrite").options(
        **PARQUET_WRITE_OPTIONS,
        **id_encoding_options,
        partitionOverwriteMode=overwrite_mode,
    )
