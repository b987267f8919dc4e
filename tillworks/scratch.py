"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Everything here is on storage that all executors reach, so losing one loses no data.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources import folders

# Use the fastest Zstandard level, which still compresses ids much better than Snappy.
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    with _lock:
        root = _shared_root(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = folders.make_temp_folder(
                spark, root, "tillworks"
            )
        return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else on application exit."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up on application exit, regardless of any active scope."""
    return f"{_application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it doesn't accumulate in long-running jobs."""
    with folders.temporary(spark, _application_folder(spark), "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, packed: bool = False
) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read them back, by default in the DataFrame's own session.

    This truncates the lineage, freezes nondeterministic values, and gives the planner accurate
    size statistics. ``packed`` enables Zstandard compression, which saves space but is slightly slower.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "rows")
    # Dictionary encoding dominates the write time, and these files are read only once or twice.
    rows.write.options(**(PARQUET_WRITE_OPTIONS if packed else {})).option(
        "parquet.enable.dictionary", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
