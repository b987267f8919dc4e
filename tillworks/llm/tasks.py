"""Runs vectorised kernels over size-bounded text shards and packs their records into arrays for shuffling.

A corpus has hundreds of n-grams per row. Shuffling them as individual rows would cost far more in row overhead
than in payload, so each shard emits one row of arrays per hash bucket. The bucket count scales with the corpus so
that each bucket fits in task memory.
"""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tillworks
from tillworks.llm.arrays import make_list_array, runs, slice_by_size
from tillworks.scratch import application_scratch_path
from tillworks.sources import folders

SHARD_BYTES = 4 << 20
TEXT_BYTES_PER_BUCKET = 16 << 20
MIN_BUCKETS = 64

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_application_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute tillworks to the executors so they can import it without having it installed."""
    if spark.sparkContext.applicationId in _shipped_application_ids:
        return
    package_dir = Path(tillworks.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = folders.qualify_path(
        spark, f"{application_scratch_path(spark, 'library')}.zip"
    )
    folders.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_application_ids.add(spark.sparkContext.applicationId)


def _configure_session(spark: SparkSession) -> None:
    """Ship the library and limit Arrow batches to one shard, unless the session already sets a limit.

    This avoids buffering many shards in both the JVM and the Python worker.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SHARD_BYTES * 7 // 8)


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_shards(texts: pa.Array) -> Iterator[slice]:
    for shard in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), SHARD_BYTES
    ):
        yield shard
        _release_memory()


def make_text_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF whose ``kernel`` maps a shard of texts, plus any extra columns, to one value per row."""
    _configure_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[shard] for column in columns))
            for shard in iter_shards(columns[0])
        )
        return pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        ).combine_chunks()

    kernel_udf = arrow_udf(apply_kernel, result_type)
    return lambda text_col, *extra_cols: kernel_udf(
        col(text_col).cast("string"), *extra_cols
    )


def map_shards(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each shard of a DataFrame with a ``text`` column, emitting any number of rows."""
    _configure_session(df.sparkSession)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            kernel(batch[shard])
            for batch in batches
            for shard in iter_shards(batch["text"])
        )

    return df.withColumn("text", col("text").cast("string")).mapInArrow(
        apply_kernel, schema
    )


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, plus one byte per row."""
    return df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0


def compute_bucket_count(df: DataFrame) -> int:
    return max(MIN_BUCKETS, count_text_bytes(df) // TEXT_BYTES_PER_BUCKET)


def pack_by_bucket(buckets: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per ``bucket``, with an array column for each field."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_ids, offsets = runs(buckets[order])
    packed = {
        name: make_list_array(offsets, values[order]) for name, values in fields.items()
    }
    return pa.record_batch({"bucket": bucket_ids.astype(np.int32), **packed})


def unpack_fields(packed: pa.Table, *fields: str) -> list[np.ndarray]:
    _release_memory()
    return [pc.list_flatten(packed[field]).to_numpy() for field in fields]
