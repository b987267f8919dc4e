"""Helpers for reading corpus tables and joining small result sets back to their large rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, struct, to_json

from tillworks.operators import bloom
from tillworks.operators.joins import broadcast_if_few, lookup
from tillworks.operators.ranking import first_row_per_group
from tillworks.scratch import materialize, scratch_path, scratch_scope

BROADCAST_BYTES = 32 << 20
# A Bloom filter sized for this many keys takes 30 MB as a table. Extra keys only raise the false positive rate.
SCREEN_KEYS = 12_000_000
_ROW_OVERHEAD_BYTES = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop null ids and deduplicate by ``key``, keeping the row with the greatest ``content`` value.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    duplicate_keys_df = rows.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys_df.isEmpty():
        return rows
    duplicate_keys_df = broadcast_if_few(materialize(duplicate_keys_df))
    duplicates_df = rows.join(duplicate_keys_df, key, "left_semi").select(
        struct("*").alias("row")
    )
    deduped_df = first_row_per_group(
        duplicates_df, [f"row.{key}"], [desc(f"row.{content}"), to_json("row")]
    )
    return rows.join(duplicate_keys_df, key, "left_anti").unionByName(
        deduped_df.select("row.*")
    )


def _fits_broadcast_limit(stored: DataFrame, row_bytes: Column | int) -> bool:
    return (
        stored.agg(F.sum(lit(_ROW_OVERHEAD_BYTES) + row_bytes)).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(stored: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is at most ``BROADCAST_BYTES``."""
    return broadcast(stored) if _fits_broadcast_limit(stored, row_bytes) else stored


def join_findings(
    rows: DataFrame,
    findings: DataFrame,
    key: str,
    how: str,
    row_bytes: Column | int = 0,
) -> DataFrame:
    """Join large rows to materialized findings using an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    Findings up to ``BROADCAST_BYTES`` are broadcast. Otherwise a size-bounded Bloom filter is broadcast, and only
    rows that pass it are shuffled. Both strategies give the same result, with the columns of ``rows`` first.
    """
    keyed_df = rows.select(
        col(key).cast(findings.schema[key].dataType), struct("*").alias("row")
    )
    if _fits_broadcast_limit(findings, row_bytes):
        joined_df = keyed_df.join(broadcast(findings), key, how)
    else:
        bloom_filter = broadcast(
            materialize(
                bloom.build_bloom_filter(
                    findings, key, min(findings.count(), SCREEN_KEYS)
                )
            )
        )
        joined_df = lookup(
            bloom.possibly_present(keyed_df, key, bloom_filter), findings, key, how
        )
        if how in ("left", "left_anti"):
            joined_df = joined_df.unionByName(
                bloom.surely_absent(keyed_df, key, bloom_filter),
                allowMissingColumns=True,
            )
    return joined_df.select("row.*", *joined_df.columns[2:])


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
