"""Number the rows of a file scan by their position in the source files.

Spark splits large files into blocks and packs blocks into tasks by size, so scan order matches file
order only within a block. A row's number is therefore the row count of all preceding blocks plus its
position in its own block, which avoids processing an entire file in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from tillworks.operators.joins import broadcast_if_few, lookup
from tillworks.operators.ranking import running_total
from tillworks.scratch import materialize

FILE, BLOCK, PLACE = "_file", "_block", "_place"


def file_name_sql(uri: str) -> str:
    """Return a SQL expression that extracts the URL-decoded file name from a URI, preserving plus signs."""
    return f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B'))"


FILE_NAME_SQL = file_name_sql("_metadata.file_path")


def with_blocks(scan_df: DataFrame) -> DataFrame:
    """Add each row's file path and block offset. Apply directly to a batch or streaming file scan."""
    return scan_df.withColumns(
        {FILE: col("_metadata.file_path"), BLOCK: col("_metadata.file_block_start")}
    )


def materialize_positions(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize unshuffled ``with_blocks`` output with a position counter that is consecutive within each block."""
    return materialize(
        df.withColumn(PLACE, monotonically_increasing_id()), spark, packed=True
    )


def block_sizes(positioned_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each block's row count (``_rows``), first counter value (``_start``) and any extra aggregates."""
    return positioned_df.groupBy(FILE, BLOCK).agg(
        count("*").alias("_rows"), F.min(PLACE).alias("_start"), *extra_aggs
    )


def number_lines(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Prepend a consecutive, 1-based ``line_id`` to ``with_blocks`` output, ordered by file path and position in the file.

    ``line_id`` can change when files are added. ``source_file`` and the 1-based ``record_no`` within it are stable.
    """
    positioned_df = materialize_positions(df, spark)
    blocks_df = running_total(
        block_sizes(positioned_df), [FILE, BLOCK], col("_rows"), "_end"
    )
    offset_adjustment = 1 - col("_rows") - col("_start")
    offsets_df = blocks_df.select(
        FILE,
        BLOCK,
        expr(file_name_sql(FILE)).alias("source_file"),
        (
            F.sum("_rows").over(Window.partitionBy(FILE).orderBy(BLOCK))
            + offset_adjustment
        ).alias("record_no"),
        (col("_end") + offset_adjustment).alias("_shift"),
    )
    return (
        lookup(positioned_df, broadcast_if_few(materialize(offsets_df)), [FILE, BLOCK])
        .select((col(PLACE) + col("_shift")).alias("line_id"), "*")
        .withColumn("record_no", col(PLACE) + col("record_no"))
        .drop(FILE, BLOCK, PLACE, "_shift")
    )
