"""Detects benchmark text in a training corpus using suffix arrays, and removes contaminated documents.

Each task builds a suffix array for one shard of documents at a time and binary-searches it for the suffixes of all
benchmark items. The corpus is never shuffled. Words are runs of ASCII letters, digits and non-ASCII characters,
with A to Z lower-cased.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    desc,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillworks.llm.arrays import make_list_array, make_struct_array
from tillworks.llm.suffix_array import SuffixArray
from tillworks.llm.tables import read_table
from tillworks.llm.tasks import count_text_bytes, make_text_udf
from tillworks.llm.words import NON_ALPHANUMERIC, Words
from tillworks.operators.ranking import first_row_per_group
from tillworks.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
BENCHMARK_BLOCK_BYTES = 8 << 20
_MATCHES_SCHEMA = "struct<n_words: long, matches: array<struct<start: long, length: long, item_id: string, item_start: long>>>"


def _find_matches(block: Broadcast, window: int, texts: pa.Array) -> pa.Array:
    item_ids, item_words = block.value
    corpus_words = Words.split(texts, NON_ALPHANUMERIC)
    raw_matches = SuffixArray(corpus_words).maximal_matches(item_words, window)
    matches = make_struct_array(
        start=raw_matches["start"],
        length=raw_matches["length"],
        item_id=item_ids.take(raw_matches["test"]),
        item_start=raw_matches["test_start"],
    )
    offsets = np.searchsorted(raw_matches["text"], np.arange(len(texts) + 1))
    return make_struct_array(
        n_words=corpus_words.counts, matches=make_list_array(offsets, matches)
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. The matches must be sorted by start position."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.start + match.length)
        return struct(
            (acc.words + end - greatest(acc.end, match.start)).alias("words"),
            end.alias("end"),
        )

    return aggregate(matches, expr("struct(0L AS words, 0L AS end)"), merge_match).words


def _judge(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    threshold_percent: int,
    block_bytes: int,
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its matches, word counts and contamination flag."""
    spark = docs.sparkSession
    items = (
        benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
        .fillna("")
        .distinct()
    )
    num_blocks = count_text_bytes(items) // block_bytes + 1
    annotated = docs.select(struct("*").alias("doc"), array().alias("matches"))
    for block_index in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_index
        ).toArrow()
        item_ids, texts = (column.combine_chunks() for column in block.columns)
        broadcast_block = spark.sparkContext.broadcast(
            (item_ids, Words.split(texts, NON_ALPHANUMERIC))
        )
        block_result = make_text_udf(
            spark, partial(_find_matches, broadcast_block, window), _MATCHES_SCHEMA
        )("doc.text")
        matches = sort_array(concat("matches", block_result.matches))
        annotated = annotated.select(
            "doc", block_result.n_words.alias("n_words"), matches.alias("matches")
        )
        if block_index < num_blocks - 1:
            annotated = materialize(annotated)
    n_hit = col("n_hit")
    annotated = annotated.withColumn("n_hit", _count_covered_words(col("matches")))
    return annotated.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= threshold_percent * col("n_words")),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, verbatim ``matches``, ``n_hit`` and ``contaminated`` for every input row.

    Matches are maximal and span at least ``window`` words, or the whole of a shorter item. Each has a ``start`` and
    ``length`` in document words, an ``item_id`` and an ``item_start``. ``n_hit`` counts the words covered by any
    match; a document is contaminated if they make up at least ``threshold_percent`` of its words.

    Texts and items that are null or have no words match nothing. A null item id becomes an empty string, items are
    deduplicated, and duplicate documents are scored separately. A benchmark larger than ``block_bytes`` is broadcast
    in blocks of about that size, with one pass over the corpus per block.
    """
    annotated = _judge(
        docs.select("doc_id", "text"), benchmark, window, threshold_percent, block_bytes
    )
    return annotated.select("doc.doc_id", "n_words", "matches", "n_hit", "contaminated")


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return the rows that ``find_contamination`` doesn't flag, with all columns unchanged."""
    return (
        _judge(docs, benchmark, window, threshold_percent, BENCHMARK_BLOCK_BYTES)
        .filter("NOT contaminated")
        .select("doc.*")
    )


def find_longest_matches(contamination: DataFrame) -> DataFrame:
    """Return each matched item's longest match across all shards, breaking ties by document id, then position."""
    matches = contamination.select("doc_id", inline("matches"))
    return first_row_per_group(
        matches, ["item_id"], [desc("length"), "doc_id", "start", "item_start"]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a SHA-256 digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(array_distinct("matches.item_id"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )
