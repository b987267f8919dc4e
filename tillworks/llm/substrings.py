"""Substring deduplication: removes repeated passages using seed-and-extend matching.

1. Seed: winnowing (Schleimer et al., 2003) selects the minimum-hash k-gram of each window as its anchor. Identical
   windows select identical anchors, so joining documents on anchors (a twelfth of all positions) misses no repeats.
2. Extend: each occurrence of a shared anchor is extended left and right to every full window that it anchors.
   Occurrences with equal extensions match over a whole window. Extensions are grouped by their 64-bit hash instead
   of being compared pairwise, so the cost is linear in the number of occurrences of a passage.
3. Merge: adjacent or overlapping matches are merged into maximal repeats.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
    zip_with,
)

from tillworks.llm.arrays import (
    sizes_to_offsets,
    factorize,
    make_list_array,
    splitmix64,
    run_start_mask,
    runs,
    make_struct_array,
)
from tillworks.llm.tables import (
    join_findings,
    materialize_and_clean_up,
    deduplicate_by_id,
    read_table,
)
from tillworks.llm.tasks import (
    compute_bucket_count,
    map_shards,
    pack_by_bucket,
    make_text_udf,
    unpack_fields,
)
from tillworks.llm.words import Words, from_utf8_buffer, to_utf8_buffer, window_hashes
from tillworks.scratch import materialize

WINDOW_WORDS = 35
SEED_WORDS = 12
_POSITION_MASK = (1 << 32) - 1
_OCCURRENCES_SCHEMA = "bucket int, key array<long>, doc_id array<long>, position array<int>, repeated array<boolean>"


def _winnow(
    words: Words, window: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window starts, their anchor positions and all k-gram hashes. Ties select the leftmost k-gram."""
    kgram_hashes = window_hashes(words.hashes, seed)
    rolling_min = (kgram_hashes & ~_POSITION_MASK) | np.arange(len(kgram_hashes))
    covered = 1
    kgrams_per_window = window - seed + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    starts = words.window_starts(window)
    return starts, rolling_min[starts] & _POSITION_MASK, kgram_hashes


def _get_anchor_keys(
    window: int, seed: int, words: Words, _: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    _, anchors, kgram_hashes = _winnow(words, window, seed)
    anchors = anchors[run_start_mask(anchors)]
    return anchors, kgram_hashes[anchors]


def _get_window_keys(
    window: int, seed: int, words: Words, shard: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    starts, anchors, _ = _winnow(words, window, seed)
    seed_positions = shard["positions"]
    is_shared = np.zeros(len(words.tokens), bool)
    is_shared[
        np.repeat(words.bounds[:-1], pc.list_value_length(seed_positions))
        + seed_positions.flatten().to_numpy()
    ] = True
    starts = starts[is_shared[anchors]]
    return starts, window_hashes(words.hashes, window)[starts]


def _partition_occurrences(
    keyed_positions: Callable, buckets: int, shard: pa.RecordBatch
) -> pa.RecordBatch:
    """Bucket each key's first occurrence in the shard by key. Later ones are known duplicates and can use any bucket."""
    words = Words.split(shard["text"], lower=False)
    positions, keys = keyed_positions(words, shard)
    text_indices, word_offsets = words.locate(positions)
    doc_ids, (codes, _) = shard["doc_id"].to_numpy()[text_indices], factorize(keys)
    is_first = run_start_mask(np.maximum.accumulate(codes))
    return pack_by_bucket(
        np.where(is_first, keys, splitmix64(doc_ids)) % buckets,
        key=np.where(is_first, keys, 0),
        doc_id=doc_ids,
        position=word_offsets.astype(np.int32),
        repeated=np.bincount(codes)[codes] > 1,
    )


def _find_duplicate_positions(bucket: pa.Table) -> pa.Table:
    keys, doc_ids, positions, is_repeated = unpack_fields(
        bucket, "key", "doc_id", "position", "repeated"
    )
    codes, _ = factorize(keys)
    duplicate_indices = np.flatnonzero(is_repeated | (np.bincount(codes)[codes] > 1))
    duplicate_indices = duplicate_indices[
        np.argsort(doc_ids[duplicate_indices], kind="stable")
    ]
    unique_doc_ids, offsets = runs(doc_ids[duplicate_indices])
    return pa.table(
        {
            "doc_id": unique_doc_ids,
            "positions": make_list_array(offsets, positions[duplicate_indices]),
        }
    )


def _join_on_keys(
    docs: DataFrame, keyed_positions: Callable, buckets: int
) -> DataFrame:
    """Return each document's sorted ``positions`` whose key occurs more than once in the corpus."""
    # The first occurrence depends on row order, so sort to keep the output deterministic across task retries.
    occurrences_df = map_shards(
        docs.sortWithinPartitions("doc_id"),
        partial(_partition_occurrences, keyed_positions, buckets),
        _OCCURRENCES_SCHEMA,
    )
    duplicates_df = occurrences_df.groupBy("bucket").applyInArrow(
        _find_duplicate_positions, "doc_id long, positions array<int>"
    )
    return duplicates_df.groupBy("doc_id").agg(
        sort_array(flatten(collect_list("positions"))).alias("positions")
    )


def _find_maximal_repeats(docs: DataFrame, window: int, seed: int) -> DataFrame:
    buckets = compute_bucket_count(docs)
    seeds_df = materialize(
        _join_on_keys(docs, partial(_get_anchor_keys, window, seed), buckets)
    )
    candidates_df = join_findings(
        docs, seeds_df, "doc_id", "inner", 4 * size("positions")
    )
    matches_df = _join_on_keys(
        candidates_df, partial(_get_window_keys, window, seed), buckets
    )

    def get_boundary_positions(direction: int):
        return F.filter(
            "positions",
            lambda position, index: ~(
                F.abs(get("positions", index + direction) - position) <= window
            ).eqNullSafe(True),
        )

    repeats = zip_with(
        get_boundary_positions(-1),
        get_boundary_positions(1),
        lambda first, last: struct(first.alias("start"), (last + window).alias("end")),
    )
    return matches_df.select("doc_id", repeats.alias("repeats"))


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove the bytes from the first word of each repeat up to the next retained word."""
    words, (data, offsets) = Words.split(texts, lower=False), to_utf8_buffer(texts)
    text_indices = np.repeat(np.arange(len(texts)), pc.list_value_length(repeats))
    start_words, end_words = (
        words.bounds[text_indices] + field.to_numpy()
        for field in repeats.flatten().flatten()
    )
    byte_starts = np.append(words.byte_starts, len(data))
    span_starts = byte_starts[start_words]
    span_ends = np.minimum(byte_starts[end_words], offsets[text_indices + 1])
    retained_data = b"".join(
        data[start:stop]
        for start, stop in zip([0, *span_ends], [*span_starts, len(data)])
    )
    removed_words, removed_bytes = (
        np.bincount(text_indices, sizes, len(texts)).astype(np.int64)
        for sizes in (end_words - start_words, span_ends - span_starts)
    )
    return make_struct_array(
        n_words=words.counts,
        n_removed=removed_words,
        text=from_utf8_buffer(retained_data, offsets - sizes_to_offsets(removed_bytes)),
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` with its original
    whitespace, and the removed ``repeats`` as end-exclusive word index ranges. All copies of a passage are removed.
    Words are split on ASCII whitespace and compared exactly. ``seed``, the anchor length in words, only affects
    performance.

    Null text has zero words. Null ids are dropped and rows are deduplicated by id first, so rows that share an id
    do not match each other.
    """
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    repeats_df = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_maximal_repeats(docs, window, min(seed, window)),
    )
    annotated_df = join_findings(
        docs, repeats_df, "doc_id", "left", 32 * size("repeats")
    )
    annotated_df = annotated_df.withColumn("repeats", coalesce("repeats", array()))
    remove_spans_udf = make_text_udf(
        docs.sparkSession,
        _remove_spans,
        "struct<n_words: long, n_removed: long, text: string>",
    )
    return annotated_df.withColumn("cut", remove_spans_udf("text", "repeats")).select(
        "doc_id", "cut.*", "repeats"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated 35-word passages, and hash the remaining words."""
    cleaned_df = remove_repeats(read_table(spark, data_dir, "documents"))
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )
