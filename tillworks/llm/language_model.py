"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Training counts all n-grams exactly within each bucket and builds one filter partition per bucket.
Probabilities interpolate each order with the next lower order (MacKay and Peto, 1995), using quantised counts (levels)
read by repeatedly probing the filter. An n-gram can't be more frequent than its sub-n-grams, so its level is capped by
theirs, which suppresses many false positives. Exact word counts are also stored, but only for the unigram baseline.

Tokenisation splits on ASCII whitespace, lowercases A to Z, and appends one end token per text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, pmod, xxhash64

from tillworks.llm.arrays import (
    sizes_to_offsets,
    find,
    make_list_array,
    offsets_to_group_ids,
    concat_ranges,
    runs,
    sorted_unique,
    make_struct_array,
)
from tillworks.llm.count_filter import (
    BITS_PER_INSERTION,
    build_filter,
    probe_levels,
    dequantise,
)
from tillworks.llm.tables import read_table
from tillworks.llm.tasks import (
    compute_bucket_count,
    map_shards,
    pack_by_bucket,
    iter_shards,
    make_text_udf,
    unpack_fields,
)
from tillworks.llm.words import Words, combine_hashes
from tillworks.scratch import materialize

NGRAM_ORDER = 2
# Weight of the lower-order estimate, expressed as a pseudo-count of context occurrences.
PRIOR_WEIGHT = 1000.0
BROADCAST_BYTES = 192 << 20
_END_TOKEN_HASH = 0x5EED_0F_7E47_E2D1
_KEYS_SCHEMA = "bucket int, key array<long>"
_LOOKUP_RESULTS_SCHEMA = (
    "asker long, bucket int, level array<tinyint>, exact array<long>"
)
_FILTER_PARTITIONS_SCHEMA = (
    "bucket int, bits binary, words binary, counts binary, tokens long, vocabulary long"
)
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Maps sorted keys to their filter levels and, for unigrams, their exact counts.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the texts' token offsets and, per order, a mask of the tokens that end an n-gram and the n-gram keys.

    An end token also serves as the initial context of each text. Unigram keys are odd and all other keys are even.
    """
    words = Words.split(texts)
    tokens = np.insert(words.hashes, words.bounds[1:], _END_TOKEN_HASH) | 1
    positions = concat_ranges(0, words.counts + 1)
    keys = tokens
    ngrams_by_order = [(np.ones(len(tokens), bool), tokens)]
    for n in range(2, order + 1):
        keys = combine_hashes(np.roll(keys, 1), tokens) & ~1
        ends_ngram = positions >= n - 2
        ngrams_by_order.append((ends_ngram, keys[ends_ngram]))
    return words.bounds + np.arange(len(words.bounds)), ngrams_by_order


def _extract_ngram_keys(texts: pa.Array, order: int) -> np.ndarray:
    return np.concatenate([keys for _, keys in _extract_ngrams(texts, order)[1]])


def _assign_range_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Assign keys to buckets by range, so that sorted keys are also sorted by bucket."""
    return ((keys >> 32) + (1 << 31)) * buckets >> 32


def _partition_keys(
    keys: np.ndarray, buckets: int, **fields: np.ndarray
) -> pa.RecordBatch:
    """Group keys and their associated fields by filter partition."""
    return pack_by_bucket(_assign_range_buckets(keys, buckets), key=keys, **fields)


def _count_shard_ngrams(
    order: int, buckets: int, shard: pa.RecordBatch
) -> pa.RecordBatch:
    keys, offsets = runs(np.sort(_extract_ngram_keys(shard["text"], order)))
    counts = np.diff(offsets).astype(np.int32)
    sort_indices = np.lexsort((counts > 1, keys & 1 == 1))
    return _partition_keys(keys[sort_indices], buckets, count=counts[sort_indices])


def _build_filter_partition(bits_per_insertion: int, bucket_rows: pa.Table) -> pa.Table:
    keys, counts = unpack_fields(bucket_rows, "key", "count")
    sort_indices = np.argsort(keys)
    keys, offsets = runs(keys[sort_indices])
    counts = np.add.reduceat(counts[sort_indices], offsets[:-1], dtype=np.int64)
    is_word = keys & 1 == 1
    word_counts = counts[is_word]
    partition = {
        "bucket": bucket_rows["bucket"][0],
        "bits": build_filter(keys, counts, bits_per_insertion).tobytes(),
        "words": keys[is_word].tobytes(),
        "counts": word_counts.astype(
            np.min_scalar_type(word_counts.max(initial=0))
        ).tobytes(),
        "tokens": int(word_counts.sum()),
        "vocabulary": len(word_counts),
    }
    return pa.Table.from_pylist([partition])


def _probe_filter_partition(
    partition: dict | None, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    exact_counts = np.zeros(len(keys), np.int64)
    if partition is None:
        return exact_counts.astype(np.int8), exact_counts
    if partition["vocabulary"]:
        indices = find(np.frombuffer(partition["words"], np.int64), keys)
        counts = np.frombuffer(
            partition["counts"],
            f"u{len(partition['counts']) // partition['vocabulary']}",
        )
        exact_counts[indices >= 0] = counts[indices[indices >= 0]]
    return probe_levels(np.frombuffer(partition["bits"], np.uint64), keys), exact_counts


def _probe_broadcast(
    parts: dict[int, Broadcast], buckets: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    levels, exact_counts = _probe_filter_partition(None, keys)
    bucket_ids, offsets = runs(_assign_range_buckets(keys, buckets))
    for bucket_id, start, end in zip(bucket_ids.tolist(), offsets, offsets[1:]):
        if bucket_id in parts:
            levels[start:end], exact_counts[start:end] = _probe_filter_partition(
                parts[bucket_id].value, keys[start:end]
            )
    return levels, exact_counts


@dataclass(frozen=True)
class _Estimator:
    order: int
    tokens: int
    vocabulary: int
    prior_weight: float

    def score(self, lookup: Lookup, texts: pa.Array) -> pa.StructArray:
        offsets, ngrams_by_order = _extract_ngrams(texts, self.order)
        unique_keys, inverse = np.unique(ngrams_by_order[0][1], return_inverse=True)
        levels, exact_counts = (values[inverse] for values in lookup(unique_keys))
        smoothed_total = self.tokens + 0.5 * (self.vocabulary + 1)
        probs = (dequantise(levels) + 0.5) / smoothed_total
        for ends_ngram, keys in ngrams_by_order[1:]:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            context_levels = np.roll(levels, 1)[ends_ngram]
            levels[ends_ngram] = np.minimum(
                lookup(unique_keys)[0][inverse],
                np.minimum(context_levels, levels[ends_ngram]),
            )
            ngram_counts = dequantise(levels[ends_ngram])
            prior = self.prior_weight
            probs[ends_ngram] = (ngram_counts + prior * probs[ends_ngram]) / (
                dequantise(context_levels) + prior
            )
        sum_by_text = partial(np.bincount, offsets_to_group_ids(offsets))
        return make_struct_array(
            n_tokens=np.diff(offsets),
            n_known=sum_by_text(exact_counts > 0).astype(np.int64),
            base_score=sum_by_text(np.log10((exact_counts + 0.5) / smoothed_total)),
            score=sum_by_text(np.log10(np.minimum(probs, 1))),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. ``parts`` is a materialised table with one filter partition per non-empty bucket."""

    parts: DataFrame
    buckets: int
    order: int
    tokens: int
    vocabulary: int
    size_bytes: int


def train_model(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    bits_per_insertion: int = BITS_PER_INSERTION,
) -> LanguageModel:
    """Train a model on the n-grams in ``text``, including duplicate rows. Empty input produces an empty model."""
    texts = docs.select("text")
    buckets = compute_bucket_count(texts)
    shard_counts = map_shards(
        texts,
        partial(_count_shard_ngrams, order, buckets),
        f"{_KEYS_SCHEMA}, count array<int>",
    )
    filter_df = shard_counts.groupBy("bucket").applyInArrow(
        lambda rows: _build_filter_partition(bits_per_insertion, rows),
        _FILTER_PARTITIONS_SCHEMA,
    )
    parts = materialize(filter_df)
    size_bytes = length("bits").cast("long") + length("words") + length("counts")
    totals = parts.agg(F.sum("tokens"), F.sum("vocabulary"), F.sum(size_bytes)).first()
    return LanguageModel(parts, buckets, order, *(total or 0 for total in totals))


def _score_by_broadcast(
    docs: DataFrame, model: LanguageModel, estimator: _Estimator
) -> DataFrame:
    spark = docs.sparkSession
    parts = {
        partition.bucket: spark.sparkContext.broadcast(partition.asDict())
        for partition in model.parts.toLocalIterator()
    }
    score_batch = partial(
        estimator.score, partial(_probe_broadcast, parts, model.buckets)
    )
    scores = make_text_udf(spark, score_batch, _SCORES_SCHEMA)("text")
    return docs.select("doc_id", scores.alias("scores")).select("doc_id", "scores.*")


def _score_by_shuffle(
    docs: DataFrame, model: LanguageModel, estimator: _Estimator
) -> DataFrame:
    """Score each group of texts by shuffling its distinct keys to the filter partitions for lookup.

    Responses preserve the order of the requested keys, which each group can recompute, so keys aren't shuffled back.
    """
    num_groups = compute_bucket_count(docs)
    buckets = model.buckets

    def extract_lookup_keys(texts: pa.Array) -> np.ndarray:
        keys_by_shard = [
            sorted_unique(_extract_ngram_keys(texts[shard_slice], estimator.order))
            for shard_slice in iter_shards(texts)
        ]
        keys = sorted_unique(np.concatenate(keys_by_shard))
        return keys[np.lexsort((keys & 1 == 1, _assign_range_buckets(keys, buckets)))]

    def build_requests(group: pa.Table) -> pa.Table:
        requests = pa.table(
            _partition_keys(
                extract_lookup_keys(group["text"].combine_chunks()), buckets
            )
        )
        return requests.append_column(
            "asker", pa.repeat(group["group"][0], len(requests))
        )

    def resolve_requests(requests: pa.Table, partition: pa.Table) -> pa.Table:
        probe_results = _probe_filter_partition(
            next(iter(partition.to_pylist()), None), *unpack_fields(requests, "key")
        )
        levels, exact_counts = (
            make_list_array(
                sizes_to_offsets(pc.list_value_length(requests["key"])), values
            )
            for values in probe_results
        )
        return pa.table(
            {
                "asker": requests["asker"],
                "bucket": requests["bucket"],
                "level": levels,
                "exact": exact_counts,
            }
        )

    def score_group(group: pa.Table, responses: pa.Table) -> pa.Table:
        texts = group["text"].combine_chunks()
        keys, (levels, exact_counts) = extract_lookup_keys(texts), unpack_fields(
            responses.sort_by("bucket"), "level", "exact"
        )
        sort_indices = np.argsort(keys)

        def lookup(query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            indices = sort_indices[
                np.searchsorted(keys, query_keys, sorter=sort_indices)
            ]
            return levels[indices], exact_counts[indices]

        scores = pa.concat_arrays(
            [
                estimator.score(lookup, texts[shard_slice])
                for shard_slice in iter_shards(texts)
            ]
        )
        return pa.Table.from_struct_array(scores).add_column(
            0, "doc_id", group["doc_id"]
        )

    def group_docs():
        return docs.withColumn(
            "group", pmod(xxhash64("doc_id", "text"), lit(num_groups))
        ).groupBy("group")

    requests = group_docs().applyInArrow(build_requests, f"{_KEYS_SCHEMA}, asker long")
    responses = (
        requests.groupBy("bucket")
        .cogroup(model.parts.groupBy("bucket"))
        .applyInArrow(resolve_requests, _LOOKUP_RESULTS_SCHEMA)
    )
    return (
        group_docs()
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(score_group, f"doc_id long, {_SCORES_SCHEMA}")
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    prior_weight: float = PRIOR_WEIGHT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities for each row.

    ``score`` comes from the n-gram model. ``base_score`` uses exact unigram counts with add-0.5 smoothing.
    A null or empty text is scored as a single end token. Duplicate rows and rows with a null id are scored normally.

    The filter is broadcast if its size is at most ``broadcast_bytes``. Otherwise the lookup keys are shuffled to the
    filter partitions. Both strategies produce the same scores.
    """
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    score_fn = (
        _score_by_broadcast
        if model.size_bytes <= broadcast_bytes
        else _score_by_shuffle
    )
    return score_fn(
        docs,
        model,
        _Estimator(model.order, model.tokens, model.vocabulary, prior_weight),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on an 80% split, selected by a checksum of ``doc_id``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_model(docs.filter(~is_held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model)
    count_columns = ("n_tokens", "n_known", train_tokens)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *count_columns, "base_score", "score"
    )
