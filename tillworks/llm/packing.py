"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Documents are split into chunks that fit in a sequence. The planner uses only the histogram of chunk lengths to
decide how many sequences use each pattern of lengths. The n-th chunk of a given length is then assigned to the n-th
slot of that length, so the number of rows any step holds in memory is bounded by a function of the sequence length.
"""

import heapq
import os
from collections.abc import Iterator, Mapping
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tillworks.llm.arrays import sizes_to_offsets, concat_ranges
from tillworks.llm.tables import deduplicate_by_id, read_table
from tillworks.llm.tasks import map_shards
from tillworks.llm.tokenization import encoder_for
from tillworks.operators.ranking import running_total
from tillworks.scratch import materialize

SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
_ID_BYTES = 4
_CHUNK_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "slots",
    "per_sequence",
    "first_sequence",
    "first_offset",
)

PackingPattern = tuple[int, ...]


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``ids`` (little-endian uint32) and ``doc_tokens``.
    A null or empty text yields only the EOS token. Rows with a null id are dropped and the rest are deduplicated by id.
    The tokenizer defaults to ``TOKENIZER_FILE`` under ``$TOKENIZER_DIR``; the file is only needed on the driver.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text("utf-8")
    )

    def chunk_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
            shard["text"]
        )
        token_ids = np.insert(token_ids, offsets[1:], eos_id).astype("<u4")
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // capacity)
        starts = concat_ranges(0, chunk_counts) * capacity
        doc_totals = np.repeat(doc_tokens, chunk_counts)
        lengths = np.minimum(doc_totals - starts, capacity)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(lengths) * _ID_BYTES),
            pa.py_buffer(token_ids),
        ]
        chunk_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(lengths), buffers
        ).cast(pa.binary())
        doc_ids = np.repeat(shard["doc_id"].to_numpy(), chunk_counts)
        return pa.record_batch(
            dict(
                doc_id=doc_ids,
                start=starts,
                length=lengths,
                ids=chunk_bytes,
                doc_tokens=doc_totals,
            )
        )

    return map_shards(
        deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text")),
        chunk_shard,
        _CHUNK_SCHEMA,
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Return each pattern of chunk lengths with the number of sequences that use it.

    Chunks are placed longest first into the shortest existing packs, and new packs are opened when they don't fit.
    Each distinct length adds at most two patterns.
    """
    packs: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens doesn't fit a sequence of {capacity}"
            )
        while remaining and packs and packs[0][0] + length <= capacity:
            used_tokens, pattern, count = heapq.heappop(packs)
            num_assigned = min(count, remaining)
            heapq.heappush(
                packs, (used_tokens + length, (*pattern, length), num_assigned)
            )
            if num_assigned < count:
                heapq.heappush(packs, (used_tokens, pattern, count - num_assigned))
            remaining -= num_assigned
        num_full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, num_full_packs), (remainder, 1)):
            if repeats and count:
                heapq.heappush(packs, (repeats * length, (length,) * repeats, count))
    return sorted(((pattern, count) for _, pattern, count in packs), reverse=True)


def _slot_ranges(
    patterns: list[tuple[PackingPattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk ranks and the position of the first slot for each distinct length in each pattern."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern, count in patterns:
        offset = 0
        for length, group in groupby(pattern):
            repeats = len(list(group))
            first_rank = next_rank.get(length, 1)
            yield length, first_rank, repeats * count, repeats, first_sequence, offset
            next_rank[length] = first_rank + repeats * count
            offset += repeats * length
        first_sequence += count


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk. Equal-length chunks are ranked by ``doc_id`` and ``start``."""
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    patterns = plan_patterns(dict(chunks.groupBy("length").count().collect()), capacity)
    slot_arrays = (
        np.array(list(_slot_ranges(patterns)), np.int64)
        .reshape(-1, len(_SLOT_COLUMNS))
        .T
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, slot_arrays)))
    )
    chunk_lengths = chunks.select("doc_id", "start", "length")
    ranked_chunks = running_total(
        chunk_lengths, ["doc_id", "start"], lit(1), "rank", group_by=["length"]
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < first_rank + slots"
    )
    assignments = ranked_chunks.join(broadcast(slots), join_condition).selectExpr(
        "doc_id",
        "start",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return chunks.join(assignments, ["doc_id", "start"])


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded length (``tokens``), ``doc_ids`` and their ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_ids = rpad(
        token_ids, capacity * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        when(bit_count("tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
        "tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each chunk's sequence assignment, with the checksum ``ids_crc32`` in place of its token ids."""
    chunks = chunk_documents(docs, tokenizer_path, capacity)
    return assign_chunks_to_sequences(
        chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32"),
        capacity,
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for packing all documents into 1,024-token sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))
