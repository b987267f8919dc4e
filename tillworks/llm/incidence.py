"""Task-side kernels for the document by n-gram incidence matrix. See ``jaccard`` for the Spark plan.

Each matrix row is a distinct shingle set, keyed by its 64-bit hash. To count frequencies, shingles are hashed to
column keys made of a bucket id and 32 bits. Column key collisions can only add candidates.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tillworks.llm.arrays import (
    sizes_to_offsets,
    factorize,
    make_list_array,
    splitmix64,
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
    runs,
    sorted_unique,
    make_struct_array,
)
from tillworks.llm.tasks import pack_by_bucket, unpack_fields
from tillworks.llm.words import Words, window_hashes

_LOW_BITS_MASK = (1 << 32) - 1
_SHARD_FREQUENCY_THRESHOLD = 4
# Columns present in more than 1 / _DENSE_SHARE of the rows are cheaper to multiply as dense panels than entry by entry.
_DENSE_SHARE, _PANEL_COLUMNS = 24, 2048


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    words = Words.split(texts)
    shingles = window_hashes(words.hashes, size)
    return [
        (
            sorted_unique(shingles[start : end - size + 1])
            if end - start >= size
            else window_hashes(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
    ]


def _hash_shingle_sets(sets: list[np.ndarray]) -> np.ndarray:
    return splitmix64(np.array([shingles.sum() for shingles in sets], np.int64))


def _shingles_to_column_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    return ((shingles >> 32) % buckets << 32) | (shingles & _LOW_BITS_MASK)


def shingle_sets(size: int, texts: pa.Array) -> pa.Array:
    sets = _sets(texts, size)
    return make_list_array(
        sizes_to_offsets([len(shingles) for shingles in sets]), np.concatenate(sets)
    )


def describe_rows(size: int, buckets: int, texts: pa.Array) -> pa.Array:
    """Return each text's ``row`` key, shingle set ``size`` and number of distinct column keys (``width``)."""
    sets = _sets(texts, size)
    widths = [
        len(sorted_unique(_shingles_to_column_keys(shingles, buckets)))
        for shingles in sets
    ]
    return make_struct_array(
        row=_hash_shingle_sets(sets),
        size=pa.array(map(len, sets)),
        width=pa.array(widths),
    )


def _entries(size: int, buckets: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column keys of the matrix entries for these texts, deduplicating identical rows."""
    sets = _sets(texts, size)
    row_keys, first_indices = np.unique(_hash_shingle_sets(sets), return_index=True)
    distinct_sets = [sets[index] for index in first_indices]
    return np.repeat(
        row_keys, [len(shingles) for shingles in distinct_sets]
    ), _shingles_to_column_keys(np.concatenate(distinct_sets), buckets)


def common_columns(size: int, buckets: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return the columns that are frequent within this shard, with their shard-local frequency (``holders``)."""
    columns, offsets = runs(np.sort(_entries(size, buckets, shard["text"])[1]))
    frequencies = np.diff(offsets)
    return pa.record_batch({"column": columns, "holders": frequencies}).filter(
        frequencies >= _SHARD_FREQUENCY_THRESHOLD
    )


def entries_by_column(
    size: int, buckets: int, hot: Broadcast, shard: pa.RecordBatch
) -> pa.RecordBatch:
    """Partition the entries into buckets by column.

    ``hot`` lists the skewed columns, most frequent first. Their entries need no counting, so they carry their
    column's rank in that list and are partitioned by row over a second range of buckets.
    """
    rows, columns = _entries(size, buckets, shard["text"])
    hot_ranks = pc.index_in(columns, hot.value).fill_null(-1).to_numpy()
    bucket_ids = np.where(hot_ranks < 0, columns >> 32, buckets + rows % buckets)
    return pack_by_bucket(
        bucket_ids,
        column=np.where(hot_ranks < 0, columns.astype(np.int32), hot_ranks),
        row=rows,
    )


def _find_shared_columns(
    columns: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct entries of shared columns, packed as ``column << 32 | row_code``, and the row keys by code."""
    row_codes, row_keys = factorize(rows)
    entries = np.left_shift(columns, 32, dtype=np.int64)
    entries |= row_codes
    entries.sort()
    entries = entries[run_start_mask(entries)]
    is_column_start = run_start_mask(entries >> 32)
    return entries[~(is_column_start & np.append(is_column_start[1:], True))], row_keys


def find_shared_entries(buckets: int, bucket: pa.Table) -> pa.Table:
    """Return the entries of columns shared by multiple rows, with column frequency (``holders``), bucketed by row."""
    bucket_id, (columns, rows) = bucket["bucket"][0].as_py(), unpack_fields(
        bucket, "column", "row"
    )
    if bucket_id >= buckets:
        columns, frequencies = (
            -1 - columns.astype(np.int64),
            np.iinfo(np.int32).max - columns,
        )
    else:
        entries, row_keys = _find_shared_columns(columns, rows)
        distinct_columns, offsets = runs(entries >> 32)
        column_indices = offsets_to_group_ids(offsets)
        frequencies = np.diff(offsets)
        entries_by_row = np.sort(((entries & _LOW_BITS_MASK) << 32) | column_indices)
        rows = row_keys[entries_by_row >> 32]
        column_indices = entries_by_row & _LOW_BITS_MASK
        columns = (bucket_id << 32) | (
            distinct_columns[column_indices] & _LOW_BITS_MASK
        )
        frequencies = frequencies[column_indices]
    return pa.table(
        pack_by_bucket(
            rows % buckets,
            row=rows,
            column=columns,
            holders=frequencies.astype(np.int32),
        )
    )


def select_prefix_entries(
    threshold: Fraction, shared_entries: pa.Table, row_stats: pa.Table
) -> pa.Table:
    """Apply prefix filtering to each row's entries, with columns ordered by ascending frequency.

    If two rows meet the threshold, their first common column lies in the prefix of both. The number of entries
    left from that position also bounds the size of a matching row, returned as ``reach`` (Xiao et al., 2008).
    """
    row_stats = row_stats.sort_by("row")
    row_keys, doc_ids, sizes, widths = (
        row_stats[name].to_numpy() for name in ("row", "doc_id", "size", "width")
    )
    rows, columns, frequencies = unpack_fields(
        shared_entries, "row", "column", "holders"
    )
    rows, (numerator, denominator) = (
        np.searchsorted(row_keys, rows),
        threshold.as_integer_ratio(),
    )
    unshared_counts = widths - np.bincount(rows, minlength=len(row_keys))
    max_positions = sizes * (denominator - numerator) // denominator
    order = np.flatnonzero((unshared_counts <= max_positions)[rows])
    order = order[np.lexsort((columns[order], frequencies[order], rows[order]))]
    rows, columns = rows[order], columns[order]
    positions = unshared_counts[rows] + concat_ranges(0, np.diff(runs(rows)[1]))
    max_match_sizes = (sizes[rows] - positions) * (
        numerator + denominator
    ) // numerator - sizes[rows]
    entries = pa.table(
        {
            "doc_id": doc_ids[rows],
            "size": sizes[rows],
            "column": columns,
            "reach": max_match_sizes,
        }
    )
    return entries.filter(positions <= max_positions[rows])


def overlap_counts(sets: pa.ListArray) -> np.ndarray:
    """Return pairwise intersection sizes: the strict upper triangle of the incidence matrix times its transpose."""
    num_rows = len(sets)
    column_codes, _ = factorize(sets.flatten().to_numpy())
    entries = np.sort(
        (column_codes.astype(np.int64) << 32)
        | offsets_to_group_ids(sets.offsets.to_numpy())
    )
    columns = entries >> 32
    rows = entries & _LOW_BITS_MASK
    is_dense = np.bincount(columns)[columns] > max(num_rows // _DENSE_SHARE, 2)
    overlap = np.zeros((num_rows, num_rows), np.int32)

    # Pair each entry of a sparse column with the later entries of that column, one distance per iteration.
    active = np.flatnonzero(~is_dense)
    distance = 1
    padded = np.append(columns, -1)
    while len(active := active[padded[active + distance] == columns[active]]):
        np.add.at(
            overlap.reshape(-1),
            rows[active] * num_rows + rows[active + distance],
            np.int32(1),
        )
        distance += 1

    rows, (_, offsets) = rows[is_dense], runs(columns[is_dense])
    for panel_start in range(0, len(offsets) - 1, _PANEL_COLUMNS):
        panel_offsets = offsets[panel_start : panel_start + _PANEL_COLUMNS + 1]
        panel = np.zeros((num_rows, len(panel_offsets) - 1), np.float32)
        panel[
            rows[panel_offsets[0] : panel_offsets[-1]],
            offsets_to_group_ids(panel_offsets),
        ] = 1
        np.add(overlap, panel @ panel.T, out=overlap, casting="unsafe")
    return np.triu(overlap, 1)


def _compute_block_overlaps(
    threshold: Fraction, block: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return a block's sorted ids, set sizes, pairwise overlaps and a mask of the pairs that meet the threshold."""
    block = block.sort_by("doc_id")
    sets, (numerator, denominator) = (
        block["shingles"].combine_chunks(),
        threshold.as_integer_ratio(),
    )
    sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
    overlap = overlap_counts(sets)
    is_similar = np.array(
        [
            row_overlap * np.int64(numerator + denominator)
            >= numerator * (size + sizes)
            for size, row_overlap in zip(sizes, overlap)
        ]
    )
    return block["doc_id"].to_numpy(), sizes, overlap, is_similar


def all_links(threshold: Fraction, block: pa.Table) -> pa.Table:
    ids, sizes, overlap, is_similar = _compute_block_overlaps(threshold, block)
    left, right = np.nonzero(is_similar)
    intersection_sizes = overlap[left, right]
    jaccard = intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
    return pa.table({"doc_id": ids[left], "other_id": ids[right], "jaccard": jaccard})


def spanning_links(threshold: Fraction, block: pa.Table) -> pa.Table:
    """Return an edge from each non-root row to the smallest id in its connected component within the block."""
    ids, _, _, adjacency = _compute_block_overlaps(threshold, block)
    adjacency |= adjacency.T
    roots = np.arange(len(ids))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = np.argmax(unvisited)
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table({"doc_id": ids, "other_id": ids[roots]}).filter(ids != ids[roots])
