"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and the bounds of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.append(starts, len(values))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's number, counted by first appearance, and the distinct values in that order."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def find(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's index in a sorted array, or -1."""
    if not len(ascending):
        return np.full(len(values), -1)
    index = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return np.where(ascending[index] == values, index, -1)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most. A larger element gets a slice of its own."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit integers in which each bit depends on all."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def make_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
