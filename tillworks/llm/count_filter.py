"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in about two bytes per key.

A count is quantised to the level ``1 + floor(log2(count))``, and the key is inserted once for every level up to it.
A lookup probes successive levels until one is absent, so false positives can only overestimate a count, and each
extra level of error is less likely. All bits of an insertion lie in one 64-bit word, so a probe is one memory access.
"""

import numpy as np

from tillworks.llm.arrays import splitmix64

BITS_PER_INSERTION = 12
_NUM_HASHES = 5


def _hash_to_slots(
    keys: np.ndarray, level: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(keys + level).view(np.uint64)
    masks = np.zeros(len(keys), np.uint64)
    for hash_index in range(_NUM_HASHES):
        masks |= np.uint64(1) << ((hashes >> 6 * hash_index) & 63)
    return ((hashes >> 32) * np.uint64(num_words) >> 32).view(np.int64), masks


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Return the geometric mean of the smallest and largest count at each level."""
    return np.sqrt(np.exp2(levels - 1.0) * (np.exp2(levels + 0.0) - 1))


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_insertion: int = BITS_PER_INSERTION
) -> np.ndarray:
    levels = quantise(counts)
    bits = np.zeros(int(levels.sum()) * bits_per_insertion // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(bits, *_hash_to_slots(keys, level, len(bits)))
    return bits


def probe_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    for level in range(1, 64):
        word_indices, masks = _hash_to_slots(keys[active_indices], level, len(bits))
        active_indices = active_indices[bits[word_indices] & masks == masks]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels
