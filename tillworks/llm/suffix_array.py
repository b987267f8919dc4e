"""A word-level suffix array over one corpus shard, with batched search for test suffixes."""

import numpy as np
import pyarrow.compute as pc

from tillworks.llm.arrays import (
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
    slice_by_size,
)
from tillworks.llm.words import Words

_NO_WORD_ID = -1
_OCCURRENCE_BATCH_SIZE = 1 << 20


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only tied groups (Larsson and Sadakane, 2007).

    Symbols must lie between 0 and ``len(symbols)``, and the last symbol must be unique.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank[np.minimum(suffixes + step, size - 1)]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        step *= 2
    return order


class SuffixArray:
    """An exact, hash-free suffix array. Each text ends in a unique sentinel, so matches never cross text boundaries."""

    def __init__(self, corpus: Words):
        codes, self._vocabulary = corpus.encoded
        self._texts = len(corpus.counts)
        self._symbols = np.insert(
            codes + self._texts, corpus.bounds[1:], np.arange(self._texts)
        )
        self._text_starts = corpus.bounds[:-1] + np.arange(self._texts)
        self._order = sort_suffixes(self._symbols)

    def maximal_matches(self, test_words: Words, window: int) -> dict[str, np.ndarray]:
        """Find all maximal matches that span at least ``window`` words, or the whole of a shorter test text.

        Returns ``text``, ``start``, ``length``, ``test`` and ``test_start``, sorted by ``text`` and ``start``.
        """
        codes, vocabulary = test_words.encoded
        code_to_symbol = (
            pc.add(pc.index_in(vocabulary, self._vocabulary), self._texts)
            .fill_null(_NO_WORD_ID)
            .to_numpy()
        )
        pattern = np.insert(code_to_symbol[codes], test_words.bounds[1:], _NO_WORD_ID)
        test_offsets = test_words.bounds + np.arange(len(test_words.bounds))
        test_indices = offsets_to_group_ids(test_offsets)
        min_lengths = np.clip(test_words.counts, 1, window)
        suffixes = concat_ranges(test_offsets[:-1], test_words.counts - min_lengths + 1)
        depths = min_lengths[test_indices[suffixes]]
        low, high = self._intervals(pattern, suffixes, depths)
        corpus_positions, pattern_positions, lengths = self._join_windows(
            pattern, suffixes, depths, low, high
        )
        text_indices = np.searchsorted(self._text_starts, corpus_positions, "right") - 1
        return {
            "text": text_indices,
            "start": corpus_positions - self._text_starts[text_indices],
            "length": lengths,
            "test": test_indices[pattern_positions],
            "test_start": pattern_positions
            - test_offsets[test_indices[pattern_positions]],
        }

    def _intervals(
        self, pattern: np.ndarray, suffixes: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the suffix array interval matching each suffix's first ``depths`` words, narrowing word by word."""
        low = np.zeros(len(suffixes), np.int64)
        high = np.full(len(suffixes), len(self._order))
        for depth in range(depths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < depths))
            targets = pattern[suffixes[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self._symbols[self._order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low

    def _join_windows(
        self,
        pattern: np.ndarray,
        suffixes: np.ndarray,
        depths: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Merge windows into maximal matches by pairing left-maximal occurrences with right-maximal ones."""
        start_batches = [np.empty((2, 0), np.int64)]
        end_batches = [np.empty((2, 0), np.int64)]
        for batch in slice_by_size(high - low, _OCCURRENCE_BATCH_SIZE):
            counts = high[batch] - low[batch]
            starts = np.stack(
                (
                    self._order[concat_ranges(low[batch], counts)],
                    np.repeat(suffixes[batch], counts),
                )
            )
            ends = starts + np.repeat(depths[batch], counts)
            start_batches.append(
                starts[:, self._symbols[starts[0] - 1] != pattern[starts[1] - 1]]
            )
            end_batches.append(ends[:, self._symbols[ends[0]] != pattern[ends[1]]])
        starts, ends = (
            pairs[:, np.lexsort((pairs[0], pairs[0] - pairs[1]))]
            for pairs in (np.hstack(start_batches), np.hstack(end_batches))
        )
        order = np.argsort(starts[0], kind="stable")
        return starts[0, order], starts[1, order], (ends[0] - starts[0])[order]
