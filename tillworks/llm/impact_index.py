"""An impact-ordered inverted index over one shard of integer vectors, searched score-at-a-time.

Each non-zero component is a posting for its dimension. Postings with the same quantised value (impact) form a segment.
A query adds segments to its accumulators in descending order of contribution (Anh and Moffat, 2006). Upper bounds on
the unread segments and the quantisation error safely prune most vectors from the top-k candidates. The remaining
candidates are rescored exactly.
"""

import numpy as np

from tillworks.llm.arrays import concat_ranges, runs

IMPACT_BITS = 6
# Prune after reading these fractions of a query's postings, and stop once at most _RESCORE_FRACTION of vectors remain.
_CHECKPOINTS = np.array([0.25, 0.5, 0.625, 0.75, 0.875, 1.0])
_RESCORE_FRACTION = 1 / 8
_FLOAT_TOLERANCE = 1e-9


class ImpactIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._largest = np.abs(vectors).max(axis=0, initial=0)
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        bin_widths = (self._largest >> IMPACT_BITS) + 1
        levels = (np.abs(values) - 1) // bin_widths[dimensions]
        segment_keys = (dimensions << IMPACT_BITS | levels) << 1 | (values < 0)
        order = np.argsort(segment_keys, kind="stable")
        self._postings = rows[order]
        self._bounds = runs(segment_keys[order])[1]
        first_postings = order[self._bounds[:-1]]
        self._dimensions = dimensions[first_postings]
        self._errors = (bin_widths - 1) / 2
        segment_widths = bin_widths[self._dimensions]
        self._impacts = np.sign(values[first_postings]) * (
            levels[first_postings] * segment_widths + (segment_widths + 1) / 2
        )
        self.postings_read = 0

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by inner product. Ties go to the smaller id."""
        candidates = self._possible_members(
            query, k, np.flatnonzero(np.not_equal(self._ids, exclude_id))
        )
        ids = self._ids[candidates]
        scores = self._vectors[candidates] @ query
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _possible_members(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> np.ndarray:
        contributions = query[self._dimensions] * self._impacts
        order = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        contributions = contributions[order]
        starts = self._bounds[order]
        sizes = np.diff(self._bounds)[order]
        weights = np.abs(query).astype(float)
        error_bound = weights @ self._errors + _FLOAT_TOLERANCE * (
            weights @ self._largest
        )
        accumulators, cursor = np.zeros(len(self._ids)), 0
        for stop in np.searchsorted(
            np.cumsum(sizes), _CHECKPOINTS * sizes.sum(), "right"
        ):
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(self._ids)):
                break
            rows = self._postings[
                concat_ranges(starts[cursor:stop], sizes[cursor:stop])
            ]
            accumulators += np.bincount(
                rows,
                np.repeat(contributions[cursor:stop], sizes[cursor:stop]),
                len(accumulators),
            )
            self.postings_read, cursor = self.postings_read + len(rows), stop

            # A vector has at most one posting per dimension, so the largest unread contribution in each bounds its gain.
            max_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining, self._dimensions[order[cursor:]], contributions[cursor:]
            )
            current_top_k = candidates[
                np.argpartition(accumulators[candidates], -k)[-k:]
            ]
            score_threshold = (self._vectors[current_top_k] @ query).min()
            candidates = candidates[
                accumulators[candidates] + max_remaining.sum() + error_bound
                >= score_threshold
            ]
        return candidates
