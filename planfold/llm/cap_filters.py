"""Spherical-cap filters whose directions form random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching" (SODA
2016). A filter's direction is the sum of one Gaussian codeword from each subcode, so its inner
product with a vector is a sum of per-subcode scores. All directions above the threshold are
*list-decoded* from those scores, without enumerating a code's roughly one million directions.
"""

from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np

from planfold.llm.arrays import run_offsets, concat_ranges


@dataclass(frozen=True)
class SphericalCapFilters:
    """A filter family of `codes` independent codes, each with `words ** subcodes` directions.

    Caps are sized so that a vector matches `filters_per_code` filters per code on average. With
    the defaults, a pair with cosine similarity 0.98 shares a filter with probability above 99%,
    while unrelated pairs rarely collide. Increase `codes` for a lower similarity threshold, and
    `words` for billions of vectors.
    """

    codes: int = 32
    subcodes: int = 2
    words: int = 1024
    filters_per_code: float = 1.0
    seed: int = 0

    @property
    def directions(self) -> int:
        return self.words**self.subcodes

    @property
    def threshold(self) -> float:
        """The minimum inner product for a vector to match a filter.

        A unit vector's inner product with a direction is normal with variance `subcodes`.
        """
        return -NormalDist(0, self.subcodes**0.5).inv_cdf(
            self.filters_per_code / self.directions
        )

    def code_words(self, code: int, dimension: int) -> np.ndarray:
        """Return the codewords of one code, with shape (subcode, dimension, word)."""
        return _gaussian((self.seed, code), (self.subcodes, dimension, self.words))

    def decode(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each unit vector, the sorted IDs of all filters whose cap contains it."""
        unit_vectors = unit_vectors.astype(np.float32)
        matches = [self._decode_one(unit_vectors, code) for code in range(self.codes)]
        rows, filters = map(np.concatenate, zip(*matches))
        counts = np.bincount(rows, minlength=len(unit_vectors))
        return np.split(filters[np.lexsort([filters, rows])], run_offsets(counts)[1:-1])

    def _decode_one(
        self, unit_vectors: np.ndarray, code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code subcode by subcode, pruning paths that can't reach the threshold."""
        scores = unit_vectors @ self.code_words(code, unit_vectors.shape[1])
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.threshold
        matched_rows = np.flatnonzero(slack >= 0)
        paths, budget = np.arange(len(matched_rows)), slack[matched_rows]
        filters = np.full(len(matched_rows), code, np.int64)
        for subcode in range(self.subcodes):
            loss = (
                max_scores[subcode, matched_rows, None] - scores[subcode, matched_rows]
            )
            row_indices, words = np.nonzero(loss <= slack[matched_rows, None])
            counts = np.bincount(row_indices, minlength=len(matched_rows))
            fanout = counts[paths]
            words = words[concat_ranges(run_offsets(counts)[paths], fanout)]
            paths, budget, filters = (
                np.repeat(arr, fanout) for arr in (paths, budget, filters)
            )
            budget, filters = budget - loss[paths, words], filters * self.words + words
            paths, budget, filters = [
                arr[budget >= 0] for arr in (paths, budget, filters)
            ]
        return matched_rows[paths], filters


@lru_cache(64)
def _gaussian(seed: tuple[int, ...], shape: tuple[int, ...]) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(shape, np.float32)
