"""Prefix filtering with token combinations: any two sufficiently similar sets share a signature.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016). Tokens are
partitioned into classes by frequency, and class k is indexed by combinations of k tokens, which
are far more selective than single tokens. To limit the number of combinations, each class is
hashed into groups, and only tokens in the same group are combined.

If two prefixes share no signature, they share at most k - 1 tokens per group. The k-th and each
later token in a group therefore *covers* one mismatch, and a prefix is extended until it covers
more mismatches than the threshold allows.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from planfold.llm.arrays import mix, concat_ranges, find_runs
from planfold.llm.shingle_sets import frequency_rank


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for prefix filtering.

    Tokens in at least `class_starts[k - 2]` sets are in class k; rarer ones are indexed singly.
    """

    threshold: Fraction
    class_starts: tuple[int, ...]

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return math.ceil(self.threshold * size)

    def signatures(
        self, tokens: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a set's signatures from its sorted, ranked tokens, excluding those unique to it.

        Also returns, for each signature, an upper bound on the overlap with any set for which it
        is the first shared signature. Pairs are matched using the smaller set's group count.
        """
        min_groups = self._group_count(self.least_overlap(size))
        max_groups = self._group_count(size)
        counts = {
            max(max_groups >> shift, min_groups)
            for shift in range(max_groups.bit_length() + 1)
        }
        keys, bounds = map(
            np.concatenate, zip(*(self._under(tokens, size, n) for n in counts))
        )
        keys, first_indices = np.unique(keys, return_index=True)
        return keys.view(np.int64), bounds[first_indices]

    def _group_count(self, size: int) -> int:
        """Return the largest power-of-two group count per class for which a prefix fits in the set.

        Returns 0 if the set is too small for combinations.
        """
        n_non_covering = sum(range(len(self.class_starts) + 1))
        max_groups = (
            (self.least_overlap(size) - 1) // n_non_covering if n_non_covering else 0
        )
        return (1 << max_groups.bit_length()) >> 1

    def _under(
        self, tokens: np.ndarray, size: int, n_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        class_ranks = frequency_rank(np.array(self.class_starts if n_groups else ()))
        class_ids = np.searchsorted(class_ranks, tokens, side="right")
        group_ids = class_ids * n_groups + (tokens % max(n_groups, 1)).astype(np.int64)
        group_order = np.argsort(group_ids, kind="stable")
        positions = np.argsort(group_order)
        group_start = np.repeat(*find_runs(group_ids[group_order]))[positions]

        required_coverage = len(tokens) - self.least_overlap(size) + 1
        covering = np.flatnonzero(positions - group_start >= class_ids)[
            :required_coverage
        ]
        bounds = len(tokens) - np.arange(len(covering))

        # Extend each covering token with every combination of preceding tokens in its group.
        keys = mix(
            tokens[covering] + (class_ids[covering] * n_groups).astype(np.uint64)
        )
        covering_idx, selected = np.arange(len(covering)), positions[covering]
        for depth in range(len(class_ranks)):
            needs_token = class_ids[covering[covering_idx]] > depth
            starts = group_start[covering[covering_idx]]
            n_choices = np.where(needs_token, selected - starts, 1)
            selected = concat_ranges(starts, n_choices)
            keys, covering_idx, needs_token = (
                np.repeat(values, n_choices)
                for values in (keys, covering_idx, needs_token)
            )
            keys = np.where(
                needs_token, mix(keys + tokens[group_order[selected]]), keys
            )
        return keys, bounds[covering_idx]
