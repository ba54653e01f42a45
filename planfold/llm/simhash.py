"""Sliding-window SimHash fingerprints and an index for Hamming radius search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from planfold.llm.arrays import run_offsets, concat_ranges
from planfold.llm.tasks import slice_by_size

# Each bit's vote count must fit in one byte.
MAX_WINDOW = 255

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_CANDIDATES_PER_BATCH = 1 << 16


class WindowHasher:
    """Computes the SimHash of any window of feature hashes from prefix sums of bit votes."""

    def __init__(self, features: np.ndarray):
        # Pack eight counters per 64-bit integer. Carries cancel when prefix sums are subtracted.
        votes = np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        self._totals = np.zeros((len(features) + 1, 8), np.uint64)
        np.cumsum(votes, axis=0, out=self._totals[1:])

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return each window's fingerprint: the bits set in more than half of its features."""
        votes = self._totals.take(starts + width, axis=0) - self._totals.take(
            starts, axis=0
        )
        return np.packbits(votes.view(np.uint8) > width // 2).view(np.uint64)


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing, based on Norouzi, Punjani and Fleet (CVPR 2012).

    Two fingerprints within `radius` differ by at most `radius // 4` bits in one of their four
    16-bit blocks, and each block has a hash table. An *expanded* index stores a fingerprint in all
    buckets within that distance, so four lookups find every neighbour. A compact index stores it
    once per table and probes all those buckets instead. The results are the same, and the extra
    probes pay off once the tables are densely populated.
    """

    fingerprints: np.ndarray
    radius: int
    probes: np.ndarray
    tables: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, radius: int, *, expanded: bool
    ) -> "HammingIndex":
        masks = _bit_flip_masks(radius if expanded else 0)
        tables = []
        for block in _blocks(fingerprints):
            buckets = (block[:, None] ^ masks).ravel()
            entries = (np.argsort(buckets, kind="stable") // len(masks)).astype(
                np.int32
            )
            offsets = run_offsets(np.bincount(buckets, minlength=_BLOCK_VALUES))
            tables.append((offsets.astype(np.int32), entries))
        return cls(
            fingerprints, radius, _bit_flip_masks(0 if expanded else radius), tables
        )

    @staticmethod
    def expanded_bytes(n_fingerprints: int, radius: int) -> int:
        return n_fingerprints * _BLOCKS * 4 * len(_bit_flip_masks(radius))

    def neighbours(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, fingerprint) indices within the radius. Pairs may repeat."""
        for block, (offsets, entries) in zip(_blocks(queries), self.tables):
            for buckets in self.probes[:, None] ^ block:
                starts = offsets.take(buckets)
                counts = offsets[1:].take(buckets) - starts
                for batch in slice_by_size(counts, _CANDIDATES_PER_BATCH):
                    candidates = entries.take(
                        concat_ranges(starts[batch], counts[batch])
                    )
                    diff_bits = np.repeat(
                        queries[batch], counts[batch]
                    ) ^ self.fingerprints.take(candidates)
                    if len(
                        matches := np.flatnonzero(
                            np.bitwise_count(diff_bits) <= self.radius
                        )
                    ):
                        query_idx = np.searchsorted(
                            np.cumsum(counts[batch]), matches, side="right"
                        )
                        yield batch.start + query_idx, candidates[matches]


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _bit_flip_masks(radius: int) -> np.ndarray:
    values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return values[np.bitwise_count(values) <= radius // _BLOCKS]
