"""Compute 64-bit hashes of the words and word shingles in a slice of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from planfold.llm.arrays import GOLDEN_RATIO_64, mix, run_offsets, concat_ranges

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_normalization_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII `separators` to spaces."""
    source = string.ascii_uppercase + separators
    return bytes.maketrans(
        source.encode(), string.ascii_lowercase.ljust(len(source)).encode()
    )


@dataclass(frozen=True)
class Words:
    """The flattened words of several texts; text `i` has words `bounds[i]:bounds[i + 1]`.

    `starts` and `ends` are byte offsets into `data`, where text `i` begins at `text_starts[i]`.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, normalization_table: bytes) -> "Words":
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so that an eight-byte read from any word start stays in bounds.
        data = b" ".join([b"", *encoded, b" " * 8]).translate(normalization_table)
        text_starts = run_offsets([len(text) + 1 for text in encoded]) + 1
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        hashes = _hash_spans(data, starts, ends - starts)
        return cls(
            data,
            text_starts,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def code_point_span(
        self, text_index: int, first_word: int, end_word: int
    ) -> tuple[int, int]:
        """Return the [start, end) code point offsets of a word range within its text."""
        start = self.starts[first_word]
        end = self.ends[end_word - 1]
        offset = len(self.data[self.text_starts[text_index] : start].decode())
        return offset, offset + len(self.data[start:end].decode())


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each window of `width` consecutive words, indexed by its first word."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + n_shingles]
    return mix(hashes)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in eight-byte chunks, salting each chunk with the number of bytes remaining."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix(chunks + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    offsets = concat_ranges(starts[long_spans] + 8, extra_chunks, 8)
    remaining = (
        np.repeat(starts[long_spans] + lengths[long_spans], extra_chunks) - offsets
    )
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(offsets, remaining), run_offsets(extra_chunks)[:-1]
    )
    return hashes
