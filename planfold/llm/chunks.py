"""Split a batch of texts into deduplicated chunks, so each distinct chunk is tokenized once."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from planfold.llm.arrays import run_offsets


def read_tokenizer_file(path: str) -> bytes:
    """Read a file on the submitting machine, resolving a bare filename against $TOKENIZER_DIR."""
    return (
        Path(path) if os.sep in path else Path(os.environ["TOKENIZER_DIR"], path)
    ).read_bytes()


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which byte values are in `members`."""
    return np.isin(np.arange(256), list(members))


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded text chunks.

    Text `i` consists of `distinct[j]` for each `j` in `order[bounds[i] : bounds[i + 1]]`.
    """

    distinct: list[bytes]
    order: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray]
    ) -> "Chunks":
        """Split `texts` into chunks and dictionary-encode them.

        `boundary_fn` marks where a chunk may start, based on each byte and its two neighbours.
        """
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b"".join(encoded)
        text_starts = run_offsets([len(text) for text in encoded])
        is_start = np.append(boundary_fn(np.frombuffer(data, np.uint8)), True)
        # A text's last byte is followed by the next text, so a boundary there is unreliable.
        is_start[text_starts[1:] - 1] = False
        is_start[text_starts] = True
        offsets = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        dict_array = chunks.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct,
            dict_array.indices.to_numpy(),
            np.searchsorted(offsets, text_starts),
        )

    def totals(self, chunk_values: np.ndarray) -> np.ndarray:
        """Sum `chunk_values`, one value per distinct chunk, over the chunks of each text."""
        return np.diff(run_offsets(chunk_values[self.order])[self.bounds])
