"""Byte-level BPE encoding (by dynamic programming over prefixes) and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: BPE would encode the pair's bytes alone as those two tokens. An Aho-Corasick automaton
finds the tokens that are suffixes of each prefix, and exactly one is compatible with the last token
of the preceding prefix. Storing it for every prefix encodes in linear time without applying merges.
"""

import json
import math
import re
import string
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from planfold.llm.arrays import run_offsets, concat_ranges
from planfold.llm.chunks import Chunks, byte_class, read_tokenizer_file
from planfold.llm.tasks import map_texts, prepare_workers, slice_by_size

# LRU cache sizes per Python worker, for encoded chunks and pair compatibility checks.
CHUNK_CACHE_SIZE = 200_000
PAIR_CACHE_SIZE = 100_000

# Vocabularies map these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_SPACE_MARKER = "Ġ"
# This byte never occurs in UTF-8, so it can mark a special token when followed by the token id.
_SPECIAL_TOKEN_MARKER = b"\xff"
_LETTER = byte_class(string.ascii_letters.encode())
_WORD_TERMINATOR = byte_class(
    (string.punctuation + string.digits + string.whitespace).encode()
)
# ASCII whitespace and the leading bytes of all other Unicode whitespace.
_MAYBE_WHITESPACE = byte_class(string.whitespace.encode() + b"\xc2\xe1\xe2\xe3")


def encode(docs: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Add or replace `token_ids`, the encoding of the full `text` (empty if `text` is null).

    Special tokens that appear in a text are mapped to their ids, and none are added. Every row,
    including duplicates, is encoded independently, without a shuffle.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(codec)
    ids = map_texts(
        docs.sparkSession, lambda texts: broadcast.value.encode(texts), "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(encoded_df: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Add or replace `decoded`, the text decoded from `token_ids`, including special tokens.

    Null arrays decode to '', null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    prepare_workers(encoded_df.sparkSession)
    broadcast = encoded_df.sparkSession.sparkContext.broadcast(codec.spellings)

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in slice_by_size(
                id_lists.value_lengths().to_numpy().astype(np.int64) * 4
            ):
                yield _decode_token_ids(id_lists[rows], broadcast.value)

    decoded_bytes = decode_batches(
        F.coalesce("token_ids", F.array().cast("array<int>"))
    )
    return encoded_df.withColumn(
        "decoded", F.make_valid_utf8(decoded_bytes.cast("string"))
    )


def round_trip(docs: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Encode and decode in one Python worker; chaining `encode` and `decode` would use two.

    Also adds `packed_ids`, the ids as little-endian 32-bit integers, the format trainers read.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast((codec, codec.spellings))
    fields = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "string"}

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        worker_codec, token_bytes = broadcast.value
        ids = worker_codec.encode(texts)
        packed = pa.array(
            [doc_tokens.values.to_numpy().astype("<u4").tobytes() for doc_tokens in ids]
        )
        decoded = _decode_token_ids(ids, token_bytes).cast(pa.string())
        return pa.StructArray.from_arrays([ids, packed, decoded], list(fields))

    schema = f"struct<{', '.join(map(': '.join, fields.items()))}>"
    result_df = docs.withColumn(
        "decoded", map_texts(docs.sparkSession, encode_and_decode, schema)
    )
    return result_df.withColumns({name: F.col("decoded")[name] for name in fields})


def _decode_token_ids(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    indices = np.where((ids >= 0) & (ids < len(token_bytes)), ids, len(token_bytes) - 1)
    offsets = run_offsets(id_lists.value_lengths().to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes.take(indices)), b""
    )


class BytePairCodec:
    """A byte-level BPE codec loaded from a JSON file in the `tokenizers` library's format."""

    def __init__(self, path: str):
        config = json.loads(read_tokenizer_file(path))
        _require_plain_byte_level(config)
        model = config["model"]
        vocabulary = model["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._tokens = sorted(vocabulary, key=vocabulary.get)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
            np.int32,
        )

    @property
    def spellings(self) -> pa.Array:
        """Token bytes indexed by id, plus a trailing empty entry for unknown ids."""
        id_to_bytes = {id_: content.encode() for content, id_ in self._special.items()}
        for id_, token in enumerate(self._tokens):
            id_to_bytes[id_] = id_to_bytes.get(id_) or bytes(
                _CHAR_TO_BYTE[char] for char in token
            )
        return pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, segment_counts = self._split_at_special_tokens(texts)
        chunks = Chunks.of(segments, _safe_split_points)
        encoded = list(map(self._encoder.encode_chunk, chunks.distinct))
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        idx = concat_ranges(run_offsets(counts)[chunks.order], counts[chunks.order])
        offsets = run_offsets(chunks.totals(counts))[run_offsets(segment_counts)]
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)[idx]
        )

    @cached_property
    def _encoder(self) -> "_PrefixEncoder":
        return _PrefixEncoder(self._tokens, self._merges.tolist())

    def _split_at_special_tokens(self, texts: pa.Array) -> tuple[pa.Array, list[int]]:
        """Return all segments and the count per text. Each special token is its own segment."""
        longest_first = sorted(self._special, key=len, reverse=True)
        pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})".encode()
        )
        segments, counts = [], []
        for text in texts.cast(pa.large_binary()).to_pylist():
            parts = pattern.split(text)
            parts[1::2] = [
                _SPECIAL_TOKEN_MARKER + b"%d" % self._special[name.decode()]
                for name in parts[1::2]
            ]
            segments += parts
            counts.append(len(parts))
        return pa.array(segments, pa.large_binary()), counts

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_encoder"}


class _PrefixEncoder:
    def __init__(self, tokens: list[str], merges: list[list[int]]):
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._made_by: list[tuple[int, int, int]] = [(-1, -1, -1)] * len(tokens)
        self._automaton = ahocorasick.Automaton()
        reachable = {id_ for id_, token in enumerate(tokens) if len(token) == 1}
        for rank, (left, right, merged) in enumerate(merges):
            # Skip merges whose inputs are never adjacent, since the merged token is unreachable.
            if (
                left in reachable
                and right in reachable
                and self._is_compatible(left, right)
            ):
                self._rank_of_pair[left, right] = rank
                self._made_by[merged] = rank, left, right
                reachable.add(merged)
        for id_ in reachable:
            self._automaton.add_word(tokens[id_], (id_, len(tokens[id_])))
        self._automaton.make_automaton()
        # Only pre-tokenization is delegated to the library, since it uses its own Unicode version.
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._is_compatible)
        self.encode_chunk = lru_cache(CHUNK_CACHE_SIZE)(self._encode_chunk)

    def _encode_chunk(self, chunk: bytes) -> bytes:
        """Encode a chunk and return its token ids packed as 32-bit integers."""
        if chunk.startswith(b" ") and chunk[1:].isalpha():
            ids = self._encode_word(_SPACE_MARKER + chunk[1:].decode())
        elif chunk.startswith(_SPECIAL_TOKEN_MARKER):
            ids = [int(chunk[1:])]
        else:
            words = self._split(chunk.decode())
            ids = [id_ for word, _ in words for id_ in self._encode_word(word)]
        return array("i", ids).tobytes()

    def _encode_word(self, word: str) -> list[int]:
        is_compatible = self._compatible
        last_token: list = [None] * len(word)
        for end, match in self._automaton.iter(word):
            if last_token[end] is None:
                prev_end = end - match[1]
                if prev_end < 0 or is_compatible(last_token[prev_end][0], match[0]):
                    last_token[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            id_, length = last_token[end]
            ids.append(id_)
            end -= length
        return ids[::-1]

    def _is_compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse, checking that no cross-token merge applies first."""
        rank_limit = math.inf
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._made_by[left]
            right_rank, right_head, _ = self._made_by[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # On equal rank, the leftmost merge is applied first.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark context-independent pre-token boundaries: at a word's leading space and after a word."""
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] = (data[:-1] == ord(" ")) & ~_MAYBE_WHITESPACE[data[1:]]
    is_boundary[1:] |= _LETTER[data[:-1]] & _WORD_TERMINATOR[data[1:]]
    return is_boundary


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pretokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip")
        ),
    ]
    is_byte_level = pretokenizer.get("type") == "ByteLevel" and pretokenizer.get(
        "use_regex", True
    )
    if (
        any(unsupported)
        or not is_byte_level
        or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
    ):
        raise ValueError(
            "only byte-level BPE without normaliser, prefixes or dropout is supported"
        )
