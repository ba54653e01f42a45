"""Build the distinct shingle sets of a corpus, with tokens ranked by set frequency.

A *token* is a 48-bit shingle hash. Sets are keyed by size and a 64-bit digest, so exact duplicates
collapse into one set up front. Counting token frequencies across the corpus is the largest shuffle
in a similarity join, so tokens are shuffled in packed blocks (six bytes per token) instead of rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planfold.llm.arrays import mix, run_offsets, run_indices, concat_ranges, find_runs
from planfold.llm.tasks import (
    materialize,
    prepare_workers,
    row_key,
    text_slices,
    to_valid_utf8,
)
from planfold.llm.words import Words, shingle_hashes, build_normalization_table

TOKEN_BITS = 48
TOKENS_PER_TASK = 3_000_000
# Heavy hitters are tokens found in this many sets of one slice, or sets with this many copies.
HEAVY_HITTER_THRESHOLD = 16
# Broadcast limit for each kind of heavy hitter. Exceeding it only affects where a token is counted.
MAX_HEAVY_HITTERS = 100_000

_NORMALIZATION_TABLE = build_normalization_table("\t\n\v\f\r")
_ROW_BITS = 64 - TOKEN_BITS
_BLOCK_SCHEMA = "task int, digests binary, sizes binary, counts binary, tokens binary"


def frequency_rank(frequency: np.ndarray) -> np.ndarray:
    """Encode frequencies on a log scale in the top 16 bits, so that rare tokens sort first."""
    return (1024 * np.log2(frequency)).astype(np.uint64) << TOKEN_BITS


@dataclass(frozen=True)
class TokenSets:
    """Full or partial token sets: entry `i` holds `counts[i]` of its set's `sizes[i]` tokens."""

    digests: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "TokenSets":
        """Build each text's shingle set. A text with fewer than `width` words is one shingle."""
        words = Words.of(texts, _NORMALIZATION_TABLE)
        n_full = np.maximum(words.counts - width + 1, 0)
        short_rows = np.flatnonzero((words.counts > 0) & (n_full == 0))
        hashes = [
            shingle_hashes(words.hashes, width)[
                concat_ranges(words.bounds[:-1], n_full)
            ]
        ]
        for start, end in zip(words.bounds[short_rows], words.bounds[short_rows + 1]):
            hashes.append(shingle_hashes(words.hashes[start:end], end - start))
        rows = np.concatenate([run_indices(n_full), short_rows]).astype(np.uint64)
        keys = np.sort(rows << TOKEN_BITS | np.concatenate(hashes) >> _ROW_BITS)
        keys = keys[find_runs(keys)[0]]
        sizes = np.bincount((keys >> TOKEN_BITS).astype(np.int64), minlength=len(texts))
        tokens = keys << _ROW_BITS >> _ROW_BITS
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens))])
        return cls(
            np.diff(prefix_sums[run_offsets(sizes)]).view(np.int64),
            sizes,
            sizes,
            tokens,
        )

    @classmethod
    def from_blocks(
        cls, batches: Iterable[pa.RecordBatch], token_bytes: int
    ) -> "TokenSets":
        packed = {
            name: bytearray() for name in ("digests", "sizes", "counts", "tokens")
        }
        for batch in batches:
            for name, buffer in packed.items():
                buffer += b"".join(batch[name].to_pylist())
        tokens = np.zeros((len(packed["tokens"]) // token_bytes, 8), np.uint8)
        tokens[:, :token_bytes] = np.frombuffer(packed["tokens"], np.uint8).reshape(
            -1, token_bytes
        )
        sizes, counts = (
            np.frombuffer(packed[name], "<i4") for name in ("sizes", "counts")
        )
        return cls(
            np.frombuffer(packed["digests"], "<i8"),
            sizes,
            counts,
            tokens.view("<u8")[:, 0],
        )

    def to_blocks(self, tasks: np.ndarray, token_bytes: int) -> pa.RecordBatch:
        """Pack the tokens into one row per target task. `tasks` holds each token's task ID."""
        order = np.argsort(
            tasks.astype(np.min_scalar_type(tasks.max(initial=0))), kind="stable"
        )
        tasks = tasks[order]
        entries = run_indices(self.counts)[order]
        starts, counts = find_runs(tasks, entries)
        block_starts, entry_counts = find_runs(tasks[starts])
        tokens = self.tokens[order].view(np.uint8).reshape(-1, 8)[:, :token_bytes]
        return pa.record_batch(
            {
                "task": tasks[starts[block_starts]].astype(np.int32),
                "digests": _to_binary_array(
                    self.digests[entries[starts]], entry_counts, 8
                ),
                "sizes": _to_binary_array(
                    self.sizes[entries[starts]].astype("<i4"), entry_counts, 4
                ),
                "counts": _to_binary_array(counts.astype("<i4"), entry_counts, 4),
                "tokens": _to_binary_array(tokens, find_runs(tasks)[1], token_bytes),
            }
        )

    def take(self, indices: np.ndarray) -> "TokenSets":
        counts = self.counts[indices]
        tokens = self.tokens[concat_ranges(run_offsets(self.counts)[indices], counts)]
        return TokenSets(self.digests[indices], self.sizes[indices], counts, tokens)

    def distinct(self) -> "TokenSets":
        """Deduplicate by digest and size, assuming entries of the same set are identical."""
        order = np.lexsort([self.sizes, self.digests])
        return self.take(order[find_runs(self.digests[order], self.sizes[order])[0]])

    def merged(self) -> "TokenSets":
        """Merge the partial entries of each set into a single entry."""
        parts = self.take(np.lexsort([self.sizes, self.digests]))
        starts, _ = find_runs(parts.digests, parts.sizes)
        counts = np.add.reduceat(parts.counts, starts)
        return TokenSets(
            parts.digests[starts], parts.sizes[starts], counts, parts.tokens
        )

    def home_tasks(self, n_tasks: int) -> np.ndarray:
        """Return each token's task ID when partitioning by set digest."""
        return np.repeat(self.digests % n_tasks, self.counts)


@dataclass(frozen=True)
class ShingledCorpus:
    """The set membership and shared tokens of a corpus.

    `members` has `key` (see `row_key`), `digest` and `size` for every input row.
    `shared_blocks` is partitioned by set; read each partition with `read_shared_sets`.
    """

    members: DataFrame
    shared_blocks: DataFrame


def shingle_corpus(docs: DataFrame, width: int) -> ShingledCorpus:
    """Shingle `docs` (`doc_id`, `text`) and count the distinct sets that contain each token.

    The first pass finds heavy hitters. To avoid skew, the second pass shuffles each large duplicate
    group only once and spreads heavy-hitter tokens, ranked in the first pass, across all tasks.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        row_key("doc_id", "text").alias("key"), to_valid_utf8().alias("text")
    )
    key_type = texts.schema["key"].dataType.simpleString()
    first_pass = materialize(
        texts.mapInArrow(
            lambda batches: _profile_batches(batches, width),
            f"key {key_type}, digest long, size long, token long, n_sets long",
        )
    )
    members = first_pass.where(F.isnull("token")).select("key", "digest", "size")
    heavy_hitters = spark.sparkContext.broadcast(
        _collect_heavy_hitter_tokens(first_pass)
    )
    sender_ids = spark.sparkContext.broadcast(_collect_heavy_hitter_senders(members))
    n_tokens = members.agg(F.sum("size")).first()[0] or 0
    n_tasks = max(
        n_tokens // TOKENS_PER_TASK + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def emit_token_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, sets in _shingled_slices(batches, width):
            rows = zip(
                sets.digests.tolist(), sets.sizes.tolist(), keys.field("id").to_pylist()
            )
            is_sender = [
                sender_ids.value.get((digest, size), id_) == id_
                for digest, size, id_ in rows
            ]
            sets = sets.take(np.flatnonzero(is_sender)).distinct()
            is_heavy_hitter = heavy_hitters.value.frequency(sets.tokens) > 0
            token_tasks = (sets.tokens % n_tasks).astype(np.int64)
            yield sets.to_blocks(
                np.where(is_heavy_hitter, sets.home_tasks(n_tasks), token_tasks), 6
            )

    def emit_shared_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shared = _rank_shared_tokens(
            TokenSets.from_blocks(batches, 6).distinct(), heavy_hitters.value
        )
        yield shared.to_blocks(shared.home_tasks(n_tasks), 8)

    by_token = texts.mapInArrow(emit_token_blocks, _BLOCK_SCHEMA).repartitionById(
        n_tasks, "task"
    )
    by_set = by_token.mapInArrow(emit_shared_blocks, _BLOCK_SCHEMA).repartitionById(
        n_tasks, "task"
    )
    return ShingledCorpus(members, by_set)


def read_shared_sets(blocks: Iterable[pa.RecordBatch]) -> TokenSets:
    """Read one partition's sets, each holding the ranked tokens it shares with other sets."""
    return TokenSets.from_blocks(blocks, 8).merged()


@dataclass(frozen=True)
class _HeavyHitterTokens:
    """Sorted heavy-hitter tokens, terminated by a sentinel, and their observed set counts."""

    tokens: np.ndarray
    n_sets: np.ndarray

    def frequency(self, tokens: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.tokens, tokens)
        return np.where(self.tokens[indices] == tokens, self.n_sets[indices], 0)


def _collect_heavy_hitter_tokens(first_pass: DataFrame) -> _HeavyHitterTokens:
    by_token = first_pass.where(F.isnotnull("token")).groupBy("token")
    ranked = by_token.agg(F.sum("n_sets").alias("n_sets")).orderBy(
        F.desc("n_sets"), "token"
    )
    tokens, n_sets = zip(*sorted(ranked.take(MAX_HEAVY_HITTERS)), (1 << TOKEN_BITS, 0))
    return _HeavyHitterTokens(np.array(tokens, np.uint64), np.array(n_sets))


def _collect_heavy_hitter_senders(members: DataFrame) -> dict[tuple[int, int], int]:
    groups = members.groupBy("digest", "size").agg(
        F.count("*").alias("copies"), F.min("key.id").alias("sender")
    )
    heavy_hitters = groups.where(F.col("copies") >= HEAVY_HITTER_THRESHOLD).orderBy(
        F.desc("copies"), "digest"
    )
    return {
        (row.digest, row.size): row.sender
        for row in heavy_hitters.take(MAX_HEAVY_HITTERS)
    }


def _shingled_slices(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.StructArray, TokenSets]]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            yield batch["key"][rows], TokenSets.of_texts(batch["text"][rows], width)


def _profile_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text and one row per heavy-hitter token in each slice."""
    names = ["key", "digest", "size", "token", "n_sets"]
    for keys, sets in _shingled_slices(batches, width):
        nulls = pa.nulls(len(keys), pa.int64())
        yield pa.record_batch([keys, sets.digests, sets.sizes, nulls, nulls], names)
        tokens = np.sort(sets.distinct().tokens).view(np.int64)
        starts, n_sets = find_runs(tokens)
        frequent = np.flatnonzero(n_sets >= HEAVY_HITTER_THRESHOLD)
        null_keys = pa.nulls(len(frequent), keys.type)
        nulls = pa.nulls(len(frequent), pa.int64())
        yield pa.record_batch(
            [null_keys, nulls, nulls, tokens[starts[frequent]], n_sets[frequent]], names
        )


def _rank_shared_tokens(
    parts: TokenSets, heavy_hitters: _HeavyHitterTokens
) -> TokenSets:
    """Drop tokens that occur in only one set and prefix the rest with their frequency rank."""
    order = np.argsort(parts.tokens)
    sorted_tokens = parts.tokens[order]
    starts, local_freq = find_runs(sorted_tokens)
    profiled_freq = heavy_hitters.frequency(sorted_tokens[starts])
    frequency = np.empty(len(order), np.int64)
    frequency[order] = np.repeat(
        np.where(profiled_freq > 0, profiled_freq, local_freq), local_freq
    )
    is_shared = frequency > 1
    counts = np.diff(run_offsets(is_shared)[run_offsets(parts.counts)])
    ranked = frequency_rank(frequency[is_shared]) | parts.tokens[is_shared]
    return TokenSets(parts.digests, parts.sizes, counts, ranked)


def _to_binary_array(
    values: np.ndarray, counts: np.ndarray, value_bytes: int
) -> pa.Array:
    offsets = (run_offsets(counts) * value_bytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)
