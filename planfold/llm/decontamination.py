"""Detect benchmark contamination in documents using sliding-window SimHash.

Each item is assigned the largest predefined window size that fits in it at every stride offset,
and all its windows of that size are indexed. Documents are fingerprinted at every stride of each
size, so a verbatim copy of an item always contains a window at Hamming distance 0. Edited items
are detected within the Hamming radius. Candidates are verified by exact weighted shingle overlap.
"""

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from planfold.llm.arrays import run_indices, concat_ranges
from planfold.llm.simhash import MAX_WINDOW, HammingIndex, WindowHasher
from planfold.llm.tasks import map_texts, materialize, to_valid_utf8
from planfold.llm.words import Words, shingle_hashes, build_normalization_table

# SimHash features are word bigrams, because unigrams vary too little between texts.
FEATURE_WORDS = 2
# Maps window size to stride, both in features. Odd sizes avoid ties in the SimHash bit votes.
STRIDES = {
    width: max(width // 4, 1)
    for width in (1, 3, 5, 7, 11, 15, 23, 31, 47, 63, 95, 127, MAX_WINDOW)
}
INDEX_BYTES = 64 * 1024 * 1024
# Memory per benchmark word in a compact index: its window, its shingle and their entries.
BYTES_PER_WORD = 64

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, similarity: double>>"
)
_NORMALIZATION_TABLE = build_normalization_table(
    "".join(map(chr, range(32))) + string.punctuation + "\x7f"
)
_WORDS_PER_PASS = 8192


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add or replace `leaks` with the best-matching passage for each benchmark item in `text`.

    Words are lowercased runs of letters and digits. A passage has the same length as its item.
    Its `similarity` is the weighted fraction of the item's shingles of `shingle_words` (default 5)
    words that it contains, and must be at least `threshold` (default 0.75). A shingle shared by n
    distinct items has weight 1/n, so a question template alone is not a leak. `start` and `end`
    are code point offsets, and ties go to the earliest passage. `radius` (default 11) is the
    Hamming radius for the 64-bit fingerprints.

    Null and empty texts have no leaks, and items shorter than a shingle never match. Items are
    deduplicated, and each row of `docs` is checked independently. The benchmark is broadcast whole
    if its index fits in `index_bytes` (about a million words by default); a larger one is searched
    in batches, with one pass per batch.
    """
    other_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "leaks"
    ]
    return _with_leaks(docs, benchmark, **options).select(*other_cols, "leaks")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows in which `find_benchmark_leaks` finds a leak, leaving the rest unchanged."""
    return (
        _with_leaks(docs, benchmark, **options)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    radius: int = 11,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    if shingle_words < FEATURE_WORDS:
        raise ValueError(f"shingles need at least {FEATURE_WORDS} words")
    spark = docs.sparkSession

    def search(index: Broadcast) -> Column:
        return map_texts(
            spark, lambda texts: index.value.search(texts), _LEAKS_SCHEMA, "row.text"
        )

    result = docs.select(
        F.struct("*").alias("row"), F.array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    words_per_batch = index_bytes // BYTES_PER_WORD
    for batch_id, items in enumerate(
        _collect_in_batches(
            _with_shingle_weights(benchmark, shingle_words), words_per_batch
        )
    ):
        local_index = BenchmarkIndex(
            items, shingle_words, threshold, radius, index_bytes
        )
        index = spark.sparkContext.broadcast(local_index)
        result = materialize(result) if batch_id else result
        result = result.withColumn(
            "leaks", F.sort_array(F.concat("leaks", search(index)))
        )
    return result


def _with_shingle_weights(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate items and add `n_words`, their sorted distinct shingles and shingle weights."""

    def shingle_texts(texts: pa.Array) -> list:
        words = _normalize_words(texts)
        by_text = np.split(words.hashes, words.bounds[1:-1])
        return [
            (len(hashes), shingle_hashes(hashes, shingle_words).view(np.int64))
            for hashes in by_text
        ]

    shingled = map_texts(
        benchmark.sparkSession, shingle_texts, "struct<n: long, all: array<long>>"
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), to_valid_utf8().alias("text")
    ).distinct()
    items = materialize(
        items.withColumns({"digest": F.xxhash64("text"), "words": shingled})
    )
    item_shingles = items.select(
        "digest", F.explode("words.all").alias("shingle")
    ).distinct()
    weights = item_shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    shingles_by_item = (
        item_shingles.join(weights, "shingle")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("held"))
    )
    return items.join(shingles_by_item, "digest").select(
        "item_id",
        "text",
        F.col("words.n").alias("n_words"),
        "held.shingle",
        "held.weight",
    )


def _collect_in_batches(items: DataFrame, words_per_batch: int) -> Iterator[list[Row]]:
    items = materialize(items)
    n_batches = -(-(items.agg(F.sum("n_words")).first()[0] or 0) // words_per_batch)
    for batch_id in range(n_batches):
        if rows := items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_batches) == batch_id
        ).collect():
            yield rows


def _normalize_words(texts: pa.Array) -> Words:
    """Normalize texts and split them into words.

    Both replacements preserve the code point count, so offsets stay valid for the original texts.
    """
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
    return Words.of(pc.utf8_lower(cleaned), _NORMALIZATION_TABLE)


class BenchmarkIndex:
    """Benchmark items with shingle weights and one Hamming index per window size.

    The indexes are expanded if they fit in `max_bytes`, which affects speed but not results.
    """

    def __init__(
        self,
        items: list[Row],
        shingle_words: int,
        threshold: float,
        radius: int,
        max_bytes: int,
    ):
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._ids = [item.item_id for item in items]
        self._held = [(np.array(item.shingle), np.array(item.weight)) for item in items]
        words = _normalize_words(pa.array([item.text for item in items]))
        self._lengths = words.counts
        n_features = self._lengths - FEATURE_WORDS + 1
        min_features = [width + stride - 1 for width, stride in STRIDES.items()]
        widths = np.array(list(STRIDES))[
            np.searchsorted(min_features, n_features, side="right") - 1
        ]
        hasher = WindowHasher(shingle_hashes(words.hashes, FEATURE_WORDS))
        n_words = len(words.hashes)
        available_bytes = max_bytes - n_words * BYTES_PER_WORD
        expanded = HammingIndex.expanded_bytes(n_words, radius) <= available_bytes
        self._indexes = {}
        for width in np.unique(widths).tolist():
            n_windows = np.where(widths == width, n_features - width + 1, 0)
            fingerprints = hasher.fingerprints(
                concat_ranges(words.bounds[:-1], n_windows), width
            )
            index = HammingIndex.of(fingerprints, radius, expanded=expanded)
            self._indexes[width] = index, run_indices(n_windows)

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        words = _normalize_words(texts)
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), positions in self._candidates(words).items():
            similarity, start, end = self._best_passage(
                words, text_idx, item_idx, sorted(positions)
            )
            if similarity >= self._threshold:
                span = words.code_point_span(text_idx, start, end)
                leaks[text_idx].append((self._ids[item_idx], *span, similarity))
        return leaks

    def _candidates(self, words: Words) -> dict[tuple[int, int], set[int]]:
        """Map (text, item) pairs to the word offsets of text windows within the Hamming radius."""
        features = shingle_hashes(words.hashes, FEATURE_WORDS)
        starts = {}
        for width in self._indexes:
            counts = (words.counts - FEATURE_WORDS + 1 - width) // STRIDES[width] + 1
            starts[width] = concat_ranges(
                words.bounds[:-1], np.maximum(counts, 0), STRIDES[width]
            )
        candidates = defaultdict(set)
        for offset in range(0, len(features), _WORDS_PER_PASS):
            hasher = WindowHasher(
                features[offset : offset + _WORDS_PER_PASS + MAX_WINDOW]
            )
            for width, (index, item_indices) in self._indexes.items():
                low, high = np.searchsorted(
                    starts[width], [offset, offset + _WORDS_PER_PASS]
                )
                batch_starts = starts[width][low:high]
                for windows, entries in index.neighbours(
                    hasher.fingerprints(batch_starts - offset, width)
                ):
                    text_indices = (
                        np.searchsorted(
                            words.bounds, batch_starts[windows], side="right"
                        )
                        - 1
                    )
                    for text_idx, item_idx, position in zip(
                        text_indices,
                        item_indices[entries],
                        batch_starts[windows].tolist(),
                    ):
                        candidates[text_idx, item_idx].add(position)
        return candidates

    def _best_passage(
        self, words: Words, text_idx: int, item_idx: int, positions: list[int]
    ) -> tuple[float, int, int]:
        """Find the best item-length passage around the candidate windows.

        Returns its similarity and its start and end word offsets.
        """
        shingles, weights = self._held[item_idx]
        cursor, text_end = words.bounds[text_idx : text_idx + 2].tolist()
        length = min(int(self._lengths[item_idx]), text_end - cursor)
        best_score, best_start = 0.0, cursor
        for position in positions:
            first = max(cursor, position - length)
            last = min(position + length, text_end - length)
            if first > last or length < self._shingle_words or best_score == 1:
                continue
            cursor = last + 1
            text_shingles = shingle_hashes(
                words.hashes[first : last + length], self._shingle_words
            )
            matched_weights = _matched_shingle_weights(
                text_shingles.view(np.int64), shingles, weights, last - first + 1
            )
            scores = np.round(matched_weights / weights.sum(), 9)
            if scores.max() > best_score:
                best_score = float(scores.max())
                best_start = first + int(scores.argmax())
        return best_score, best_start, best_start + length


def _matched_shingle_weights(
    sequence: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n_passages: int
) -> np.ndarray:
    """Sum the weights of the distinct `shingles` found in each sliding passage of `sequence`."""
    span = len(sequence) - n_passages + 1
    shingle_idx = np.minimum(np.searchsorted(shingles, sequence), len(shingles) - 1)
    positions = np.flatnonzero(shingles[shingle_idx] == sequence)
    positions = positions[np.argsort(shingle_idx[positions], kind="stable")]
    shingle_idx = shingle_idx[positions]
    # Count only the first occurrence of each shingle within a passage.
    previous = np.where(
        np.diff(shingle_idx, prepend=-1) == 0, np.roll(positions, 1), -1
    )
    added = np.bincount(
        np.maximum(positions - span, previous) + 1,
        weights[shingle_idx],
        len(sequence) + 1,
    )
    removed = np.bincount(positions + 1, weights[shingle_idx], len(sequence) + 1)
    return np.cumsum(added - removed)[:n_passages]
