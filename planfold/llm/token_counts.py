"""Count tokens under a unigram model using the Viterbi algorithm, with prefixes cached in a trie.

The best segmentation of a prefix doesn't depend on what follows it. Each trie node therefore
stores the forward score and token count of its prefix, computed once for all pre-tokens sharing
that prefix. A pre-token's count is read from its terminal node, without producing any tokens.
"""

import math
from array import array
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from planfold.llm.chunks import Chunks, read_tokenizer_file
from planfold.llm.tasks import map_texts

# A Python worker resets its trie once it exceeds this many nodes (about 150 bytes each).
TRIE_NODES = 600_000
# Unknown characters score this much below the lowest-scoring piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

_SPACE_MARKER = "▁"


def count_tokens(docs: DataFrame, model: "UnigramModel") -> DataFrame:
    """Add or replace `n_tokens`, the token count of the best segmentation of the full `text`.

    Null or empty text has 0 tokens. Ties go to the segmentation with the longest last piece.
    Every row, including duplicates, is processed independently without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    counts = map_texts(
        docs.sparkSession, lambda texts: broadcast_model.value.count(texts), "long"
    )
    return docs.withColumn("n_tokens", counts)


class UnigramModel:
    """A vocabulary of pieces and their log probabilities, where U+2581 represents a space.

    Text is prefixed with a space but not otherwise normalised. Out-of-vocabulary characters use
    byte fallback, counting as one token per UTF-8 byte.
    """

    def __init__(self, log_probabilities: dict[str, float]):
        self.scores = {
            piece.replace(_SPACE_MARKER, " "): score
            for piece, score in log_probabilities.items()
        }
        if any(" " in piece.lstrip(" ") for piece in self.scores):
            raise ValueError("pieces that span several words are not supported")

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file.

        Unigram models provide their own probabilities. BPE models only provide integer ranks, so
        their probabilities are derived from the piece order using Zipf's law.
        """
        processor = SentencePieceProcessor(model_proto=read_tokenizer_file(path))
        filters = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in filters)
        ]
        scores = [processor.get_score(id_) for id_ in ids]
        if all(score.is_integer() for score in scores):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum()).astype(np.float32).tolist()
        return cls(dict(zip(processor.id_to_piece(ids), scores)))

    def count(self, texts: pa.Array) -> np.ndarray:
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
        )
        chunks = Chunks.of(prefixed, _word_starts)
        counts = np.fromiter(
            map(self._trie.count, chunks.distinct), np.int64, len(chunks.distinct)
        )
        return np.where(
            pc.binary_length(texts).to_numpy() > 0, chunks.totals(counts), 0
        )

    @cached_property
    def _trie(self) -> "ScoredTrie":
        return ScoredTrie(self.scores)

    def __getstate__(self) -> dict:
        return {"scores": self.scores}


class ScoredTrie:
    """A trie of pre-tokens whose nodes hold the best score and token count of their prefix."""

    def __init__(self, scores: dict[str, float], max_nodes: int = TRIE_NODES):
        self._max_nodes = max_nodes
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._start_afresh()

    def __len__(self) -> int:
        return len(self._forward)

    def count(self, pre_token: bytes) -> int:
        count = self._terminals.get(pre_token)
        if count is None:
            if len(self._forward) > self._max_nodes:
                self._start_afresh()
            count = self._terminals[pre_token] = self._insert(pre_token.decode())
        return count

    def _start_afresh(self) -> None:
        # Edge keys pack the character's code point above the 32-bit parent node ID.
        self._edges: dict[int, int] = {}
        self._terminals: dict[bytes, int] = {}
        self._forward, self._counts = array("d", [0.0]), array("i", [0])

    def _insert(self, word: str) -> int:
        edges = self._edges
        forward = self._forward
        counts = self._counts
        node, path = 0, [0]
        for char in word:
            if (node := edges.get(ord(char) << 32 | node)) is None:
                break
            path.append(node)
        prefix_len = len(path) - 1
        pieces_by_end = [[] for _ in range(prefix_len, len(word))]
        for end, piece in self._pieces.iter(word):
            if end >= prefix_len:
                pieces_by_end[end - prefix_len].append(piece)

        for char, pieces in zip(word[prefix_len:], pieces_by_end):
            best, count, parent = -math.inf, 0, path[-1]
            for length, score in pieces:
                start = path[-length]
                if forward[start] + score > best:
                    best = forward[start] + score
                    count = counts[start] + 1
            if char not in self._characters and forward[parent] + self._unknown > best:
                best = forward[parent] + self._unknown
                count = counts[parent] + len(char.encode())
            edges[ord(char) << 32 | parent] = node = len(forward)
            path.append(node)
            forward.append(best)
            counts.append(count)
        return counts[path[-1]]


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark the start of each run of spaces. No piece can cross these boundaries."""
    spaces = data == ord(" ")
    spaces[1:] &= ~spaces[:-1]
    return spaces
