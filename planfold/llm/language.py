"""Language identification with a byte-level recurrent neural network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from planfold.llm.arrays import run_indices, concat_ranges
from planfold.llm.gru import ByteGru, train
from planfold.llm.tasks import map_texts, to_valid_utf8

UNDETERMINED = "und"
SEGMENT_BYTES = 64
SNIPPET_CHARS = 512
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_SEGMENTS_PER_PASS = 1024
_SEGMENTS_PER_STEP = 64


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteGru

    def identify(self, texts: pa.Array) -> list[tuple[str, float]]:
        """Return each text's predicted language and its mean probability over all bytes."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        encoded = texts.cast(pa.large_binary()).to_pylist()
        segments, lengths, text_indices = _split_into_segments(encoded)
        totals = np.zeros((len(texts), len(self.languages)))
        for offset in range(0, len(segments), _SEGMENTS_PER_PASS):
            batch = slice(offset, offset + _SEGMENTS_PER_PASS)
            byte_probs = self.network.probabilities(segments[batch].T)
            byte_probs *= _padding_mask(lengths[batch])[:, None]
            np.add.at(totals, text_indices[batch], byte_probs.sum(0).T)
        has_letters = pc.match_substring_regex(texts, _LETTER).to_pylist()
        return [
            (
                (self.languages[scores.argmax()], scores.max() / scores.sum())
                if has_letter
                else (UNDETERMINED, 0.0)
            )
            for scores, has_letter in zip(totals, has_letters)
        ]


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    max_samples: int = 8000,
    hidden: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train on snippets from at most `max_samples` rows (`text`, `lang`), balanced by language.

    Rows with no label or no letters are ignored; if none remain, the model always predicts 'und'.
    Rows are sampled by text hash, so the model doesn't depend on row order or partitioning.
    Increase `hidden` and `steps` when training on dozens of languages.
    """
    samples = _sample_snippets(labelled_docs, max_samples)
    languages = tuple(sorted({row.lang for row in samples}))
    rng = np.random.default_rng(seed)
    network = ByteGru.random(hidden, len(languages), rng)
    if samples:
        segments, lengths, text_indices = _split_into_segments(
            [row.snippet.encode() for row in samples]
        )
        labels = np.array([languages.index(row.lang) for row in samples])[text_indices]
        sample_probs = 1 / np.bincount(labels)[labels] / len(languages)
        batches = rng.choice(len(labels), (steps, _SEGMENTS_PER_STEP), p=sample_probs)
        train(
            network,
            [
                (segments[batch].T, labels[batch], _padding_mask(lengths[batch]))
                for batch in batches
            ],
        )
    return LanguageModel(languages, network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `language`, a struct of `lang` and `score` predicted from the full `text`.

    The network classifies every byte in segments of `SEGMENT_BYTES`, and the probabilities are
    averaged over the text. Null text or text with no letters yields 'und' with score 0. Ties go to
    the language that sorts first. All rows, including duplicates, are scored independently without
    a shuffle.
    """
    return docs.withColumn("language", _prediction_column(docs.sparkSession, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least `min_score` for a known language.

    A model with no languages cannot score text, so all rows containing a letter are kept.
    """
    if not model.languages:
        return docs.where(to_valid_utf8().rlike(_LETTER))
    predictions = docs.select(
        F.struct("*").alias("row"),
        _prediction_column(docs.sparkSession, model).alias("language"),
    )
    is_known = F.col("language.lang") != UNDETERMINED
    return predictions.where(is_known & (F.col("language.score") >= min_score)).select(
        "row.*"
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    return map_texts(spark, model.identify, "struct<lang: string, score: double>")


def _sample_snippets(labelled_docs: DataFrame, max_samples: int) -> list[Row]:
    texts = labelled_docs.where(F.isnotnull("lang")).select(
        "lang", to_valid_utf8().alias("text")
    )
    lang_counts = texts.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return []
    quota = max_samples / len(lang_counts)
    fractions = F.create_map(
        *(F.lit(item) for lang, count in lang_counts for item in (lang, quota / count))
    )
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - SNIPPET_CHARS, F.lit(0)) + 1)
        + 1
    )
    return (
        texts.where(
            F.shiftrightunsigned(text_hash, 11) / 2.0**53 < fractions[F.col("lang")]
        )
        .select(
            "lang",
            F.substring("text", start.cast("int"), SNIPPET_CHARS).alias("snippet"),
        )
        .where(F.col("snippet").rlike(_LETTER))
        .distinct()
        .orderBy(F.xxhash64("snippet"), "lang")
        .take(max_samples)
    )


def _split_into_segments(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded segments, their unpadded byte lengths and their source text indices."""
    lengths = np.array([len(text) for text in texts])
    counts = -(-lengths // SEGMENT_BYTES)
    padded = b"".join(
        text.ljust(count * SEGMENT_BYTES) for text, count in zip(texts, counts)
    )
    text_indices = run_indices(counts)
    remaining = lengths[text_indices] - concat_ranges(
        np.zeros_like(counts), counts, SEGMENT_BYTES
    )
    segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES)
    return segments, np.minimum(remaining, SEGMENT_BYTES), text_indices


def _padding_mask(lengths: np.ndarray) -> np.ndarray:
    return (np.arange(SEGMENT_BYTES)[:, None] < lengths).astype(np.float32)
