"""Corpus pipeline: language filtering, deduplication, decontamination, masking and tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns, including any extra ones. Empty input produces empty
output, and duplicate rows pass through until the deduplication stage, which keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.llm import bpe
from planfold.llm.decontamination import drop_contaminated
from planfold.llm.jaccard import drop_near_duplicates
from planfold.llm.jobs import BYTE_PAIR_TOKENIZER, is_held_out, round_trip_digests
from planfold.llm.language import fit_language_model, filter_by_language_score
from planfold.llm.secret_scan import mask_secrets
from planfold.llm.tasks import materialize
from planfold.sources.tables import Source, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no known majority language."""
    return filter_by_language_score(
        docs, fit_language_model(docs.where(~is_held_out()))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest doc_id. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Mask secrets and recompute `n_chars`. No rows are dropped; null texts stay null."""
    n_chars = F.coalesce(F.length("text").cast("long"), "n_chars")
    return mask_secrets(docs).withColumn("n_chars", n_chars)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Encode each text as `token_ids` (empty if null), with digests of the ids and decoded text."""
    encoded_df = bpe.round_trip(docs, bpe.BytePairCodec(BYTE_PAIR_TOKENIZER))
    return encoded_df.select(
        "doc_id", *round_trip_digests(), "lang", "source", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
