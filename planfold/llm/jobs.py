"""Table-level jobs for the corpus operators, each returning one summary row per input row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.llm import bpe, personal_data, secret_scan
from planfold.llm.decontamination import find_benchmark_leaks
from planfold.llm.embedding_dedup import embedding_components
from planfold.llm.jaccard import jaccard_components
from planfold.llm.language import fit_language_model, identify_language
from planfold.llm.page_text import extract_main_text
from planfold.llm.spans import span_summary
from planfold.llm.token_counts import UnigramModel, count_tokens
from planfold.llm.url_filters import (
    ALLOW,
    BLOCK,
    SITE,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from planfold.sources.tables import Source, read_table

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Default crawl policy as (host, path, verdict) tuples.
DEFAULT_SITE_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Fallback blocklists for URLs that match no site rule: host keywords for gambling, pharma, adult
# and advertising sites, plus login and download paths.
BLOCKED_HOST_WORDS = (
    *("bets", "betting", "casino", "poker"),
    *("cialis", "pills", "viagra"),
    *("escort", "porn", "xxx"),
    *("ads", "adserver", "tracker"),
)
BLOCKED_PATHS = ("/wp-admin/", "/wp-login.php^", "/*.apk|", "/*.exe|")
BLOCKED_PATTERNS = (
    *((f"^{word}^", "host", BLOCK) for word in BLOCKED_HOST_WORDS),
    *((pattern, "url", BLOCK) for pattern in BLOCKED_PATHS),
)


def near_duplicate_groups(
    spark: SparkSession,
    source: Source,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Return each document's shingle count and the first document in its near-duplicate group."""
    docs = read_table(spark, source, "documents")
    return jaccard_components(
        docs, shingle_words=shingle_words, threshold=threshold
    ).drop("key")


def personal_data_report(
    spark: SparkSession,
    source: Source,
    *,
    max_disclosure: float = 0.95,
    min_support: int = 3,
) -> DataFrame:
    """Report each document's PII (emails, IPs, card and phone numbers) and disclosing terms."""
    docs = read_table(spark, source, "documents")
    sanitised = personal_data.sanitise(
        docs, max_disclosure=max_disclosure, min_support=min_support
    )
    return sanitised.select(
        "doc_id", *span_summary(F.col("spans"), personal_data.PATTERNS)
    )


def page_main_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each web page's main text and the ID of the page it was diffed against."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared_lines"
    )


def embedding_duplicate_groups(
    spark: SparkSession, source: Source, *, threshold: float = 0.98
) -> DataFrame:
    """Group each label's embeddings by cosine similarity and flag one per group to keep."""
    return embedding_components(
        read_table(spark, source, "embeddings"), threshold=threshold
    )


def secret_report(
    spark: SparkSession, source: Source, *, min_score: float = 0.5
) -> DataFrame:
    """Report the credentials detected in each document."""
    scanned = secret_scan.find_secrets(
        read_table(spark, source, "documents"), min_score=min_score
    )
    return scanned.select(
        "doc_id", *span_summary(F.col("secrets"), secret_scan.SECRET_PATTERNS)
    )


def token_id_digests(
    spark: SparkSession, source: Source, *, tokenizer: str = BYTE_PAIR_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning digests for comparing runs."""
    round_trips = bpe.round_trip(
        read_table(spark, source, "documents"), bpe.BytePairCodec(tokenizer)
    )
    return round_trips.select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and SHA-256 digests of the packed IDs and decoded text."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def url_verdicts(
    spark: SparkSession,
    source: Source,
    *,
    sites: Sequence[Sequence[str]] = DEFAULT_SITE_RULES,
    patterns: Sequence[Sequence[str]] = BLOCKED_PATTERNS,
) -> DataFrame:
    """Return each URL's allow/block verdict with the matching site `rule` or fallback `pattern`."""
    site_table = spark.createDataFrame(
        sites, "host string, path string, verdict string"
    )
    pattern_table = spark.createDataFrame(
        patterns, "pattern string, scope string, verdict string"
    )
    rules = compile_site_rules(site_table).union(compile_pattern_rules(pattern_table))
    is_site_rule = F.col("family") == SITE
    return apply_url_rules(read_table(spark, source, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def benchmark_leak_report(
    spark: SparkSession, source: Source, *, threshold: float = 0.75, radius: int = 11
) -> DataFrame:
    """Report benchmark contamination per document, listing matches as item:start:end."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    scanned = find_benchmark_leaks(docs, benchmark, threshold=threshold, radius=radius)
    passages = F.transform(
        "leaks", lambda x: F.concat_ws(":", x.item_id, x.start, x.end)
    )
    return scanned.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(passages, ",").alias("passages"),
    )


def language_predictions(
    spark: SparkSession, source: Source, *, max_samples: int = 8000
) -> DataFrame:
    """Train a language classifier on a 75% split and predict the language of every document."""
    docs = read_table(spark, source, "documents")
    model = fit_language_model(docs.where(~is_held_out()), max_samples=max_samples)
    return identify_language(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def unigram_token_counts(
    spark: SparkSession, source: Source, *, tokenizer: str = PIECE_TOKENIZER
) -> DataFrame:
    """Count each document's tokens using a unigram model built from a SentencePiece vocabulary."""
    model = UnigramModel.from_sentencepiece(tokenizer)
    return count_tokens(read_table(spark, source, "documents"), model).select(
        "doc_id", "n_tokens"
    )
