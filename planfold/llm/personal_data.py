"""Detect and redact PII, and the terms that disclose it, using only DataFrame expressions.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(JASIST 2016). Protected entities are the addresses and numbers matched by `PATTERNS`. A term's
*disclosure* of an entity is their pointwise mutual information over the corpus, normalised by the
entity's information content. It is 1 for a term that never occurs without the entity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planfold.llm.spans import locate_matches, replace_spans
from planfold.llm.tasks import materialize, row_key, to_valid_utf8
from planfold.operators.lookups import broadcast_if_small

# PII regexes. The lookbehinds and possessive quantifiers don't affect what matches; they prevent
# quadratic backtracking and regex stack overflows on long runs of letters or digits.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def sanitise(
    docs: DataFrame,
    *,
    max_disclosure: float = 0.95,
    min_support: int = 3,
    context_chars: int = 100,
    stem_chars: int = 3,
) -> DataFrame:
    """Return `doc_id`, the PII `spans` and the `sanitised` text for every row of `docs`.

    A span has `start`, `kind`, `end` (code points, exclusive) and `replacement`. Spans are sorted
    by start, then by kind in `PATTERNS` order. Entities are replaced with tags such as '[EMAIL]'.

    A term co-occurs with an entity if it appears within `context_chars` of it. A term that does so
    in at least `min_support` distinct texts, with a disclosure of at least `max_disclosure`, is
    flagged as a 'term' span throughout the corpus. It is generalised to its first `stem_chars`
    characters plus '*' if that stem's disclosure is below the threshold, and redacted otherwise.
    Terms are words longer than `stem_chars` characters, compared in lower case.

    Null text is treated as empty. Duplicate rows are preserved. Other columns are ignored.
    """
    texts = docs.select(
        row_key("doc_id", "text").alias("key"), to_valid_utf8().alias("text")
    )
    entities = materialize(_find_entities(texts, context_chars))
    word_pattern = F.lit(f"{_WORD_CHARACTER}{{{stem_chars + 1},}}+")
    disclosures = _compute_disclosure_scores(
        texts, entities, word_pattern, stem_chars, min_support
    )
    disclosing_terms = disclosures.where(F.col("disclosure") >= max_disclosure).select(
        "term",
        F.when(F.col("stem_disclosure") < max_disclosure, F.concat("stem", F.lit("*")))
        .otherwise("[TERM]")
        .alias("replacement"),
    )
    columns = ["key", "kind", "start", "end", "replacement"]
    entity_spans = entities.withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )
    term_spans = _term_spans(texts, materialize(disclosing_terms), word_pattern)
    spans_by_text = materialize(
        _collect_sorted_spans(
            entity_spans.select(columns).union(term_spans.select(columns))
        )
    )

    spans = F.coalesce("spans", F.array().cast(spans_by_text.schema["spans"].dataType))
    return texts.join(spans_by_text, "key", "left").select(
        F.col("key.id").alias("doc_id"),
        F.transform(spans, lambda span: span.dropFields("rank", "covered_to")).alias(
            "spans"
        ),
        replace_spans("text", spans).alias("sanitised"),
    )


def _find_entities(texts: DataFrame, context_chars: int) -> DataFrame:
    pattern_map = F.create_map(
        *(F.lit(item) for entry in PATTERNS.items() for item in entry)
    )
    searches = texts.select(
        "key", "text", F.explode(pattern_map).alias("kind", "pattern")
    )
    # The email regex is attempted at every word, so skip it for texts without an '@'.
    searches = searches.where((F.col("kind") != "email") | F.col("text").contains("@"))

    digits = F.regexp_replace("value", "[^0-9]", "")
    is_valid = (
        F.when(
            F.col("kind") == "ip",
            F.forall(
                F.split("value", r"\."), lambda octet: octet.try_cast("double") <= 255
            ),
        )
        .when(
            F.col("kind") == "card",
            F.length(digits).between(12, 19) & _passes_luhn(digits),
        )
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    normalised = F.when(F.col("kind").isin("card", "phone"), digits).otherwise(
        F.lower("value")
    )
    # Drop the outermost word of a full-length context window, since it may be truncated.
    before = F.regexp_replace(
        "before", rf"(?s)^(?=.{{{context_chars}}}){_WORD_CHARACTER}*+", ""
    )
    after = F.regexp_replace(
        "after", rf"(?s){_WORD_CHARACTER}++\z(?<=.{{{context_chars}}})", ""
    )
    return (
        locate_matches(searches, context_chars)
        .where(is_valid)
        .withColumn("entity", F.xxhash64("kind", normalised))
        .withColumn("context", F.concat_ws(" ", before, after))
        .select("key", "kind", "start", "end", "entity", "context")
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    luhn_values = F.transform(F.reverse(F.split(digits, "")), to_luhn_value)
    return F.aggregate(luhn_values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _extract_terms(text_col: str, word_pattern: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text_col), word_pattern, 0))


def _compute_disclosure_scores(
    texts: DataFrame,
    entities: DataFrame,
    word_pattern: Column,
    stem_chars: int,
    min_support: int,
) -> DataFrame:
    """Compute the maximum disclosure of any entity by each supported `term` and by its `stem`.

    All frequencies are corpus-wide document frequencies. A stem's frequency is approximated by
    that of its most frequent term, which can only overestimate its disclosure.
    """
    stem = F.left("term", F.lit(stem_chars)).alias("stem")
    all_terms = texts.select(
        F.explode(_extract_terms("text", word_pattern)).alias("term")
    )
    term_counts = materialize(
        all_terms.groupBy("term").agg(F.count("*").alias("n_term"))
    )
    stem_counts = term_counts.groupBy(stem).agg(F.max("n_term").alias("n_stem"))

    n_docs = F.count_distinct("key")
    n_distinct_texts = F.count_distinct("key.content")
    frequent_entities = (
        entities.groupBy("entity")
        .agg(n_docs.alias("n_entity"), n_distinct_texts.alias("support"))
        .where(F.col("support") >= min_support)
    )
    cooccurrences = entities.join(
        broadcast_if_small(materialize(frequent_entities)), "entity"
    ).select(
        "key",
        "entity",
        "n_entity",
        F.explode(_extract_terms("context", word_pattern)).alias("term"),
    )
    by_term = cooccurrences.groupBy("entity", "n_entity", "term", stem).agg(
        n_docs.alias("n_both"), n_distinct_texts.alias("support")
    )
    by_stem = cooccurrences.groupBy("entity", stem).agg(n_docs.alias("n_both_stem"))
    corpus_size = F.lit(float(texts.count()))

    def score_disclosure(joint_count_col: str, count_col: str) -> Column:
        information = F.log(corpus_size / F.col("n_entity"))
        return F.max(
            1
            + F.try_divide(
                F.log(F.col(joint_count_col) / F.col(count_col)), information
            )
        )

    return (
        by_term.where(F.col("support") >= min_support)
        .join(by_stem, ["entity", "stem"])
        .join(broadcast_if_small(materialize(stem_counts)), "stem")
        .join(term_counts, "term")
        .groupBy("term", "stem")
        .agg(
            score_disclosure("n_both", "n_term").alias("disclosure"),
            score_disclosure("n_both_stem", "n_stem").alias("stem_disclosure"),
        )
    )


def _term_spans(
    texts: DataFrame, disclosing_terms: DataFrame, word_pattern: Column
) -> DataFrame:
    """Find each text's disclosing terms with a semi join, then locate only those terms."""
    spellings = F.explode(
        F.array_distinct(F.regexp_extract_all("text", word_pattern, 0))
    )
    pattern = F.format_string(
        f"(?<!{_WORD_CHARACTER})(?:%s)(?!{_WORD_CHARACTER})",
        F.array_join(F.collect_set("spelling"), "|"),
    )
    searches = materialize(
        texts.select("key", spellings.alias("spelling"))
        .join(
            broadcast_if_small(disclosing_terms),
            F.lower("spelling") == F.col("term"),
            "left_semi",
        )
        .groupBy("key")
        .agg(pattern.alias("pattern"), F.lit(TERM).alias("kind"))
    )
    matches = locate_matches(texts.join(broadcast_if_small(searches), "key"))
    return matches.join(
        broadcast_if_small(disclosing_terms), F.lower("value") == F.col("term")
    )


def _collect_sorted_spans(spans: DataFrame) -> DataFrame:
    """Collect each text's sorted `spans` for `replace_spans`, dropping terms inside an entity."""
    rank = F.array_position(F.lit([*PATTERNS, TERM]), F.col("kind"))
    window = Window.partitionBy("key").orderBy("start", "rank")
    covered_to = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span = F.struct("start", "rank", "kind", "end", "replacement", "covered_to")
    return (
        spans.withColumn("rank", rank)
        .withColumn("covered_to", F.coalesce(covered_to, F.lit(0)))
        .where((F.col("kind") != TERM) | (F.col("end") > F.col("covered_to")))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
