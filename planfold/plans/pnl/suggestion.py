"""Suggest P&L lines for fields that are unmapped, residual or under review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.functions.columns import first_match
from planfold.functions.numbers import zero_if_null
from planfold.functions.text import empty_if_null
from planfold.operators.lookups import broadcast_if_small
from planfold.operators.ranking import top_n_per_group
from planfold.operators.sparse import aggregate_sparse
from planfold.plans.pnl.fields import (
    apply_splits,
    build_field_names_df,
    get_field_names,
)
from planfold.plans.pnl.mapping import (
    CUBE_MAP,
    FIELD_MAP,
    RESIDUAL,
    SUMMABLE,
    UNDER_REVIEW,
    is_class,
    read_mapping,
)
from planfold.sources.tables import Source, read_table
from planfold.storage import checkpoint

FIELD_KEY = ("map_name", "field_name")
LINE_DETAILS = ("line_name", "n1")

# Base weight of each feature type, before IDF weighting.
FEATURE_WEIGHTS = {"name": 1.0, "word": 1.0, "letters": 0.25, "sign": 1.0, "size": 0.5}
# Heading tokens are down-weighted because all lines under a heading share them.
HEADING_WEIGHT = 0.5
# Share of positive values: the minimum for an income field and the maximum for a cost field.
INCOME_SHARE, COST_SHARE = 0.7, 0.3
# Minimum scores for suggesting a line and for each confidence label.
MIN_SCORE = 0.05
CONFIDENCE_THRESHOLDS = ((0.6, "strong"), (0.15, "fair"), (MIN_SCORE, "weak"))


def pnl_line_suggestion(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a P&L line for each residual, unmapped or under-review field and cube category.

    A field's features are its name, the name's tokens and character trigrams, and the sign and
    magnitude of its values. The suggestion is the line whose mapped fields, in either mapping,
    are most similar. A sign mismatch, such as a cost on an income line, is heavily penalised
    unless the normalised name matches one of that line's fields. `score` ranges from 0 to 1, and
    `evidence` lists the shared features for the reviewer. Value statistics only help rank lines
    that share a token with the field; if there are none, nothing is suggested.
    """
    operations, cube = (
        read_table(spark, source, name) for name in ("unit_economics", "pnl_cube")
    )
    mapping = read_mapping(spark, source, FIELD_MAP, CUBE_MAP)
    return suggest_lines(checkpoint(compute_field_stats(operations, cube)), mapping)


def compute_field_stats(operations: DataFrame, cube: DataFrame) -> DataFrame:
    """Compute the `positive_share` and mean log10 `magnitude` of each field in both sources."""
    amount = F.col("amount").cast("double")
    stat_exprs = (
        F.avg(F.when(amount != 0, (amount > 0).cast("double"))).alias("positive_share"),
        F.avg(F.log10(F.abs(amount))).alias("magnitude"),
    )
    stats = aggregate_sparse(
        apply_splits(operations), [], get_field_names(operations), *stat_exprs
    )
    fields = build_field_names_df(operations).join(stats, "field_name", "left")
    by_slug = cube.dropna(subset="pnl_slug").groupBy(
        F.col("pnl_slug").alias("field_name")
    )
    return fields.withColumn("map_name", F.lit(FIELD_MAP)).unionByName(
        by_slug.agg(*stat_exprs).withColumn("map_name", F.lit(CUBE_MAP))
    )


def suggest_lines(field_stats: DataFrame, mapping: DataFrame) -> DataFrame:
    """Classify fields by nearest centroid, using the cosine similarity of TF-IDF vectors.

    Fields are joined to lines only on shared features, and the mapping bounds the number of lines.
    """
    unresolved = field_stats.join(
        broadcast_if_small(mapping), list(FIELD_KEY), "left"
    ).where(F.col("line_class").isNull() | is_class(RESIDUAL, UNDER_REVIEW))
    mapped = mapping.where(is_class(SUMMABLE) & ~F.col("line_no").startswith("Z"))
    lines = mapped.groupBy("line_no").agg(
        *(F.min(name).alias(name) for name in LINE_DETAILS)
    )
    scores = _compute_similarities(
        unresolved,
        _compute_centroids(mapped.join(field_stats, list(FIELD_KEY), "left")),
    )
    best_matches = top_n_per_group(
        scores, FIELD_KEY, [F.desc("score"), "line_no"], 1, rank="place"
    )
    return best_matches.join(broadcast_if_small(lines), "line_no", "left").select(
        *FIELD_KEY,
        F.col("line_class").alias("current_class"),
        *(
            F.col(name).alias(f"suggested_{name}")
            for name in ("line_no", *LINE_DETAILS)
        ),
        "score",
        first_match(
            (F.col("score") >= threshold, label)
            for threshold, label in CONFIDENCE_THRESHOLDS
        ).alias("confidence"),
        F.when(F.col("score").isNotNull(), F.col("evidence")).alias("evidence"),
    )


def _compute_similarities(fields: DataFrame, centroids: DataFrame) -> DataFrame:
    """Score each field against the lines it shares a token with; non-matches get nulls."""
    # A feature missing from every line counts towards the field's norm as if one line had it.
    joined_features = (
        fields.select(
            *FIELD_KEY,
            "line_class",
            "positive_share",
            F.inline_outer(_extract_features()),
        )
        .join(centroids, "trait", "left")
        .fillna(1, ["rarity", "line_count"])
    )
    tfidf = F.col("weight") * F.col("rarity")
    norm = F.sqrt(
        F.sum(tfidf**2 / F.col("line_count")).over(Window.partitionBy(*FIELD_KEY))
    )
    cosine = F.sum(tfidf * F.col("line_weight") / F.col("length"))
    sign_penalty = zero_if_null(
        F.max(F.abs(F.col("positive_share") - F.col("line_positive_share")))
    )
    has_name_match = F.bool_or(F.col("trait").startswith("name"))
    score = F.round(cosine * F.when(has_name_match, 1).otherwise(1 - sign_penalty), 6)
    has_token_match = F.bool_or(F.col("trait").startswith("word"))
    evidence_feature = F.when(~F.col("trait").startswith("letters"), F.col("trait"))
    return (
        joined_features.withColumn("length", norm)
        .groupBy(*FIELD_KEY, "line_class", "line_no")
        .agg(
            F.when(has_token_match & (score >= MIN_SCORE), score).alias("score"),
            F.array_join(F.sort_array(F.collect_list(evidence_feature)), ", ").alias(
                "evidence"
            ),
        )
        .withColumn("line_no", F.when(F.col("score").isNotNull(), F.col("line_no")))
    )


def _compute_centroids(mapped: DataFrame) -> DataFrame:
    """Build each line's L2-normalised feature vector, with the IDF across lines as `rarity`."""
    headings = _weighted_features(
        "word", _tokenize(F.concat_ws(" ", "n2", "n3")), HEADING_WEIGHT
    )
    tfidf = F.col("weight") * F.col("rarity")
    line_window = Window.partitionBy("line_no")
    return (
        mapped.withColumn(
            "line_positive_share", F.avg("positive_share").over(line_window)
        )
        .select(
            "line_no",
            "line_positive_share",
            F.inline(F.concat(_extract_features(), headings)),
        )
        .groupBy("line_no", "line_positive_share", "trait")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("line_count", F.count("*").over(Window.partitionBy("trait")))
        .withColumn("rarity", 1 / (1 + F.log("line_count")))
        .withColumn("line_weight", tfidf / F.sqrt(F.sum(tfidf**2).over(line_window)))
        .drop("weight")
    )


def _extract_features() -> Column:
    tokens = _tokenize(F.col("field_name"))
    name = F.nullif(F.array_join(tokens, " "), F.lit(""))
    share = F.col("positive_share")
    sign = first_match(
        [(share >= INCOME_SHARE, "income"), (share <= COST_SHARE, "cost")]
    )
    # Magnitudes are only comparable within a source. Use two overlapping buckets so that similar
    # magnitudes share at least one.
    buckets = [
        F.concat(
            "map_name", F.lit(" 1e"), (F.floor(F.col("magnitude") * 2) + offset) / 2
        )
        for offset in (0, 1)
    ]
    features = {
        "name": F.array(name),
        "word": tokens,
        "letters": F.regexp_extract_all(empty_if_null(name), F.lit(r"(?=(\p{L}{3}))")),
        "sign": F.array(sign),
        "size": F.array(*buckets),
    }
    return F.concat(
        *(
            _weighted_features(kind, features[kind], FEATURE_WEIGHTS[kind])
            for kind in features
        )
    )


def _tokenize(name: Column) -> Column:
    return F.array_except(F.split(F.lower(name), r"\P{L}+"), F.lit(["", "amt"]))


def _weighted_features(kind: str, values: Column, weight: float) -> Column:
    return F.transform(
        F.array_distinct(F.array_compact(values)),
        lambda value: F.struct(
            F.concat(F.lit(f"{kind} "), value).alias("trait"),
            F.lit(weight).alias("weight"),
        ),
    )
