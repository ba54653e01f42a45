"""Look up the listed take rate for a segment, product and payment method."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planfold.functions.columns import first_match
from planfold.operators.lookups import broadcast_if_small
from planfold.operators.reshape import collect_map

RATE_KEY = ("segment", "product", "pay_method")
# Ordered by fallback priority.
KNOWN_SEGMENTS = ("SMB", "BIG SELLERS", "LONGTAIL")


def with_own_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `rate` and `rate_source`: the product rate, else the segment's general rate, else 0."""
    segment = F.col("segment")
    return _join_and_select_rate(
        df,
        rates,
        {"product": _product_rate(segment), "general": _general_rate(segment)},
    )


def with_resolved_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Like `with_own_rate`, but fall back to other segments before defaulting to 0.

    A row with a product but no segment could belong to any known segment, so it gets their mean
    rate. A segment with no rate of its own falls back to the first known segment that has one.
    """
    segments = [F.lit(segment) for segment in KNOWN_SEGMENTS]
    is_unsegmented = (F.col("segment") == "") & (F.col("product") != "")
    candidates = {
        "own": _segment_rate(F.col("segment")),
        "mean_product": F.when(
            is_unsegmented, _mean_of_positive(list(map(_product_rate, segments)))
        ),
        "mean_general": F.when(
            is_unsegmented, _mean_of_positive(list(map(_general_rate, segments)))
        ),
        "borrowed": F.coalesce(*map(_segment_rate, segments)),
    }
    return _join_and_select_rate(df, rates, candidates)


def _join_and_select_rate(
    df: DataFrame, rates: DataFrame, candidates: dict[str, Column]
) -> DataFrame:
    """Join the rates and select the first non-null candidate, defaulting to 0.

    Rates are collected into maps keyed by segment, so the joins never duplicate rows.
    """
    product_rates = (
        rates.where("rate <> 0")
        .groupBy("product", "pay_method")
        .agg(collect_map("segment", "rate").alias("product_rates"))
    )
    general_rates = product_rates.where(F.col("product") == "").select(
        "pay_method", F.col("product_rates").alias("general_rates")
    )
    rate_source = first_match(
        ((rate.isNotNull(), name) for name, rate in candidates.items()), "none"
    )
    return (
        df.join(broadcast_if_small(product_rates), ["product", "pay_method"], "left")
        .join(broadcast_if_small(general_rates), "pay_method", "left")
        .select(
            *df.columns,
            F.coalesce(*candidates.values(), F.lit(0.0)).alias("rate"),
            rate_source.alias("rate_source"),
        )
    )


def _product_rate(segment: Column) -> Column:
    return F.when(F.col("product") != "", F.try_element_at("product_rates", segment))


def _general_rate(segment: Column) -> Column:
    return F.try_element_at("general_rates", segment)


def _segment_rate(segment: Column) -> Column:
    return F.coalesce(_product_rate(segment), _general_rate(segment))


def _mean_of_positive(rates: list[Column]) -> Column:
    total = sum(F.when(rate > 0, rate).otherwise(0.0) for rate in rates)
    return F.try_divide(total, sum(F.when(rate > 0, 1).otherwise(0) for rate in rates))
