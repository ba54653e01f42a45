"""Realised fee rates computed from operations."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import PLAN_YEAR
from planfold.functions.numbers import money_sum, zero_if_null, safe_divide
from planfold.sources.tables import Source, read_table
from planfold.storage import checkpoint

GROUP_KEY = ("site_id", "product")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
FIRST_PREDICTED_DATE = date(PLAN_YEAR, 1, 1)
# Number of operations at which a group's observed rate and its prior rate have equal weight.
CREDIBILITY_ROWS = 20


def read_fee_operations(spark: SparkSession, source: Source) -> DataFrame:
    operations = read_table(spark, source, "unit_economics")
    return operations.where("tpv > 0 AND merchant_fee_amt IS NOT NULL").select(
        *GROUP_KEY, "ue_date", "tpv", F.col("merchant_fee_amt").alias("fee")
    )


def take_rate_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate percentiles of the realised fee rate per site and product.

    The spread shows how representative a single listed rate is. The percentiles come from
    mergeable, bounded-size sketches with a relative rank error of at most 1/`accuracy`.
    """
    quantiles = F.percentile_approx(
        safe_divide("fee", "tpv"), list(QUANTILES.values()), accuracy
    )
    return (
        read_fee_operations(spark, source)
        .groupBy(*GROUP_KEY)
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def fee_revenue_model(
    spark: SparkSession, source: Source, *, predict_from: date = FIRST_PREDICTED_DATE
) -> DataFrame:
    """Fit fee rates on operations before `predict_from` and predict fees from that date on.

    The prior for a site and product is the product's rate times the site's price level. Each
    group's observed rate is shrunk towards this prior and gains weight with its operation count,
    so sparse and unseen groups still get a stable rate. `baseline_fee` is the prediction from a
    single overall rate. The model needs only sums, so the operations are scanned once.
    """
    is_training = F.col("ue_date") < predict_from
    group_stats = checkpoint(
        read_fee_operations(spark, source)
        .dropna(subset="ue_date")
        .groupBy(*GROUP_KEY)
        .agg(
            F.count_if(is_training).alias("past_rows"),
            money_sum("tpv", is_training).alias("past_tpv"),
            money_sum("fee", is_training).alias("past_fee"),
            F.count_if(~is_training).alias("row_count"),
            money_sum("tpv", ~is_training).alias("tpv"),
            money_sum("fee", ~is_training).alias("actual_fee"),
        )
    )
    past_rate = safe_divide(F.sum("past_fee"), F.sum("past_tpv"))
    overall_rate = F.lit(group_stats.agg(past_rate).first()[0]).cast("double")
    group_stats = _with_group_aggregate(
        group_stats, "product", "product_rate", past_rate
    )
    price_level = safe_divide(
        F.sum("past_fee"), F.sum(F.col("past_tpv") * F.col("product_rate"))
    )
    group_stats = _with_group_aggregate(
        group_stats, "site_id", "price_level", price_level
    )

    product_rate = zero_if_null(F.coalesce("product_rate", overall_rate))
    prior = product_rate * F.coalesce("price_level", F.lit(1))
    credibility = F.col("past_rows") / (F.col("past_rows") + CREDIBILITY_ROWS)
    rate = (
        credibility * zero_if_null(safe_divide("past_fee", "past_tpv"))
        + (1 - credibility) * prior
    )
    return group_stats.where("row_count > 0").select(
        *GROUP_KEY,
        "row_count",
        "actual_fee",
        (F.col("tpv") * overall_rate).alias("baseline_fee"),
        (F.col("tpv") * rate).alias("predicted_fee"),
    )


def _with_group_aggregate(
    df: DataFrame, key: str, name: str, aggregate: Column
) -> DataFrame:
    """Aggregate by `key` and add the result to every row with a null-safe join."""
    groups = df.groupBy(F.col(key).alias("group")).agg(aggregate.alias(name))
    return df.join(groups, F.col(key).eqNullSafe(F.col("group"))).drop("group")
