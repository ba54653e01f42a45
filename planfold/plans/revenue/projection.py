"""Project revenue from volume at the listed take rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import (
    ACTUAL,
    LAST_CLOSED_MONTH,
    PLAN,
    PLAN_YEAR,
    REVISED_FORECAST,
)
from planfold.functions.columns import alias_columns
from planfold.functions.months import offset_month
from planfold.functions.numbers import (
    change_pct,
    money_sum,
    money_total,
    zero_if_null,
    safe_divide,
)
from planfold.functions.text import is_non_empty
from planfold.operators.grouping import aggregate_grains
from planfold.plans.revenue.rates import RATE_KEY, with_own_rate, with_resolved_rate
from planfold.plans.volume.selection import Filters, read_method_volume, scenario_sum
from planfold.sources.tables import Source, read_table


def rate_projection(
    spark: SparkSession,
    source: Source,
    *,
    scenario: str = ACTUAL,
    filters: Filters = None,
) -> DataFrame:
    """Price a scenario's monthly volume at the product rate, else the segment's general rate."""
    volume = (
        read_method_volume(spark, source, filters)
        .where(F.col("scenario") == scenario)
        .fillna("", list(RATE_KEY))
        .groupBy("yyyymm", *RATE_KEY)
        .agg(money_sum().alias("tpv"))
    )
    priced = with_own_rate(volume, read_table(spark, source, "take_rates"))
    return priced.withColumn("revenue", F.col("tpv") * F.col("rate"))


def rate_revenue_breakdown(
    spark: SparkSession,
    source: Source,
    *,
    scenario: str = ACTUAL,
    filters: Filters = None,
) -> DataFrame:
    """Aggregate projected revenue by product and segment, by payment method and in total.

    `unpriced_tpv` is the volume with no matching rate, which lowers the blended take rate.
    """
    grains = {
        "product_segment": ("product", "segment"),
        "method": ("pay_method",),
        "total": (),
    }
    metrics = {
        "tpv": money_sum("tpv"),
        "unpriced_tpv": money_total("tpv", where=F.col("rate_source") == "none"),
        "revenue": F.sum("revenue"),
        "take_rate_pct": 100 * safe_divide(F.sum("revenue"), F.sum("tpv")),
    }
    priced = rate_projection(spark, source, scenario=scenario, filters=filters)
    breakdown = aggregate_grains(priced, [], grains, *alias_columns(metrics))
    return breakdown.select("grain", "product", "segment", "pay_method", *metrics)


def rate_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the take rate and its source for each distinct rate key in `scenario_facts`."""
    rate_keys = (
        read_table(spark, source, "scenario_facts")
        .where(is_non_empty("pay_method"))
        .select(*RATE_KEY)
        .fillna("")
        .distinct()
    )
    return with_resolved_rate(rate_keys, read_table(spark, source, "take_rates"))


def rate_ytg_delta(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("territory_id",),
    year: int = PLAN_YEAR,
    last_closed_month: int = LAST_CLOSED_MONTH,
    forecast: str = REVISED_FORECAST,
    filters: Filters = None,
) -> DataFrame:
    """Compute year-to-go revenue for the forecast and the plan, and the delta between them.

    `by` accepts any columns of `scenario_facts`, such as 'pay_method' or 'product'.
    """
    scenarios = {"forecast": forecast, "plan": PLAN}
    volume = (
        read_method_volume(spark, source, filters)
        .where(F.col("scenario").isin(*scenarios.values()))
        .where(
            F.col("yyyymm").between(offset_month(last_closed_month), year * 100 + 12)
        )
        .fillna("", list(RATE_KEY))
        .groupBy(*dict.fromkeys([*by, *RATE_KEY]))
        .agg(
            *(
                scenario_sum(scenario).alias(name)
                for name, scenario in scenarios.items()
            )
        )
    )
    revenues = [
        zero_if_null(F.sum(F.col(s) * F.col("rate"))).alias(f"{s}_revenue")
        for s in scenarios
    ]
    return (
        with_resolved_rate(volume, read_table(spark, source, "take_rates"))
        .groupBy(*by)
        .agg(*revenues)
        .withColumn("delta", F.col("forecast_revenue") - F.col("plan_revenue"))
        .withColumn("delta_pct", change_pct("forecast_revenue", "plan_revenue"))
    )
