"""Compare payment volume between any two scenario periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import ACTUAL, CORE_SEGMENTS, LAST_CLOSED_MONTH, PLAN, PLAN_YEAR
from planfold.functions.columns import recode
from planfold.functions.labels import magnitude_label
from planfold.functions.numbers import change_pct, money_sum, money_total, share
from planfold.functions.text import is_non_empty
from planfold.operators.slicing import Selection, filter_by_selections
from planfold.plans.volume.headline import last_actual_month, period_bounds
from planfold.plans.volume.selection import Filters, matches_filters, read_volume
from planfold.sources.tables import Source

# 'ytd', 'ytg', 'year' (the plan year), 'onward' (from January of the plan year), the plan year or
# prior year as a string, or a (first month, last month) pair, open-ended if the last is None.
type Period = str | Sequence[int | None]

BU_OF_PRODUCT = {"QR": "QR", "POS": "POS", "TTP": "POS"}
BU_OF_OTHER_PRODUCTS = "OP"
# The payment methods to compare, mapped to their display names.
METHOD_DISPLAY_NAMES = {
    "CREDIT_CARD": "CREDIT_CARD",
    "DEBIT_CARD": "DEBIT_CARD",
    "ACCOUNT_MONEY": "ACCOUNT_MONEY",
    "TICKET": "TICKET",
    "BANK_TRANSFER": "PIX",
}


def scenario_compare(
    spark: SparkSession,
    source: Source,
    *,
    scenario_a: str = ACTUAL,
    period_a: Period = "onward",
    scenario_b: str = PLAN,
    period_b: Period = "year",
    year: int = PLAN_YEAR,
    last_closed_month: int = LAST_CLOSED_MONTH,
    segments: Selection = CORE_SEGMENTS,
    filters: Filters = None,
) -> DataFrame:
    """Compare two scenario periods per territory: total, business units and payment methods."""
    unfiltered_df = read_volume(spark, source)
    volume_df = filter_by_selections(
        unfiltered_df.where(matches_filters(filters, unfiltered_df)), segment=segments
    )
    if "ytd" in (period_a, period_b) or "ytg" in (period_a, period_b):
        volume_df = _with_last_actual(volume_df, unfiltered_df, last_closed_month)
    in_a = (F.col("scenario") == scenario_a) & _in_period(period_a, year)
    in_b = (F.col("scenario") == scenario_b) & _in_period(period_b, year)
    bu = F.coalesce(recode("product", BU_OF_PRODUCT), F.lit(BU_OF_OTHER_PRODUCTS))
    subtotals_df = (
        volume_df.where(in_a | in_b)
        .groupBy("territory_id", bu.alias("bu"), "pay_method")
        .agg(money_sum(where=in_a).alias("a"), money_sum(where=in_b).alias("b"))
    )
    amounts = {side: money_total(side, where=F.col("counts")) for side in "ab"}
    is_method_row = (F.col("section") == "method") & is_non_empty("pay_method")
    shares = {
        side: 100 * share(amounts[side], money_sum(side, is_method_row))
        for side in "ab"
    }
    return (
        subtotals_df.select("*", F.inline(_report_items()))
        .groupBy("territory_id", "section", "item")
        .agg(
            *(amount.alias(f"amount_{side}") for side, amount in amounts.items()),
            change_pct(amounts["a"], amounts["b"]).alias("delta_pct"),
            *(percent.alias(f"share_{side}") for side, percent in shares.items()),
        )
        .withColumn("label_a", magnitude_label("amount_a"))
    )


def _in_period(period: Period, year: int) -> Column:
    if isinstance(period, str | int):
        periods = period_bounds(year, F.col("last_actual"))
        periods |= {"year": periods[str(year)], "onward": (year * 100 + 1, None)}
        if str(period) not in periods:
            raise ValueError(
                f"period {period!r} is not two months or one of {list(periods)}"
            )
        period = periods[str(period)]
    first, last = period
    return (
        F.col("yyyymm") >= first
        if last is None
        else F.col("yyyymm").between(first, last)
    )


def _with_last_actual(
    volume_df: DataFrame, unfiltered_df: DataFrame, default_month: int
) -> DataFrame:
    """Join each territory's last actual month, using all rows so that filters can't change it."""
    last_actual_df = unfiltered_df.groupBy("territory_id").agg(
        F.coalesce(last_actual_month(), F.lit(default_month)).alias("last_actual")
    )
    return (
        volume_df.groupBy("territory_id", "scenario", "yyyymm", "product", "pay_method")
        .agg(money_sum().alias("amount"))
        .join(last_actual_df, "territory_id")
    )


def _report_items() -> Column:
    """Return all report line items, with `counts` flagging those the row contributes to.

    Emitting every item keeps those with no matching rows in the report.
    """
    business_units = dict.fromkeys([*BU_OF_PRODUCT.values(), BU_OF_OTHER_PRODUCTS])
    items = [
        ("total", "TPV", F.lit(True)),
        *(("bu", unit, F.col("bu") == unit) for unit in business_units),
        *(
            ("method", name, F.col("pay_method") == code)
            for code, name in METHOD_DISPLAY_NAMES.items()
        ),
    ]
    entries = [
        F.struct(F.lit(section), F.lit(item), matches)
        for section, item, matches in items
    ]
    return F.array(*entries).cast(
        "array<struct<section: string, item: string, counts: boolean>>"
    )
