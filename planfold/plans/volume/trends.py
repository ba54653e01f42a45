"""Volume over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.defaults import (
    ACTUAL,
    CORE_SEGMENTS,
    FINAL_FORECAST,
    LAST_CLOSED_MONTH,
    PLAN,
    PLAN_FIRST_MONTH,
    PLAN_LAST_MONTH,
    PLAN_YEAR,
    REVISED_FORECAST,
)
from planfold.functions.columns import alias_columns
from planfold.functions.months import (
    MONTH_NUMBERS,
    in_months,
    in_year,
    month_number,
    month_range,
)
from planfold.functions.numbers import money_sum, zero_if_null, share
from planfold.functions.text import is_non_empty
from planfold.operators.periods import lag_months
from planfold.operators.reshape import densify
from planfold.operators.slicing import ALL, Selection, filter_by_selections
from planfold.plans.volume.selection import Filters, matches_filters, read_volume
from planfold.sources.tables import Source, read_table

FILTER_DIMENSIONS = ("product", "portfolio", "channel", "segment", "pay_method")


def filter_options(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: Sequence[str] = FILTER_DIMENSIONS,
) -> DataFrame:
    """Return each dashboard filter's sorted options, with row counts and the default selection.

    Include 'yyyymm' in `dimensions` to list the available months as well.
    """
    columns = [F.col(name).cast("string").alias(name) for name in dimensions]
    option_window = Window.partitionBy("territory_id", "dim_name").orderBy(
        "option_value"
    )
    is_preselected = (F.col("dim_name") != "segment") | F.col("option_value").isin(
        *CORE_SEGMENTS
    )
    return (
        read_volume(spark, source)
        .unpivot("territory_id", columns, "dim_name", "option_value")
        .where(is_non_empty("option_value"))
        .groupBy("territory_id", "dim_name", "option_value")
        .agg(
            F.row_number().over(option_window).alias("option_no"),
            F.count("*").alias("row_count"),
            is_preselected.alias("preselected"),
        )
    )


def volume_slice_trend(
    spark: SparkSession,
    source: Source,
    *,
    scenario: Selection = (ACTUAL, REVISED_FORECAST, FINAL_FORECAST, PLAN),
    first_month: int | None = PLAN_FIRST_MONTH,
    last_month: int | None = PLAN_LAST_MONTH,
    product: Selection = (),
    portfolio: Selection = "ENGAGEMENT",
    channel: Selection = ALL,
    segment: Selection = CORE_SEGMENTS,
    pay_method: Selection = ("CREDIT_CARD", "DEBIT_CARD", "BANK_TRANSFER"),
) -> DataFrame:
    """Return monthly volume per scenario with the dashboard filters applied.

    An empty or 'ALL' selection is ignored. So is a list that covers every option, which keeps
    rows with a missing value too. Any other single string is always applied.
    """
    filters = {
        "product": product,
        "portfolio": portfolio,
        "channel": channel,
        "segment": segment,
        "pay_method": pay_method,
    }
    return (
        filter_by_selections(read_volume(spark, source, filters), scenario=scenario)
        .where(in_months("yyyymm", first_month, last_month))
        .groupBy("territory_id", "scenario", "yyyymm")
        .agg(F.count("*").alias("row_count"), money_sum().alias("amount"))
    )


def volume_mom_yoy(
    spark: SparkSession,
    source: Source,
    *,
    first_month: int = (PLAN_YEAR - 1) * 100 + 1,
    last_closed_month: int = LAST_CLOSED_MONTH,
    filters: Filters = None,
) -> DataFrame:
    """Compute month-over-month and year-over-year changes in actual volume by channel.

    Missing months are filled with 0. A change is null if its baseline is before `first_month`.
    """
    keys = ("territory_id", "channel")
    monthly_df = (
        read_table(spark, source, "scenario_facts")
        .where(matches_filters(filters, read_volume(spark, source)))
        .where((F.col("scenario") == ACTUAL) & F.col("amount").isNotNull())
        .where(F.col("yyyymm").between(first_month, last_closed_month))
        .fillna({"channel": ""})
        .groupBy(*keys, "yyyymm")
        .agg(money_sum().alias("amount"))
    )
    dense_df = densify(
        monthly_df, keys, {"yyyymm": month_range(first_month, last_closed_month)}
    )
    change_columns = {}
    for name, months in (("mom", 1), ("yoy", 12)):
        baseline = lag_months("amount", months, keys)
        change = F.col("amount") - baseline
        change_columns[f"{name}_change"] = change
        change_columns[f"{name}_ratio"] = F.when(
            baseline.isNotNull(), zero_if_null(share(change, baseline))
        )
    return dense_df.fillna({"amount": 0}).withColumns(change_columns)


def yoy_month_axis(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    filters: Filters = None,
) -> DataFrame:
    """Pivot current- and prior-year scenarios into columns by product and calendar month."""
    series_specs = (
        ("actual", ACTUAL, year - 1),
        ("actual", ACTUAL, year),
        ("revised", REVISED_FORECAST, year),
        ("final", FINAL_FORECAST, year - 1),
        ("final", FINAL_FORECAST, year),
        ("plan", PLAN, year),
    )
    aggregates = {
        f"{name}_{series_year}": money_sum(
            where=(F.col("scenario") == scenario) & in_year("yyyymm", series_year)
        )
        for name, scenario, series_year in series_specs
    }
    monthly_df = (
        read_volume(spark, source, filters)
        .fillna({"product": ""})
        .groupBy("product", "scenario", "yyyymm")
        .agg(money_sum().alias("amount"))
        .repartition("product")
        .groupBy("product", month_number("yyyymm").alias("month_no"))
        .agg(*alias_columns(aggregates))
    )
    return densify(monthly_df, ["product"], {"month_no": MONTH_NUMBERS})
