"""Headline KPIs that compare period totals across scenarios."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.defaults import (
    ACTUAL,
    CORE_SEGMENTS,
    LAST_CLOSED_MONTH,
    PLAN,
    PLAN_FIRST_MONTH,
    PLAN_LAST_MONTH,
    PLAN_YEAR,
    REVISED_FORECAST,
)
from planfold.functions.columns import alias_columns
from planfold.functions.months import in_months, shift_month
from planfold.functions.numbers import change_pct, money_sum, money_total, zero_if_null
from planfold.operators.slicing import Selection, filter_by_selections
from planfold.plans.volume.selection import (
    Filters,
    mask_unselected_amounts,
    read_volume,
    scenario_sum,
)
from planfold.sources.tables import Source


def period_bounds(year: int, last_actual: Column) -> dict[str, tuple[Column, Column]]:
    """Return the first and last month of year to date, year to go, `year` and the prior year."""
    january = F.lit(year * 100 + 1)
    december = F.lit(year * 100 + 12)
    return {
        "ytd": (january, last_actual),
        "ytg": (shift_month(last_actual, 1), december),
        str(year): (january, december),
        str(year - 1): (january - 100, december - 100),
    }


def last_actual_month() -> Column:
    return F.max(F.when(F.col("scenario") == ACTUAL, F.col("yyyymm")))


def volume_kpi_card(
    spark: SparkSession,
    source: Source,
    *,
    first_month: int | None = PLAN_FIRST_MONTH,
    last_month: int | None = PLAN_LAST_MONTH,
    forecast: str = REVISED_FORECAST,
    segments: Selection = CORE_SEGMENTS,
    filters: Filters = None,
) -> DataFrame:
    """Compare the full-year forecast and year-to-date actuals with the plan for the same months.

    Only sellers in the given `segments` are included. `filters` further restrict the amounts
    but do not affect which months count as having actuals.
    """
    forecast_year, plan_year, actual_ytd = map(
        money_total, ("forecast", "plan", "actual")
    )
    plan_same_period = money_total("plan", where=F.col("has_actuals"))
    return (
        filter_by_selections(
            mask_unselected_amounts(read_volume(spark, source), filters),
            segment=segments,
        )
        .where(in_months("yyyymm", first_month, last_month))
        .groupBy("territory_id", "yyyymm")
        .agg(
            scenario_sum(ACTUAL).alias("actual"),
            scenario_sum(forecast).alias("forecast"),
            scenario_sum(PLAN).alias("plan"),
            F.bool_or(F.col("scenario") == ACTUAL).alias("has_actuals"),
            F.count("amount").alias("selected_rows"),
        )
        .groupBy("territory_id")
        .agg(
            forecast_year.alias("forecast_year"),
            plan_year.alias("plan_year"),
            change_pct(forecast_year, plan_year).alias("forecast_vs_plan_pct"),
            actual_ytd.alias("actual_ytd"),
            F.count_if("has_actuals").cast("int").alias("actual_months"),
            plan_same_period.alias("plan_same_period"),
            change_pct(actual_ytd, plan_same_period).alias("actual_vs_plan_pct"),
            F.sum("selected_rows").alias("selected_rows"),
        )
        .where("selected_rows > 0")
        .drop("selected_rows")
    )


def product_scenario_table(
    spark: SparkSession,
    source: Source,
    *,
    first_month: int | None = PLAN_FIRST_MONTH,
    last_month: int | None = PLAN_LAST_MONTH,
    forecast: str = REVISED_FORECAST,
    filters: Filters = None,
) -> DataFrame:
    """Return actual, forecast and plan totals by product and portfolio for a month range."""
    scenario_by_column = {
        "actual_amount": ACTUAL,
        "forecast_amount": forecast,
        "plan_amount": PLAN,
    }
    return (
        read_volume(spark, source, filters)
        .where(in_months("yyyymm", first_month, last_month))
        .where(F.col("scenario").isin(*scenario_by_column.values()))
        .fillna("", ["product", "portfolio"])
        .groupBy("territory_id", "product", "portfolio")
        .agg(
            *(
                zero_if_null(scenario_sum(scenario)).alias(name)
                for name, scenario in scenario_by_column.items()
            )
        )
        .withColumn("forecast_gap", F.col("forecast_amount") - F.col("plan_amount"))
    )


def scenario_period_totals(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    last_closed_month: int = LAST_CLOSED_MONTH,
    filters: Filters = None,
) -> DataFrame:
    """Return year-to-date, year-to-go and full-year totals for each scenario.

    The year-to-date cutoff is each territory's last month with actuals, regardless of filters,
    falling back to `last_closed_month`. Only periods with rows are returned, so the result also
    lists the options available to `scenario_compare`.
    """
    territory_window = Window.partitionBy("territory_id")
    periods = [
        F.struct(
            *alias_columns(
                {"period_key": F.lit(key), "first_month": first, "last_month": last}
            )
        )
        for key, (first, last) in period_bounds(year, F.col("last_actual")).items()
    ]
    return (
        mask_unselected_amounts(read_volume(spark, source), filters)
        .groupBy("territory_id", "scenario", "yyyymm")
        .agg(money_sum().alias("amount"))
        .withColumn("last_actual", last_actual_month().over(territory_window))
        .fillna({"last_actual": last_closed_month})
        .dropna(subset="amount")
        .select("*", F.inline(F.array(*periods)))
        .where("yyyymm BETWEEN first_month AND last_month")
        .groupBy("territory_id", "scenario", "period_key", "first_month", "last_month")
        .agg(money_sum().alias("amount"))
    )
