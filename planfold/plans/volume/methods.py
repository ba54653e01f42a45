"""Volume by payment method."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.defaults import (
    ACTUAL,
    PLAN,
    PLAN_FIRST_MONTH,
    PLAN_LAST_MONTH,
    PLAN_YEAR,
    REVISED_FORECAST,
)
from planfold.functions.months import in_months, in_year, months_of_years
from planfold.functions.numbers import (
    money_sum,
    money_total,
    zero_if_null,
    rounded_share_pct,
    share,
)
from planfold.functions.text import is_non_empty
from planfold.operators.lookups import AliasLookup
from planfold.operators.ranking import top_n_overall
from planfold.operators.reshape import explode_values, collect_map
from planfold.plans.volume.selection import (
    Filters,
    mask_unselected_amounts,
    read_method_volume,
    read_volume,
    scenario_sum,
)
from planfold.sources.tables import Source, read_table
from planfold.storage import checkpoint


def method_same_period(
    spark: SparkSession,
    source: Source,
    *,
    first_month: int | None = PLAN_FIRST_MONTH,
    last_month: int | None = PLAN_LAST_MONTH,
    forecast: str = REVISED_FORECAST,
    filters: Filters = None,
) -> DataFrame:
    """Return actual, forecast and plan totals by payment method for the months with actuals.

    A month is included if any payment method has actuals in it, regardless of filters.
    """
    scenario_by_column = {
        "actual_amount": ACTUAL,
        "forecast_amount": forecast,
        "plan_amount": PLAN,
    }
    month_window = Window.partitionBy("territory_id", "yyyymm")
    return (
        mask_unselected_amounts(read_volume(spark, source), filters)
        .where(in_months("yyyymm", first_month, last_month))
        .where(
            is_non_empty("pay_method")
            & F.col("scenario").isin(*scenario_by_column.values())
        )
        .groupBy("territory_id", "yyyymm", "pay_method")
        .agg(
            *(
                scenario_sum(scenario).alias(name)
                for name, scenario in scenario_by_column.items()
            ),
            F.bool_or(F.col("scenario") == ACTUAL).alias("has_actuals"),
        )
        .withColumn("has_actuals", F.bool_or("has_actuals").over(month_window))
        .dropna(how="all", subset=list(scenario_by_column))
        .groupBy("territory_id", "pay_method")
        .agg(
            *(
                money_total(name, where=F.col("has_actuals")).alias(name)
                for name in scenario_by_column
            )
        )
    )


def method_mix_share(
    spark: SparkSession,
    source: Source,
    *,
    first_month: int | None = PLAN_FIRST_MONTH,
    last_month: int | None = PLAN_LAST_MONTH,
    filters: Filters = None,
) -> DataFrame:
    """Return each scenario's payment method mix across all territories for a month range.

    Labels use display names. Every scenario includes every method ever used, so that the
    stacked bars line up.
    """
    display_lookup = AliasLookup(read_table(spark, source, "dim_aliases"), "display")
    method_totals_df = checkpoint(
        read_method_volume(spark, source, filters)
        .groupBy("scenario", "pay_method")
        .agg(
            money_sum(where=in_months("yyyymm", first_month, last_month)).alias(
                "amount"
            )
        )
    )
    # The map stays small: one entry per planning version, regardless of the store's size.
    scenario_totals_df = (
        method_totals_df.groupBy("scenario")
        .agg(money_sum().alias("total"))
        .agg(collect_map("scenario", "total", where=F.col("total").isNotNull()))
    )
    dense_df = (
        display_lookup.translate(method_totals_df, "pay_method")
        .withColumnsRenamed({"scenario": "own_scenario", "pay_method": "method_label"})
        .withColumn("year_totals", scenario_totals_df.scalar())
        .select("*", F.explode("year_totals").alias("scenario", "total"))
        .groupBy("scenario", "method_label", "total")
        .agg(
            money_total(where=F.col("own_scenario") == F.col("scenario")).alias(
                "amount"
            )
        )
    )
    return display_lookup.look_up(
        dense_df, "scenario", "scenario", into="label"
    ).select(
        "scenario",
        "method_label",
        F.coalesce("label", "scenario").alias("scenario_label"),
        "amount",
        zero_if_null(rounded_share_pct("amount", "total")).alias("share_pct"),
    )


def top_method_trend(
    spark: SparkSession,
    source: Source,
    *,
    top: int = 5,
    first_month: int | None = None,
    last_month: int | None = None,
    forecast: str = REVISED_FORECAST,
    filters: Filters = None,
) -> DataFrame:
    """Return monthly volume for each territory's top payment methods.

    Amounts are actuals where available, falling back to the forecast. Each share is relative to
    the total of all methods in the scenario that supplied the amount.
    """
    month_window = Window.partitionBy("territory_id", "yyyymm")
    method_window = Window.partitionBy("territory_id", "pay_method")
    rank_window = Window.partitionBy("territory_id").orderBy(
        F.desc("size"), "pay_method"
    )
    is_actual = F.col("actual").isNotNull()
    month_total = F.when(is_actual, F.sum("actual").over(month_window)).otherwise(
        F.sum("forecast").over(month_window)
    )
    # Aggregate by territory, method and month, then repartition so the windows share one shuffle.
    return (
        read_method_volume(spark, source, filters)
        .where(in_months("yyyymm", first_month, last_month))
        .where(F.col("scenario").isin(ACTUAL, forecast))
        .groupBy("territory_id", "pay_method", "yyyymm")
        .agg(
            scenario_sum(ACTUAL).alias("actual"),
            scenario_sum(forecast).alias("forecast"),
        )
        .repartition("territory_id")
        .withColumns(
            {"month_total": month_total, "size": F.sum("actual").over(method_window)}
        )
        .dropna(subset="size")
        .withColumn("amount", F.coalesce("actual", "forecast"))
        .select(
            "territory_id",
            "pay_method",
            "yyyymm",
            F.dense_rank().over(rank_window).alias("method_rank"),
            F.when(is_actual, "actual").otherwise("forecast").alias("origin"),
            "amount",
            (100 * share("amount", "month_total")).alias("share_pct"),
        )
        .where(F.col("method_rank") <= top)
    )


def method_evolution(
    spark: SparkSession,
    source: Source,
    *,
    top: int = 5,
    year: int = PLAN_YEAR,
    forecast: str = REVISED_FORECAST,
    filters: Filters = None,
) -> DataFrame:
    """Compare monthly forecast with plan for the top payment methods by forecast volume."""
    scenario_by_column = {"forecast_amount": forecast, "plan_amount": PLAN}
    methods_df = (
        read_method_volume(spark, source, filters)
        .where(
            in_year("yyyymm", year)
            & F.col("scenario").isin(*scenario_by_column.values())
        )
        .groupBy("pay_method", "yyyymm")
        .agg(
            *(
                scenario_sum(scenario).alias(name)
                for name, scenario in scenario_by_column.items()
            )
        )
        .groupBy("pay_method")
        .agg(
            F.sum("forecast_amount").alias("size"),
            collect_map("yyyymm", F.struct(*scenario_by_column)).alias("months"),
        )
        .dropna(subset="size")
    )
    return (
        top_n_overall(methods_df, "size", "pay_method", top, rank="method_rank")
        .withColumn("yyyymm", explode_values(months_of_years(year)))
        .withColumn("month", F.try_element_at("months", "yyyymm"))
        .select("pay_method", "yyyymm", "method_rank", "month.*")
        .withColumn("gap", F.col("forecast_amount") - F.col("plan_amount"))
    )
