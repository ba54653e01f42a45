"""Accuracy metrics for the planners' forecasts, and a statistical baseline forecast."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.defaults import ACTUAL, LAST_CLOSED_MONTH, PLAN_YEAR, REVISED_FORECAST
from planfold.functions.months import offset_month, month_index, month_range
from planfold.functions.numbers import money_sum, safe_divide, sum_where
from planfold.operators.reshape import explode_values, collect_map
from planfold.sources.tables import Source, read_table


def forecast_accuracy(
    spark: SparkSession,
    source: Source,
    *,
    first_month: int = PLAN_YEAR * 100 + 1,
    last_closed_month: int = LAST_CLOSED_MONTH,
) -> DataFrame:
    """Score the plan and each forecast against closed-month actuals, by product.

    Errors are computed per territory, product and month where both sides have rows. `bias` sums
    signed errors and `abs_error` sums absolute errors; both are divided by absolute actual volume.
    """
    grain = ("territory_id", "product", "yyyymm")
    is_actual = F.col("scenario") == ACTUAL
    error = F.col("amount") - F.col("actual")
    actual_volume = F.sum(F.abs("actual"))
    return (
        read_table(spark, source, "scenario_facts")
        .where(F.col("yyyymm").between(first_month, last_closed_month))
        .dropna(subset="amount")
        .fillna({"product": ""})
        .groupBy(*grain, "scenario")
        .agg(money_sum().alias("amount"))
        .withColumn(
            "actual", sum_where("amount", is_actual).over(Window.partitionBy(*grain))
        )
        .where(~is_actual & F.col("actual").isNotNull())
        .groupBy("scenario", "product")
        .agg(
            F.count("*").alias("pair_count"),
            money_sum("actual").alias("actual_amount"),
            safe_divide(F.sum(error), actual_volume).alias("bias"),
            safe_divide(F.sum(F.abs(error)), actual_volume).alias("abs_error"),
        )
    )


def volume_trend_forecast(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    last_closed_month: int = LAST_CLOSED_MONTH,
    forecast: str = REVISED_FORECAST,
    min_months: int = 6,
) -> DataFrame:
    """Extrapolate each product's actual growth to year end, alongside the planners' forecast.

    Fits a log-linear least-squares regression to the positive monthly actuals since the start of
    the prior year. Series with fewer than `min_months` observations are excluded.
    """
    first_month = (year - 1) * 100 + 1
    last_month = year * 100 + 12
    month = F.col("yyyymm")
    is_actual = F.col("scenario") == ACTUAL
    in_history = is_actual & month.between(first_month, last_closed_month)
    in_horizon = (F.col("scenario") == forecast) & month.between(
        last_closed_month + 1, last_month
    )
    elapsed_months = month_index("yyyymm") - (year - 1) * 12
    log_amount = F.when(is_actual & (F.col("amount") > 0), F.log("amount"))
    return (
        read_table(spark, source, "scenario_facts")
        .where(in_history | in_horizon)
        .fillna({"product": ""})
        .groupBy("territory_id", "product", "scenario", "yyyymm")
        .agg(money_sum().alias("amount"))
        .withColumns({"level": log_amount, "elapsed": elapsed_months})
        .groupBy("territory_id", "product")
        .agg(
            F.count("level").cast("int").alias("months_used"),
            F.regr_slope("level", "elapsed").alias("slope"),
            F.regr_intercept("level", "elapsed").alias("intercept"),
            collect_map("yyyymm", "amount", where=~is_actual).alias("planned"),
        )
        .where(F.col("months_used") >= min_months)
        .withColumn(
            "yyyymm",
            explode_values(month_range(offset_month(last_closed_month), last_month)),
        )
        .select(
            "territory_id",
            "product",
            "yyyymm",
            "months_used",
            F.exp("slope").alias("growth_factor"),
            F.exp(F.col("intercept") + F.col("slope") * elapsed_months).alias(
                "predicted"
            ),
            F.try_element_at("planned", "yyyymm").alias("planner_forecast"),
        )
    )
