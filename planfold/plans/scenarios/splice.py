"""Full-year views of the forecast versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import ACTUAL, LAST_CLOSED_MONTH, PLAN, PLAN_YEAR
from planfold.functions.labels import actual_months_of
from planfold.functions.months import in_year, month_number, months_of_years
from planfold.functions.numbers import money_sum
from planfold.operators.reshape import explode_values
from planfold.sources.tables import Source, read_table

DIMENSIONS = ("product", "segment", "channel")


def scenario_splice(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    last_closed_month: int = LAST_CLOSED_MONTH,
) -> DataFrame:
    """Build a full year for each N+M forecast: N months of actuals, then M months of forecast.

    The plan is treated as a version with no months of actuals. Actuals and forecasts never fill
    each other's missing months, and actuals for open months are excluded.
    """
    monthly_totals = (
        read_table(spark, source, "scenario_facts")
        .where(in_year("yyyymm", year) & F.col("amount").isNotNull())
        .fillna("", list(DIMENSIONS))
        .groupBy("territory_id", "scenario", "yyyymm", *DIMENSIONS)
        .agg(money_sum().alias("amount"))
    )
    actual_months = F.when(F.col("scenario") == PLAN, 0).otherwise(
        actual_months_of("scenario")
    )
    # Join fan-out is small: each actuals row matches one row per version that needs its month.
    required_months = (
        monthly_totals.select("territory_id", "scenario")
        .distinct()
        .withColumn("yyyymm", explode_values(months_of_years(year)))
        .where(month_number("yyyymm") <= actual_months)
    )
    is_closed = (F.col("scenario") == ACTUAL) & (F.col("yyyymm") <= last_closed_month)
    actuals = (
        monthly_totals.where(is_closed)
        .drop("scenario")
        .join(required_months, ["territory_id", "yyyymm"])
    )
    forecasts = monthly_totals.where(month_number("yyyymm") > actual_months)
    return (
        actuals.withColumn("origin", F.lit("actual"))
        .unionByName(forecasts.withColumn("origin", F.lit("forecast")))
        .select("territory_id", "scenario", "yyyymm", *DIMENSIONS, "origin", "amount")
    )
