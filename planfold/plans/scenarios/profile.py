"""Profiling and summary reports for the scenario store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import ACTUAL, OTHER, OUTDATED_FORECAST, PLAN, REVISED_FORECAST
from planfold.functions.columns import first_match
from planfold.functions.months import month_index, year_of
from planfold.functions.numbers import money_sum, zero_if_null
from planfold.functions.text import replace_placeholder
from planfold.operators.reshape import MONTH_COLUMNS, collect_map, pivot_months
from planfold.sources.tables import Source, read_table


def scenario_profile(
    spark: SparkSession,
    source: Source,
    *,
    expected: Sequence[str] = (ACTUAL, PLAN, REVISED_FORECAST),
    outdated: Sequence[str] = (OUTDATED_FORECAST,),
) -> DataFrame:
    """Profile each scenario's rows, months, gaps and products; flag absent or outdated ones."""
    month_span = month_index(F.max("yyyymm")) - month_index(F.min("yyyymm")) + 1
    profile = F.struct(
        F.sum("row_count").alias("row_count"),
        F.sum("empty_rows").alias("empty_rows"),
        F.min("yyyymm").alias("first_month"),
        F.max("yyyymm").alias("last_month"),
        (month_span - F.size(F.collect_set("yyyymm"))).alias("missing_months"),
        F.sort_array(F.collect_set(F.nullif("product", F.lit("")))).alias("products"),
    )
    territory_profiles = (
        read_table(spark, source, "scenario_facts")
        .groupBy("territory_id", "scenario", "yyyymm", "product")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(zero_if_null("amount") == 0).alias("empty_rows"),
        )
        .groupBy("territory_id", "scenario")
        .agg(profile.alias("profile"))
        .groupBy("territory_id")
        .agg(collect_map("scenario", "profile").alias("profiles"))
    )
    all_scenarios = F.array_union(F.map_keys("profiles"), F.lit(list(expected)))
    status_cases = [
        (F.col("row_count") == 0, "absent"),
        (F.col("scenario").isin(*outdated), "outdated"),
    ]
    return (
        territory_profiles.withColumn("scenario", F.explode(all_scenarios))
        .withColumn("profile", F.try_element_at("profiles", "scenario"))
        .select("territory_id", "scenario", "profile.*")
        .fillna(0, ["row_count", "empty_rows", "missing_months"])
        .withColumn("products", F.coalesce("products", F.array()))
        .withColumn("status", first_match(status_cases, "ok"))
    )


def scenario_month_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the store for planners, with one row per channel and year and one column per month."""
    keys = ("territory_id", "scenario", "fiscal_year", "channel")
    monthly_totals = (
        read_table(spark, source, "scenario_facts")
        .withColumn("channel", replace_placeholder(F.trim("channel"), OTHER))
        .withColumn("fiscal_year", year_of("yyyymm"))
        .groupBy(*keys, "yyyymm")
        .agg(money_sum().alias("amount"))
    )
    return (
        pivot_months(monthly_totals, keys, "amount")
        .fillna(0, list(MONTH_COLUMNS))
        .withColumn("year_total", F.expr(" + ".join(MONTH_COLUMNS)))
    )
