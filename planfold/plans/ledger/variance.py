"""Ledger variance analysis: actuals versus plan and forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.functions.months import year_of
from planfold.functions.numbers import is_finite, money_sum, zero_if_null, safe_divide
from planfold.plans.ledger.postings import (
    COUNTRY,
    FIRST_MONTH,
    amount_as_decimal,
    get_reported_postings,
)
from planfold.sources.tables import Source, read_table

COMPARED_VERSIONS = {
    "Realizado": "actual_amount",
    "Plan": "plan_amount",
    "Forecast": "forecast_amount",
}


def compute_quarterly_variance(
    spark: SparkSession,
    source: Source,
    *,
    country: str = COUNTRY,
    first_month: int = FIRST_MONTH
) -> DataFrame:
    """Compare quarterly actuals to plan and forecast per management line, without deduplicating."""
    ledger = read_table(spark, source, "version_ledger")
    agg_exprs = [
        money_sum(where=F.col("scenario") == version).alias(name)
        for version, name in COMPARED_VERSIONS.items()
    ]
    return (
        get_reported_postings(ledger, list(COMPARED_VERSIONS), country, first_month)
        .where(is_finite("amount"))
        .withColumns({"fiscal_year": year_of("yyyymm"), "amount": amount_as_decimal()})
        .groupBy("fiscal_year", "quarter_name", "sub_bu", "mng1", "mng2")
        .agg(*agg_exprs)
        .withColumn("gap", zero_if_null("actual_amount") - zero_if_null("plan_amount"))
        .withColumn("attainment", safe_divide("actual_amount", "plan_amount"))
    )
