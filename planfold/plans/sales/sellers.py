"""Seller counts derived from transaction-level data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.functions.months import month_index, to_yyyymm, year_of
from planfold.functions.numbers import money_total, safe_divide
from planfold.operators.grouping import aggregate_grains
from planfold.sources.tables import Source, read_table

SELLER_GRAINS = {
    "month_site": ("yyyymm", "site_id"),
    "month": ("yyyymm",),
    "year_site": ("site_id",),
    "year": (),
}
# 2^14 registers: a standard error of 0.8% for at most 16 KiB per sketch.
SKETCH_PRECISION = 14


def read_seller_sales(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "unit_economics")
        .where("seller_id IS NOT NULL AND ue_date IS NOT NULL AND tpv > 0")
        .select("site_id", "seller_id", to_yyyymm("ue_date").alias("yyyymm"), "tpv")
    )


def new_seller_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Count new sellers by site and cohort month, with their volume in that month and the next.

    Sales are pre-aggregated by seller, site and month, so high-volume sellers don't skew the window.
    """
    first_month = F.min("yyyymm").over(Window.partitionBy("site_id", "seller_id"))
    cohort_age = month_index("yyyymm") - month_index("first_month")
    return (
        read_seller_sales(spark, source)
        .groupBy("site_id", "seller_id", "yyyymm")
        .agg(F.sum("tpv").alias("tpv"))
        .withColumn("first_month", first_month)
        .select(
            "site_id",
            F.col("first_month").alias("yyyymm"),
            cohort_age.alias("age"),
            "tpv",
        )
        .where("age <= 1")
        .groupBy("site_id", "yyyymm")
        .agg(
            F.count_if(F.col("age") == 0).alias("new_sellers"),
            money_total("tpv", F.col("age") == 0).alias("tpv_m0"),
            money_total("tpv", F.col("age") == 1).alias("tpv_m1"),
            F.count_if(F.col("age") == 1).alias("active_m1"),
        )
        .withColumn("mean_tpv_m0", safe_divide("tpv_m0", "new_sellers"))
    )


def active_sellers_approx(
    spark: SparkSession, source: Source, *, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate the distinct active sellers by month and site, with yearly and all-site totals.

    Each task shuffles only one HyperLogLog sketch per month and site; totals merge those sketches.
    """
    sketches = (
        read_seller_sales(spark, source)
        .groupBy("yyyymm", "site_id")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("seller_id", precision).alias("sketch"),
        )
        .withColumn("fiscal_year", year_of("yyyymm"))
    )
    return aggregate_grains(
        sketches,
        ["fiscal_year"],
        SELLER_GRAINS,
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sellers"),
    ).select("grain", "fiscal_year", "yyyymm", "site_id", "row_count", "sellers")
