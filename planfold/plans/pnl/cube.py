"""The detailed P&L from the long-format cube, where amounts, volumes and rates share one column."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import PNL_FIRST_MONTH, PNL_LAST_DATE
from planfold.functions.columns import first_match
from planfold.functions.months import month_start_date
from planfold.functions.numbers import money_sum, money_total, safe_divide
from planfold.functions.text import is_blank
from planfold.plans.pnl.mapping import (
    CUBE_MAP,
    ECONOMIC,
    LEVELS,
    OFF_CUBE_MAP,
    SUMMABLE,
    UNDER_REVIEW,
    classify_slugs,
    is_class,
    matches_basis,
    read_mapping,
    get_summable_lines,
    join_mapping,
)
from planfold.plans.pnl.statement import build_off_cube_pnl
from planfold.sinks.published import PublishedTable
from planfold.sources.tables import Source, read_operations, read_table

CUBE_DIMENSIONS = (
    "yyyymm",
    "month_date",
    "sub_bu",
    "portfolio",
    "pnl_slug",
    "product",
    "pay_method",
    "tap_type",
    "segment",
    "buyer_segment",
    "seller_segment",
    "channel",
    "processor",
    "financing_type",
)
LINE_KEY = ("period_code", "sub_bu", "line_no")

VOLUME_SLUG, COUNT_SLUG = "TPV", "TPN"
REVENUE_MARGINS = ("A", "B")


def read_cube(spark: SparkSession, source: Source, first_month: int) -> DataFrame:
    return read_table(spark, source, "pnl_cube").where(F.col("yyyymm") >= first_month)


def aggregate_by_slug(
    cube: DataFrame, mapping: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate `amount` and `row_count` by key and category, then left join the mapping."""
    totals = cube.groupBy(*keys, "pnl_slug").agg(
        money_sum().alias("amount"), F.count("*").alias("row_count")
    )
    return join_mapping(totals, mapping, CUBE_MAP, "pnl_slug")


def get_cube_line_amounts(cube: DataFrame, mapping: DataFrame, basis: str) -> DataFrame:
    """Return the cube's summable amounts, keyed to match the unit-economics P&L."""
    return (
        aggregate_by_slug(cube, mapping, ["yyyymm", "sub_bu"])
        .where(is_class(SUMMABLE) & matches_basis(basis))
        .dropna(subset=["line_no", "amount"])
        .withColumn("period_code", F.col("yyyymm").cast("string"))
        .select(*LINE_KEY, "amount")
    )


def portfolio_group(portfolio: Column) -> Column:
    """Group portfolios into acquisition and legacy (including unnamed); leave others unchanged."""
    is_legacy = portfolio.contains("ENG") | (portfolio == "NA NA") | is_blank(portfolio)
    return first_match(
        [(portfolio.contains("ACQ"), "AQUISICAO"), (is_legacy, "LEGADO")], portfolio
    )


def pnl_cube_detail(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_month: int = PNL_FIRST_MONTH,
) -> DataFrame:
    """Publish the cube P&L partitioned by month, each category classified or flagged for review."""
    totals = (
        read_cube(spark, source, first_month)
        .where("amount <> 0")
        .groupBy(*CUBE_DIMENSIONS)
        .agg(money_sum().alias("amount"))
        .where("amount <> 0")
    )
    detail = classify_slugs(totals, read_mapping(spark, source, CUBE_MAP)).select(
        *CUBE_DIMENSIONS,
        portfolio_group(F.col("portfolio")).alias("portfolio_group"),
        "line_class",
        "line_no",
        "line_name",
        *LEVELS,
        "note",
        "amount",
    )
    sort_keys = ("sub_bu", "line_no", "pnl_slug")
    table = PublishedTable(
        spark, target, divided_by="yyyymm", gather_parts=True, ordered_by=sort_keys
    )
    return table.replace(detail).read()


def pnl_class_totals(
    spark: SparkSession,
    source: Source,
    *,
    first_month: int = PNL_FIRST_MONTH,
    basis: str = ECONOMIC,
) -> DataFrame:
    """Return monthly cube totals by class; margins, volumes and rates are counted, not summed."""
    keys = ("yyyymm", "sub_bu")
    cube = read_cube(spark, source, first_month)
    mapping = read_mapping(spark, source, CUBE_MAP)
    return (
        aggregate_by_slug(cube, mapping, keys)
        .where(matches_basis(basis))
        .fillna({"line_class": UNDER_REVIEW})
        .groupBy(*keys, "line_class")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("pnl_slug").alias("slug_count"),
            F.when(is_class(SUMMABLE, UNDER_REVIEW), money_total()).alias("amount"),
        )
    )


def pnl_cube_take_rates(
    spark: SparkSession,
    source: Source,
    *,
    first_month: int = PNL_FIRST_MONTH,
    basis: str = ECONOMIC,
) -> DataFrame:
    """Compute take rate and mean ticket by segment and payment method from the cube's totals.

    The cube's own rate rows are ignored because rates are non-additive.
    """
    keys = ("yyyymm", "segment", "pay_method")
    cube = read_cube(spark, source, first_month)
    mapping = read_mapping(spark, source, CUBE_MAP)
    is_revenue = (
        is_class(SUMMABLE)
        & matches_basis(basis)
        & F.substring("n1", 1, 1).isin(*REVENUE_MARGINS)
    )
    return (
        aggregate_by_slug(cube, mapping, keys)
        .groupBy(*keys)
        .agg(
            money_total(where=F.col("pnl_slug") == VOLUME_SLUG).alias("tpv"),
            money_total(where=F.col("pnl_slug") == COUNT_SLUG).alias("tpn"),
            money_total(where=is_revenue).alias("net_revenue"),
        )
        .withColumns(
            {
                "take_rate_pct": 100 * safe_divide("net_revenue", "tpv"),
                "mean_ticket": safe_divide("tpv", "tpn"),
            }
        )
    )


def pnl_cube_completed(
    spark: SparkSession,
    source: Source,
    *,
    first_month: int = PNL_FIRST_MONTH,
    last_date: date = PNL_LAST_DATE,
    basis: str = ECONOMIC,
) -> DataFrame:
    """Union the cube P&L with cost lines found only in unit economics, without double counting."""
    mapping = read_mapping(spark, source, CUBE_MAP, OFF_CUBE_MAP)
    operations = read_operations(
        spark, source, month_start_date(first_month), last_date
    )
    cube_lines = get_cube_line_amounts(
        read_cube(spark, source, first_month), mapping, basis
    )
    off_cube_lines = (
        build_off_cube_pnl(operations, mapping)
        .join(get_summable_lines(mapping, CUBE_MAP), "line_no", "left_anti")
        .select(*LINE_KEY, "amount")
    )
    return (
        cube_lines.withColumn("origin", F.lit("cube"))
        .union(off_cube_lines.withColumn("origin", F.lit("unit_economics")))
        .groupBy(*LINE_KEY, "origin")
        .agg(money_sum().alias("amount"))
        .where("amount <> 0")
    )
