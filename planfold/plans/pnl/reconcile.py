"""Reconcile P&L lines against control margins, and unit economics against the cube."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import PNL_FIRST_DATE, PNL_FIRST_MONTH, PNL_LAST_DATE
from planfold.functions.columns import first_match
from planfold.functions.months import month_start_date
from planfold.functions.numbers import money_sum, money_total, zero_if_null
from planfold.operators.reshape import explode_values, union_all
from planfold.plans.pnl.cube import (
    LINE_KEY,
    get_cube_line_amounts,
    read_cube,
    aggregate_by_slug,
)
from planfold.plans.pnl.mapping import (
    ACCOUNTING,
    CONTROL,
    CUBE_MAP,
    ECONOMIC,
    FIELD_MAP,
    RESIDUAL,
    SUMMABLE,
    UNCLASSIFIED_LINE_NO,
    is_class,
    matches_basis,
    read_mapping,
    get_summable_lines,
)
from planfold.plans.pnl.statement import build_managerial_pnl
from planfold.sources.tables import Source, read_operations

# Margins in statement order. The cube omits the last one, operating profit.
MARGINS = ("A", "B", "C", "D", "E", "F", "H")
CUBE_MARGINS = MARGINS[:-1]


def reconcile_margins(
    df: DataFrame, keys: Sequence[str], margins: Sequence[str], control_letter: Column
) -> DataFrame:
    """Return the line total, running total and control amount for each key and margin.

    `control_letter` identifies the margin that a control row reports. `residual` is the total
    residual amount for the key, which usually explains a non-zero `difference`.
    """
    letter = F.when(is_class(CONTROL), control_letter).otherwise(
        F.substring("n1", 1, 1)
    )
    in_margin = F.col("letter") == F.col("margin")
    in_running_total = F.col("letter").isin(*margins) & (
        F.col("letter") <= F.col("margin")
    )
    return (
        df.groupBy(*keys, "line_class", letter.alias("letter"))
        .agg(money_sum().alias("amount"))
        .withColumn("margin", explode_values(margins))
        .groupBy(*keys, "margin")
        .agg(
            money_total(where=is_class(SUMMABLE) & in_margin).alias("lines_amount"),
            money_total(where=is_class(SUMMABLE) & in_running_total).alias(
                "cumulative"
            ),
            money_total(where=is_class(CONTROL) & in_margin).alias("control_amount"),
            money_total(where=is_class(RESIDUAL)).alias("residual"),
        )
        .select(
            *keys,
            "margin",
            "lines_amount",
            "cumulative",
            "control_amount",
            (F.col("control_amount") - F.col("cumulative")).alias("difference"),
            "residual",
        )
    )


def pnl_margin_reconcile(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date = PNL_FIRST_DATE,
    last_date: date = PNL_LAST_DATE,
) -> DataFrame:
    """Reconcile each P&L margin against the margin reported by the source system.

    The status is 'matched', 'explained' (the difference equals the residual) or 'open'.
    """
    operations = read_operations(spark, source, first_date, last_date)
    pnl = build_managerial_pnl(operations, read_mapping(spark, source, FIELD_MAP))
    # 'C.' is the control line for margin C; variants such as 'C.*' match no margin.
    control_letter = F.regexp_extract("line_no", r"\A(.)\.\z", 1)
    difference = F.col("difference")
    status_rules = [
        (difference == 0, "matched"),
        (difference == F.col("residual"), "explained"),
    ]
    reconciliation = reconcile_margins(
        pnl, ["period_code", "site_id"], MARGINS, control_letter
    )
    return reconciliation.withColumn("status", first_match(status_rules, "open"))


def pnl_cube_reconcile(
    spark: SparkSession, source: Source, *, first_month: int = PNL_FIRST_MONTH
) -> DataFrame:
    """Reconcile the cube's lines against its control margins for each reporting basis."""
    cube = read_cube(spark, source, first_month)
    mapping = read_mapping(spark, source, CUBE_MAP)
    by_basis = (
        aggregate_by_slug(cube, mapping, ["yyyymm", "sub_bu"])
        .withColumn("reported", explode_values([ACCOUNTING, ECONOMIC]))
        .withColumn("amount", F.when(matches_basis(F.col("reported")), F.col("amount")))
        .withColumn("basis", F.col("reported"))
    )
    keys = ["yyyymm", "sub_bu", "basis"]
    return reconcile_margins(
        by_basis, keys, CUBE_MARGINS, F.substring("n1", 1, 1)
    ).drop("residual")


def pnl_source_crosscheck(
    spark: SparkSession,
    source: Source,
    *,
    first_month: int = PNL_FIRST_MONTH,
    last_date: date = PNL_LAST_DATE,
    basis: str = ECONOMIC,
) -> DataFrame:
    """Compare monthly amounts for each P&L line mapped in both unit economics and the cube."""
    mapping = read_mapping(spark, source, FIELD_MAP, CUBE_MAP)
    operations = read_operations(
        spark, source, month_start_date(first_month), last_date
    )
    summable_mapping = mapping.where(
        (F.col("map_name") == FIELD_MAP) & is_class(SUMMABLE)
    )
    shared_mapping = summable_mapping.fillna({"line_no": UNCLASSIFIED_LINE_NO}).join(
        get_summable_lines(mapping, CUBE_MAP), "line_no", "left_semi"
    )
    pnl = build_managerial_pnl(operations, mapping, only=shared_mapping)
    cube = get_cube_line_amounts(read_cube(spark, source, first_month), mapping, basis)
    source_amounts = [
        pnl.select(*LINE_KEY, F.col("amount").alias("ue_amount")),
        cube.withColumnRenamed("amount", "cube_amount"),
    ]
    return (
        union_all(source_amounts)
        .groupBy(*LINE_KEY)
        .agg(*(money_sum(name).alias(name) for name in ("ue_amount", "cube_amount")))
        .join(get_summable_lines(mapping, FIELD_MAP), "line_no", "left_semi")
        .join(get_summable_lines(mapping, CUBE_MAP), "line_no", "left_semi")
        .select(*LINE_KEY, "ue_amount", "cube_amount")
        .withColumn(
            "difference", zero_if_null("ue_amount") - zero_if_null("cube_amount")
        )
    )
