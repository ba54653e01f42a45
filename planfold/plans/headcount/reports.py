"""Headcount reports with plan, month-over-month and year-over-year comparisons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import PLAN_YEAR
from planfold.functions.labels import sign_label
from planfold.functions.months import MONTH_NUMBERS, month_number
from planfold.functions.numbers import zero_if_null, share
from planfold.functions.text import is_blank, empty_if_null
from planfold.operators.grouping import rollup_hierarchy
from planfold.operators.periods import lag_months
from planfold.operators.ranking import top_n_per_group
from planfold.operators.slicing import ALL, Selection, filter_by_selections
from planfold.plans.headcount.vectors import (
    HEADCOUNT_COLUMNS,
    aggregate_monthly_headcount,
)
from planfold.sinks.published import PublishedTable, delimited_format
from planfold.sources.tables import Source, read_table

NARRATIVE = (
    "In month %d of %d the headcount is %d, an attainment of %.1f%% of plan. "
    "The trend against the month before (%+d) is %s."
)


def read_posts(
    spark: SparkSession, source: Source, channel: Selection, sub_bu: Selection
) -> DataFrame:
    positions = read_table(spark, source, "headcount_vectors")
    return filter_by_selections(positions, channel=channel, sub_bu=sub_bu)


def headcount_kpi_report(
    spark: SparkSession,
    source: Source,
    *,
    channel: Selection = ALL,
    sub_bu: Selection = ALL,
) -> DataFrame:
    """Report monthly headcount versus plan, prior month and prior year, with a text summary."""
    report = aggregate_monthly_headcount(
        read_posts(spark, source, channel, sub_bu), ["territory_id"]
    )
    metrics = {"attainment": zero_if_null(share(*HEADCOUNT_COLUMNS))}
    for prefix, month_offset in (("mom", 1), ("yoy", 12)):
        baseline = zero_if_null(
            lag_months("actual_heads", month_offset, ["territory_id"])
        )
        metrics[f"{prefix}_change"] = F.col("actual_heads") - baseline
        metrics[f"{prefix}_ratio"] = zero_if_null(
            share(metrics[f"{prefix}_change"], baseline)
        )
    narrative = F.format_string(
        NARRATIVE,
        month_number("yyyymm"),
        "fiscal_year",
        "actual_heads",
        100 * F.col("attainment"),
        "mom_change",
        "trend",
    )
    trend = sign_label(
        "mom_ratio", above="growth", below="retraction", at_zero="stable"
    )
    return (
        report.withColumns(metrics)
        .withColumns({"on_plan": F.col("attainment") >= 1, "trend": trend})
        .withColumn("narrative", narrative)
        .drop("fiscal_year")
    )


def headcount_drilldown(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    channel: Selection = ALL,
    sub_bu: Selection = ALL,
) -> DataFrame:
    """Report a year's headcount by channel and sub-unit versus plan and the prior month."""
    positions = read_posts(spark, source, channel, sub_bu)
    levels = ("channel", "sub_bu")
    monthly_df = aggregate_monthly_headcount(
        positions.where(F.col("fiscal_year").between(year - 1, year)),
        ["territory_id", *levels],
    ).where(F.col("yyyymm") >= (year - 1) * 100 + 12)
    agg_exprs = (F.sum(name).alias(name) for name in HEADCOUNT_COLUMNS)
    previous_headcount = zero_if_null(
        lag_months("actual_heads", 1, ["territory_id", "depth", *levels])
    )

    def compute_relative_change(baseline_col: str) -> Column:
        return zero_if_null(
            share(F.col("actual_heads") - F.col(baseline_col), baseline_col)
        )

    return (
        rollup_hierarchy(
            monthly_df, ["territory_id", "yyyymm"], levels, *agg_exprs, first_depth=1
        )
        .withColumn("previous_heads", previous_headcount)
        .where(F.col("yyyymm") > year * 100)
        .select(
            "territory_id",
            "yyyymm",
            "depth",
            *levels,
            *HEADCOUNT_COLUMNS,
            "previous_heads",
        )
        .withColumn("plan_ratio", compute_relative_change("plan_heads"))
        .withColumn("mom_ratio", compute_relative_change("previous_heads"))
    )


def headcount_top_channels(
    spark: SparkSession,
    source: Source,
    *,
    top: int = 5,
    channel: Selection = ALL,
    sub_bu: Selection = ALL,
) -> DataFrame:
    """Return the top channels by actual headcount per territory and month, with plan values."""
    positions = read_posts(spark, source, channel, sub_bu).fillna({"channel": ""})
    keys = ("territory_id", "yyyymm")
    monthly_df = aggregate_monthly_headcount(positions, ["territory_id", "channel"])
    ranked = top_n_per_group(
        monthly_df, keys, [F.desc("actual_heads"), "channel"], top, "channel_rank"
    )
    return ranked.select(*keys, "channel_rank", "channel", *HEADCOUNT_COLUMNS)


def headcount_mean_kpis(
    spark: SparkSession,
    source: Source,
    *,
    channel: Selection = ALL,
    sub_bu: Selection = ALL,
) -> DataFrame:
    """Compute mean plan, mean actual, mean gap and attainment per territory, year and job role."""
    actual_sum = F.sum("actual_heads")
    plan_sum = F.sum("plan_heads")
    positions = (
        read_posts(spark, source, channel, sub_bu)
        .where(~(is_blank("channel") & is_blank("job_title")))
        .withColumn("job_role", F.trim(empty_if_null("job_role")))
    )
    return (
        aggregate_monthly_headcount(positions, ["territory_id", "job_role"])
        .groupBy("territory_id", "fiscal_year", "job_role")
        .agg(
            (plan_sum / 12).alias("mean_plan"),
            (actual_sum / 12).alias("mean_actual"),
            ((actual_sum - plan_sum) / 12).alias("mean_gap"),
            zero_if_null(share(100 * actual_sum, plan_sum)).alias("attainment_pct"),
            sign_label(actual_sum - plan_sum).alias("status"),
        )
    )


def headcount_flat_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    year: int = PLAN_YEAR,
    month: int = 12,
    channel: Selection = ALL,
    sub_bu: Selection = ALL,
) -> DataFrame:
    """Export actual and planned headcount per position for one month as CSV.

    Returns the DataFrame passed to the writer, since CSV can't distinguish null from ''.
    """
    if month not in MONTH_NUMBERS:
        raise ValueError(f"month must be 1 to 12, not {month}")
    positions = read_posts(spark, source, channel, sub_bu).where(
        F.col("fiscal_year") == year
    )
    export_df = positions.select(
        "territory_id",
        "channel",
        "sub_bu",
        "job_title",
        *(
            zero_if_null(F.get(name, month - 1)).alias(name)
            for name in HEADCOUNT_COLUMNS
        ),
    )
    PublishedTable(spark, target, delimited_format(",")).replace(export_df)
    return export_df
