"""Actual versus plan volume by sales channel and seller lifecycle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import PLAN_YEAR
from planfold.functions.columns import recode
from planfold.functions.labels import sign_label, signed_percent
from planfold.functions.months import month_number, months_of_years, year_of
from planfold.functions.numbers import change_pct, zero_if_null, safe_divide, sum_where
from planfold.operators.grouping import rollup_hierarchy
from planfold.operators.reshape import MONTH_COLUMNS, explode_values, collect_map
from planfold.operators.slicing import ALL, Selection, filter_by_selections
from planfold.sinks.published import PublishedTable, delimited_format
from planfold.sources.sheets import (
    cell_labels,
    forward_fill,
    current_sheets,
    unpivot_month_cells,
    month_columns,
    explode_sheet_rows,
    text_at,
)
from planfold.sources.tables import Source, read_table

# The first cell marks a row as a section start or a header. The third cell of a section start
# identifies the section's scenario.
SECTION_MARKER = "SUM de TPV"
HEADER_MARKER = "CANAL"
SCENARIO_OF_SECTION = {"ANOMES": "plan", "TIM_MONTH": "actual"}
LIFECYCLES = ("M0", "M1", "TRIANGLE")
SERIES_TITLES = {"plan": "Plano", "actual": "Actual"}

CELL_KEY = ("territory_id", "channel", "lifecycle", "yyyymm")


def channel_volume(sheet_pulls: DataFrame) -> DataFrame:
    """Parse the channel report's stacked sections, keeping the last cell for duplicate keys."""
    is_section_start = text_at(0) == SECTION_MARKER
    is_header = text_at(0) == HEADER_MARKER
    # Reset the months at each section start so the previous header isn't forward-filled into it.
    months = F.when(is_section_start, F.array()).when(
        is_header, month_columns(cell_labels("cells"))
    )
    scenario = F.when(
        is_section_start, recode(text_at(2), SCENARIO_OF_SECTION, "other")
    )
    data_rows = (
        explode_sheet_rows(current_sheets(sheet_pulls, "channel_volume"))
        .withColumns(
            {"scenario": forward_fill(scenario), "months": forward_fill(months)}
        )
        .withColumns({"channel": F.upper(text_at(0)), "lifecycle": text_at(1)})
        .where(F.col("scenario").isin(*SCENARIO_OF_SECTION.values()))
        .where(
            ~is_header & (F.col("channel") != "") & F.col("lifecycle").isin(*LIFECYCLES)
        )
    )
    cell_index = F.col("row_index") * F.size("keys") + F.col("position")
    return (
        unpivot_month_cells(data_rows)
        .groupBy("territory_id", "scenario", "channel", "lifecycle", "yyyymm")
        .agg(F.max_by("amount", cell_index).alias("amount"))
    )


def pivot_actual_and_plan(volume: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `actual` and `plan` per key; each is null exactly when it has no value for that key."""
    sums = (
        sum_where("amount", F.col("scenario") == scenario).alias(scenario)
        for scenario in SERIES_TITLES
    )
    return volume.groupBy(*keys).agg(*sums)


def with_channel_total(volume: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `actual_amount` and `plan_amount` per key and channel; total rows have a null channel."""
    sums = (
        F.sum(scenario).alias(f"{scenario}_amount") for scenario in ("actual", "plan")
    )
    by_channel = pivot_actual_and_plan(volume, [*keys, "channel"])
    return rollup_hierarchy(by_channel, keys, ["channel"], *sums).drop("depth")


def channel_volume_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the channel report's plan and actual volume by channel, lifecycle and month."""
    volume = channel_volume(read_table(spark, source, "sheet_pulls"))
    return PublishedTable(spark, target).replace(volume).read()


def channel_overview(
    spark: SparkSession, source: Source, *, lifecycle: Selection = ALL
) -> DataFrame:
    """Return company-wide actual and plan by month and channel; total rows have a null channel."""
    volume = channel_volume(read_table(spark, source, "sheet_pulls"))
    overview = with_channel_total(
        filter_by_selections(volume, lifecycle=lifecycle), ["yyyymm"]
    )
    return overview.withColumn(
        "attainment", safe_divide("actual_amount", "plan_amount")
    )


def channel_month_attainment(
    spark: SparkSession, source: Source, *, lifecycle: Selection = ALL
) -> DataFrame:
    """Compare monthly volume to plan by territory and channel; total rows have a null channel.

    A month missing either actual or plan has no gap and no status.
    """
    volume = channel_volume(read_table(spark, source, "sheet_pulls"))
    return (
        with_channel_total(
            filter_by_selections(volume, lifecycle=lifecycle),
            ["territory_id", "yyyymm"],
        )
        .withColumn("gap", F.col("actual_amount") - F.col("plan_amount"))
        .withColumn("variance_pct", change_pct("actual_amount", "plan_amount"))
        .withColumn("status", sign_label("gap"))
    )


def channel_paired_kpis(
    spark: SparkSession,
    source: Source,
    *,
    channel: Selection = ALL,
    lifecycle: Selection = ALL,
    hidden_months: Sequence[int] = (1, 2),
    view_name: str = "from_march",
) -> DataFrame:
    """Compare yearly volume to plan like-for-like, counting the plan only where an actual exists.

    Each year is reported per `month_view`: 'all', and `view_name`, which excludes `hidden_months`.
    """
    volume = channel_volume(read_table(spark, source, "sheet_pulls"))
    is_visible = (F.col("month_view") == "all") | ~month_number("yyyymm").isin(
        list(hidden_months)
    )
    return (
        pivot_actual_and_plan(
            filter_by_selections(volume, channel=channel, lifecycle=lifecycle), CELL_KEY
        )
        .dropna(subset="actual")
        .withColumn("month_view", explode_values(["all", view_name]))
        .where(is_visible)
        .groupBy("territory_id", year_of("yyyymm").alias("fiscal_year"), "month_view")
        .agg(
            F.count("*").alias("pair_count"),
            F.sum("actual").alias("actual_total"),
            zero_if_null(F.sum("plan")).alias("plan_total"),
        )
        .withColumn(
            "variance_pct", 100 * (safe_divide("actual_total", "plan_total") - 1)
        )
        .withColumn(
            "status", sign_label("variance_pct", at_zero="negative", missing="none")
        )
        .withColumn("variance_text", signed_percent("variance_pct"))
    )


def channel_series_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    channel: Selection = ALL,
    lifecycle: Selection = ALL,
    years: Sequence[int] = (PLAN_YEAR - 1, PLAN_YEAR),
) -> DataFrame:
    """Export each territory's yearly plan and actual series as semicolon-separated text.

    A month with no value is written as an empty cell, not 0.
    """
    volume = channel_volume(read_table(spark, source, "sheet_pulls"))
    volume = filter_by_selections(volume, channel=channel, lifecycle=lifecycle)
    territories = (
        pivot_actual_and_plan(volume, ["territory_id", "yyyymm"])
        .groupBy("territory_id")
        .agg(collect_map("yyyymm", F.struct(*SERIES_TITLES)).alias("months"))
    )
    series = [
        F.struct(
            F.lit(f"{title} {year}").alias("series_name"),
            *(
                F.expr(f"try_element_at(months, {month}).{scenario} AS {column}")
                for column, month in zip(
                    MONTH_COLUMNS, months_of_years(year), strict=True
                )
            ),
        )
        for year in years
        for scenario, title in SERIES_TITLES.items()
    ]
    export = territories.select("territory_id", F.inline(F.array(*series)))
    return PublishedTable(spark, target, delimited_format(";")).replace(export).read()
