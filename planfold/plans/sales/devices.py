"""Actual versus plan terminal sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.defaults import PLAN_YEAR
from planfold.functions.columns import literal_column, alias_columns
from planfold.functions.months import named_label
from planfold.functions.numbers import change_pct, zero_if_null, safe_divide, sum_where
from planfold.functions.text import index_of
from planfold.operators.grouping import rollup_hierarchy
from planfold.operators.reshape import collect_map
from planfold.operators.slicing import filter_by_selections
from planfold.plans.sheets.publish import (
    FORECAST_TAB,
    FORECAST_TABS,
    OLD_FORECAST_TAB,
    version_of_tab,
)
from planfold.sinks.published import PublishedTable
from planfold.sources.sheets import (
    cell_labels,
    current_sheets,
    first_row_cells,
    unpivot_month_cells,
    month_columns,
    explode_sheet_rows,
    text_at,
)
from planfold.sources.tables import Source, read_table

PLAN_TAB = "device_plan"
ACTUAL_TAB = "device_actual"
# Column keys for channel and model in the plan tab. Other tabs use the first two columns.
PLAN_KEYS = {"channel": "CANAL_DEVICE", "model": "DEVICE"}
DEVICE_KEY = ("territory_id", "channel", "model", "yyyymm")


def extract_device_cells(sheets: DataFrame) -> DataFrame:
    """Unpivot the device tabs by month, dropping total rows, which lack a `channel` or `model`.

    Month headers come from `keys` for the plan and from the first row for actuals and forecasts.
    """
    is_plan = F.col("tab_name") == PLAN_TAB
    header = F.when(is_plan, F.col("keys")).otherwise(cell_labels(first_row_cells()))
    dimension_columns = {
        name: F.upper(
            text_at(F.when(is_plan, index_of("keys", key)).otherwise(position))
        )
        for position, (name, key) in enumerate(PLAN_KEYS.items())
    }
    return unpivot_month_cells(
        explode_sheet_rows(sheets.withColumn("months", month_columns(header)))
        .where(is_plan | (F.col("row_index") > 0))
        .withColumns(dimension_columns)
        .where("channel <> '' AND model <> ''")
    )


def aggregate_device_units(sheet_pulls: DataFrame, *tabs: str) -> DataFrame:
    """Sum `plan_units` and `actual_units` per territory, channel, model and month.

    A scenario with no rows is null. Empty cells count as 0 in the plan and as missing in actuals.
    """
    is_plan = F.col("tab_name") == PLAN_TAB
    return (
        extract_device_cells(current_sheets(sheet_pulls, *tabs))
        .groupBy(*DEVICE_KEY)
        .agg(
            sum_where("amount", ~is_plan).alias("actual_units"),
            sum_where(zero_if_null("amount"), is_plan).alias("plan_units"),
        )
        .dropna(how="all", subset=["actual_units", "plan_units"])
    )


def device_plan_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the wide terminal sales plan in long format, by channel, model and month."""
    units = aggregate_device_units(read_table(spark, source, "sheet_pulls"), PLAN_TAB)
    plan = units.select(*DEVICE_KEY, F.col("plan_units").alias("units"))
    return PublishedTable(spark, target).replace(plan).read()


def device_actual_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the sparse pivot of terminals sold (header in the first row) in long format."""
    units = aggregate_device_units(read_table(spark, source, "sheet_pulls"), ACTUAL_TAB)
    actuals = units.select(*DEVICE_KEY, F.col("actual_units").alias("units"))
    return PublishedTable(spark, target).replace(actuals).read()


def device_month_attainment(
    spark: SparkSession, source: Source, *, closing_month: int = PLAN_YEAR * 100 + 1
) -> DataFrame:
    """Compare the closing month's terminal sales to plan at territory, channel and model level."""
    units = aggregate_device_units(
        read_table(spark, source, "sheet_pulls"), PLAN_TAB, ACTUAL_TAB
    )
    actual = _sum_or_zero("actual_units")
    plan = _sum_or_zero("plan_units")
    attainment = zero_if_null(safe_divide(100 * actual, plan))
    levels = ("channel", "model")
    metrics = {
        "actual_units": actual,
        "plan_units": plan,
        "gap": actual - plan,
        "attainment_pct": attainment,
        "on_plan": attainment >= 100,
    }
    month_units = units.where(F.col("yyyymm") == closing_month)
    report = rollup_hierarchy(
        month_units, ["territory_id"], levels, *alias_columns(metrics)
    )
    return report.select("territory_id", "depth", *levels, *metrics)


def device_total_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare actual to plan units over all months, and like-for-like over months with both."""
    units = aggregate_device_units(
        read_table(spark, source, "sheet_pulls"), PLAN_TAB, ACTUAL_TAB
    )
    is_shared = F.col("actual").isNotNull() & F.col("plan").isNotNull()
    shared_actual = _sum_or_zero("actual", is_shared)
    shared_plan = _sum_or_zero("plan", is_shared)
    return (
        units.groupBy("territory_id", "yyyymm")
        .agg(F.sum("actual_units").alias("actual"), F.sum("plan_units").alias("plan"))
        .groupBy("territory_id")
        .agg(
            _sum_or_zero("actual").alias("actual_units"),
            _sum_or_zero("plan").alias("plan_units"),
            zero_if_null(
                change_pct(_sum_or_zero("actual"), _sum_or_zero("plan"))
            ).alias("gap_pct"),
            F.count_if(is_shared).cast("int").alias("shared_months"),
            zero_if_null(change_pct(shared_actual, shared_plan)).alias(
                "shared_gap_pct"
            ),
        )
    )


def device_timeline(
    spark: SparkSession, source: Source, *, drill_into: str = ""
) -> DataFrame:
    """Build a timeline of units by channel across actual, overlapping plan and future plan months.

    Each month and phase lists all of the territory's channels, plus a total row with a null
    channel. If `drill_into` names a channel, that channel's models are listed instead.
    """
    units = aggregate_device_units(
        read_table(spark, source, "sheet_pulls"), PLAN_TAB, ACTUAL_TAB
    )
    dimension = "model" if drill_into else "channel"
    monthly_units = _aggregate_monthly_by_member(
        filter_by_selections(units, channel=drill_into), dimension
    )

    has_actual, has_plan = (
        F.col(f"total.{scenario}").isNotNull() for scenario in ("actual", "plan")
    )
    plan_phase = F.when(has_actual, "plano_overlap").otherwise("plano")
    phases = F.array_compact(
        F.array(F.when(has_actual, "actual"), F.when(has_plan, plan_phase))
    )
    is_total = F.col(dimension).isNull()
    scenario_units = F.when(is_total, F.col("total")).otherwise(
        F.try_element_at("by_member", dimension)
    )
    phase_units = F.when(
        F.col("phase") == "actual", scenario_units["actual"]
    ).otherwise(scenario_units["plan"])
    return (
        monthly_units.withColumn("phase", F.explode(phases))
        .withColumn(dimension, F.explode(F.concat("members", literal_column([None]))))
        .withColumns({"month_label": named_label("yyyymm"), "units": phase_units})
        .select("territory_id", "yyyymm", "phase", dimension, "month_label", "units")
    )


def device_forecast_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the change from the old terminal forecast to the current one, by model and month.

    `shift` is null where only one version has a value. Every row includes both of its territory's
    version labels, provided the territory has both tabs.
    """
    sheets = current_sheets(read_table(spark, source, "sheet_pulls"), *FORECAST_TABS)
    territory_window = Window.partitionBy("territory_id")
    aggregates = []
    for prefix, tab in (("old", OLD_FORECAST_TAB), ("new", FORECAST_TAB)):
        in_tab = F.col("tab_name") == tab
        version_col = f"{prefix}_version"
        sheets = sheets.withColumn(
            version_col, F.max(F.when(in_tab, version_of_tab())).over(territory_window)
        )
        aggregates += [
            F.max(version_col).alias(version_col),
            sum_where("amount", in_tab).alias(f"{prefix}_units"),
        ]
    return (
        extract_device_cells(sheets)
        .dropna(subset="amount")
        .groupBy(*DEVICE_KEY)
        .agg(*aggregates)
        .withColumn("shift", F.col("new_units") - F.col("old_units"))
    )


def _aggregate_monthly_by_member(units: DataFrame, dimension: str) -> DataFrame:
    """Aggregate actual and plan units per territory and month into `total` and `by_member`.

    `members` lists the territory's `dimension` values across all months. A territory's data is
    limited to its two current tabs, so all steps can share one shuffle by territory.
    """
    return (
        units.repartition("territory_id")
        .groupBy("territory_id", "yyyymm", dimension)
        .agg(F.sum("actual_units").alias("actual"), F.sum("plan_units").alias("plan"))
        .withColumn(
            "members", F.collect_set(dimension).over(Window.partitionBy("territory_id"))
        )
        .groupBy("territory_id", "yyyymm")
        .agg(
            F.first("members").alias("members"),
            collect_map(dimension, F.struct("actual", "plan")).alias("by_member"),
            F.struct(
                F.sum("actual").alias("actual"), F.sum("plan").alias("plan")
            ).alias("total"),
        )
    )


def _sum_or_zero(column: str, where: Column | None = None) -> Column:
    return zero_if_null(sum_where(column, where))
