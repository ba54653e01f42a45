"""Load tabs that have no declared schema, accounting for every numeric value."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import PLAN_YEAR
from planfold.functions.columns import first_match, recode
from planfold.functions.text import is_full_match, index_of
from planfold.plans.sheets.layout import (
    DIMENSION,
    METRIC,
    MONTH,
    MISSING_VALUE_PATTERN,
    SCENARIO,
    TOTAL,
    infer_tab_layouts,
    is_total_label,
    extract_scenario,
)
from planfold.sources.sheets import TAB_KEY, current_sheets
from planfold.sources.tables import Source, read_pulls

UNKNOWN = "unknown"
CELL_KEY = (*TAB_KEY, "sheet_row", "column_no")


def sheet_column_roles(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Return each current tab's inferred column roles, e.g. dimension, scenario, month or metric.

    Use this to inspect the roles that `sheet_role_detection` relies on.
    """
    # With a plain `inline`, Spark adds an empty-array check that duplicates the whole voting
    # expression, recomputing every column's role for other columns.
    columns_df = (
        _analyse_current_tabs(spark, source, year)
        .select(*TAB_KEY, F.inline_outer("columns"))
        .where(F.isnotnull("position"))
    )
    column_no = (F.col("position") + 1).alias("column_no")
    return columns_df.select(*TAB_KEY, column_no, "column_name", "role")


def sheet_role_detection(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    tab_scenarios: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpivot every current tab into one row per numeric value, with no per-tab configuration.

    Months may be column headings (wide format), in which case the metric is named after the tab.
    Otherwise a tab has an optional month column and any number of metrics. Month names without a
    year default to `year`. Totals are kept and flagged with `is_total`. Text in a row's month
    columns, such as the label of a side table, becomes its `row_note`.

    The scenario is 'plan', 'actual', 'forecast' or 'unknown'. It comes from a scenario column if
    there is one, else from the title above, the tab's name or `tab_scenarios`, in that order.
    `sheet_unloaded_figures` lists the numbers that are not loaded.
    """
    cells_df = _extract_numeric_cells(
        _analyse_current_tabs(spark, source, year), tab_scenarios or {}
    )
    return cells_df.where(F.isnull("reason")).drop("reason")


def sheet_unloaded_figures(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """List the non-header numeric cells that `sheet_role_detection` skips, with the reason."""
    cells_df = _extract_numeric_cells(_analyse_current_tabs(spark, source, year), {})
    return cells_df.where(F.isnotnull("reason")).select(*CELL_KEY, "amount", "reason")


def is_detail() -> Column:
    """Return a predicate that excludes totals: rows labelled as such or with all labels blank."""
    return ~F.col("is_total") & ~F.array_max("dimension_values").eqNullSafe("")


def _analyse_current_tabs(spark: SparkSession, source: Source, year: int) -> DataFrame:
    return infer_tab_layouts(current_sheets(read_pulls(spark, source)), year)


def _extract_numeric_cells(
    tabs_df: DataFrame, tab_scenarios: Mapping[str, str]
) -> DataFrame:
    """Return one row per non-month numeric cell, with a `reason` if it is not to be loaded."""

    def get_at_position(array_col: str) -> Column:
        return F.get(array_col, "position")

    def extract_note(text: Column, position: Column) -> Column:
        is_text = F.isnull(F.get("numbers", position)) & ~is_full_match(
            text, MISSING_VALUE_PATTERN
        )
        return F.when(is_text & F.isnotnull(F.get("heading_months", position)), text)

    dimensions = F.filter("columns", lambda column: column["role"] == DIMENSION)
    row_cols = {
        **_scenario_columns(tab_scenarios),
        "dimension_names": dimensions["column_name"],
        "dimension_values": F.transform(
            dimensions, lambda dim: F.get("texts", dim["position"])
        ),
        "row_note": F.array_join(F.transform("texts", extract_note), " / "),
    }
    role = get_at_position("columns.role")
    row_month = F.get("months", index_of("columns.role", MONTH))
    is_wide_format = F.isnotnull(F.array_max("heading_months"))
    is_row_total = is_total_label(get_at_position("headings"))
    is_unnamed_metric = F.isnotnull(get_at_position("heading_months")) | (
        is_wide_format & is_row_total
    )
    skip_reasons = [
        (~F.col("is_data"), "above the first header"),
        (~role.isin(METRIC, TOTAL), F.format_string("in a %s column", role)),
    ]
    return (
        tabs_df.select(*TAB_KEY, "columns", F.inline("rows"))
        .withColumns(row_cols)
        .select("*", F.posexplode("numbers").alias("position", "amount"))
        .where(
            F.isnotnull("amount")
            & ((role != MONTH) | F.isnull(get_at_position("months")))
        )
        .select(
            *TAB_KEY,
            "sheet_row",
            (F.col("position") + 1).alias("column_no"),
            F.when(is_unnamed_metric, F.col("tab_name"))
            .otherwise(get_at_position("columns.column_name"))
            .alias("metric_name"),
            *row_cols,
            (is_row_total | F.exists("dimension_values", is_total_label)).alias(
                "is_total"
            ),
            F.coalesce(get_at_position("heading_months"), row_month).alias("yyyymm"),
            "amount",
            first_match(skip_reasons).alias("reason"),
        )
    )


def _scenario_columns(tab_scenarios: Mapping[str, str]) -> dict[str, Column]:
    """Build columns for a row's `scenario`, the raw `scenario_text` and its `scenario_source`."""
    texts = {"column": F.get("texts", index_of("columns.role", SCENARIO))}
    for source in ("title", "tab_name"):
        texts[source] = F.when(
            extract_scenario(F.col(source)).isNotNull(), F.col(source)
        )
    texts["option"] = recode("tab_name", tab_scenarios).cast("string")
    text = F.coalesce(*texts.values())
    return {
        "scenario": F.coalesce(extract_scenario(text), F.lit(UNKNOWN)),
        "scenario_text": text,
        "scenario_source": first_match(
            (col.isNotNull(), source) for source, col in texts.items()
        ),
    }
