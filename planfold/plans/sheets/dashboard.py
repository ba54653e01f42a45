"""Dashboard data for any tab: filter options and monthly series with a text summary per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import PLAN_FIRST_MONTH, PLAN_YEAR
from planfold.functions.columns import alias_columns
from planfold.functions.labels import sign_label
from planfold.functions.months import in_months, named_label
from planfold.functions.numbers import MONEY_TYPE, money_sum
from planfold.functions.text import index_of
from planfold.operators.periods import lag_months
from planfold.operators.slicing import ALL, Selection, get_selected_values
from planfold.operators.spreading import repartition_by_size
from planfold.plans.sheets.roles import is_detail, sheet_role_detection
from planfold.sinks.published import JSON, PublishedTable
from planfold.sources.sheets import TAB_KEY
from planfold.sources.tables import Source
from planfold.storage import output_folder, write_through

SIDES = ("plan", "actual")
SERIES_KEY = (*TAB_KEY, "metric_name", "dim_no", "dim_name", "dim_value")
CELLS_PER_TASK = 200_000


def sheet_dashboard_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_month: int | None = PLAN_FIRST_MONTH,
    last_month: int | None = PLAN_YEAR * 100 + 6,
    filters: Mapping[str, Selection] | None = None,
    year: int = PLAN_YEAR,
    tab_scenarios: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish plan vs. actual for every current tab, overall and per filter option.

    `<target>/series` has one row per metric, filter option and month. Values without a month are
    grouped under a null month, and `dim_no` 0 is the tab-level aggregate. `filters` selects values
    by dimension name and only applies to tabs with that dimension. `<target>/choices` lists each
    tab's dimensions, their values and its months, regardless of `filters`. Totals are excluded to
    avoid double counting.
    """
    folder = output_folder(spark, target)
    facts_df = sheet_role_detection(
        spark, source, year=year, tab_scenarios=tab_scenarios
    )
    amount = F.col("amount").try_cast(MONEY_TYPE)
    sums = {
        f"{scenario}_amount": money_sum(amount, F.col("scenario") == scenario)
        for scenario in SIDES
    }
    cells_df = write_through(
        facts_df.where(is_detail() & F.col("scenario").isin(*SIDES))
        .groupBy(
            *TAB_KEY, "metric_name", "dimension_names", "dimension_values", "yyyymm"
        )
        .agg(*alias_columns(sums))
    )
    # Shuffle before exploding cells by filter option; all later steps operate within a tab.
    cells_df = repartition_by_size(cells_df, TAB_KEY, cells_df.count(), CELLS_PER_TASK)
    PublishedTable(spark, f"{folder}/choices", JSON).replace(
        _collect_filter_options(cells_df)
    )

    for name, selection in (filters or {}).items():
        if values := get_selected_values(selection):
            value = F.get("dimension_values", index_of("dimension_names", name))
            cells_df = cells_df.where(value.isNull() | value.isin(values))
    actual = F.col("actual_amount")
    series_df = (
        cells_df.select("*", F.inline(_row_filter_options()))
        .groupBy(*SERIES_KEY, "yyyymm")
        .agg(*(money_sum(name).alias(name) for name in sums))
        .withColumn("gap", actual - F.col("plan_amount"))
        .withColumn("mom_change", actual - lag_months("actual_amount", 1, SERIES_KEY))
        .where(F.isnull("yyyymm") | in_months("yyyymm", first_month, last_month))
        .withColumn(
            "trend",
            sign_label(
                "mom_change", above="growth", below="retraction", at_zero="stable"
            ),
        )
        .withColumn("summary", _summary_text())
    )
    return PublishedTable(spark, f"{folder}/series", JSON).replace(series_df).read()


def _row_filter_options() -> Column:
    """Return the filter options a row matches: `ALL` and each of its dimension values."""
    names, values = (
        F.array_prepend(f"dimension_{suffix}", ALL) for suffix in ("names", "values")
    )
    options = F.arrays_zip(
        F.sequence(F.lit(0), F.size("dimension_names")), names, values
    )
    return options.cast(
        "array<struct<dim_no: int, dim_name: string, dim_value: string>>"
    )


def _collect_filter_options(cells_df: DataFrame) -> DataFrame:
    """Collect filter options into one record per tab. Array sizes are bounded by a single pull."""
    dimension = F.when(F.col("dim_no") > 0, F.struct("dim_no", "dim_name", "values"))
    return (
        cells_df.select(*TAB_KEY, "yyyymm", F.inline(_row_filter_options()))
        .groupBy(*TAB_KEY, "dim_no", "dim_name")
        .agg(
            F.sort_array(F.collect_set("dim_value")).alias("values"),
            F.sort_array(F.collect_set("yyyymm")).alias("months"),
        )
        .groupBy(*TAB_KEY)
        .agg(
            F.sort_array(F.collect_list(dimension)).alias("dimensions"),
            F.first("months").alias("months"),
        )
    )


def _summary_text() -> Column:
    """Such as 'Leads (Team: Blue), Fev/26: actual 12.5, plan 10, growth on the month before.'"""

    def format_amount(scenario: str) -> Column:
        digits = F.regexp_replace(
            F.col(f"{scenario}_amount").cast("string"), r"\.?0*\z", ""
        )
        return F.concat(F.lit(f"{scenario} "), digits)

    dimension_label = F.format_string(
        "%s (%s: %s)", "metric_name", "dim_name", "dim_value"
    )
    overall_label = F.format_string("%s (%s)", "metric_name", "dim_value")
    month = F.when(F.isnotnull("yyyymm"), named_label("yyyymm"))
    trend = F.concat("trend", F.lit(" on the month before"))
    return F.format_string(
        "%s: %s.",
        F.concat_ws(
            ", ",
            F.when(F.col("dim_no") > 0, dimension_label).otherwise(overall_label),
            month,
        ),
        F.concat_ws(", ", format_amount("actual"), format_amount("plan"), trend),
    )
