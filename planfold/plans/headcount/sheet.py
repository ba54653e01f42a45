"""Parse and load the yearly headcount sheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import PLAN_YEAR
from planfold.functions.columns import literal_column
from planfold.functions.months import MONTH_NUMBERS, month_number, year_of
from planfold.functions.numbers import zero_if_null, round_half_up, sum_where
from planfold.operators.reshape import collect_map
from planfold.sinks.published import PublishedTable
from planfold.sources.sheets import (
    cell_labels,
    cell_text,
    current_sheets,
    first_row_cells,
    unpivot_month_cells,
    month_columns,
    explode_sheet_rows,
    text_at,
    text_by_column_name,
)
from planfold.sources.tables import Source, read_table

# Sheet headers for the job position attributes, and first-column values that mark a plan row.
POST_HEADERS = {
    "channel": "CANAL 1",
    "sub_bu": "Sub-bu",
    "job_title": "Cargo",
    "job_role": "Position type",
    "variable_pay": "RV",
}
PLAN_WORDS = ("PLANO", "PLAN", "META")
YEARS = (PLAN_YEAR - 1, PLAN_YEAR)


def parse_headcount_sheets(
    sheet_pulls: DataFrame, years: Sequence[int], group_keys: Sequence[str]
) -> DataFrame:
    """Return monthly `plan_heads` and `actual_heads`, grouped by territory and `group_keys`.

    `group_keys` are position attributes. Each sheet has its own column layout and stacks its
    scenarios vertically, with the header row repeated between them.
    """
    sheets = (
        current_sheets(sheet_pulls, *(f"headcount_{year}" for year in years))
        .withColumn("header", first_row_cells())
        .withColumn("header_start", F.upper(F.trim(cell_text(F.get("header", 0)))))
        .withColumn("names", cell_labels("header"))
        .withColumn("months", month_columns("names"))
    )
    scenario = F.upper(text_at(0))
    is_plan = F.col("is_plan")
    rows = (
        explode_sheet_rows(sheets)
        .where(scenario != F.col("header_start"))
        .withColumns(
            {
                name: text_by_column_name(header, "names")
                for name, header in POST_HEADERS.items()
            }
        )
        .withColumn("is_plan", scenario.isin(*PLAN_WORDS))
        .where("channel <> '' OR job_title <> ''")
    )
    return (
        unpivot_month_cells(rows)
        .groupBy("territory_id", *group_keys, "yyyymm")
        .agg(
            zero_if_null(sum_where("amount", is_plan)).alias("plan_heads"),
            zero_if_null(sum_where("amount", ~is_plan)).alias("actual_heads"),
        )
    )


def headcount_sheet_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Publish the yearly sheets as one table of monthly plan and actual headcount per position."""
    sheet_pulls = read_table(spark, source, "sheet_pulls")
    headcount = parse_headcount_sheets(
        sheet_pulls, years, ["channel", "sub_bu", "job_title"]
    )
    return PublishedTable(spark, target).replace(headcount).read()


def headcount_vector_build(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Publish the headcount sheets in the `headcount_vectors` schema used by the reports.

    Each position and year has twelve plan and twelve actual values, rounded to integers.
    """
    measures = ("plan_heads", "actual_heads")

    def build_vector(measure: str) -> Column:
        def get_headcount(month: Column) -> Column:
            return round_half_up(
                zero_if_null(F.try_element_at("months", month)[measure])
            ).cast("int")

        return F.transform(literal_column(MONTH_NUMBERS), get_headcount)

    positions = (
        parse_headcount_sheets(
            read_table(spark, source, "sheet_pulls"), years, list(POST_HEADERS)
        )
        .groupBy("territory_id", year_of("yyyymm").alias("fiscal_year"), *POST_HEADERS)
        .agg(collect_map(month_number("yyyymm"), F.struct(*measures)).alias("months"))
        .withColumns({measure: build_vector(measure) for measure in measures})
        .drop("months")
    )
    return PublishedTable(spark, target).replace(positions).read()
