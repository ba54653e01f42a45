"""Load jobs for the selling cost plan and terminal stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import PLAN_YEAR
from planfold.functions.months import parse_month_name
from planfold.functions.text import index_of
from planfold.sinks.published import PublishedTable
from planfold.sources.sheets import (
    cell_labels,
    current_sheets,
    unpivot_month_cells,
    month_columns,
    explode_sheet_rows,
    text_at,
    text_by_column_name,
)
from planfold.sources.tables import Source, read_table

DAYS_COVER = "Days Cover"
ALL_MODELS = "ALL"


def unit_cost_plan_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    year: int = PLAN_YEAR
) -> DataFrame:
    """Publish the selling cost plan in long format.

    The month headers contain spaces (e.g. 'F E V'), mix three languages and omit the year.
    """
    sheets = current_sheets(
        read_table(spark, source, "sheet_pulls"), "unit_cost"
    ).withColumn(
        "months", month_columns("keys", lambda key: parse_month_name(key, year))
    )
    rows = explode_sheet_rows(sheets).withColumns(
        {
            "channel": text_by_column_name("Canal"),
            "cost_line": text_by_column_name("P & L"),
        }
    )
    costs = unpivot_month_cells(rows.where(F.col("channel") != "")).select(
        "territory_id", "sheet_row", "yyyymm", "channel", "cost_line", "amount"
    )
    return PublishedTable(spark, target).replace(costs).read()


def stock_cover_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the stock tab in long format.

    Rows with a name in the first column hold metrics for all models combined. In other rows, a
    days-of-cover table starts mid-row: the caption, then the model, then the values.
    """
    sheets = current_sheets(read_table(spark, source, "sheet_pulls"), "stock")
    name = F.col("name")
    caption_index = F.col("caption_at")
    is_overall = name != ""
    rows = explode_sheet_rows(
        sheets.withColumn("months", month_columns("keys"))
    ).withColumns(
        {
            "name": text_by_column_name("col_1"),
            "caption_at": index_of(cell_labels("cells"), DAYS_COVER),
        }
    )
    rows = rows.withColumns(
        {
            "figure": F.when(is_overall, name).otherwise(DAYS_COVER),
            "model": F.when(is_overall, ALL_MODELS).otherwise(
                F.upper(text_at(caption_index + 1))
            ),
            "values_from": F.when(is_overall, 0).when(
                caption_index >= 0, caption_index + 2
            ),
        }
    )
    stock = (
        unpivot_month_cells(rows)
        .where("position >= values_from AND amount IS NOT NULL")
        .select("territory_id", "sheet_row", "yyyymm", "figure", "model", "amount")
    )
    return PublishedTable(spark, target).replace(stock).read()
