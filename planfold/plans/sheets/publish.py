"""Publish spreadsheet tabs as JSON for the dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.functions.columns import recode
from planfold.functions.labels import version_label
from planfold.functions.months import parse_month_label
from planfold.functions.text import index_of
from planfold.operators.ranking import get_latest_records
from planfold.sinks.published import JSON, PublishedTable
from planfold.sources.sheets import (
    PULL_ORDER,
    TAB_KEY,
    cell_labels,
    cell_label,
    cell_number,
    cell_text,
    parse_row_cells,
    current_sheets,
    number_of_row,
    explode_sheet_cells,
    explode_sheet_rows,
)
from planfold.sources.tables import Source, read_table

FORECAST_TAB, OLD_FORECAST_TAB = FORECAST_TABS = ("forecast", "forecast_old")
# Fallback version labels for tabs whose title has no version.
DEFAULT_VERSIONS = {OLD_FORECAST_TAB: "Forecast Old"}
VERSION_KEY = "_version"

# Maps output column names to the P&L tab's header names.
PNL_SHEET_HEADERS = {
    "bu": "BU",
    "yyyymm": "MES",
    "scenario": "Cenario",
    "mng1": "MNG_1",
    "amount": "Value",
}


def tabs_table(spark: SparkSession, path: str | None) -> PublishedTable:
    """Return the JSON table with one record per territory and tab: pull metadata and `rows`."""
    return PublishedTable(spark, path, JSON, divided_by="tab_name")


def to_tab_records(sheets_df: DataFrame) -> DataFrame:
    row_count = F.size("rows").cast("bigint").alias("row_count")
    return sheets_df.select(*TAB_KEY, *PULL_ORDER, row_count, "rows")


def typed_values() -> list[Column]:
    """Split `cell` into `text_value` for JSON strings and `number_value` for numbers."""
    text = F.col("cell.text")
    is_text = F.col("cell.is_text")
    return [
        F.when(is_text, text).alias("text_value"),
        F.when(~is_text, text.try_cast("double")).alias("number_value"),
    ]


def publish_tabs(
    table: PublishedTable, sheets_df: DataFrame, tabs: Sequence[str] = ()
) -> None:
    """Upsert sheets by territory and tab, keeping the published record if it is newer.

    If `tabs` lists the tabs that the sheets belong to, only those partitions are read.
    """
    records_df = to_tab_records(sheets_df)
    partitions = tabs or None
    if table.exists:
        records_df = get_latest_records(
            records_df.unionByName(table.read(partitions)), TAB_KEY, PULL_ORDER
        )
    table.replace(records_df, parts=partitions)


def version_of_tab(*, strict: bool = False) -> Column:
    """Return a forecast sheet's version from its title (the first key), or the tab's default."""
    title_version = version_label(F.get("keys", 0), strict=strict)
    return F.coalesce(title_version, recode("tab_name", DEFAULT_VERSIONS))


def sheet_tab_publish(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    tabs: Sequence[str] = (),
) -> DataFrame:
    """Publish the latest readable pull of every tab, or of the given `tabs`, as JSON rows.

    A tab without a readable pull keeps its previously published data. Returns the non-empty
    published cells.
    """
    table = tabs_table(spark, target)
    publish_tabs(
        table, current_sheets(read_table(spark, source, "sheet_pulls"), *tabs), tabs
    )
    cells_df = explode_sheet_cells(table.read()).where(F.col("cell.text") != "")
    return cells_df.select(
        *TAB_KEY, "sheet_row", "cell_key", "pull_id", *typed_values()
    )


def forecast_tab_publish(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the current and old forecast tabs, tagging each row with its tab's version.

    The version is parsed from the title in the first cell's key and written as `_version`.
    `strict_label` is the version when only titles that start with 'forecast' are accepted.
    """
    label = F.col("version_label")
    tag = F.create_map(F.lit(VERSION_KEY), label.cast("variant"))

    def tag_row(row: Column) -> Column:
        untagged = F.map_filter(row, lambda key, _: key != VERSION_KEY)
        return F.when(label.isNull(), untagged).otherwise(F.map_concat(untagged, tag))

    labels = {
        "version_label": version_of_tab(),
        "strict_label": version_of_tab(strict=True),
    }
    records_df = (
        current_sheets(read_table(spark, source, "sheet_pulls"), *FORECAST_TABS)
        .withColumn("title", F.get("keys", 0))
        .withColumns(labels)
        .select(
            *TAB_KEY,
            "pull_id",
            "title",
            *labels,
            F.transform("rows", tag_row).alias("rows"),
        )
    )
    published_df = tabs_table(spark, target).replace(records_df).read()
    sheet_row = F.explode(F.transform("rows", number_of_row)).alias("sheet_row")
    return published_df.select(*TAB_KEY, sheet_row, "title", *labels)


def pnl_sheet_publish(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    header_row: int = 2,
    first_data_row: int | None = None,
) -> DataFrame:
    """Publish the P&L tab, whose header is below a title row, as JSON records with named fields.

    Data starts at `first_data_row`, which defaults to the row after `header_row`. A pull that
    is missing the header row produces no records.
    """
    header = F.get(F.filter("rows", lambda row: number_of_row(row) == header_row), 0)
    sheets_df = (
        current_sheets(read_table(spark, source, "sheet_pulls"), "pnl_sheet")
        .withColumn("names", cell_labels(parse_row_cells(header)))
        .withColumn("rows", F.when(F.col("names").isNotNull(), F.col("rows")))
    )
    cells = {
        name: F.get("cells", index_of("names", header_name))
        for name, header_name in PNL_SHEET_HEADERS.items()
    }
    records_df = (
        explode_sheet_rows(sheets_df)
        .where(F.col("sheet_row") >= (first_data_row or header_row + 1))
        .select(
            "territory_id",
            "sheet_row",
            cell_text(cells["bu"]).alias("bu"),
            parse_month_label(cell_label(cells["yyyymm"])).alias("yyyymm"),
            cell_text(cells["scenario"]).alias("scenario"),
            cell_text(cells["mng1"]).alias("mng1"),
            cell_number(cells["amount"]).alias("amount"),
        )
    )
    return PublishedTable(spark, target, JSON).replace(records_df).read()
