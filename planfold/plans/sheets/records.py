"""Publish any tab as records keyed by its column names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.functions.columns import recode
from planfold.functions.text import is_non_empty, index_of
from planfold.plans.sheets.publish import tabs_table, typed_values
from planfold.sources.sheets import (
    TAB_KEY,
    as_cell,
    cell_text,
    parse_row_cells,
    current_sheets,
    number_of_row,
    get_row_values,
)
from planfold.sources.tables import Source, read_table

# (header row, first data row) for tabs whose header is below a title row.
TITLED_TABS = dict.fromkeys(
    (
        "device_actual",
        "forecast",
        "forecast_old",
        "headcount_2025",
        "headcount_2026",
        "pnl_sheet",
    ),
    (2, 3),
)


def sheet_records_publish(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    layouts: Mapping[str, Sequence[int]] = TITLED_TABS,
) -> DataFrame:
    """Publish every current tab as JSON records keyed by column name, and return their cells.

    `layouts` maps a tab to its header row and first data row. Blank, duplicate or missing header
    names become 'col_<column number>'. For tabs not in `layouts`, every row is a record and the
    keys are used as column names. Empty cells are published but not returned.
    """
    layout = recode("tab_name", layouts).cast("array<int>")
    header_row = F.get(layout, 0)
    first_data_row = F.get(layout, 1)
    header = parse_row_cells(
        F.get(F.filter("rows", lambda row: number_of_row(row) == header_row), 0)
    )

    def resolve_column_name(key: Column, position: Column) -> Column:
        text = F.get("header", position)
        is_valid = is_non_empty(text) & (index_of("header", text) == position)
        fallback_name = F.format_string("col_%d", position + 1)
        return (
            F.when(layout.isNull(), key).when(is_valid, text).otherwise(fallback_name)
        )

    def deduplicate_json_key(name: Column, position: Column) -> Column:
        """Prefix duplicate keys with a space, as a header may collide with a generated 'col_3'."""
        is_first = index_of("columns", name) == position
        return F.when(is_first, name).otherwise(F.format_string(" %s", name))

    def to_record(row: Column) -> Column:
        cells = F.map_from_arrays("json_keys", get_row_values(row))
        return F.struct(number_of_row(row).alias("sheet_row"), cells.alias("cells"))

    def is_data_row(row: Column) -> Column:
        return layout.isNull() | (number_of_row(row) >= first_data_row)

    records = F.transform(F.filter("rows", is_data_row), to_record)
    tabs_df = (
        current_sheets(read_table(spark, source, "sheet_pulls"))
        .withColumn("header", F.transform(header, lambda cell: F.trim(cell_text(cell))))
        .withColumn("columns", F.transform("keys", resolve_column_name))
        .withColumn("json_keys", F.transform("columns", deduplicate_json_key))
        .select(*TAB_KEY, "pull_id", "columns", records.alias("records"))
    )
    cells = F.transform(F.map_values("cells"), as_cell)
    return (
        tabs_table(spark, target)
        .replace(tabs_df)
        .read()
        .select(*TAB_KEY, "columns", F.inline("records"))
        .select("*", F.posexplode(cells).alias("position", "cell"))
        .where(F.col("cell.text") != "")
        .select(
            *TAB_KEY,
            "sheet_row",
            (F.col("position") + 1).alias("column_no"),
            F.get("columns", "position").alias("column_name"),
            *typed_values(),
        )
    )
