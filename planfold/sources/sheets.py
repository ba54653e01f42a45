"""Parse spreadsheet tabs pulled as JSON arrays of rows, one pull per row of `sheet_pulls`.

Cells are parsed as variants to preserve column order and distinguish the number 5.0 from the
string '5.0'. A window or array over one tab is bounded by a single pull, regardless of territory
skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planfold.functions.months import parse_month_label
from planfold.functions.numbers import plain_number
from planfold.functions.text import empty_if_null, index_of
from planfold.operators.ranking import get_latest_records, prune_superseded
from planfold.operators.spreading import estimate_latest_text_bytes, repartition_by_size

TAB_KEY = ("territory_id", "tab_name")
PULL_ORDER = ("pulled_at", "pull_id")
ROW_NUMBER = "row_number"
PULL_BYTES_PER_TASK = 8 * 1024 * 1024

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_pull() -> Column:
    """Check that `body` is a non-empty JSON array of objects, without materialising its cells."""
    body = F.btrim("body", F.lit(" \t\r\n"))
    rows = F.from_json("body", f"array<struct<{ROW_NUMBER}: string>>", STRICT_JSON)
    all_objects = F.array_min(F.transform(rows, lambda row: row.isNotNull()))
    return F.coalesce(
        body.startswith("[") & body.endswith("]") & all_objects, F.lit(False)
    )


def current_sheets(pulls: DataFrame, *tabs: str) -> DataFrame:
    """Parse the latest valid pull per territory and tab, restricted to `tabs` if any are given.

    Each task gets a few megabytes of pulls, which bounds downstream per-tab sorts and aggregations.
    """
    if tabs:
        pulls = pulls.where(F.col("tab_name").isin(*tabs))
    # For a single tab, partition by territory alone to avoid a shuffle in downstream aggregations.
    keys = ["territory_id"] if len(tabs) == 1 else TAB_KEY
    valid_pulls = prune_superseded(pulls, keys, PULL_ORDER, is_valid_pull())
    latest_pulls = get_latest_records(valid_pulls, keys, PULL_ORDER)
    return parse_sheets(repartition_by_pull_size(latest_pulls, keys, pulls))


def repartition_by_pull_size(
    df: DataFrame, keys: Sequence[str], pulls: DataFrame
) -> DataFrame:
    """Repartition rows derived from the latest `pulls`, with a few megabytes of pulls per task."""
    return repartition_by_size(
        df, keys, estimate_latest_text_bytes(pulls, TAB_KEY), PULL_BYTES_PER_TASK
    )


def parse_sheets(valid_pulls: DataFrame) -> DataFrame:
    """Replace `body` with its parsed `rows`, and add the cell `keys` in column order."""
    rows = F.from_json("body", "array<map<string, variant>>", STRICT_JSON)
    return (
        valid_pulls.withColumn("rows", rows)
        .withColumn("keys", F.array_remove(F.map_keys(F.get("rows", 0)), ROW_NUMBER))
        .drop("body")
    )


def explode_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Explode to one row per sheet row, with `row_index` (zero-based), `sheet_row` and `cells`.

    Cells are parsed before the explode. Otherwise, predicate pushdown would duplicate the parsing
    for every filter on a cell.
    """

    def parse_row(row: Column, index: Column) -> Column:
        return F.struct(
            index.alias("row_index"),
            number_of_row(row).alias("sheet_row"),
            parse_row_cells(row).alias("cells"),
        )

    return sheets.select("*", F.inline(F.transform("rows", parse_row))).drop("rows")


def explode_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Explode to one row per `cell`, with its `sheet_row` and `cell_key`."""
    cells = F.transform_values("row", lambda _, value: as_cell(value))
    return (
        sheets.withColumn("row", F.explode_outer("rows"))
        .withColumns({"sheet_row": number_of_row(F.col("row")), "row": cells})
        .select("*", F.explode_outer("row").alias("cell_key", "cell"))
        .where(F.col("cell_key") != ROW_NUMBER)
        .drop("rows", "row")
    )


def unpivot_month_cells(sheet_rows: DataFrame) -> DataFrame:
    """Unpivot sheet rows by their `months` (see `month_columns`) into `yyyymm` and `amount`."""
    return (
        sheet_rows.select("*", F.inline_outer("months"))
        .where(F.col("position").isNotNull())
        .withColumn("amount", cell_number(F.get("cells", "position")))
        .drop("months", "cells")
    )


def number_of_row(row: Column) -> Column:
    return F.try_element_at(row, F.lit(ROW_NUMBER)).try_cast("int")


def parse_row_cells(row: Column) -> Column:
    """Return a row's cells in column order, as structs of `text` and `is_text` (a JSON string)."""
    return F.transform(get_row_values(row), as_cell)


def get_row_values(row: Column) -> Column:
    """Return a parsed row's JSON values in column order, excluding the row number."""
    return F.map_values(F.map_filter(row, lambda key, _: key != ROW_NUMBER))


def cell_text(cell: Column) -> Column:
    """Return a cell as a string. Null becomes '' and whole numbers have no decimal part."""
    return empty_if_null(cell["text"])


def cell_number(cell: Column) -> Column:
    """Parse a JSON number or a numeric string (decimal point or comma); return null otherwise."""
    text = cell["text"]
    return F.when(cell["is_text"], plain_number(text)).otherwise(
        text.try_cast("double")
    )


def cell_label(cell: Column) -> Column:
    """Return a cell as a trimmed label. Fractional numbers are data values, so they yield null."""
    text = cell["text"]
    return F.when(cell["is_text"] | ~text.contains("."), F.trim(text))


def text_at(position: Column | int) -> Column:
    """Return the trimmed text of the cell at `position`, or '' if there is no such cell."""
    return F.trim(cell_text(F.get("cells", position)))


def text_by_column_name(name: str, header_column: str = "keys") -> Column:
    """Return the trimmed text of the cell in the first column called `name`."""
    return text_at(index_of(header_column, name))


def cell_labels(cells: Column | str) -> Column:
    return F.transform(cells, cell_label)


def first_row_cells() -> Column:
    """Return the first row's cells.

    In most tabs this is the actual header; the JSON keys are only a title and placeholders.
    """
    return parse_row_cells(F.get("rows", 0))


def month_columns(
    headers: Column | str, parse_month: Callable[[Column], Column] = parse_month_label
) -> Column:
    """Return the `position` and `yyyymm` of each header that parses as a month."""
    columns = F.transform(
        headers,
        lambda header, index: F.struct(
            index.alias("position"), parse_month(header).alias("yyyymm")
        ),
    )
    return F.filter(columns, lambda column: column["yyyymm"].isNotNull())


def forward_fill(value: Column) -> Column:
    """Forward-fill the last non-null value within a tab, e.g. to apply headers to later rows."""
    window = Window.partitionBy(*TAB_KEY).orderBy("row_index")
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def as_cell(value: Column) -> Column:
    is_text = F.schema_of_variant(value) == "STRING"
    return F.struct(value.cast("string").alias("text"), is_text.alias("is_text"))
