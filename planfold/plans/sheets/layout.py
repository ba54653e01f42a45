"""Infer the header rows and column roles of tabs that have no declared schema.

A *header row* contains two or more months and no other numbers. If the keys are not column names,
the first row with no blank cells is also a header row. A cell's *heading* comes from the nearest
header row above it, and a column's *name* from the first header row. Both fall back to the key
when there are no header rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planfold.functions.columns import first_match, alias_columns
from planfold.functions.months import parse_any_month
from planfold.functions.text import is_non_empty, is_full_match, index_of
from planfold.sources.sheets import (
    TAB_KEY,
    forward_fill,
    cell_label,
    cell_number,
    cell_text,
    explode_sheet_rows,
)

# Scenario keywords, scenario column names and labels of total rows or columns, in the languages
# used in the tabs.
SCENARIO_KEYWORDS = {
    "actual": ("realizado", "real", "actual", "actuals"),
    "forecast": ("forecast", "fcst"),
    "plan": ("plano", "plan", "meta", "budget", "target"),
}
SCENARIO_COLUMN_NAMES = ("cenario", "cenário", "escenario", "scenario", "tipo")
TOTAL_LABELS = ("total", "total geral", "grand total")
# Cell text treated as missing: an empty string, a placeholder or a formula error.
MISSING_VALUE_PATTERN = r"(?i)|-|n/a|#\S+"

METRIC = "metric"
MONTH = "month"
SCENARIO = "scenario"
DIMENSION = "dimension"
TOTAL, EMPTY = "total", "empty"
_MONTH_VALUE_ROLE = "under a month"


def infer_tab_layouts(sheets_df: DataFrame, year: int) -> DataFrame:
    """Return each tab's numeric `rows` and its `columns`, with roles inferred by per-cell voting.

    Each row has `sheet_row`, `title`, `is_data` and the per-column arrays `texts`, `numbers`,
    `months`, `headings` and `heading_months`. A tab's collected rows all come from a single pull.
    """

    def infer_column_role(name: Column, position: Column) -> Column:
        votes = F.get("votes", position)

        def has_at_least_half(role: str) -> Column:
            return F.size(F.array_remove(votes, role)) * 2 <= F.size(votes)

        has_scenario_name = F.lower(name).isin(*SCENARIO_COLUMN_NAMES)
        rules = [
            (F.array_contains(votes, _MONTH_VALUE_ROLE), METRIC),
            (
                has_scenario_name
                & (F.array_contains(votes, SCENARIO) | (F.size(votes) == 0)),
                SCENARIO,
            ),
            (F.size(votes) == 0, EMPTY),
            *(
                (has_at_least_half(role), role)
                for role in (MONTH, TOTAL, METRIC, SCENARIO)
            ),
        ]
        return first_match(rules, DIMENSION)

    def build_column_metadata(role: Column, position: Column) -> Column:
        # A row has one month and one scenario; any additional such columns become dimensions.
        is_duplicate_role = role.isin(MONTH, SCENARIO) & (
            index_of("roles", role) < position
        )
        role = F.when(is_duplicate_role, DIMENSION).otherwise(role)
        name = F.get("names", position)
        return F.struct(
            *alias_columns({"position": position, "column_name": name, "role": role})
        )

    def get_column_votes(_: Column, position: Column) -> Column:
        return F.array_compact(F.transform("votes", lambda row: F.get(row, position)))

    cell_cols = ("texts", "numbers", "months", "headings", "heading_months")
    return (
        _extract_numeric_rows(sheets_df, year)
        .withColumn(
            "votes", F.when(F.col("is_data"), F.transform("texts", _infer_cell_role))
        )
        .groupBy(*TAB_KEY)
        .agg(
            F.collect_list(F.struct("sheet_row", "title", "is_data", *cell_cols)).alias(
                "rows"
            ),
            F.collect_list("votes").alias("votes"),
            F.first("names").alias("names"),
        )
        .withColumn("votes", F.transform("names", get_column_votes))
        .withColumn("roles", F.transform("names", infer_column_role))
        .select(
            *TAB_KEY,
            "rows",
            F.transform("roles", build_column_metadata).alias("columns"),
        )
    )


def extract_scenario(text: Column) -> Column:
    """Return the first scenario with a whole-word match, or null. 'REALIZADO+FCST' is actual."""
    return first_match(
        (text.rlike(rf"(?i)(?<!\p{{L}})({'|'.join(keywords)})(?!\p{{L}})"), scenario)
        for scenario, keywords in SCENARIO_KEYWORDS.items()
    )


def is_total_label(text: Column) -> Column:
    """Only the whole text counts: 'Total Express' may well be a team."""
    return F.lower(text).isin(*TOTAL_LABELS)


def _extract_numeric_rows(sheets_df: DataFrame, year: int) -> DataFrame:
    """Return non-header rows that contain a number, with headings and title forward-filled."""

    def is_placeholder(key: Column) -> Column:
        return is_full_match(key, r"col_\d+")

    def resolve_column_name(key: Column, position: Column) -> Column:
        name = F.get("first_header", position)
        return F.when(is_non_empty(name), name).otherwise(key)

    tab_window = Window.partitionBy(*TAB_KEY)
    is_amount = F.zip_with(
        "numbers", "months", lambda n, month: n.isNotNull() & month.isNull()
    )
    has_amounts = F.array_contains(is_amount, True)
    first_full_row = F.min(
        F.when(~F.array_contains("texts", ""), F.col("row_index"))
    ).over(tab_window)
    # If the first key is a title, the first full row is a header only if it has no amounts.
    remaining_keys = F.slice("keys", 2, F.size("keys"))
    has_title = (F.size(remaining_keys) > 0) & F.forall(remaining_keys, is_placeholder)
    can_be_header = F.forall("keys", is_placeholder) | (has_title & ~has_amounts)
    is_header = ((F.size(F.array_compact("months")) > 1) & ~has_amounts) | (
        can_be_header & first_full_row.eqNullSafe(F.col("row_index"))
    )
    header_flag = F.col("is_header")
    first_cell = F.get("texts", 0)
    is_title_row = is_non_empty(first_cell) & (F.size(F.array_remove("texts", "")) == 1)
    header_cols = {
        "headings": F.col("texts"),
        "heading_months": F.col("months"),
        "title": F.coalesce("lone_text", F.get("keys", 0)),
    }
    has_headers = F.col("first_header").isNotNull()
    keys = F.transform("keys", lambda key: F.trim(key))
    key_months = F.transform("keys", lambda key: parse_any_month(key, year))
    return (
        explode_sheet_rows(
            sheets_df.withColumns({"keys": keys, "key_months": key_months})
        )
        .withColumns(
            {
                "texts": F.transform("cells", lambda cell: F.trim(cell_text(cell))),
                "numbers": F.transform("cells", cell_number),
                "months": F.transform(
                    "cells", lambda cell: parse_any_month(cell_label(cell), year)
                ),
            }
        )
        .withColumns(
            {
                "is_header": is_header,
                "lone_text": forward_fill(F.when(is_title_row, first_cell)),
            }
        )
        .withColumns(
            {
                name: forward_fill(F.when(header_flag, col))
                for name, col in header_cols.items()
            }
        )
        .withColumn(
            "first_header",
            F.min_by("texts", F.when(header_flag, F.col("row_index"))).over(tab_window),
        )
        .withColumns(
            {
                "is_data": ~has_headers | F.col("headings").isNotNull(),
                "headings": F.coalesce("headings", "keys"),
                "heading_months": F.coalesce("heading_months", "key_months"),
                "names": F.transform("keys", resolve_column_name),
            }
        )
        # A repeated header with a single month can only be detected by matching the column names.
        .where(~header_flag & (F.col("texts") != F.col("names")))
        .where(F.exists("numbers", lambda number: number.isNotNull()))
    )


def _infer_cell_role(text: Column, position: Column) -> Column:
    """Return the column role that a data cell votes for, or null if its value is missing."""
    is_number = F.get("numbers", position).isNotNull()
    is_wide_format = F.array_max("heading_months").isNotNull()
    keywords = "|".join(word for words in SCENARIO_KEYWORDS.values() for word in words)
    rules = [
        (F.get("heading_months", position).isNotNull(), _MONTH_VALUE_ROLE),
        (F.get("months", position).isNotNull() & ~is_wide_format, MONTH),
        (is_number & is_total_label(F.get("headings", position)), TOTAL),
        (is_number, METRIC),
        (is_full_match(text, MISSING_VALUE_PATTERN), None),
        # Allow a version or note after the scenario, but reject names such as 'Meta Norte'.
        (
            is_full_match(
                text, rf"(?is)({keywords})(\P{{L}}+({keywords}))?[^\p{{L}}(]*(\(.*\))?"
            ),
            SCENARIO,
        ),
    ]
    return first_match(rules, DIMENSION)
