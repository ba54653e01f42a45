"""Audits of cell changes and month label formats in spreadsheet tabs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planfold.functions.columns import first_match
from planfold.functions.months import (
    is_month_label,
    parse_month_label,
    quarter_name,
    shift_month,
    short_label,
)
from planfold.operators.ranking import prune_superseded
from planfold.sources.sheets import (
    PULL_ORDER,
    TAB_KEY,
    cell_labels,
    cell_number,
    parse_row_cells,
    current_sheets,
    is_valid_pull,
    parse_sheets,
    explode_sheet_cells,
)
from planfold.sources.tables import Source, read_table


def sheet_cell_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List the numeric cells that changed between the two latest valid pulls of each tab.

    Provides an audit trail for refreshes, which overwrite silently. 5, 5.0 and '5,0' compare equal.
    """
    pulls = read_table(spark, source, "sheet_pulls")
    tab_window = Window.partitionBy(*TAB_KEY)
    recency_window = tab_window.orderBy(*map(F.desc, PULL_ORDER))
    is_duplicate = F.lag("pull_id").over(recency_window).eqNullSafe(F.col("pull_id"))
    latest_two_pulls = (
        prune_superseded(pulls, TAB_KEY, PULL_ORDER, is_valid_pull(), count=2)
        .withColumn("age", F.dense_rank().over(recency_window))
        .where("age <= 2")
        .withColumns(
            {"is_copy": is_duplicate, "pull_count": F.max("age").over(tab_window)}
        )
        .where("pull_count = 2 AND NOT is_copy")
    )
    old, new = F.col("old_value"), F.col("new_value")
    change_kind = first_match(
        [(old.isNull(), "added"), (new.isNull(), "removed")], "changed"
    )
    return (
        explode_sheet_cells(parse_sheets(latest_two_pulls))
        .withColumn("value", cell_number(F.col("cell")))
        .groupBy(*TAB_KEY, "sheet_row", "cell_key")
        .agg(
            F.max(F.when(F.col("age") == 2, F.col("value"))).alias("old_value"),
            F.max(F.when(F.col("age") == 1, F.col("value"))).alias("new_value"),
        )
        .where(~old.eqNullSafe(new))
        .withColumn("change_kind", change_kind)
    )


def month_label_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Map each distinct month label in the current tabs to its calendar attributes."""
    sheets = current_sheets(read_table(spark, source, "sheet_pulls"))
    cell_texts = F.flatten(
        F.transform("rows", lambda row: cell_labels(parse_row_cells(row)))
    )
    distinct_texts = F.array_union(
        F.transform("keys", lambda key: F.trim(key)), cell_texts
    )
    return (
        sheets.select("tab_name", F.explode(distinct_texts).alias("label"))
        .where(is_month_label("label"))
        .groupBy("tab_name", "label")
        .agg(F.count("*").alias("territory_count"))
        .withColumn("yyyymm", parse_month_label("label"))
        .select(
            "tab_name",
            "label",
            "yyyymm",
            quarter_name("yyyymm").alias("quarter_name"),
            short_label("yyyymm").alias("short_label"),
            shift_month("yyyymm", -1).alias("previous_month"),
            shift_month("yyyymm", 1).alias("next_month"),
            "territory_count",
        )
    )
