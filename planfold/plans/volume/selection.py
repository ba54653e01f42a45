"""Shared helpers for reading and filtering the scenario store in volume views."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.functions.numbers import money_sum
from planfold.functions.text import is_non_empty
from planfold.operators.slicing import (
    Selection,
    get_selected_values,
    find_fully_selected_columns,
)
from planfold.sources.tables import Source, read_table

# Maps store columns to selections, such as {"product": ["QR", "POS"], "channel": "ALL"}.
type Filters = Mapping[str, Selection] | None


def read_volume(
    spark: SparkSession, source: Source, filters: Filters = None
) -> DataFrame:
    """Read the scenario facts that have a non-zero amount and match the filters."""
    volume_df = read_table(spark, source, "scenario_facts").where("amount <> 0")
    return volume_df.where(matches_filters(filters, volume_df))


def read_method_volume(
    spark: SparkSession, source: Source, filters: Filters = None
) -> DataFrame:
    """Like `read_volume`, but exclude rows without a payment method."""
    return read_volume(spark, source, filters).where(is_non_empty("pay_method"))


def matches_filters(filters: Filters, volume_df: DataFrame) -> Column:
    """Build the filter predicate shared by all views from the unfiltered `volume_df`.

    An empty or 'ALL' selection is ignored. Any other single string is always applied. A list is
    ignored if it covers every option in `volume_df`, so rows with a missing value are kept too.
    Rows without a payment method always pass the `pay_method` filter, which would otherwise
    exclude most of the plan.
    """
    filters = {
        name: selection
        for name, selection in (filters or {}).items()
        if get_selected_values(selection)
    }
    list_filters = {
        name: selection
        for name, selection in filters.items()
        if not isinstance(selection, str)
    }
    list_filters.pop("pay_method", None)
    condition = F.lit(True)
    for name in sorted(
        filters.keys() - find_fully_selected_columns(volume_df, list_filters)
    ):
        is_selected = F.col(name).isin(get_selected_values(filters[name]))
        condition &= (
            is_selected | ~is_non_empty(name) if name == "pay_method" else is_selected
        )
    return condition


def mask_unselected_amounts(volume_df: DataFrame, filters: Filters) -> DataFrame:
    """Set `amount` to null in rows that don't match the filters, keeping all rows.

    Used by views that must determine the months with actuals independently of the filters.
    """
    return volume_df.withColumn(
        "amount", F.when(matches_filters(filters, volume_df), F.col("amount"))
    )


def scenario_sum(scenario: str, column: str = "amount") -> Column:
    """Sum `column` for one scenario, returning null if the scenario has no rows."""
    return money_sum(column, where=F.col("scenario") == scenario)
