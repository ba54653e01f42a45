"""Dashboard-style filters, where an empty selection matches all rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planfold.functions.columns import alias_columns

ALL = "ALL"

type Selection = str | Sequence[str] | None


def get_selected_values(selection: Selection) -> list[str]:
    """Return the values to filter on, or [] if the selection is empty or contains 'ALL'."""
    if not selection:
        return []
    values = [selection] if isinstance(selection, str) else list(selection)
    return [] if ALL in values else values


def filter_by_selections(df: DataFrame, **selections: Selection) -> DataFrame:
    """Filter each named column by its selection."""
    for name, selection in selections.items():
        if values := get_selected_values(selection):
            df = df.where(F.col(name).isin(values))
    return df


def find_fully_selected_columns(
    df: DataFrame, selections: Mapping[str, Sequence[str]]
) -> set[str]:
    """Return the columns whose selection covers every distinct value, ignoring null and ''.

    Each query checks all remaining columns and stops at the first unselected value. `df` is
    therefore fully scanned at most once, and only if some column is fully selected.
    """
    unselected_predicates = {
        name: ~F.col(name).cast("string").isin("", *map(str, values))
        for name, values in selections.items()
    }
    while unselected_predicates:
        row = (
            df.where(reduce(or_, unselected_predicates.values()))
            .select(*alias_columns(unselected_predicates))
            .first()
        )
        if row is None:
            break
        unselected_predicates = {
            name: predicate
            for name, predicate in unselected_predicates.items()
            if not row[name]
        }
    return set(unselected_predicates)
