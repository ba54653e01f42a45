"""String helpers for missing values, placeholders and pattern matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from planfold.functions.columns import ColumnOrName, as_column


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the text is neither null nor ''. A string of spaces counts as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.trim(empty_if_null(text)) == ""


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def replace_placeholder(text: ColumnOrName, replacement: str) -> Column:
    """Replace the planners' missing-value placeholders (null, '' and '-') with `replacement`."""
    return F.when(empty_if_null(text).isin("", "-"), replacement).otherwise(
        as_column(text)
    )


def index_of(names: ColumnOrName, name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of `name` in `names`, or -1."""
    return (F.array_position(names, name) - 1).cast("int")
