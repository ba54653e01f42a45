"""General column helpers: literals, CASE WHEN chains and small lookups."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str
type Constant = str | int | None | Iterable[Constant] | Mapping[str | int, Constant]


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def literal_column(value: Constant) -> Column:
    """Like `lit`, but also accepts dicts and makes one JVM call instead of one per item."""
    return F.expr(_to_sql_literal(value))


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first rule whose condition is true, else `default`."""
    (condition, value), *remaining_rules = rules
    case_expr = F.when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def recode(
    value: ColumnOrName, mapping: Mapping[str | int, Constant], default: Constant = None
) -> Column:
    """Look up a value in a small, static mapping."""
    if not mapping:
        return literal_column(default)
    mapped = F.try_element_at(literal_column(mapping), value)
    return mapped if default is None else F.coalesce(mapped, literal_column(default))


def _to_sql_literal(value: Constant) -> str:
    match value:
        case None:
            return "NULL"
        case int():
            return str(value)
        case str():
            # Escape dollar signs to prevent Spark's ${variable} substitution.
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            )
            return f"'{escaped}'"
        case Mapping():
            return f"map({', '.join(_to_sql_literal(item) for entry in value.items() for item in entry)})"
        case _:
            return f"array({', '.join(map(_to_sql_literal, value))})"
