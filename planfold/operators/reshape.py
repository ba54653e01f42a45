"""Reshape DataFrames between wide, long and dense formats."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planfold.functions.columns import ColumnOrName, literal_column
from planfold.functions.months import MONTH_NUMBERS, month_number

MONTH_COLUMNS = tuple(f"m{number:02}" for number in MONTH_NUMBERS)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_values(values: Iterable) -> Column:
    """Explode a list of literals, repeating each input row once per value."""
    return F.explode(literal_column(values))


def collect_map(
    key: ColumnOrName, value: ColumnOrName, where: Column | None = None
) -> Column:
    """Aggregate rows into a map. Keys must be unique per group and low-cardinality, like months."""
    entry = F.struct(key, value)
    return F.map_from_entries(
        F.collect_list(entry if where is None else F.when(where, entry))
    )


def densify(
    df: DataFrame, keys: Sequence[str], axes: Mapping[str, Sequence]
) -> DataFrame:
    """Fill gaps so that every key has one row per point of a fixed grid, such as a calendar.

    `df` must have at most one row per key and point. Measure columns are null in the added rows.
    Rows outside the grid are dropped, but their keys still appear in the output.
    """
    measures = [name for name in df.columns if name not in (*keys, *axes)]
    on_grid = reduce(
        operator.and_,
        (F.array_contains(literal_column(axes[a]), F.col(a)) for a in axes),
    )
    grid = df.groupBy(*keys).agg(
        collect_map(F.struct(*axes), F.struct(*measures), on_grid).alias("points")
    )
    for axis, values in axes.items():
        grid = grid.withColumn(axis, explode_values(values))
    point = F.try_element_at("points", F.struct(*axes))
    return grid.withColumn("point", point).select(*keys, *axes, "point.*")


def pivot_months(
    monthly_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Pivot one year of data into columns m01 to m12. Expects at most one row per key and yyyymm."""
    yearly_df = monthly_df.groupBy(*keys).agg(
        collect_map(month_number("yyyymm"), value_col).alias("months")
    )
    month_exprs = (
        f"try_element_at(months, {n}) AS {name}"
        for n, name in enumerate(MONTH_COLUMNS, 1)
    )
    return yearly_df.selectExpr(*keys, *month_exprs)
