"""Aggregate monthly cells into dense series and nest them to match the document schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planfold.functions.columns import literal_column
from planfold.operators.reshape import collect_map
from planfold.sources.documents import GRAINS, SERIES_KEY


def build_cube_series(
    cells: DataFrame, grains: Sequence[str], months: Sequence[int]
) -> DataFrame:
    """Return one row per series, with the sum for each of `months` as an integer in `amounts`.

    A cell with a missing dimension is excluded only from the grains that use that dimension.
    All-zero series are dropped, except for the total. Months are collected into an array first,
    so the fan-out to grains copies one row per dimension combination instead of one per cell.
    """
    dimensions = dict.fromkeys(name for grain in grains for name in GRAINS[grain])
    group_keys = ("territory_id", "scenario", *dimensions)
    amounts_sql = ", ".join(
        _rounded_sum_sql(f"amounts[{index}]") for index in range(len(months))
    )
    monthly_amounts = F.transform(
        literal_column(months), lambda month: F.try_element_at("by_month", month)
    )
    return (
        cells.groupBy(*group_keys, "yyyymm")
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*group_keys)
        .agg(
            collect_map("yyyymm", "amount", where=F.col("amount") != 0).alias(
                "by_month"
            )
        )
        .withColumn("amounts", monthly_amounts)
        .selectExpr("*", f"inline(array({', '.join(map(_series_key_sql, grains))}))")
        .where("has_keys")
        .groupBy(*SERIES_KEY)
        .agg(F.expr(f"array({amounts_sql}) AS amounts"))
        .where("grain = 'total' OR array_min(amounts) <> 0 OR array_max(amounts) <> 0")
    )


def nest_series(series: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Return one row per territory and scenario, with series nested by key in the `grains` struct.

    A scenario comes from at most two export files, which bounds the size of the collected maps.
    No shuffle is needed if the series are partitioned by territory, like their source files.
    """
    nested = series.withColumnRenamed("amounts", "inner")
    *group_keys, map_key = SERIES_KEY
    while map_key != "scenario":
        nested = nested.groupBy(*group_keys).agg(
            collect_map(map_key, "inner").alias("inner")
        )
        *group_keys, map_key = group_keys
    grain_fields = [_drop_padding_keys(grain).alias(grain) for grain in grains]
    return nested.select(
        "territory_id", "scenario", F.struct(*grain_fields).alias("grains")
    )


def _rounded_sum_sql(amount: str) -> str:
    """Build SQL for a rounded sum. The filter skips decimal arithmetic for the many null months."""
    return f"coalesce(bigint(bround(sum({amount}) FILTER (WHERE {amount} IS NOT NULL))), 0)"


def _series_key_sql(grain: str) -> str:
    """Build SQL for a row's series key at `grain`; `has_keys` is true if no dimension is missing."""
    key1, key2, *_ = [*GRAINS[grain], "''", "''"]
    has_keys = " AND ".join(f"{name} <> ''" for name in GRAINS[grain]) or "true"
    return f"struct('{grain}' AS grain, {key1} AS key1, {key2} AS key2, {has_keys} AS has_keys)"


def _drop_padding_keys(grain: str) -> Column:
    """Unwrap a grain to one map level per dimension. The result is empty if it has no series."""
    by_key1 = F.coalesce(F.try_element_at("inner", F.lit(grain)), F.create_map())
    match len(GRAINS[grain]):
        case 0:
            return by_key1[""][""]
        case 1:
            return F.transform_values(by_key1, lambda _, by_key2: by_key2[""])
        case _:
            return by_key1
