"""Headcount vectors: arrays of monthly values per job position and year, starting in January."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADCOUNT_COLUMNS = ("actual_heads", "plan_heads")


def aggregate_monthly_headcount(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum headcount into twelve rows per key and `fiscal_year`, one for each `yyyymm`.

    Missing and null elements count as 0, and any beyond the twelfth are ignored. Arrays are summed
    element-wise before being exploded, so each position costs one hash lookup instead of twelve.
    """

    def build_array_sum_sql(name: str) -> str:
        monthly_sums = ", ".join(
            f"coalesce(sum(get({name}, {index})), 0)" for index in range(12)
        )
        return f"array({monthly_sums}) AS {name}"

    return (
        positions.groupBy(*keys, "fiscal_year")
        .agg(*(F.expr(build_array_sum_sql(name)) for name in HEADCOUNT_COLUMNS))
        .select(
            *keys,
            "fiscal_year",
            F.posexplode(F.arrays_zip(*HEADCOUNT_COLUMNS)).alias("index", "heads"),
        )
        .selectExpr(
            *keys, "fiscal_year", "fiscal_year * 100 + index + 1 AS yyyymm", "heads.*"
        )
    )
