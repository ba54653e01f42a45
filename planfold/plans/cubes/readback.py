"""Flatten published cube documents and reconcile their breakdowns with their totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import LAST_CLOSED_MONTH
from planfold.functions.months import offset_month
from planfold.functions.numbers import MONEY_TYPE, to_money, zero_if_null
from planfold.plans.cubes.cells import ACTUAL_SCENARIO
from planfold.sinks.published import PublishedTable
from planfold.sources.documents import (
    GRAINS,
    parse_document_scenarios,
    parse_document_series,
    is_valid_document,
)
from planfold.sources.tables import Source, read_table

BREAKDOWNS = ("by_bu", "by_segment")


def cube_document_explode(
    spark: SparkSession,
    source: Source,
    *,
    breakdowns: Sequence[str] = BREAKDOWNS,
    last_closed_month: int = LAST_CLOSED_MONTH,
) -> DataFrame:
    """Flatten the nested cube documents into a long table with one row per series and month.

    Actuals for the open month are incomplete and reported as 0. Two-dimension breakdowns add the
    column `key2`.
    """
    keys = (
        ["key1", "key2"]
        if any(len(GRAINS[grain]) > 1 for grain in breakdowns)
        else ["key1"]
    )
    documents = read_table(spark, source, "cube_documents")
    open_month = offset_month(last_closed_month)
    is_open = (F.col("scenario") == ACTUAL_SCENARIO) & (F.col("yyyymm") == open_month)
    return (
        parse_document_series(documents, MONEY_TYPE, ["total", *breakdowns])
        .select("*", F.posexplode("months").alias("position", "yyyymm"))
        .withColumn(
            "amount", zero_if_null(F.when(~is_open, F.get("amounts", "position")))
        )
        .select("territory_id", "scenario", "grain", *keys, "yyyymm", "amount")
    )


def cube_document_check(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    breakdowns: Sequence[str] = BREAKDOWNS,
) -> DataFrame:
    """Find the months in which a cube's breakdown doesn't sum to its total.

    Series are rounded independently, so the tolerance is 1 per series. Territories whose document
    can't be parsed are written to a table at `target`.
    """
    documents = read_table(spark, source, "cube_documents")
    PublishedTable(spark, target).replace(
        documents.where(~is_valid_document()).select("territory_id")
    )

    def get_month_amount(series: Column | str) -> Column:
        return zero_if_null(F.get(series, "position"))

    def flatten_series(grain: str) -> Column:
        grain_series = F.map_values(grain)
        if len(GRAINS[grain]) > 1:
            grain_series = F.flatten(
                F.transform(F.array_compact(grain_series), F.map_values)
            )
        return F.coalesce(grain_series, F.array()).alias(grain)

    id_columns = ["territory_id", "scenario", "months", "total"]
    breakdown_amount = F.aggregate(
        "series", to_money(F.lit(0)), lambda acc, x: acc + get_month_amount(x)
    )
    return (
        parse_document_scenarios(documents, ["total", *breakdowns], MONEY_TYPE)
        .unpivot(id_columns, list(map(flatten_series, breakdowns)), "grain", "series")
        .select("*", F.posexplode("months").alias("position", "yyyymm"))
        .withColumns(
            {
                "total_amount": get_month_amount("total"),
                "breakdown_amount": breakdown_amount,
            }
        )
        .withColumn("difference", F.col("total_amount") - F.col("breakdown_amount"))
        .where(F.abs("difference") > F.size("series"))
        .select(
            "territory_id",
            "scenario",
            "grain",
            "yyyymm",
            "total_amount",
            "breakdown_amount",
            "difference",
        )
    )
