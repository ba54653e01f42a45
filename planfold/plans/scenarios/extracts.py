"""Compact extracts for the volume dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import ACTUAL, FORECAST, PLAN, REVISED_FORECAST
from planfold.functions.numbers import to_cents
from planfold.functions.text import is_non_empty
from planfold.operators.lookups import AliasLookup
from planfold.plans.scenarios.store import (
    STORE_VOCABULARY,
    TRANSLATED_COLUMNS,
    scenario_metrics,
)
from planfold.sinks.counts import RunMetrics
from planfold.sinks.published import JSON_WITHOUT_NULLS, PublishedTable
from planfold.sources.exports import unpivot_amounts, current_files, data_lines
from planfold.sources.tables import Source, read_table

VOLUME_DIMENSIONS = ("product", "portfolio", "channel", "segment")
METHOD_KEY = (
    "territory_id",
    "scenario",
    "yyyymm",
    "product",
    "portfolio",
    "pay_method",
)
METHOD_SCENARIOS = (ACTUAL, FORECAST, REVISED_FORECAST)


def publish_volume_records(
    spark: SparkSession, path: str | None, facts: DataFrame
) -> DataFrame:
    records = (
        facts.where("amount <> 0")
        .fillna("", list(VOLUME_DIMENSIONS))
        .select(
            "territory_id",
            "scenario",
            "yyyymm",
            *VOLUME_DIMENSIONS,
            F.nullif("pay_method", F.lit("")).alias("pay_method"),
            to_cents("amount").alias("amount"),
        )
    )
    return PublishedTable(spark, path, JSON_WITHOUT_NULLS).replace(records).read()


def publish_method_records(
    spark: SparkSession,
    path: str | None,
    facts: DataFrame,
    exports: DataFrame,
    aliases: DataFrame,
    scenarios: Sequence[str] = METHOD_SCENARIOS,
) -> DataFrame:
    lines = data_lines(
        current_files(exports, "plan_method"), [*TRANSLATED_COLUMNS, "pay_method"]
    )
    lines = AliasLookup(aliases, STORE_VOCABULARY).translate(lines, *TRANSLATED_COLUMNS)
    plan_facts = (
        unpivot_amounts(lines)
        .dropna(subset="yyyymm")
        .withColumn("scenario", F.lit(PLAN))
    )
    stored_facts = facts.where(
        F.col("scenario").isin(*scenarios) & (F.col("scenario") != PLAN)
    )
    records = (
        stored_facts.select(*METHOD_KEY, "amount")
        .union(plan_facts.select(*METHOD_KEY, "amount"))
        .where(is_non_empty("pay_method") & (F.col("amount") != 0))
        .fillna("", list(TRANSLATED_COLUMNS))
        .groupBy(*METHOD_KEY)
        .agg(to_cents(F.sum("amount")).alias("amount"))
    )
    metrics = RunMetrics()
    records = metrics.measure(records, scenario_metrics([*scenarios, PLAN]))
    return (
        PublishedTable(spark, path, JSON_WITHOUT_NULLS)
        .replace(records, figures=metrics)
        .read()
    )


def dashboard_volume_extract(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish non-zero volume records, rounded to cents, for the dashboard to filter.

    The payment method field is omitted from the JSON when it is null or empty.
    """
    return publish_volume_records(
        spark, target, read_table(spark, source, "scenario_facts")
    )


def dashboard_method_extract(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    scenarios: Sequence[str] = METHOD_SCENARIOS,
) -> DataFrame:
    """Publish volume by payment method as JSON.

    `scenarios` come from the store. The plan comes from its own export, because the stored
    plan is mostly not broken down by method.
    """
    tables = ("scenario_facts", "export_files", "dim_aliases")
    facts, exports, aliases = (read_table(spark, source, name) for name in tables)
    return publish_method_records(spark, target, facts, exports, aliases, scenarios)
