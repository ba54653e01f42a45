"""The long-format scenario table, built from the forecast, plan and actual exports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import ACTUAL, FORECAST, PLAN, PLAN_YEAR
from planfold.functions.columns import recode
from planfold.functions.numbers import to_money, zero_if_null
from planfold.operators.lookups import AliasLookup
from planfold.sinks.counts import RunMetrics
from planfold.sinks.published import PLAIN_TSV, PublishedTable
from planfold.sources.exports import unpivot_amounts, current_files, data_lines
from planfold.sources.tables import Source, read_table
from planfold.storage import output_folder

TEXT_COLUMNS = (
    "product",
    "portfolio",
    "channel",
    "sub_channel",
    "segment",
    "lifecycle",
    "kind",
    "bu",
    "pay_method",
    "release_schema",
    "financing_type",
    "instalments",
)
STORE_ORDER = ("scenario", "yyyymm", "product", "portfolio", "channel")

SCENARIO_OF_FEED = {"forecast": FORECAST, "plan": PLAN, "actual": ACTUAL}
TRANSLATED_COLUMNS = ("product", "portfolio")
STORE_VOCABULARY = "store"
FIRST_MONTH = PLAN_YEAR * 100 + 1


def store_table(spark: SparkSession, path: str | None) -> PublishedTable:
    return PublishedTable(spark, path, divided_by="scenario", ordered_by=STORE_ORDER)


def to_store_schema(df: DataFrame) -> DataFrame:
    """Select the store's columns in schema order, casting `amount` to the money type."""
    amount = to_money("amount").alias("amount")
    return df.select("territory_id", "scenario", "yyyymm", *TEXT_COLUMNS, amount)


def parse_base_scenarios(
    files: DataFrame, alias_lookup: AliasLookup | None, first_month: int = FIRST_MONTH
) -> DataFrame:
    """Parse forecast, plan and actual files into long format, applying `alias_lookup` if given.

    Duplicate lines are preserved, and non-numeric amounts default to 0.
    """
    lines = data_lines(files, TEXT_COLUMNS)
    if alias_lookup:
        lines = alias_lookup.translate(lines, *TRANSLATED_COLUMNS)
    return (
        unpivot_amounts(lines)
        .where(F.col("yyyymm") >= first_month)
        .withColumns(
            {
                "scenario": recode("feed", SCENARIO_OF_FEED),
                "amount": zero_if_null("amount"),
            }
        )
    )


def scenario_metrics(scenarios: Iterable[str]) -> dict[str, Column]:
    """Return aggregate expressions for each scenario's row count and distinct months."""
    metrics = {}
    for scenario in scenarios:
        month = F.when(F.col("scenario") == scenario, F.col("yyyymm"))
        metrics[f"rows of {scenario}"] = F.count(month)
        metrics[f"months of {scenario}"] = F.sort_array(F.collect_set(month))
    return metrics


def build_store(
    store: PublishedTable,
    exports: DataFrame,
    aliases: DataFrame,
    first_month: int = FIRST_MONTH,
) -> None:
    """Overwrite the store with the rows from every territory's current base files."""
    files = current_files(exports, *SCENARIO_OF_FEED)
    rows = parse_base_scenarios(
        files, AliasLookup(aliases, STORE_VOCABULARY), first_month
    )
    metrics = RunMetrics()
    rows = metrics.measure(
        to_store_schema(rows), scenario_metrics(SCENARIO_OF_FEED.values())
    )
    store.replace(rows, figures=metrics)


def scenario_store_build(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_month: int = FIRST_MONTH,
) -> DataFrame:
    """Combine the wide forecast export and the long plan and actual exports into one table.

    Writes the table to `<target>/store`, partitioned by scenario, and a globally sorted TSV copy
    for planners to `<target>/store_text`. Row counts and months per scenario are logged and
    recorded in the store's manifest.
    """
    folder = output_folder(spark, target)
    exports, aliases = (
        read_table(spark, source, name) for name in ("export_files", "dim_aliases")
    )
    store = store_table(spark, f"{folder}/store")
    build_store(store, exports, aliases, first_month)
    # Use territory as a tiebreaker, so that a skewed sort key can span several files.
    sorted_rows = store.read().orderBy(*STORE_ORDER, "territory_id")
    PublishedTable(spark, f"{folder}/store_text", PLAIN_TSV).replace(sorted_rows)
    return store.read()
