"""Jobs that overwrite a forecast in the scenario store with a new version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import (
    FINAL_FORECAST,
    FORECAST,
    OUTDATED_FORECAST,
    REVISED_FORECAST,
)
from planfold.errors import DataQualityError
from planfold.functions.numbers import zero_if_null, to_cents
from planfold.functions.text import replace_placeholder
from planfold.operators.lookups import AliasLookup
from planfold.plans.scenarios.store import (
    FIRST_MONTH,
    TEXT_COLUMNS,
    TRANSLATED_COLUMNS,
    to_store_schema,
    store_table,
)
from planfold.sinks.counts import RunMetrics
from planfold.sinks.published import PublishedTable
from planfold.sources.exports import (
    VOLUME_MEASURE,
    unpivot_amounts,
    current_files,
    data_lines,
)
from planfold.sources.tables import Source, read_table

PLACEHOLDER_COLUMNS = ("product", "portfolio", "channel")


def parse_forecast_rows(
    exports: DataFrame,
    aliases: DataFrame,
    feed: str,
    scenario: str,
    metrics: RunMetrics,
) -> DataFrame:
    """Parse non-zero volumes from a wide forecast feed's current files into the store schema."""
    lines = data_lines(current_files(exports, feed), [*TEXT_COLUMNS, "measure"])
    is_volume = F.col("measure") == VOLUME_MEASURE
    lines = metrics.measure(
        lines, {"lines": F.count("*"), "volume_lines": F.count_if(is_volume)}
    )
    lines = lines.where(is_volume).withColumns(
        {"scenario": F.lit(scenario), "pay_method": F.upper("pay_method")}
    )
    amounts = unpivot_amounts(
        AliasLookup(aliases, "revision").translate(lines, *TRANSLATED_COLUMNS)
    )
    return to_store_schema(amounts.where("amount <> 0"))


def apply_revision(
    store: PublishedTable,
    existing: DataFrame,
    exports: DataFrame,
    aliases: DataFrame,
    *,
    scenario: str = REVISED_FORECAST,
    outdated_name: str = OUTDATED_FORECAST,
    new_name: str = FORECAST,
    first_month: int = FIRST_MONTH,
) -> None:
    """Apply the revision to `existing`; publish all rows with nulls filled, rounded to cents."""
    metrics = RunMetrics()
    revised = parse_forecast_rows(exports, aliases, "revision", scenario, metrics)
    incoming = metrics.count(revised.where(F.col("yyyymm") >= first_month), "new_rows")
    retained = metrics.count(
        to_store_schema(existing).where(F.col("scenario") != scenario), "kept_rows"
    )
    rows = (
        retained.replace(outdated_name, new_name, "scenario")
        .union(incoming)
        .fillna("", list(TEXT_COLUMNS))
        .withColumn("amount", to_cents(zero_if_null("amount")))
    )
    store.replace(rows, figures=metrics)
    if outdated_name in store.parts:
        raise DataQualityError(f"scenario {outdated_name!r} is still in the store")


def apply_final(
    store: PublishedTable,
    exports: DataFrame,
    aliases: DataFrame,
    *,
    scenario: str = FINAL_FORECAST,
) -> None:
    """Overwrite the final forecast's partition without rewriting other scenarios' files."""
    metrics = RunMetrics()
    rows = parse_forecast_rows(
        exports, aliases, "final", scenario, metrics
    ).withColumns({name: replace_placeholder(name, "") for name in PLACEHOLDER_COLUMNS})
    store.replace(rows, parts=[scenario], figures=metrics)


def scenario_revision_replace(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    scenario: str = REVISED_FORECAST,
    outdated_name: str = OUTDATED_FORECAST,
    new_name: str = FORECAST,
    first_month: int = FIRST_MONTH,
) -> DataFrame:
    """Load the revised forecast into the store, replacing any previous version.

    Also renames the `outdated_name` scenario to `new_name`. If `target` has no store yet, it is
    initialized from `scenario_facts`. The job is idempotent.
    """
    store = store_table(spark, target)
    apply_revision(
        store,
        store.read() if store.exists else read_table(spark, source, "scenario_facts"),
        read_table(spark, source, "export_files"),
        read_table(spark, source, "dim_aliases"),
        scenario=scenario,
        outdated_name=outdated_name,
        new_name=new_name,
        first_month=first_month,
    )
    return store.read()


def scenario_final_replace(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    scenario: str = FINAL_FORECAST,
) -> DataFrame:
    """Load all months of the final forecast into the store, leaving other scenarios unchanged.

    If `target` has no store yet, it is initialized from `scenario_facts`. The job is
    idempotent.
    """
    exports, aliases = (
        read_table(spark, source, name) for name in ("export_files", "dim_aliases")
    )
    store = store_table(spark, target)
    if not store.exists:
        store.replace(to_store_schema(read_table(spark, source, "scenario_facts")))
    apply_final(store, exports, aliases, scenario=scenario)
    return store.read()
