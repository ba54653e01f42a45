"""Build cube documents from the exports and refresh individual scenarios in them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import LAST_CLOSED_MONTH, OTHER, PLAN_YEAR
from planfold.functions.columns import literal_column, first_match, recode
from planfold.functions.months import short_label
from planfold.operators.lookups import AliasLookup
from planfold.operators.reshape import collect_map, union_all
from planfold.plans.cubes.cells import (
    ACTUAL_SCENARIO,
    DIMENSIONS,
    actual_cells,
    get_current_cube_files,
    cube_months,
    version_cells,
    get_plan_versions,
)
from planfold.plans.cubes.series import build_cube_series, nest_series
from planfold.sinks.published import JSON, PublishedTable
from planfold.sources.documents import (
    GRAINS,
    SERIES_KEY,
    parse_document_series,
    is_valid_document,
)
from planfold.sources.exports import VOLUME_MEASURE, unpivot_amounts, data_lines
from planfold.sources.tables import SCHEMAS, Source, read_table
from planfold.storage import output_folder

# Business units that the forecasts name differently from the actuals.
FORECAST_BU_NAMES = {"QR": "QR SELLERS"}
SINGLE_KEY_GRAINS = tuple(
    grain for grain, dimensions in GRAINS.items() if len(dimensions) < 2
)

_VARIANT_MAP_TYPE = "map<string, variant>"


def scenario_cube_build(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    year: int = PLAN_YEAR,
    last_closed_month: int = LAST_CLOSED_MONTH,
) -> DataFrame:
    """Publish each territory's scenario cube of 24-month series at ten grains as a JSON document.

    Each forecast is backfilled with actuals so that it covers a full year. Documents are written
    to `<target>/documents`. The distinct keys per scenario and grain are written to
    `<target>/keys` to help spot inconsistent spellings. Returns the published series.
    """
    output_dir = output_folder(spark, target)
    exports, aliases = (
        read_table(spark, source, name) for name in ("export_files", "dim_aliases")
    )
    actuals = copy_actuals_to_forecasts(
        actual_cells(exports, aliases, year, last_closed_month), year
    )
    cells = actuals.unionByName(version_cells(exports, aliases, year))
    months = literal_column(cube_months(year))
    body = F.struct(
        months.cast("array<string>").alias("months"),
        F.transform(months, short_label).alias("labels"),
        collect_map("scenario", "grains").alias("scenarios"),
    )
    table = PublishedTable(spark, f"{output_dir}/documents", JSON)
    series = build_cube_series(cells, list(GRAINS), cube_months(year)).persist()
    try:
        scenarios = nest_series(series, list(GRAINS))
        table.replace(scenarios.groupBy("territory_id").agg(body.alias("body")))
        territory_count = F.count("*").alias("territory_count")
        key_counts = series.groupBy("scenario", "grain", "key1", "key2").agg(
            territory_count
        )
        PublishedTable(spark, f"{output_dir}/keys", JSON).replace(key_counts)
    finally:
        series.unpersist()
    return parse_document_series(read_documents(table), "bigint").select(
        *SERIES_KEY, "amounts"
    )


def cube_scenario_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    scenario: str = "f48",
    year: int = PLAN_YEAR,
) -> DataFrame:
    """Rebuild one forecast from its latest export and upsert it into the cube documents.

    All other document content is preserved, including unknown fields. If `<target>/documents` is
    still empty, documents are read from `cube_documents`. A document that can't be parsed, or
    whose months differ from the 24 of the new series, is left unchanged and listed in
    `<target>/refused`. Returns the series that have at most one key.
    """
    output_dir = output_folder(spark, target)
    exports, aliases = (
        read_table(spark, source, name) for name in ("export_files", "dim_aliases")
    )
    table = PublishedTable(spark, f"{output_dir}/documents", JSON)
    existing_df = (
        read_documents(table)
        if table.exists
        else read_table(spark, source, "cube_documents")
    )
    cells = revision_cells(exports, aliases, year).withColumn(
        "scenario", F.lit(scenario)
    )
    series = build_cube_series(cells, SINGLE_KEY_GRAINS, cube_months(year))
    updates_df = nest_series(series, SINGLE_KEY_GRAINS)

    old_body = F.col("parsed")
    scenarios = F.coalesce(
        old_body["scenarios"].try_cast(_VARIANT_MAP_TYPE), F.create_map()
    )
    new_body = _upsert_map_entry(
        old_body, "scenarios", _upsert_map_entry(scenarios, scenario, F.col("grains"))
    )
    months_match = (
        old_body["months"]
        .try_cast("array<int>")
        .eqNullSafe(literal_column(cube_months(year)))
    )
    reject_reason = first_match(
        [(old_body.isNull(), "unreadable"), (~months_match, "other months")]
    )
    parsed_df = existing_df.withColumn(
        "parsed", F.when(is_valid_document(), F.from_json("body", _VARIANT_MAP_TYPE))
    )
    rejected_df = parsed_df.select(
        "territory_id", reject_reason.alias("reason")
    ).dropna(subset="reason")
    PublishedTable(spark, f"{output_dir}/refused", JSON).replace(rejected_df)

    content = F.when(F.col("grains").isNotNull() & months_match, new_body).otherwise(
        old_body
    )
    body = F.coalesce(
        F.to_variant_object(content), F.col("body").cast("variant")
    ).alias("body")
    documents = parsed_df.join(updates_df, "territory_id", "left").select(
        "territory_id", body
    )
    published_df = read_documents(table.replace(documents))
    return parse_document_series(published_df, "double", SINGLE_KEY_GRAINS).drop(
        "months", "key2"
    )


def read_documents(table: PublishedTable) -> DataFrame:
    """Read published documents using the `cube_documents` schema, with each body as JSON text."""
    return table.read(schema=SCHEMAS["cube_documents"])


def copy_actuals_to_forecasts(actuals: DataFrame, year: int) -> DataFrame:
    """Return the actual cells plus a copy for each version that uses actuals for that month."""
    month = F.col("yyyymm")
    target_scenarios = [
        F.when(
            (month > year * 100) & (month < version.first_own_month(year)),
            version.scenario,
        )
        for version in get_plan_versions(year)
    ]
    forecast_bu = F.when(
        F.col("scenario") != ACTUAL_SCENARIO, recode("bu", FORECAST_BU_NAMES)
    )
    return (
        actuals.withColumn(
            "scenario", F.explode(F.array("scenario", *target_scenarios))
        )
        .dropna(subset="scenario")
        .withColumn("bu", F.coalesce(forecast_bu, "bu"))
    )


def revision_cells(exports: DataFrame, aliases: DataFrame, year: int) -> DataFrame:
    """Return volumes from the current revision files, with unmapped or `OTHER` dimensions null."""
    files = get_current_cube_files(exports, "revision")
    lines = (
        data_lines(files, [*DIMENSIONS, "book", "measure"], trimmed=True)
        .where(F.col("measure") == VOLUME_MEASURE)
        .withColumns(
            {"pay_method": F.lower("pay_method"), "portfolio": F.upper("book")}
        )
    )
    lines = AliasLookup(aliases, "refresh").translate(
        lines, **dict.fromkeys(DIMENSIONS)
    )
    cells = unpivot_amounts(lines.replace(OTHER, None, list(DIMENSIONS)))
    # A file with no volume rows still overwrites the scenario, with an all-zero total.
    return union_all([cells, files.select("territory_id")])


def _upsert_map_entry(map_col: Column, key: str, value: Column) -> Column:
    other_entries = F.map_filter(map_col, lambda k, _: k != key)
    return F.map_concat(
        other_entries, F.create_map(F.lit(key), F.to_variant_object(value))
    )
