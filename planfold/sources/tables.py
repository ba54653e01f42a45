"""Schemas and readers for the input tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.operators.reshape import union_all
from planfold.sinks.keyed import read_published
from planfold.sinks.published import PublishedTable
from planfold.sources.landing import LANDED_TABLES, read_landed_files
from planfold.storage import Location

# A job's input: a directory or a mapping. A directory holds each table as a `<table>.parquet` file
# or directory, or as a `<table>` directory of published output or raw files (see `landing`).
# A mapping resolves table names to DataFrames or paths, with an optional fallback directory.
type Source = str | Mapping[str, DataFrame | str]
OTHER_TABLES = "*"

PULL_TABLES = ("sheet_pulls", "adhoc_pulls")

# `unit_economics` has these columns and any number of metrics. The metrics are inferred from the
# files, because a fixed list would silently leave a new one out of the P&L.
OPERATION_COLUMNS = """
    operation_id bigint, seller_id bigint, ue_date date, loaded_at timestamp_ntz,
    period_code string, site_id string, bu string, sub_bu string, product string,
    volume_segment string, tpv decimal(18,2)"""
METRIC_SUFFIX = "_amt"
# Metadata key marking a published table whose part names are prefixed with the month of `ue_date`.
BY_MONTH = "parts_by_month"

SCHEMAS = {
    "pnl_cube": """
        yyyymm int, month_date date, sub_bu string, portfolio string, pnl_slug string,
        product string, pay_method string, tap_type string, segment string, buyer_segment string,
        seller_segment string, channel string, processor string, financing_type string,
        amount decimal(18,2)""",
    "pnl_mapping": """
        field_name string, map_name string, line_class string, line_no string, line_name string,
        line_level string, n1 string, n2 string, n3 string, n4 string, basis string,
        note string""",
    "version_ledger": """
        yyyymm int, fiscal_year int, scenario string, currency string, country string,
        cost_centre string, macro_bu string, sub_bu string, product string, pyl0 string,
        pyl1 string, pyl2 string, pyl3 string, pyl4 string, mng1 string, mng2 string,
        mng3 string, mng4 string, local_ebit string, amount double""",
    "scenario_facts": """
        territory_id bigint, scenario string, yyyymm int, product string, portfolio string,
        channel string, sub_channel string, segment string, lifecycle string, kind string,
        bu string, pay_method string, release_schema string, financing_type string,
        instalments string, amount decimal(18,4)""",
    "export_files": """
        export_id bigint, territory_id bigint, feed string, exported_at timestamp_ntz,
        body string""",
    "sheet_pulls": """
        pull_id bigint, territory_id bigint, tab_name string, pulled_at timestamp_ntz,
        body string""",
    "adhoc_pulls": """
        pull_id bigint, territory_id bigint, tab_name string, pulled_at timestamp_ntz,
        body string""",
    "manual_figures": """
        territory_id bigint, kind string, metric_code string, scenario string, team string,
        yyyymm int, amount double""",
    "cube_documents": "territory_id bigint, body string",
    "headcount_vectors": """
        territory_id bigint, fiscal_year int, channel string, sub_bu string, job_title string,
        job_role string, variable_pay string, plan_heads array<int>, actual_heads array<int>""",
    "dim_aliases": "vocabulary string, dim_name string, raw_value string, canonical string",
    "take_rates": "segment string, product string, pay_method string, rate double",
}


def with_tables(source: Source, **overrides: DataFrame | str) -> Source:
    """Return `source` with some tables overridden, e.g. to read another job's output."""
    return {
        **(source if isinstance(source, Mapping) else {OTHER_TABLES: source}),
        **overrides,
    }


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    tables = with_tables(source)
    return name in tables or (
        OTHER_TABLES in tables and find_table(spark, source, name).exists()
    )


def find_table(spark: SparkSession, source: Source, name: str) -> DataFrame | Location:
    tables = with_tables(source)
    if name in tables or OTHER_TABLES not in tables:
        return (
            Location(spark, tables[name])
            if isinstance(tables[name], str)
            else tables[name]
        )
    table_dir = Location(spark, f"{tables[OTHER_TABLES]}/{name}")
    return (
        table_dir
        if table_dir.exists()
        else Location(spark, f"{table_dir.path}.parquet")
    )


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    table = find_table(spark, source, name)
    if not isinstance(table, Location):
        return table
    if _is_published(table):
        # Published documents are nested JSON, but the jobs expect them as strings.
        schema = SCHEMAS[name] if name == "cube_documents" else None
        return read_published(spark, table.path, schema)
    if _is_landing_table(table, name):
        return read_landed_files(spark.read, table.path, name)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.option("mergeSchema", name == "unit_economics").parquet(table.path)


def read_pulls(spark: SparkSession, source: Source) -> DataFrame:
    """Union whichever of the scheduled and ad hoc pull tables exist in the source."""
    table_names = [
        name for name in PULL_TABLES if has_table(spark, source, name)
    ] or PULL_TABLES
    return union_all(read_table(spark, source, name) for name in table_names)


def read_operations(
    spark: SparkSession, source: Source, first_date: date, last_date: date
) -> DataFrame:
    """Read the `unit_economics` rows in an inclusive date range.

    If the table is partitioned by date, other months are pruned, even from schema inference.
    """
    table = find_table(spark, source, "unit_economics")
    start = first_date
    end = last_date
    in_range = F.col("ue_date").between(start, end)
    if isinstance(table, Location) and _is_published(table):
        published = PublishedTable(spark, table.path)
        month_parts = [
            part
            for part in published.parts
            if f"{start:%Y%m}" <= part[:6] <= f"{end:%Y%m}"
        ]
        return published.read(
            month_parts if published.notes.get(BY_MONTH) else None
        ).where(in_range)
    partitions = table.names("ue_date=*") if isinstance(table, Location) else []
    if partitions := [
        name for name in partitions if f"ue_date={start}" <= name <= f"ue_date={end}"
    ]:
        reader = spark.read.options(basePath=table.path, mergeSchema=True)
        return reader.parquet(*(f"{table.path}/{name}" for name in partitions)).where(
            in_range
        )
    return read_table(spark, source, "unit_economics").where(in_range)


def stream_table(
    spark: SparkSession, source: Source, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream. The schema is fixed when the stream starts."""
    table = find_table(spark, source, name)
    if not isinstance(table, Location) or _is_published(table):
        raise ValueError(
            f"to be read as a stream, {name} must be a place where files land"
        )
    # By default, a file stream ignores files more than a week older than the latest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_landing_table(table, name):
        return read_landed_files(reader, table.path, name)
    reader = reader.schema(SCHEMAS.get(name) or _operations_schema(spark, source))
    # A file stream requires a directory or a glob, so match a single file with a glob.
    parent_dir, _, file_name = table.path.rpartition("/")
    return reader.parquet(
        table.path if table.is_folder() else f"{parent_dir}/{{{file_name}}}"
    )


def _operations_schema(spark: SparkSession, source: Source) -> str:
    dtypes = read_table(spark, source, "unit_economics").dtypes
    metrics = (
        f"`{name}` {dtype}" for name, dtype in dtypes if name.endswith(METRIC_SUFFIX)
    )
    return ", ".join([OPERATION_COLUMNS, *metrics])


def _is_published(table: Location) -> bool:
    return table.exists() and table.is_folder() and (table / "manifests").exists()


def _is_landing_table(table: Location, name: str) -> bool:
    return name in LANDED_TABLES and not table.path.endswith(".parquet")
