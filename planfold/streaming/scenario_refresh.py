"""Incrementally refresh the scenario store as exports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.functions.columns import recode
from planfold.functions.numbers import MONEY_TYPE, money_sum
from planfold.functions.text import is_non_empty
from planfold.operators.lookups import AliasLookup
from planfold.operators.ranking import get_latest_records
from planfold.operators.reshape import union_all
from planfold.plans.scenarios.store import (
    FIRST_MONTH,
    SCENARIO_OF_FEED,
    STORE_VOCABULARY,
    TEXT_COLUMNS,
    parse_base_scenarios,
)
from planfold.sinks.keyed import MAX_PARTS, KeyedTable
from planfold.sources.exports import FILE_ORDER
from planfold.sources.tables import Source, read_table, stream_table
from planfold.storage import output_folder
from planfold.streaming.runner import process_available_batches

SCENARIO_KEY = ("territory_id", "scenario")
ROW_TYPES = {
    "territory_id": "bigint",
    "scenario": "string",
    "yyyymm": "int",
    **dict.fromkeys(TEXT_COLUMNS, "string"),
    "amount": MONEY_TYPE,
    "exported_at": "timestamp_ntz",
    "export_id": "bigint",
}


def scenario_refresh_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_month: int = FIRST_MONTH,
    files_per_batch: int | None = None,
    max_parts: int = MAX_PARTS,
) -> DataFrame:
    """Upsert new exports into the scenario store, and summarise it by month and product.

    Each file replaces only its territory's scenario in `<target>/store`, and a batch writes only
    the rows from its own files. The result matches `scenario_store_build` regardless of arrival
    order, batching or restarts. The store is compacted after `max_parts` batches.
    """
    output_dir = output_folder(spark, target)
    alias_lookup = AliasLookup(
        read_table(spark, source, "dim_aliases"), STORE_VOCABULARY
    )
    store = KeyedTable(
        spark, f"{output_dir}/store", SCENARIO_KEY, FILE_ORDER, required="yyyymm"
    )
    exports = stream_table(spark, source, "export_files", files_per_batch)
    process_available_batches(
        exports.where(F.col("feed").isin(*SCENARIO_OF_FEED) & is_non_empty("body")),
        output_dir,
        lambda batch_df, batch_id: store.put(
            _parse_latest_exports(batch_df, alias_lookup, first_month), batch_id
        ),
    )
    store.compact(max_parts)
    return (
        store.read(", ".join(map(" ".join, ROW_TYPES.items())))
        .groupBy(*SCENARIO_KEY, "yyyymm", "product", "export_id")
        .agg(F.count("*").alias("row_count"), money_sum().alias("amount"))
    )


def _parse_latest_exports(
    exports: DataFrame, alias_lookup: AliasLookup, first_month: int
) -> DataFrame:
    """Parse the latest export for each territory and feed.

    Each file also gets a tombstone row with a null month, so it supersedes older files even if it
    yields no data rows.
    """
    latest_exports = get_latest_records(exports, ["territory_id", "feed"], FILE_ORDER)
    scenario = recode("feed", SCENARIO_OF_FEED).alias("scenario")
    tombstones = latest_exports.select("territory_id", scenario, *FILE_ORDER)
    rows = union_all(
        [parse_base_scenarios(latest_exports, alias_lookup, first_month), tombstones]
    )
    return rows.select(*(F.col(name).cast(dtype) for name, dtype in ROW_TYPES.items()))
