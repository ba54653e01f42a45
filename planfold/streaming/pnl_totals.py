"""Incrementally update P&L totals as operations are loaded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from planfold.defaults import PNL_FIRST_DATE, PNL_LAST_DATE
from planfold.functions.numbers import MONEY_TYPE, money_sum
from planfold.operators.sparse import unpivot_sparse
from planfold.plans.pnl.fields import (
    apply_splits,
    filter_by_date_range,
    get_field_names,
)
from planfold.plans.pnl.mapping import FIELD_MAP, classify_fields, read_mapping
from planfold.sinks.published import PublishedTable
from planfold.sources.tables import Source, stream_table
from planfold.storage import output_folder
from planfold.streaming.runner import process_available_batches

KEYS = ("period_code", "site_id")
TOTAL_KEY = (*KEYS, "line_class", "n1")
TOTALS_SCHEMA = f"period_code string, site_id string, line_class string, n1 string, amount {MONEY_TYPE}"


def pnl_totals_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_date: date = PNL_FIRST_DATE,
    last_date: date = PNL_LAST_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add new operations to the stored totals per period, site, class and margin.

    Running totals are stored in a table instead of watermarked streaming state, so late-arriving
    operations are never dropped.
    """
    output_dir = output_folder(spark, target)
    mapping = read_mapping(spark, source, FIELD_MAP)
    totals = PublishedTable(spark, f"{output_dir}/totals")
    operations = stream_table(spark, source, "unit_economics", files_per_batch)
    operations = filter_by_date_range(operations, first_date, last_date)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        field_totals = batch_df.groupBy(*KEYS, "field_name").agg(
            money_sum().alias("amount")
        )
        merge_batch_idempotently(
            totals, classify_fields(field_totals, mapping), batch_id
        )

    unpivoted = unpivot_sparse(
        apply_splits(operations), KEYS, get_field_names(operations)
    )
    process_available_batches(unpivoted, output_dir, process_batch)
    return totals.read(schema=TOTALS_SCHEMA).where("amount <> 0")


def merge_batch_idempotently(
    totals: PublishedTable, amounts: DataFrame, batch_id: int
) -> None:
    """Add a batch to the totals. The batch id is committed with them, so a replay is a no-op."""
    if batch_id <= totals.notes.get("last_batch", -1):
        return
    merged = (
        amounts.select(*TOTAL_KEY, "amount")
        .unionByName(totals.read(schema=TOTALS_SCHEMA))
        .groupBy(*TOTAL_KEY)
        .agg(money_sum().alias("amount"))
    )
    totals.replace(merged, notes={"last_batch": batch_id})
