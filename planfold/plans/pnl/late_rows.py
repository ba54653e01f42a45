"""Incrementally update a stored P&L with late-arriving operations."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import PNL_FIRST_DATE, PNL_LAST_DATE
from planfold.functions.columns import first_match
from planfold.functions.numbers import money_sum
from planfold.functions.text import empty_if_null
from planfold.operators.reshape import union_all
from planfold.plans.pnl.fields import (
    DIMENSIONS,
    apply_splits,
    get_field_names,
    aggregate_nonzero_totals,
)
from planfold.plans.pnl.mapping import FIELD_MAP, classify_fields, read_mapping
from planfold.plans.pnl.statement import PNL_COLUMNS, build_managerial_pnl, pnl_table
from planfold.sinks.published import PublishedTable
from planfold.sources.tables import Source, read_operations

AMOUNT_KEY = (*DIMENSIONS, "field_name")
FIRST_CUT_OFF = datetime(2026, 7, 1)


def pnl_late_rows_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    cut_off: datetime = FIRST_CUT_OFF,
    first_date: date = PNL_FIRST_DATE,
    last_date: date = PNL_LAST_DATE,
) -> DataFrame:
    """Merge newly loaded rows into the stored P&L and return the amounts that changed.

    The table metadata tracks the date range, a load-time watermark and source row counts per
    period. If `target` has no table for this date range, it is first built from the rows loaded
    before the stored watermark, or before `cut_off` if there is none. Rows may arrive out of
    order, and the merge is idempotent.
    """
    operations = read_operations(spark, source, first_date, last_date)
    mapping = read_mapping(spark, source, FIELD_MAP)
    table = pnl_table(spark, target)
    date_range = f"{first_date}/{last_date}"
    if table.notes.get("dates") != date_range:
        watermark = table.notes.get("loaded_before", cut_off.isoformat())
        initial_load = operations.where(loaded_before(watermark))
        # Safe to collect: one row per booking month.
        counts = dict(
            initial_load.groupBy(empty_if_null("period_code")).count().collect()
        )
        metadata = {
            "dates": date_range,
            "loaded_before": watermark,
            "rows_by_period": counts,
        }
        table.replace(build_managerial_pnl(initial_load, mapping), notes=metadata)
    return merge_late_rows(table, operations, mapping)


def merge_late_rows(
    table: PublishedTable, operations: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Merge unprocessed rows into the table, rewriting only the affected period partitions.

    Rows loaded at or after the watermark are added to the stored amounts. A file can also arrive
    with a load time before the watermark. Its periods then have more pre-watermark rows than the
    metadata records, and only those periods are fully recomputed.
    """
    watermark = table.notes["loaded_before"]
    stored_counts = table.notes.get("rows_by_period", {})
    period = empty_if_null("period_code")
    # Safe to collect: one row per booking month.
    stats = (
        operations.groupBy(period.alias("period"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(loaded_before(watermark)).alias("early_rows"),
            F.max("loaded_at").alias("newest"),
        )
        .collect()
    )
    counts, early_counts = (
        {row.period: row[name] for row in stats} for name in ("rows", "early_rows")
    )
    stale_periods = {
        p
        for p in stored_counts | early_counts
        if stored_counts.get(p, 0) != early_counts.get(p, 0)
    }
    affected_periods = stale_periods | {
        p for p in counts if counts[p] > early_counts[p]
    }
    before = table.read(affected_periods)
    if affected_periods:
        pending = operations.where(
            ~loaded_before(watermark) | period.isin(sorted(stale_periods))
        )
        totals = (
            aggregate_nonzero_totals(
                apply_splits(pending), DIMENSIONS, get_field_names(pending)
            )
            .unionByName(
                table.read(affected_periods - stale_periods).select(
                    *AMOUNT_KEY, "amount"
                )
            )
            .groupBy(*AMOUNT_KEY)
            .agg(money_sum().alias("amount"))
            .where("amount <> 0")
        )
        period_watermarks = [
            (row.newest + timedelta(microseconds=1)).isoformat() for row in stats
        ]
        metadata = {
            "loaded_before": max([watermark, *period_watermarks]),
            "rows_by_period": counts,
        }
        merged = classify_fields(totals, mapping).select(*PNL_COLUMNS)
        table.replace(merged, parts=affected_periods, notes=metadata)
    return diff_amounts(before, table.read(affected_periods))


def diff_amounts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the amounts inserted, updated or deleted between two snapshots of the P&L."""
    snapshots = {"amount_before": before, "amount_after": after}
    old, new = map(F.col, snapshots)
    change_kind = first_match(
        [(old.isNull(), "inserted"), (new.isNull(), "deleted")], "updated"
    )
    return (
        union_all(
            pnl.withColumnRenamed("amount", name) for name, pnl in snapshots.items()
        )
        .groupBy(*AMOUNT_KEY)
        .agg(*(F.max(name).alias(name) for name in snapshots))
        .where(~old.eqNullSafe(new))
        .withColumn("change_kind", change_kind)
    )


def loaded_before(timestamp: str) -> Column:
    """Check if the timezone-naive `loaded_at` precedes `timestamp`, ignoring the session zone."""
    return F.col("loaded_at") < F.lit(timestamp).cast("timestamp_ntz")
