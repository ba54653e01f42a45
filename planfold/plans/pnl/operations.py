"""Incrementally load booked operations into a table partitioned by month."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.errors import DataQualityError
from planfold.functions.months import to_yyyymm
from planfold.functions.numbers import money_sum, money_total, zero_if_null
from planfold.operators.reshape import union_all
from planfold.operators.sparse import unpivot_sparse
from planfold.plans.pnl.late_rows import FIRST_CUT_OFF, loaded_before
from planfold.sinks.published import PublishedTable
from planfold.sources.tables import (
    BY_MONTH,
    METRIC_SUFFIX,
    Source,
    find_table,
    read_table,
)
from planfold.storage import Location, output_folder


def operations_table_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    load: str = "",
    cut_off: datetime | None = FIRST_CUT_OFF,
) -> DataFrame:
    """Append a batch of operations to the table at `target`, and summarise the table by date.

    The batch is the source's `unit_economics` table. Its load ID is `load`, falling back to its
    path or, for a DataFrame, a checksum of its content. Loads are idempotent, and a load that has
    changed since it was stored is rejected. Rows loaded before `cut_off` are committed first, so
    an interrupted run resumes from there. Existing files are never rewritten. The P&L jobs can
    use `target` as their `unit_economics` input, with partition pruning by month.
    """
    path = output_folder(spark, target)
    batch = read_table(spark, source, "unit_economics")
    origin = find_table(spark, source, "unit_economics")
    load_id = load or (
        origin.path
        if isinstance(origin, Location)
        else _compute_checksum(batch, *batch.columns)
    )
    checksum = _compute_checksum(batch, "operation_id", "loaded_at", "ue_date")
    state = PublishedTable(spark, path).notes.get("loads", {}).get(load_id)
    if state and state["digest"] != checksum:
        raise DataQualityError(f"load {load_id} has other rows than when it was stored")

    if state is None:
        state = {"digest": checksum, "rest_from": cut_off and cut_off.isoformat()}
        initial_rows = (
            batch.where(loaded_before(state["rest_from"])) if cut_off else batch
        )
        _append(path, initial_rows, {load_id: state})
    if state["rest_from"]:
        remaining_rows = batch.where(~loaded_before(state["rest_from"]))
        _append(path, remaining_rows, {load_id: state | {"rest_from": None}})
    return _summarise_by_date(PublishedTable(spark, path).read())


def _append(path: str, df: DataFrame, progress: dict) -> None:
    """Append rows as one new partition per month, recording load progress in the same commit."""
    spark = df.sparkSession
    stored = PublishedTable(df.sparkSession, path)
    commit_id = stored.notes.get("commits", 0) + 1
    partition_key = F.format_string(
        f"%06d-{commit_id}", zero_if_null(to_yyyymm("ue_date"))
    )
    if stored.exists:
        # Merge schemas so that the table keeps every column from earlier loads.
        df = union_all([stored.read(parts=()), df])
    metadata = {
        BY_MONTH: True,
        "commits": commit_id,
        "loads": stored.notes.get("loads", {}) | progress,
    }
    table = PublishedTable(
        spark, path, divided_by=partition_key, gather_parts=True, ordered_by=["ue_date"]
    )
    table.add(df, notes=metadata)


def _compute_checksum(df: DataFrame, *columns: str) -> str:
    """Return the row count and an order-independent checksum as 'count/checksum'."""
    # xxhash64 skips nulls, so serialise to JSON to hash each value with its column name.
    checksum = F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(20,0)"))
    return "{}/{}".format(*df.agg(F.count("*"), checksum).first())


def _summarise_by_date(operations: DataFrame) -> DataFrame:
    metrics = [name for name in operations.columns if name.endswith(METRIC_SUFFIX)]
    daily_stats = operations.groupBy("ue_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(to_yyyymm("loaded_at") > to_yyyymm("ue_date")).alias("late_rows"),
        money_sum("tpv").alias("tpv"),
    )
    metric_values = unpivot_sparse(operations, ["ue_date"], metrics).drop("field_name")
    return (
        union_all([daily_stats, metric_values])
        .groupBy("ue_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", "late_rows")),
            F.count("amount").alias("value_count"),
            *(money_total(name).alias(name) for name in ("amount", "tpv")),
        )
    )
