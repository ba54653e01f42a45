"""Incrementally refresh published tabs as sheet pulls arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.functions.months import to_yyyymm
from planfold.operators.lookups import broadcast_if_small
from planfold.operators.ranking import get_latest_records
from planfold.plans.sheets.publish import to_tab_records
from planfold.sinks.keyed import MAX_PARTS, KeyedTable
from planfold.sinks.published import JSON
from planfold.sources.sheets import PULL_ORDER, TAB_KEY, is_valid_pull, parse_sheets
from planfold.sources.tables import SCHEMAS, Source, stream_table
from planfold.storage import Location, output_folder, write_through
from planfold.streaming.runner import process_available_batches

ACCEPTED, QUARANTINED = "accepted", "quarantined"
LOG_SCHEMA = f"{SCHEMAS['sheet_pulls']}, batch_id bigint, status string, yyyymm int"
STATE_SCHEMA = """
    territory_id bigint, tab_name string,
    published struct<pulled_at: timestamp_ntz, pull_id: bigint, row_count: bigint>,
    pulls_seen bigint, pulls_rejected bigint"""


def sheet_refresh_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    max_parts: int = MAX_PARTS,
) -> DataFrame:
    """Upsert new pulls into the published tabs, and return each tab's state.

    Tabs are written to `<target>/tabs` and replaced only by a newer valid pull. Their states are
    written to `<target>/states`. A batch writes only its changes, and both tables are compacted
    after `max_parts` batches. All pulls are logged in `<target>/pulls`; invalid ones are stored
    with their body under `status=quarantined`.
    """
    output_dir = output_folder(spark, target)
    tabs = KeyedTable(
        spark, f"{output_dir}/tabs", TAB_KEY, PULL_ORDER, file_format=JSON
    )
    states = KeyedTable(spark, f"{output_dir}/states", TAB_KEY)
    pull_log = Location(spark, f"{output_dir}/pulls")

    def process_batch(pulls: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. States are committed last; all earlier steps are safe to retry."""
        if batch_id <= states.last_batch:
            return
        entries = write_through(_build_log_entries(pulls, batch_id))
        updated_states = write_through(
            _compute_updated_states(
                _deduplicate_pulls(entries, pull_log), states.read(STATE_SCHEMA)
            )
        )
        published_ids = broadcast_if_small(updated_states.select("published.pull_id"))
        latest_pulls = get_latest_records(
            pulls.join(published_ids, "pull_id", "left_semi"), TAB_KEY, PULL_ORDER
        )
        tabs.put(to_tab_records(parse_sheets(latest_pulls)), batch_id)
        entries.write.parquet(
            pull_log.path, mode="append", partitionBy=["status", "yyyymm"]
        )
        states.put(updated_states, batch_id)

    process_available_batches(
        stream_table(spark, source, "sheet_pulls", files_per_batch),
        output_dir,
        process_batch,
    )
    for table in (tabs, states):
        table.compact(max_parts)
    report_columns = (
        *TAB_KEY,
        "published.pull_id",
        "published.row_count",
        "pulls_seen",
        "pulls_rejected",
    )
    return states.read(STATE_SCHEMA).select(*report_columns).fillna({"row_count": 0})


def _build_log_entries(pulls: DataFrame, batch_id: int) -> DataFrame:
    is_accepted = F.col("status") == ACCEPTED
    with_status = pulls.withColumn(
        "status", F.when(is_valid_pull(), ACCEPTED).otherwise(QUARANTINED)
    )
    return with_status.withColumns(
        {
            "row_count": F.when(is_accepted, F.json_array_length("body")).cast(
                "bigint"
            ),
            "body": F.when(~is_accepted, F.col("body")),
            "batch_id": F.lit(batch_id).cast("bigint"),
            "yyyymm": to_yyyymm("pulled_at"),
        }
    )


def _deduplicate_pulls(entries: DataFrame, pull_log: Location) -> DataFrame:
    """Deduplicate pulls within the batch and against earlier batches.

    A duplicate has the same timestamp as the original, so only the log partitions in the batch's
    month range are read.
    """
    distinct_entries = entries.drop("body").distinct()
    if not pull_log.exists():
        return distinct_entries
    min_month, max_month, batch_id = entries.agg(
        F.min("yyyymm"), F.max("yyyymm"), F.max("batch_id")
    ).first()
    log_df = entries.sparkSession.read.schema(LOG_SCHEMA).parquet(pull_log.path)
    prior_entries = log_df.where(
        F.col("yyyymm").between(min_month, max_month) & (F.col("batch_id") < batch_id)
    )
    return distinct_entries.join(prior_entries, "pull_id", "left_anti")


def _compute_updated_states(entries: DataFrame, states: DataFrame) -> DataFrame:
    """Return updated states for only the tabs that have new log entries."""
    is_accepted = F.col("status") == ACCEPTED
    deltas = entries.select(
        *TAB_KEY,
        F.when(is_accepted, F.struct(*PULL_ORDER, "row_count")).alias("published"),
        F.lit(1).alias("pulls_seen"),
        (~is_accepted).cast("int").alias("pulls_rejected"),
    )
    return (
        states.join(entries, list(TAB_KEY), "left_semi")
        .unionByName(deltas)
        .groupBy(*TAB_KEY)
        .agg(
            F.max("published").alias("published"),
            *(F.sum(name).alias(name) for name in ("pulls_seen", "pulls_rejected")),
        )
    )
