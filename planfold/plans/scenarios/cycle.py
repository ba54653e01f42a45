"""Orchestration of a planning cycle, from raw exports to published extracts."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.functions.numbers import money_sum
from planfold.plans.scenarios.extracts import (
    publish_method_records,
    publish_volume_records,
)
from planfold.plans.scenarios.replace import apply_final, apply_revision
from planfold.plans.scenarios.store import FIRST_MONTH, build_store, store_table
from planfold.sinks.journal import Journal
from planfold.sinks.published import PublishedTable
from planfold.sources.tables import Source, read_table
from planfold.storage import Location, output_folder

logger = logging.getLogger(__name__)


def scenario_cycle_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_month: int = FIRST_MONTH,
) -> DataFrame:
    """Build the store, apply the revised and final forecasts, and publish both extracts.

    Returns the final store's row counts and amount per territory, scenario and month. Rerunning
    on the same `target` resumes an interrupted cycle from its first incomplete stage, or starts
    a new cycle if the previous one completed.
    """
    folder = output_folder(spark, target)
    exports, aliases = (
        read_table(spark, source, name) for name in ("export_files", "dim_aliases")
    )
    store = store_table(spark, f"{folder}/store")
    stages = {
        "build": lambda: build_store(store, exports, aliases, first_month),
        "revision": lambda: apply_revision(
            store, store.read(), exports, aliases, first_month=first_month
        ),
        "final": lambda: apply_final(store, exports, aliases),
        "volume_extract": lambda: publish_volume_records(
            spark, f"{folder}/volume_extract", store.read()
        ),
        "method_extract": lambda: publish_method_records(
            spark, f"{folder}/method_extract", store.read(), exports, aliases
        ),
    }
    _run_pending_stages(stages, Journal(Location(spark, f"{folder}/progress")), store)
    return (
        store.read()
        .groupBy("territory_id", "scenario", "yyyymm")
        .agg(
            F.count("*").alias("row_count"),
            money_sum().alias("amount"),
            F.count_if(F.col("amount") != 0).alias("extract_rows"),
        )
    )


def _run_pending_stages(
    stages: Mapping[str, Callable[[], object]], journal: Journal, store: PublishedTable
) -> None:
    """Run the pending stages. Each is idempotent, so a failure before it is journaled is safe."""
    finished = journal.last["finished"] if journal.last else []
    row_counts = journal.last["rows_per_scenario"] if journal.last else {}
    if finished == list(stages):
        finished = []
    for name, run_stage in stages.items():
        if name in finished:
            continue
        partitions_before = store.parts
        run_stage()
        if store.parts != partitions_before:
            # Safe to collect: one row per scenario.
            row_counts = dict(store.read().groupBy("scenario").count().collect())
        finished = [*finished, name]
        journal.append({"finished": finished, "rows_per_scenario": row_counts})
        logger.info("finished stage %s; rows per scenario: %s", name, row_counts)
