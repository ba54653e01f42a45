"""Backfill P&L history in batches that can be interrupted, resumed and reprocessed."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.defaults import PNL_FIRST_DATE, PNL_LAST_DATE
from planfold.functions.columns import first_match
from planfold.functions.months import month_start_date, offset_month
from planfold.functions.numbers import money_sum
from planfold.plans.pnl.mapping import FIELD_MAP, read_mapping
from planfold.plans.pnl.statement import PNL_ORDER, build_managerial_pnl
from planfold.sinks.published import PublishedTable
from planfold.sources.tables import Source, read_operations


@dataclass(frozen=True)
class Quarter:
    """A calendar quarter, clipped to the backfill date range."""

    name: str
    first_date: date
    last_date: date

    @property
    def days(self) -> str:
        return f"{self.first_date}/{self.last_date}"


def quarters_between(first_date: date, last_date: date) -> list[Quarter]:
    if first_date > last_date:
        raise ValueError(
            f"the range from {first_date} through {last_date} holds no day"
        )
    quarters, start = [], first_date
    while start <= last_date:
        quarter_number = (start.month + 2) // 3
        next_start = month_start_date(
            offset_month(start.year * 100 + 3 * quarter_number)
        )
        end = min(next_start - timedelta(days=1), last_date)
        quarters.append(Quarter(f"{start.year}Q{quarter_number}", start, end))
        start = next_start
    return quarters


def write_quarters(
    table: PublishedTable,
    operations: DataFrame,
    mapping: DataFrame,
    quarters: Sequence[Quarter],
) -> None:
    """Overwrite the given quarter partitions and mark them as finished in the same commit."""
    filters = {
        q.name: F.col("ue_date").between(q.first_date, q.last_date) for q in quarters
    }
    tagged = operations.where(reduce(or_, filters.values())).withColumn(
        "run_quarter",
        first_match((condition, name) for name, condition in filters.items()),
    )
    finished = table.notes.get("finished_quarters", {}) | {
        q.name: q.days for q in quarters
    }
    table.replace(
        build_managerial_pnl(tagged, mapping, also_by=["run_quarter"]),
        parts=filters,
        notes={"finished_quarters": finished},
    )


def pnl_quarterly_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_date: date = PNL_FIRST_DATE,
    last_date: date = PNL_LAST_DATE,
    redo: Sequence[str] = (),
    quarters_per_pass: int = 4,
) -> DataFrame:
    """Backfill the P&L by quarter, skipping finished quarters, and summarise the table.

    A quarter is reprocessed if it is listed in `redo` (e.g. '2025Q2') or if its date range has
    changed. Each batch of `quarters_per_pass` quarters uses one scan and one commit. Smaller
    batches lose less work on interruption; larger ones are cheaper when the input isn't
    partitioned by date.
    """
    operations = read_operations(spark, source, first_date, last_date)
    mapping = read_mapping(spark, source, FIELD_MAP)
    table = PublishedTable(
        spark, target, divided_by="run_quarter", ordered_by=PNL_ORDER
    )
    finished = table.notes.get("finished_quarters", {})
    pending = [
        quarter
        for quarter in quarters_between(first_date, last_date)
        if quarter.name in redo or finished.get(quarter.name) != quarter.days
    ]
    for batch in batched(pending, quarters_per_pass):
        write_quarters(table, operations, mapping, batch)
    return (
        table.read()
        .groupBy("run_quarter", "period_code", "line_class")
        .agg(F.count("*").alias("row_count"), money_sum().alias("amount"))
    )
