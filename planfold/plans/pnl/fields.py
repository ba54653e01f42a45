"""Fields of the wide unit-economics table: its metric columns and their conditional splits."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planfold.functions.columns import literal_column
from planfold.functions.numbers import money_sum
from planfold.operators.reshape import explode_values
from planfold.operators.sparse import aggregate_sparse
from planfold.sources.tables import METRIC_SUFFIX

DIMENSIONS = ("period_code", "site_id", "bu", "sub_bu", "product")


@dataclass(frozen=True)
class MetricSplit:
    """A rule that reports `metrics` under their name plus `suffix` for rows matching `where`."""

    suffix: str
    metrics: tuple[str, ...]
    where: Mapping[str, str]

    def applies(self) -> Column:
        """Return a null-safe predicate, so rows with a null dimension fall on exactly one side."""
        conditions = (
            F.col(name).eqNullSafe(value) for name, value in self.where.items()
        )
        return reduce(operator.and_, conditions)


DEVICE_SALES = MetricSplit(
    "_device",
    ("sales_tax_amt", "sales_tax_adj_amt", "sales_force_amt"),
    {"volume_segment": "Device Sale"},
)
BLOCKED_BALANCES = MetricSplit(
    "_blocked",
    ("term_cost_amt",),
    {"site_id": "S01", "product": "DEBIT CARD"},
)
SPLITS = (DEVICE_SALES, BLOCKED_BALANCES)


def filter_by_date_range(
    operations: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    return operations.where(F.col("ue_date").between(first_date, last_date))


def get_field_names(operations: DataFrame) -> list[str]:
    """Return the names of all metric columns and the split fields derived from them."""
    metrics = [name for name in operations.columns if name.endswith(METRIC_SUFFIX)]
    split_fields = [
        name + split.suffix
        for split in SPLITS
        for name in split.metrics
        if name in metrics
    ]
    return metrics + split_fields


def get_mapped_fields(mapping: DataFrame, operations: DataFrame) -> list[str]:
    """Return the fields of `operations` that appear in the mapping's `field_name` column.

    Filtering the final P&L would not prune columns from the scan, so reports resolve fields first.
    """
    matched = mapping.where(
        F.array_contains(
            literal_column(get_field_names(operations)), F.col("field_name")
        )
    )
    # Safe to collect: there is at most one row per field.
    return sorted(name for (name,) in matched.select("field_name").distinct().collect())


def build_field_names_df(operations: DataFrame) -> DataFrame:
    """Return one row per field name, so that reports can include all-null fields."""
    single_row = operations.sparkSession.range(1, numPartitions=1)
    return single_row.select(
        explode_values(get_field_names(operations)).alias("field_name")
    )


def apply_splits(operations: DataFrame) -> DataFrame:
    """Split metrics into one column per field, assigning each value to exactly one column."""
    input_columns = set(operations.columns)
    split_exprs = {}
    for split in SPLITS:
        condition = split.applies()
        for name in filter(input_columns.__contains__, split.metrics):
            split_exprs[name] = F.when(~condition, F.col(name))
            split_exprs[name + split.suffix] = F.when(condition, F.col(name))
    return operations.withColumns(split_exprs)


def aggregate_nonzero_totals(
    operations: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Sum each field per key as `amount`, dropping totals that net to zero.

    Only the named columns are read, and only partial sums are shuffled.
    """
    if not fields:
        operations, fields = operations.limit(0), get_field_names(operations)[:1]
    totals = aggregate_sparse(operations, keys, fields, money_sum().alias("amount"))
    return totals.where("amount <> 0")
