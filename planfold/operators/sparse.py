"""Operators for sparse wide tables, where most metric values are null.

Unpivoting and aggregating only the non-null values is several times cheaper than one aggregate
per column, which updates every aggregation buffer for every row. Columns are scanned in groups
of the same data type, and each is read exactly once.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planfold.functions.columns import literal_column
from planfold.operators.reshape import union_all

# Wider scans lose columnar batch reads, and their generated code exceeds the JVM's compile limit.
METRICS_PER_SCAN = 44


def unpivot_sparse(
    frame: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null metric value, with the keys, `field_name` and `amount`."""
    return union_all(
        _with_field_names(_non_null_cells(frame, keys, group), group)
        for group in _scan_groups(frame, metrics)
    )


def aggregate_sparse(
    frame: DataFrame, keys: Sequence[str], metrics: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate the non-null metric values, exposed as `amount`, by the keys and `field_name`."""
    return union_all(
        _with_field_names(
            _non_null_cells(frame, keys, group).groupBy(*keys, "place").agg(*agg_exprs),
            group,
        )
        for group in _scan_groups(frame, metrics)
    )


def _scan_groups(frame: DataFrame, metrics: Sequence[str]) -> list[tuple[str, ...]]:
    dtypes = dict(frame.dtypes)
    metrics_by_type = defaultdict(list)
    for name in metrics:
        metrics_by_type[dtypes[name]].append(name)
    groups = []
    for names in metrics_by_type.values():
        num_scans = math.ceil(len(names) / METRICS_PER_SCAN)
        groups += batched(names, math.ceil(len(names) / num_scans))
    return groups


def _non_null_cells(
    frame: DataFrame, keys: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Unpivot non-null values by index in `group` (`place`), which hashes faster than a name."""
    quoted_columns = ", ".join("`{}`".format(name.replace("`", "``")) for name in group)
    unpivoted = frame.selectExpr(
        *keys, f"posexplode(array({quoted_columns})) AS (place, amount)"
    )
    return unpivoted.where("amount IS NOT NULL")


def _with_field_names(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    other_columns = (name for name in rows.columns if name != "place")
    return rows.select(
        F.get(literal_column(group), "place").alias("field_name"), *other_columns
    )
