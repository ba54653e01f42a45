"""Aggregate at multiple grains in a single pass using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planfold.functions.columns import recode


def aggregate_grains(
    df: DataFrame,
    keys: Sequence[str],
    grains: Mapping[object, Sequence[str]],
    *measures: Column,
    label: str = "grain",
) -> DataFrame:
    """Aggregate by `keys` plus the dimensions of each grain.

    Dimensions outside a row's grain are null. The `label` column identifies the grain, which
    distinguishes subtotals from nulls in the data.
    """
    dimensions = list(
        dict.fromkeys(name for grain in grains.values() for name in grain)
    )

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in grain
        )

    grain_names = {grouping_id(grain): name for name, grain in grains.items()}
    grouped = df.groupingSets(
        [[*keys, *grain] for grain in grains.values()], *keys, *dimensions
    )
    return grouped.agg(recode(F.grouping_id(), grain_names).alias(label), *measures)


def rollup_hierarchy(
    df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    *measures: Column,
    first_depth: int = 0,
) -> DataFrame:
    """Compute subtotals along a hierarchy. `depth` is the number of levels a row is grouped by."""
    grains = {depth: levels[:depth] for depth in range(first_depth, len(levels) + 1)}
    return aggregate_grains(df, keys, grains, *measures, label="depth")
