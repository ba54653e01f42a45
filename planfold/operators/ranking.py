"""Deduplication and top-N operators. Each task prunes its own rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planfold.operators.lookups import broadcast_if_measured_small, is_small


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping the latest by the `order_by` columns."""
    newest_first = [F.desc(name) for name in order_by]
    return top_n_per_group(df, keys, newest_first, 1, rank="_recency").drop("_recency")


def prune_superseded(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_valid: Column,
    count: int = 1,
) -> DataFrame:
    """Return valid records, including at least the latest `count` per key by `order_by`.

    Ranking reads only the key and ordering columns, and `is_valid` is evaluated on the top-ranked
    records. Older records are validated only for keys where one of those fails. This avoids
    parsing and sorting a long history of large payloads, and avoids shuffling it as long as the
    keys can be broadcast. Inputs of a few megabytes are validated in full, which is cheaper than
    the extra ranking stages and yields the same latest records.
    """
    if is_small(df):
        return df.where(is_valid)
    recency = F.struct(*order_by)
    recency_df = df.select(*keys, recency.alias("recency"))
    if count == 1:
        cutoffs = recency_df.groupBy(*keys).agg(F.max("recency").alias("_since"))
    else:
        latest = top_n_per_group(
            recency_df.distinct(), keys, [F.desc("recency")], count, rank="age"
        )
        cutoffs = latest.groupBy(*keys).agg(F.min("recency").alias("_since"))
    is_recent = recency >= F.col("_since")
    validity_by_key = (
        df.join(broadcast_if_measured_small(cutoffs), list(keys))
        .where(is_recent)
        .groupBy(*keys, "_since")
        .agg(F.bool_and(is_valid).alias("_settled"))
    )
    return (
        df.join(broadcast_if_measured_small(validity_by_key), list(keys))
        .where(F.when(F.col("_settled"), is_recent).otherwise(is_valid))
        .select(df.columns)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first `count` rows per key, with a 1-based row number in column `rank`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(F.col(rank) <= count)


def top_n_overall(
    df: DataFrame, metric: str, key: str, count: int, rank: str
) -> DataFrame:
    """Return the top `count` rows by `metric` with their `rank`, breaking ties by unique `key`."""

    def compare(a: Column, b: Column) -> Column:
        ranks_higher = (a[metric] > b[metric]) | (
            (a[metric] == b[metric]) & (a[key] < b[key])
        )
        return F.when(ranks_higher, -1).otherwise(1)

    top_rows = df.orderBy(F.desc(metric), key).limit(count)
    sorted_rows = F.array_sort(F.collect_list(F.struct("*")), compare)
    return (
        top_rows.agg(sorted_rows.alias("leaders"))
        .select(F.posexplode("leaders").alias("place", "leader"))
        .select("leader.*", (F.col("place") + 1).alias(rank))
    )
