"""Size-based repartitioning for rows that expand far beyond their shuffle size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planfold.operators.lookups import is_small


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], size: int, per_task: int
) -> DataFrame:
    """Repartition by `keys` so that each task gets about `per_task` of the total `size`.

    Spark sizes partitions by compressed bytes, a poor estimate of the cost of parsing, exploding
    and sorting them. Here, more input produces more partitions instead of larger ones. Intended
    for high-cardinality keys with bounded data per key, such as sheet tabs. Spark chooses the
    partition count only when the input fits in one task.
    """
    if size <= per_task:
        return df.repartition(*keys)
    spark = df.sparkSession
    num_partitions = max(
        math.ceil(size / per_task), spark.sparkContext.defaultParallelism
    )
    # Spark eliminates a shuffle identical to the previous one, whose partitions it then coalesces.
    if num_partitions == _default_shuffle_partitions(spark):
        num_partitions += 1
    return df.repartition(num_partitions, *keys)


def estimate_latest_text_bytes(df: DataFrame, keys: Sequence[str]) -> int:
    """Return an upper bound on the total text bytes in the latest record of each key.

    Sums the longest `body` per key, so the number of older records doesn't inflate the estimate.
    Inputs of a few megabytes are not measured and return 0.
    """
    if is_small(df):
        return 0
    max_bytes_by_key = df.groupBy(*keys).agg(
        F.max(F.octet_length("body")).alias("bytes")
    )
    return max_bytes_by_key.agg(F.sum("bytes")).first()[0] or 0


def _default_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions for a join, window or aggregation."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
