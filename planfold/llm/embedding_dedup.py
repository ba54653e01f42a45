"""Find near-duplicate embeddings by joining on spherical-cap filters and verifying exact cosines.

Identical vectors are deduplicated and weighted by their count. Vectors that share a filter are
compared by matrix multiplication in tiles of bounded size, which spreads a skewed bucket across
many tasks. Instead of all pairs, a tile emits only each vector's link count and one edge that
preserves connectivity.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planfold.llm.arrays import run_indices, find_runs
from planfold.llm.cap_filters import SphericalCapFilters
from planfold.llm.graph import label_components, find_component_roots
from planfold.llm.tasks import materialize, prepare_workers
from planfold.operators.lookups import broadcast_if_small

# Bounds on the target number of vectors per bucket part. A *hot* bucket needs multiple parts.
SMALLEST_PART, LARGEST_PART = 64, 2048

_DECODE_BATCH_SIZE = 512
_TILE_KEY = ("bucket", "low", "high")


def embedding_components(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    filters: SphericalCapFilters = SphericalCapFilters()
) -> DataFrame:
    """Cluster rows (`vec_id`, `embedding`, `label`) into connected components of near-duplicates.

    Rows are linked if they share a label and their cosine similarity is at least `threshold`.
    Returns one row per input row with `vec_id`, `n_links` (number of other rows linked directly),
    `component_id` (the component's minimum vec_id) and `kept` (whether those two IDs are equal).
    Cosines use double precision, so there are no false positives; `filters` controls recall.

    Rows with a null label, or a vector that is null, zero or has a null or non-finite element,
    are never linked. Neither are vectors of different dimensions. Duplicate rows are linked to
    each other, and other columns are ignored.
    """
    prepare_workers(embeddings.sparkSession)
    rows = embeddings.select(
        "vec_id", "label", "embedding", _embedding_digest().alias("identity")
    )
    distinct_vectors = (
        rows.where(F.isnotnull("identity"))
        .groupBy("identity", "label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )

    @F.arrow_udf("array<long>")
    def decode(vectors: pa.Array) -> pa.Array:
        return pa.array(_decode(vectors, filters), pa.list_(pa.int64()))

    nodes = materialize(
        distinct_vectors.withColumns(
            {"filters": decode("embedding"), "node": F.monotonically_increasing_id()}
        )
    )
    matches = materialize(
        _build_tiles(nodes, _shared_buckets(nodes)).mapInArrow(
            lambda batches: _compare_tiles(batches, threshold),
            "a long, b long, n_links long",
        )
    )
    edges = materialize(
        matches.where(F.col("a") != F.col("b")).select("a", "b").distinct()
    )
    degrees = matches.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    labeled_nodes = materialize(
        nodes.join(degrees, "node", "left")
        .join(label_components(edges), "node", "left")
        .select(
            "identity",
            "first",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component_ids = materialize(
        labeled_nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(
        labeled_nodes.join(component_ids, "component"), "identity", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _embedding_digest() -> Column:
    """Return a 128-bit digest of the label and vector, or null if the row cannot be linked."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = F.isnotnull("label") & is_finite & F.exists(vector, lambda x: x != 0)
    return F.when(
        is_valid, F.struct(F.xxhash64("label", vector), F.xxhash64(vector, "label"))
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _decode(vectors: pa.Array, filters: SphericalCapFilters) -> list[np.ndarray]:
    values = vectors.to_numpy(zero_copy_only=False)
    rows_by_dimension, decoded = defaultdict(list), {}
    for row, vector in enumerate(values):
        rows_by_dimension[len(vector)].append(row)
    for rows in rows_by_dimension.values():
        for start in range(0, len(rows), _DECODE_BATCH_SIZE):
            batch = rows[start : start + _DECODE_BATCH_SIZE]
            decoded.update(
                zip(batch, filters.decode(_normalize_rows(np.stack(values[batch]))))
            )
    return [decoded[row] for row in range(len(values))]


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the `buckets` (filters within a label) that each `node` shares with other nodes.

    A large cluster fills dozens of buckets with the same vectors. To compare it only once, a hot
    bucket is merged into the bucket that is the largest for a majority of its members.
    """
    bucket = F.xxhash64("label", F.size("embedding"), "filter").alias("bucket")
    postings = nodes.withColumn("filter", F.explode("filters")).select("node", bucket)
    bucket_sizes = materialize(postings.groupBy("bucket").count().where("count > 1"))
    shared_postings = materialize(
        postings.join(broadcast_if_small(bucket_sizes), "bucket")
    )
    largest_bucket = F.max(F.struct("count", "bucket")).over(Window.partitionBy("node"))
    merges = materialize(
        shared_postings.where(F.col("count") > SMALLEST_PART)
        .withColumn("into", largest_bucket["bucket"])
        .groupBy("bucket", "into")
        .agg((F.count("*") * 2 > F.max("count")).alias("has_majority"))
        .where("has_majority")
    )
    return materialize(
        shared_postings.join(broadcast_if_small(merges), "bucket", "left")
        .groupBy("node")
        .agg(F.collect_set(F.coalesce("into", "bucket")).alias("buckets"))
    )


def _build_tiles(nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Partition and sort each bucket's vectors into tiles, one per pair of parts (`low`, `high`).

    Part size grows with the square root of the bucket size, which balances vector replication in
    the shuffle against the number of tiles that can be compared in parallel.
    """
    exploded_bucket = F.explode("buckets").alias("bucket")
    part_size = F.least(
        F.greatest(2 * F.sqrt("count"), F.lit(SMALLEST_PART)), F.lit(LARGEST_PART)
    )
    n_parts = F.ceil(F.col("count") / part_size).alias("parts")
    bucket_sizes = buckets.select(exploded_bucket).groupBy("bucket").count()
    hot_buckets = materialize(bucket_sizes.select("bucket", n_parts).where("parts > 1"))
    return (
        buckets.join(nodes.select("node", "embedding", "copies"), "node")
        .select("*", exploded_bucket)
        .join(broadcast_if_small(hot_buckets), "bucket", "left")
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("parts", "other")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        matches = [
            _compare_tile(
                {name: col[start : start + size] for name, col in columns.items()},
                threshold,
            )
            for start, size in zip(*find_runs(*(columns[name] for name in _TILE_KEY)))
        ]
        yield pa.record_batch(list(np.hstack(matches)), ["a", "b", "n_links"])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_start = find_runs(*(batch[name].to_numpy() for name in _TILE_KEY))[0][-1]
        if last_start:
            yield batch[:last_start]
        pending = [batch[last_start:]]
    yield from pending


def _compare_tile(tile: dict[str, np.ndarray], threshold: float) -> np.ndarray:
    """Return the linked nodes, their component roots and their link counts within this tile.

    To avoid double counting, a pair is counted only in the first bucket it shares.
    """
    unit_vectors = _normalize_rows(np.stack(tile["embedding"]))
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    if tile["low"][0] != tile["high"][0]:
        adjacency &= tile["part"][:, None] != tile["part"]
    if not adjacency.any():
        return np.empty((3, 0), np.int64)

    buckets = np.concatenate(tile["buckets"])
    is_earlier = buckets < tile["bucket"][0]
    earlier_buckets, columns = np.unique(buckets[is_earlier], return_inverse=True)
    membership = np.zeros((len(unit_vectors), len(earlier_buckets)), np.float32)
    membership[
        run_indices([len(ids) for ids in tile["buckets"]])[is_earlier], columns
    ] = 1
    adjacency &= membership @ membership.T == 0

    n_links = (adjacency | adjacency.T) @ tile["copies"]
    roots = find_component_roots(len(unit_vectors), *np.nonzero(adjacency))
    return np.stack([tile["node"], tile["node"][roots], n_links])[:, n_links > 0]
