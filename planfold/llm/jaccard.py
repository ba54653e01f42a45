"""Cluster near-duplicate documents using an exact Jaccard self-join on word shingles.

`shingle_sets` orders each text's shingles by corpus frequency, `prefixes` builds signatures from
the rarest ones, and `set_links` verifies the candidate sets that share a signature.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planfold.llm.arrays import run_offsets
from planfold.llm.graph import label_components
from planfold.llm.prefixes import PrefixScheme
from planfold.llm.set_links import find_cross_component_edges, find_pivot_edges
from planfold.llm.shingle_sets import read_shared_sets, shingle_corpus
from planfold.llm.tasks import materialize, row_key, slice_by_size
from planfold.operators.lookups import broadcast_if_small


def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    class_starts: Sequence[int] = (8, 4096),
) -> DataFrame:
    """Find connected components of `docs` (`doc_id`, `text`) at Jaccard similarity >= `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words forms one shingle; a null or blank text has none and is never linked.
    Shingles are compared by 48-bit hashes. Tokens that occur in at least `class_starts[0]` sets
    are indexed in pairs, those in at least `class_starts[1]` in triples, and so on. This affects
    performance but not results.

    Returns one row per input row, including duplicates, with `doc_id`, `n_shingles`,
    `component_id` (the component's minimum doc_id), `kept` (whether the row is that document, with
    ties broken by text hash) and `key` (see `row_key`). Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    scheme = PrefixScheme(
        Fraction(threshold).limit_denominator(10_000), tuple(class_starts)
    )
    corpus = shingle_corpus(docs, shingle_words)
    indexed = corpus.shared_blocks.mapInArrow(
        lambda blocks: _index_sets(blocks, scheme),
        "digest long, size long, tokens binary, signature array<long>, bound array<int>",
    )
    sets = materialize(indexed.withColumn("node", F.monotonically_increasing_id()))

    edges = find_pivot_edges(sets, scheme.threshold)
    partial_components = _with_components(sets, label_components(edges))
    edges = edges.union(
        find_cross_component_edges(partial_components, scheme.threshold)
    )
    return _label_documents(
        corpus.members, _with_components(sets, label_components(edges))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per component: the document with the smallest doc_id, with all its columns."""
    canonical_keys = jaccard_components(docs, **options).where("kept").select("key")
    keyed_docs = docs.select(
        row_key("doc_id", "text").alias("key"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = keyed_docs.withColumn("copy", row_number).where(F.col("copy") == 1)
    return deduplicated.join(canonical_keys.distinct(), "key", "left_semi").select(
        "row.*"
    )


def _index_sets(
    blocks: Iterator[pa.RecordBatch], scheme: PrefixScheme
) -> Iterator[pa.RecordBatch]:
    """Build signatures for sets that share enough tokens with other sets to reach the threshold."""
    sets = read_shared_sets(blocks)
    numerator, denominator = scheme.threshold.as_integer_ratio()
    sizes = sets.sizes.astype(np.int64)
    counts = sets.counts.astype(np.int64)
    candidates = np.flatnonzero(counts * denominator >= sizes * numerator)
    for rows in slice_by_size(counts[candidates] * 8):
        batch = sets.take(candidates[rows])
        tokens = [
            np.sort(arr)
            for arr in np.split(batch.tokens, run_offsets(batch.counts)[1:-1])
        ]
        signatures, bounds = zip(*map(scheme.signatures, tokens, batch.sizes.tolist()))
        yield pa.record_batch(
            {
                "digest": batch.digests,
                "size": batch.sizes.astype(np.int64),
                "tokens": [arr.tobytes() for arr in tokens],
                "signature": pa.array(signatures),
                "bound": pa.array([arr.astype(np.int32) for arr in bounds]),
            }
        )


def _with_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _label_documents(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Join components back to documents, identifying each component by its minimum doc_id."""
    set_key = ["digest", "size"]
    nulls_last = F.struct(F.isnull("key.id"), "key")
    first_per_set = (
        members.where("size > 0")
        .groupBy(*set_key)
        .agg(F.min(nulls_last).alias("first"))
    )
    labeled_sets = materialize(
        first_per_set.join(sets.select(*set_key, "component"), set_key, "left")
    )
    first_per_component = labeled_sets.groupBy("component").agg(
        F.min("first").alias("first")
    )
    linked_sets = labeled_sets.drop("first").join(
        materialize(first_per_component), "component"
    )
    canonical_by_set = labeled_sets.where(F.isnull("component")).unionByName(
        linked_sets
    )
    canonical_key = F.coalesce("first.key", "key")
    return members.join(canonical_by_set, set_key, "left").select(
        F.col("key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        canonical_key["id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
        "key",
    )
