"""Find enough verified edges between token sets to compute exact connected components.

Candidates are sets that share a signature, but the pairs within a group are never enumerated. Each
set is first compared with a few pivots, which connects most near-duplicate groups with one or two
edges per member. Sets that still share a signature with another component are then compared
exhaustively, block against block, using matrix multiplication.

`sets` has a `node` ID, `size`, sorted `tokens` as bytes, and the arrays `signature` and `bound`
(see `PrefixScheme.signatures`). Edges have the columns `a` and `b`.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planfold.llm.arrays import run_indices
from planfold.llm.graph import find_component_roots
from planfold.llm.tasks import materialize
from planfold.operators.lookups import broadcast_if_small

PIVOTS_PER_SET = 2
# Approximate token limit per block. Each set counts as at least `SET_WEIGHT` tokens.
TOKENS_PER_BLOCK = 500_000
SET_WEIGHT = 256

_TOKENS_PER_PRODUCT = 2048


def find_pivot_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each set with its signatures' top pivots, ranked by total posting count.

    A signature's pivot is the set with the fewest rarer tokens, which in a near-duplicate group
    is the one closest to the original.
    """
    postings = _build_postings(sets)
    n_rarer_tokens = F.col("size") - F.col("bound")
    sort_key = F.shiftleft(n_rarer_tokens, 32) + F.pmod(F.xxhash64("node"), 1 << 32)
    pivots = postings.groupBy("signature").agg(
        *(
            F.min_by(name, sort_key).alias(f"other_{name}")
            for name in ("node", "size", "bound")
        ),
        F.count("*").alias("company"),
    )

    @F.arrow_udf("long")
    def count_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(_intersection_size, left, right), pa.int64())

    window = Window.partitionBy("node").orderBy(F.desc("company"), "other_node")
    token_sets = sets.select("node", "size", "tokens")
    return materialize(
        postings.join(materialize(pivots.where("company > 1")), "signature")
        .where(F.col("node") != F.col("other_node"))
        .where(_meets_threshold(F.least("bound", "other_bound"), threshold))
        .groupBy("node", "other_node")
        .agg(F.sum("company").alias("company"))
        .withColumn("choice", F.row_number().over(window))
        .where(F.col("choice") <= PIVOTS_PER_SET)
        .join(token_sets, "node")
        .join(_with_other_prefix(token_sets), "other_node")
        .where(_meets_threshold(count_overlap("tokens", "other_tokens"), threshold))
        .select(F.col("node").alias("a"), F.col("other_node").alias("b"))
    )


def find_cross_component_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges that connect every similar pair of sets whose `component` still differs.

    At least one set in each pair is outside the signature's largest component (`is_outsider`).
    Only blocks of these sets are on the probe side of the join, which avoids all-pairs comparisons
    within a large component.
    """
    postings = materialize(
        _cross_component_postings(_build_postings(sets, "component"), threshold)
    )
    blocks = materialize(_blocks(postings))
    block_postings = (
        postings.drop("is_outsider")
        .join(broadcast_if_small(blocks), "node")
        .groupBy("signature", "block", "is_outsider")
        .agg(F.min("size").alias("size"), F.max("bound").alias("bound"))
    )
    probes = _with_other_prefix(block_postings.where("is_outsider"))
    block_pairs = (
        block_postings.join(probes, F.col("signature") == F.col("other_signature"))
        .where(~F.col("is_outsider") | (F.col("block") >= F.col("other_block")))
        .where(_meets_threshold(F.least("bound", "other_bound"), threshold))
        .select("block", "other_block")
        .distinct()
    )
    members = F.collect_list(F.struct("node", "size", "tokens")).alias("members")
    block_members = materialize(
        sets.join(broadcast_if_small(blocks), "node").groupBy("block").agg(members)
    )
    return materialize(
        materialize(block_pairs)
        .join(block_members, "block")
        .join(_with_other_prefix(block_members), "other_block")
        .mapInArrow(
            lambda batches: _compare_blocks(batches, threshold), "a long, b long"
        )
    )


def _build_postings(sets: DataFrame, *extra_cols: str) -> DataFrame:
    return sets.select(
        "node", "size", *extra_cols, F.inline(F.arrays_zip("signature", "bound"))
    )


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check if an overlap between sets of `size` and `other_size` meets the Jaccard threshold."""
    num, denom = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (num + denom)
        >= (F.col("size") + F.col("other_size")) * num
    )


def _intersection_size(left: pa.BinaryScalar, right: pa.BinaryScalar) -> int:
    # A stable sort merges the two sorted runs in one pass.
    merged = np.sort(np.frombuffer(left.as_py() + right.as_py(), "<u8"), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def _cross_component_postings(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return postings for signatures in multiple components, with their posting count as `crowd`.

    A posting is pruned unless its bound meets the threshold against the signature's smallest set.
    This filters out the many texts that share a template and little else.
    """
    signatures = (
        postings.groupBy("signature", "component")
        .agg(F.count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("signature")
        .agg(
            F.count("*").alias("components"),
            F.sum("members").alias("crowd"),
            F.max_by("component", "members").alias("largest"),
            F.min("size").alias("other_size"),
        )
        .where("components > 1")
    )
    is_outsider = (F.col("component") != F.col("largest")).alias("is_outsider")
    return (
        postings.join(broadcast_if_small(materialize(signatures)), "signature")
        .where(_meets_threshold(F.col("bound"), threshold))
        .select("signature", "crowd", "node", "size", "bound", is_outsider)
    )


def _blocks(postings: DataFrame) -> DataFrame:
    """Assign each node a `block`, grouping by its most frequent signature and `is_outsider`.

    A group's block count scales with the square root of its size, so the number of block pairs
    grows linearly with the group.
    """
    group_cols = ["anchor", "is_outsider"]
    nodes = postings.groupBy("node", "size").agg(
        F.max(F.struct("crowd", "signature"))["signature"].alias("anchor"),
        F.bool_or("is_outsider").alias("is_outsider"),
    )
    n_tokens = F.sum(F.greatest("size", F.lit(SET_WEIGHT)))
    n_blocks = F.ceil(F.greatest(n_tokens / TOKENS_PER_BLOCK, F.sqrt(F.count("*")) / 3))
    groups = materialize(nodes.groupBy(*group_cols).agg(n_blocks.alias("parts")))
    block = F.xxhash64(*group_cols, F.pmod(F.xxhash64("node"), "parts")).alias("block")
    return nodes.join(broadcast_if_small(groups), group_cols).select(
        "node", "is_outsider", block
    )


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_pairs = zip(batch["members"], batch["other_members"])
        edges = [
            _spanning_edges(left.values, right.values, threshold)
            for left, right in block_pairs
        ]
        yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])


def _spanning_edges(
    left: pa.StructArray, right: pa.StructArray, threshold: Fraction
) -> np.ndarray:
    """Reduce the matches between two blocks to at most one edge per set, preserving components."""
    num, denom = threshold.as_integer_ratio()
    required = np.add.outer(
        *(side.field("size").to_numpy() * num for side in (left, right))
    )
    rows, columns = np.nonzero(
        _pairwise_overlaps(left, right) * (num + denom) >= required
    )
    nodes = np.concatenate([left.field("node"), right.field("node")])
    roots = nodes[find_component_roots(len(nodes), rows, len(left) + columns)]
    return np.stack([nodes, roots])[:, nodes != roots]


def _pairwise_overlaps(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the left and right token sets."""
    sides = []
    for side in (left, right):
        token_sets = [
            np.frombuffer(tokens, "<u8") for tokens in side.field("tokens").to_pylist()
        ]
        tokens = np.concatenate(token_sets)
        order = np.argsort(tokens)
        sides.append(
            (
                tokens[order],
                run_indices(list(map(len, token_sets)))[order],
                len(token_sets),
            )
        )

    def build_incidence_matrix(
        chunk: np.ndarray, tokens: np.ndarray, set_indices: np.ndarray, n_sets: int
    ) -> np.ndarray:
        token_range = slice(
            tokens.searchsorted(chunk[0]), tokens.searchsorted(chunk[-1], "right")
        )
        columns = chunk.searchsorted(tokens[token_range])
        in_chunk = chunk[columns] == tokens[token_range]
        matrix = np.zeros((n_sets, len(chunk)), np.float32)
        matrix[set_indices[token_range][in_chunk], columns[in_chunk]] = 1
        return matrix

    common_tokens = np.intersect1d(sides[0][0], sides[1][0])
    overlaps = np.zeros((len(left), len(right)))
    for offset in range(0, len(common_tokens), _TOKENS_PER_PRODUCT):
        chunk = common_tokens[offset : offset + _TOKENS_PER_PRODUCT]
        overlaps += (
            build_incidence_matrix(chunk, *sides[0])
            @ build_incidence_matrix(chunk, *sides[1]).T
        )
    return overlaps
