"""Connected components of a similarity graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planfold.llm.tasks import materialize, prepare_workers
from planfold.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def label_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each node in materialized `edges` (`a`, `b`: long) with its component's minimum ID.

    Returns `node` and `component`; root nodes may be omitted. Each task contracts up to roughly
    `links_per_task` edges into star graphs, which also removes cycles. If there are multiple
    tasks, their stars are merged by distributed label propagation.
    """
    prepare_workers(edges.sparkSession)
    n_tasks = edges.count() // links_per_task + 1
    partitioned_edges = edges.select("a", "b").repartition(n_tasks)
    stars = materialize(partitioned_edges.mapInArrow(_contract_edges, "a long, b long"))
    return (
        stars.toDF("node", "component") if n_tasks == 1 else connected_components(stars)
    )


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum reachable node for nodes 0 to `n_nodes` - 1, given edges `a[i]`-`b[i]`."""
    root = np.arange(n_nodes)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if pairs := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, endpoints = np.unique(np.hstack(pairs), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"a": nodes[roots != nodes], "b": roots[roots != nodes]})
