"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planfold.storage import write_through


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (columns `a`, `b`) with the smallest reachable node.

    Each iteration merges every component into its smallest adjacent component, then applies
    pointer jumping so that long chains converge in a logarithmic number of iterations.
    Neighbours are aggregated with `min`, never collected, so a high-degree node costs no more
    than its edges.
    """
    edges = write_through(
        edge_list.select("a", "b").union(edge_list.select("b", "a")).distinct()
    )
    labels = edges.groupBy("a").agg(F.min(F.least("a", "b"))).toDF("node", "component")
    while True:
        labels = write_through(labels)
        merges = write_through(_merges(edges, labels))
        if merges.isEmpty():
            return labels
        labels = _relabel(labels, merges)
        labels = _relabel(labels, labels.toDF("component", "into"))


def _merges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each component to its smallest adjacent component, if that has a lower label."""
    return (
        edges.join(labels.toDF("a", "component"), "a")
        .join(labels.toDF("b", "into"), "b")
        .where(F.col("into") < F.col("component"))
        .groupBy("component")
        .agg(F.min("into").alias("into"))
    )


def _relabel(labels: DataFrame, merges: DataFrame) -> DataFrame:
    merged = labels.join(merges, "component", "left")
    return merged.select("node", F.coalesce("into", "component").alias("component"))
