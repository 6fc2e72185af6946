"""Union-find over an edge table, using only DataFrame operations."""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, project
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import Materializer


def find(df: DataFrame, forest: DataFrame, node_col: str, root_col: str) -> DataFrame:
    """Add `root_col` with the root of each node in `node_col`. `forest` maps every non-root `node` to its `root`."""
    joined = lookup_join(df, forest.toDF(node_col, root_col), node_col, "left")
    return project(
        joined, *df.columns, **{root_col: f"coalesce({root_col}, {node_col})"}
    )


def _compress_paths(parents: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Point every node directly at its root using pointer jumping. Each iteration halves all path lengths."""
    while True:
        with_grandparents = checkpoint(find(parents, parents, "root", "grandparent"))
        parents = project(with_grandparents, "node", root="grandparent")
        if with_grandparents.filter("grandparent <> root").isEmpty():
            return parents


def union_edges(
    edges: DataFrame, checkpoint: Materializer, forest: DataFrame | None = None
) -> DataFrame:
    """Merge the trees in `forest` that are connected by `edges` (two bigint columns), and return the new forest.

    Each iteration attaches every root to the smallest adjacent root with a lower id, so no cycle can form and
    each tree's root is its smallest node.
    """
    edges = edges.toDF("one", "other")
    forest = edges.filter("false").toDF("node", "root") if forest is None else forest
    while True:
        cross_edges = find(
            find(edges, forest, "one", "a"), forest, "other", "b"
        ).filter("a <> b")
        edges = checkpoint(
            project(cross_edges, one="greatest(a, b)", other="least(a, b)").distinct()
        )
        if edges.isEmpty():
            return forest
        forest = _compress_paths(
            forest.union(aggregate(edges, ["one"], root="min(other)")), checkpoint
        )
