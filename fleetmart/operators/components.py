"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, add_columns, project
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import materialize, workspace

ARROW_BATCHES_PER_MERGE = 100


def _find_local_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Map each node in `range(num_nodes)` to the smallest node in its connected component."""
    parents = np.arange(num_nodes)
    while not np.array_equal(parents[sources], parents[targets]):
        endpoint_roots = parents[sources], parents[targets]
        np.minimum.at(parents, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
    return parents


def _propose_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bounded chunk of edges, map every node to the lowest-ranked node in its local component."""
    for chunk in batched(batches, ARROW_BATCHES_PER_MERGE):
        source, target, source_rank, target_rank = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([source, target]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.concatenate([source_rank, target_rank])[first_indices]
        )
        root_indices = _find_local_components(
            len(nodes), *np.split(np.argsort(rank_order)[endpoints], 2)
        )
        yield pa.record_batch(
            {"node": nodes[rank_order], "root": nodes[rank_order][root_indices]}
        )


def _contract_edges(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, then drop self-loops and duplicate edges."""
    for endpoint in ("source", "target"):
        edges = edges.join(root_mapping.toDF(endpoint, f"{endpoint}_root"), endpoint)
    remaining_edges = edges.filter("source_root <> target_root")
    root_columns = "source_root, target_root"
    return project(
        remaining_edges,
        source=f"least({root_columns})",
        target=f"greatest({root_columns})",
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (smallest node id) and `component_size`.

    `edges` must have two bigint columns. Each iteration contracts the components found locally by each task and
    keeps only the edges between different roots. Nodes are ranked by a differently salted hash in each iteration,
    so even a long chain shrinks by a constant factor per iteration.
    """
    with workspace(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.toDF("source", "target"))
        root_mappings = []
        for step in count():
            ranked = add_columns(
                edges,
                source_rank=f"xxhash64({step}, source)",
                target_rank=f"xxhash64({step}, target)",
            )
            candidates = ranked.mapInArrow(_propose_roots, "node bigint, root bigint")
            root_mappings.append(
                checkpoint(
                    aggregate(
                        candidates,
                        ["node"],
                        root=f"min_by(root, xxhash64({step}, root))",
                    )
                )
            )
            edges = checkpoint(_contract_edges(edges, root_mappings[-1]))
            if edges.isEmpty():
                break

        roots = root_mappings.pop()
        for root_mapping in reversed(root_mappings):
            resolved = root_mapping.join(
                roots.toDF("root", "final_root"), "root", "left"
            )
            roots = checkpoint(
                project(resolved, "node", root="coalesce(final_root, root)")
            )
        components = aggregate(
            roots, ["root"], component="min(node)", component_size="count(*)"
        )
        return materialize(lookup_join(roots, components, "root").drop("root"))
