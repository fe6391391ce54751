"""Connected components by iterative graph contraction.

Each task runs union-find on its partition's edges and labels every local component with a randomly
chosen member node. Local components that share a node across partitions become the edges of a
smaller graph. A component contained in one partition is resolved immediately. The rest shrink by a
constant factor per iteration on average, so the iteration count is logarithmic in component size
and independent of diameter (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). The number of tasks scales with the remaining edges, so the last iteration resolves the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stowage.operators.joins import null_safe_join, lookup_join
from stowage.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# Maximum number of Arrow batches of edges a task processes at once, which bounds its memory use.
_MAX_BUFFERED_BATCHES = 500


def connected_components(
    edges: DataFrame, near: Sequence[str] = (), edges_per_task: int = 500_000
) -> DataFrame:
    """Return each `node` of the undirected edges (`a`, `b`) with its `component` id.

    Nodes are BIGINT, and a component's id is one of its nodes. `near` lists columns of `edges` in
    which connected edges tend to have equal values. They are only a partitioning hint to co-locate
    such edges; a heavily skewed value is still split across partitions.
    """
    levels = []
    while True:
        edges = materialize(edges.select(*near, "a", "b"))
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        symmetric_edges = edges.selectExpr(*near, "stack(2, a, b, b, a) AS (a, b)")
        if num_partitions > 1:
            symmetric_edges = symmetric_edges.repartitionByRange(
                num_partitions, *near, "a", "b"
            )
        local_components = materialize(
            symmetric_edges.coalesce(num_partitions)
            .sortWithinPartitions(*near, "a")
            .select("a", "b")
            .mapInArrow(
                partial(_find_local_components, len(levels)),
                "node BIGINT, piece BIGINT",
            )
        )
        node_labels = local_components.groupBy("node").agg(
            F.min("piece").alias("component"),
            expr("min(piece) != max(piece) AS is_shared"),
        )
        levels.append(node_labels.select("node", "component"))
        shared_nodes = node_labels.filter("is_shared")
        if shared_nodes.isEmpty():
            break
        cross_edges = null_safe_join(local_components, shared_nodes, ["node"]).filter(
            "piece != component"
        )
        edges = cross_edges.selectExpr("piece AS a", "component AS b").distinct()
        near = ()

    components = levels.pop()
    for level in reversed(levels):
        contracted = components.selectExpr(
            "node AS component", "component AS merged_into"
        )
        components = lookup_join(level, contracted, ["component"], "left").selectExpr(
            "node", "nvl(merged_into, component) AS component"
        )
    return components


def union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Add `pairs` to the union-find forest `roots` and return each node's smallest connected node."""
    while True:
        pairs = roots[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        if not len(pairs):
            return roots
        np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]


def _find_local_components(seed: int, batches: Batches) -> Batches:
    """Label each node in a partition's edges with its local component id (`piece`)."""
    edge_arrays = (np.column_stack([batch["a"], batch["b"]]) for batch in batches)
    while chunk := list(islice(edge_arrays, _MAX_BUFFERED_BATCHES)):
        nodes, pairs = np.unique(np.concatenate(chunk), return_inverse=True)
        hashes = (nodes.astype(np.uint64) + np.uint64(seed)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        permutation = np.argsort(hashes)
        nodes = nodes[permutation]
        pairs = np.argsort(permutation)[pairs].reshape(-1, 2)
        roots = union_pairs(np.arange(len(nodes)), pairs)
        yield from pa.table({"node": nodes, "piece": nodes[roots]}).to_batches(1 << 16)
