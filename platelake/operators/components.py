"""Connected components for graphs of any size and diameter.

The graph is contracted until no edges remain. Each iteration partitions the edges by node and
finds the local components of each partition. Components that share a node become neighbours in the
next, smaller graph. Each component is labelled by its node with the lowest hash, which shrinks any
graph by a constant factor per iteration (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Even long chains therefore take a logarithmic number of iterations.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from platelake.runtime import materialize

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given undirected edges (`node`, `neighbour`).

    Nodes must be non-null numbers or strings. Each component is labelled by one of its nodes;
    which one is unspecified.
    """
    mappings = []
    for seed in itertools.count():
        contracted = materialize(_contract_edges(edges, seed))
        mappings.append(contracted.select("node", "component"))
        edges = contracted.selectExpr(
            "component AS node", "explode(touching) AS neighbour"
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        parent_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = mapping.join(parent_labels, "component", "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node, its `component` and its other local components (at most one per task)."""
    node_type = edges.schema["node"].dataType.simpleString()
    symmetric_edges = edges.distinct().selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    # Rebalancing keeps partitions at the advisory size and splits a high-degree node's edges
    # across tasks. Spark ignores the hint unless adaptive query execution is enabled.
    is_adaptive = (
        edges.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    partitioned = symmetric_edges.hint(
        "rebalance" if is_adaptive else "repartition", "node"
    )
    ranked = partitioned.selectExpr(
        "*",
        f"xxhash64(node, {seed}) AS node_rank",
        f"xxhash64(neighbour, {seed}) AS neighbour_rank",
    )
    roots = ranked.mapInArrow(
        _merge_partition, f"node {node_type}, root {node_type}, home boolean"
    )
    node_roots = roots.groupBy("node").agg(
        expr("min(root) FILTER (WHERE home) AS component"),
        collect_set("root").alias("roots"),
    )
    return node_roots.selectExpr(
        "node", "component", "array_remove(roots, component) AS touching"
    )


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each node's component `root` in one partition; `home` flags nodes assigned to it."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    encoded = pa.concat_arrays(
        edges["node"].chunks + edges["neighbour"].chunks
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    ranks = np.empty(len(encoded.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["node_rank"], edges["neighbour_rank"]])
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[codes], 2)

    nodes = encoded.dictionary.take(rank_order)
    is_local = np.zeros(len(nodes), bool)
    is_local[src] = True
    roots = nodes.take(_min_reachable_nodes(len(nodes), src, dst))
    yield pa.record_batch({"node": nodes, "root": roots, "home": is_local})


def _min_reachable_nodes(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest reachable node for each node from 0 to `num_nodes` - 1."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return parent
