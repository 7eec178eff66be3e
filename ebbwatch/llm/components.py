"""Connected components by randomised star contraction.

Each step uses a hash to label every node as a centre or a satellite, then merges satellites into an adjacent centre.
This removes a constant fraction of the nodes for any graph topology, so it takes a logarithmic number of steps, each
cheaper than the last. Once few enough edges remain, a single task computes their components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.tasks import Batches, map_partitions
from ebbwatch.operators.joins import Lookup, lookup_join
from ebbwatch.runtime import materialize

MAX_LINKS_PER_TASK = 1_000_000


def find_local_roots(n_nodes: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to ``n_nodes - 1``."""
    parent = np.arange(n_nodes)
    while len(one):
        np.minimum.at(parent, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        one, other = parent[one], parent[other]
        one, other = one[one != other], other[one != other]
    return parent


def spanning_forest_edges(one: np.ndarray, other: np.ndarray) -> dict[str, np.ndarray]:
    """Return one edge from each non-root ``node`` to its component's ``root``, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([one, other]), return_inverse=True)
    roots = nodes[
        find_local_roots(len(nodes), endpoints[: len(one)], endpoints[len(one) :])
    ]
    return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


def _reduce_partition_edges(batches: Batches) -> Iterator[dict]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        yield spanning_forest_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _select_merges(edges: DataFrame, step: int) -> DataFrame:
    def is_centre(column: str):
        return F.xxhash64(F.lit(step), column) < 0

    undirected = edges.union(edges.select("root", "node"))
    return (
        undirected.filter(~is_centre("node") & is_centre("root"))
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )


def _relabel_nodes(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = Lookup(roots.toDF(column, "moved_to"), [column]).join(rows, "left")
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(
        *rows.columns
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, given an edge list with two ``long`` columns."""
    edges = materialize(edges.toDF("node", "root").distinct())
    steps = []
    while edges.count() > MAX_LINKS_PER_TASK:
        steps.append(materialize(_select_merges(edges, len(steps))))
        merged = _relabel_nodes(
            _relabel_nodes(edges, "node", steps[-1]), "root", steps[-1]
        ).filter("node != root")
        canonical = merged.select(
            F.greatest("node", "root").alias("node"),
            F.least("node", "root").alias("root"),
        )
        edges = materialize(canonical.distinct())
    roots = materialize(
        map_partitions(
            edges.coalesce(1), _reduce_partition_edges, "node long, root long"
        )
    )
    for merges in reversed(steps):
        roots = materialize(
            _relabel_nodes(merges, "root", roots).union(roots).repartition("node")
        )
    return roots


def min_value_by_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with the minimum value in its component as ``smallest``.

    ``nodes`` must be a materialized DataFrame of ``(node, value)``.
    """
    roots = find_component_roots(edges)
    members = materialize(
        roots.union(roots.select("root", "root").distinct()).join(nodes, "node")
    )
    min_values = members.groupBy("root").agg(F.min("value").alias("smallest"))
    return lookup_join(members, min_values, ["root"]).select("node", "smallest")
