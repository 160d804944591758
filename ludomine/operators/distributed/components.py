"""Connected components of several graphs at once, by randomised contraction.

Each step maps every node to a representative, the node with the smallest hash among itself and its neighbours,
and relabels the edges (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
This removes a constant fraction of the nodes for any topology, including long chains. Once a graph
has at most `MAX_LOCAL_EDGES` edges, it is solved in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomine.operators.distributed.batches import to_record_batch, column_to_vector
from ludomine.operators.distributed.tiles import map_groups
from ludomine.runtime import prepare_lookup_table, materialise, materialise_with_metrics

MAX_LOCAL_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`graph`, `node`, `component`) for edges (`graph`, `a`, `b`); a component's id is its smallest node."""
    (edges, (n_edges,)), node_mappings = (
        materialise_with_metrics(edges, F.count("*")),
        [],
    )
    while (
        n_edges > MAX_LOCAL_EDGES
        and edges.groupBy("graph").count().agg(F.max("count")).first()[0]
        > MAX_LOCAL_EDGES
    ):
        node_mappings.append(
            materialise(_choose_representatives(edges, step=len(node_mappings)))
        )
        edges, (n_edges,) = materialise_with_metrics(
            _contract_edges(edges, node_mappings[-1]), F.count("*")
        )

    components_df = map_groups(
        edges,
        ["graph"],
        _solve_components_locally,
        "graph int, node bigint, component bigint",
    )
    if not node_mappings:
        return components_df
    for mapping_df in reversed(node_mappings):
        components_df = materialise(
            mapping_df.join(
                components_df.withColumnRenamed("node", "name"),
                ["graph", "name"],
                "left",
            ).select(
                "graph", "node", F.coalesce("component", "name").alias("component")
            )
        )
    min_nodes_df = components_df.groupBy("graph", "component").agg(
        F.min("node").alias("smallest")
    )
    relabelled_df = components_df.join(
        prepare_lookup_table(min_nodes_df), ["graph", "component"]
    )
    return relabelled_df.select("graph", "node", F.col("smallest").alias("component"))


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's union-find root after adding the edges (a, b); a root is its set's smallest index."""
    roots = roots.copy()
    while True:
        a, b = roots[a], roots[b]
        roots_differ = a != b
        if not roots_differ.any():
            return roots
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    endpoints = F.array("a", "b")
    candidates_df = edges.withColumn("node", F.explode(endpoints)).select(
        "graph", "node", F.explode(endpoints).alias("option")
    )
    priority = F.xxhash64(F.lit(step), "option")
    return candidates_df.groupBy("graph", "node").agg(
        F.min_by("option", priority).alias("name")
    )


def _contract_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(
            names.withColumnsRenamed({"node": endpoint, "name": f"new_{endpoint}"}),
            ["graph", endpoint],
        )
    relabelled_df = edges.select(
        "graph",
        F.least("new_a", "new_b").alias("a"),
        F.greatest("new_a", "new_b").alias("b"),
    )
    return relabelled_df.filter(F.col("a") != F.col("b")).distinct()


def _solve_components_locally(edges: pa.Table) -> Iterator[pa.RecordBatch]:
    nodes, endpoint_indices = np.unique(
        np.concatenate([column_to_vector(edges, "a"), column_to_vector(edges, "b")]),
        return_inverse=True,
    )
    roots = union_edges(np.arange(len(nodes)), *endpoint_indices.reshape(2, -1))
    yield to_record_batch(
        graph=np.full(len(nodes), edges["graph"][0].as_py()),
        node=nodes,
        component=nodes[roots],
    )
