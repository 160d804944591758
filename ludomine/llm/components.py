"""Join-based connected components for nodes of any orderable type.

Edges always point from the larger node to the smaller, and a node's parent is the smallest node it points to. Each
iteration redirects a node's parent edge to its grandparent (pointer jumping) and moves its other edges to the parents
of their endpoints (after Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). The
edge count never grows, paths halve per iteration, and each component converges to a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomine.llm.storage import checkpoint, materialise_lookup
from ludomine.runtime import materialise_with_metrics


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) rows for edges (`a`, `b`), where `root` is the smallest node in the component.

    Roots have no row of their own. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    edges = checkpoint(
        edges.filter(F.col("a") != F.col("b"))
        .select(*_orient_edge("a", "b"))
        .distinct()
    )
    while True:
        edges, (n_moved,) = materialise_with_metrics(_step(edges), F.count_if("moved"))
        if not n_moved:
            return edges.select("node", "root")


def _step(edges: DataFrame) -> DataFrame:
    parents = materialise_lookup(edges.groupBy("node").agg(F.min("root").alias("root")))
    edges = edges.join(parents.toDF("node", "of_node"), "node").join(
        parents.toDF("root", "of_root"), "root", "left"
    )
    is_parent_edge = F.col("root") == F.col("of_node")
    endpoints = _orient_edge(
        F.when(is_parent_edge, F.col("node")).otherwise(F.col("of_node")),
        F.coalesce("of_root", "root"),
    )
    moved = ~is_parent_edge | F.col("of_root").isNotNull()
    updated_edges = edges.select(*endpoints, moved.alias("moved")).filter(
        F.col("node") != F.col("root")
    )
    return updated_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))


def _orient_edge(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    return F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
