"""Connected components of a graph of any size, using local union-find and graph contraction."""

from __future__ import annotations

from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, xxhash64

from feedgate.llm.joins import with_join_hint, pin_and_coalesce
from feedgate.storage.scratch import CheckpointedFrame

EDGES_PER_TASK = 250_000


class DisjointSets:
    """Union-find in which the smallest node of a set is its root."""

    def __init__(self) -> None:
        self.parents: dict[Any, Any] = {}

    def root(self, node: Any) -> Any:
        root = node
        while root in self.parents:
            root = self.parents[root]
        while node != root:
            self.parents[node], node = root, self.parents[node]
        return root

    def join(self, left: Any, right: Any) -> None:
        min_root, max_root = sorted([self.root(left), self.root(right)])
        if min_root != max_root:
            self.parents[max_root] = min_root


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> CheckpointedFrame:
    """Map each non-root node in `edges` (node, root) to the smallest node in its component.

    Edges are hashed on both endpoints into evenly sized groups of about `links_per_task`, and
    each group is reduced to star graphs. Each node is then attached to its smallest neighbour,
    and the edges between different trees form a smaller graph that is processed recursively.
    """
    checkpoint = pin_and_coalesce(edges)
    num_groups = max(1, -(-checkpoint.rows // links_per_task))
    grouped_edges = checkpoint.frame.withColumn(
        "group", pmod(xxhash64("node", "root"), lit(num_groups))
    )
    stars = pin_and_coalesce(
        grouped_edges.groupBy("group").applyInArrow(
            _build_star_edges, edges.schema.toNullable()
        )
    )
    if num_groups == 1:
        return stars
    trees = _compress_paths(
        pin_and_coalesce(stars.frame.groupBy("node").agg(F.min("root").alias("root")))
    )
    relabeled_edges = relabel_with_roots(
        relabel_with_roots(stars.frame, "node", trees), "root", trees
    )
    cross_edges = relabeled_edges.where(col("node") != col("root")).distinct()
    components = connected_components(cross_edges, links_per_task)
    return pin_and_coalesce(
        relabel_with_roots(trees.frame, "root", components).unionByName(
            components.frame
        )
    )


def relabel_with_roots(
    df: DataFrame, col_name: str, roots: CheckpointedFrame
) -> DataFrame:
    """Replace each node in `col_name` with its root, leaving unmatched nodes unchanged."""
    root_lookup = with_join_hint(roots.select(_node="node", _root="root"))
    joined = df.join(root_lookup, col(col_name) == col("_node"), "left")
    return joined.withColumn(col_name, coalesce("_root", col_name)).drop(
        "_node", "_root"
    )


def _compress_paths(trees: CheckpointedFrame) -> CheckpointedFrame:
    """Point every node at its root by pointer jumping; each iteration halves the tree height."""
    while True:
        relabeled = relabel_with_roots(
            trees.frame.withColumn("before", col("root")), "root", trees
        )
        updated = pin_and_coalesce(
            relabeled, moved=count_if(col("root") != col("before"))
        )
        if not updated.metrics["moved"]:
            return trees
        trees = updated.select("node", "root")


def _build_star_edges(edges: pa.Table) -> pa.Table:
    sets = DisjointSets()
    for edge in zip(edges["node"].to_pylist(), edges["root"].to_pylist(), strict=True):
        sets.join(*edge)
    stars = {"node": list(sets.parents), "root": list(map(sets.root, sets.parents))}
    return pa.table(
        {name: pa.array(nodes, edges[name].type) for name, nodes in stars.items()}
    )
