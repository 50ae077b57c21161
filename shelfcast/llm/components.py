"""Connected components using union-find within tasks and graph contraction across tasks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfcast.llm.joins import attach
from shelfcast.sources.workspace import materialize

EDGES_PER_TASK = 500_000
_FOREST_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, _level: int = 0
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by a member node.

    Each task runs union-find on bounded chunks of edges. Trees from different tasks that share a node are
    connected by their roots, and the contracted graph is solved recursively. Roots are chosen by a hash
    seeded with the recursion level, so even a long chain shrinks by a constant factor.
    """
    edges = materialize(edges.where(F.col("a") != F.col("b")))
    n_tasks = math.ceil(edges.count() / links_per_task)

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(*(batch[endpoint].to_numpy().tolist() for endpoint in "ab"))
        )
        for chunk in batched(pairs, links_per_task):
            roots = _union_find(chunk, _level)
            yield pa.record_batch({"node": list(roots), "root": list(roots.values())})

    if n_tasks <= 1:
        return materialize(
            edges.coalesce(1)
            .mapInArrow(build_forests, _FOREST_SCHEMA)
            .toDF("node", "component")
        )

    # Co-locate each node's edges in one partition, but salt high-degree nodes to avoid skew.
    symmetric_edges = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
    high_degree_nodes = materialize(
        symmetric_edges.groupBy("a").count().where(F.col("count") > links_per_task)
    )
    salted_edges = attach(symmetric_edges, high_degree_nodes, "a", "count", ["b"])
    salted_edges = salted_edges.repartition(
        3 * n_tasks,
        "a",
        F.pmod(F.hash("b"), F.ceil(2 * F.col("count") / links_per_task)),
    )
    forests = (
        salted_edges.select("a", "b")
        .sortWithinPartitions("a")
        .mapInArrow(build_forests, _FOREST_SCHEMA)
    )
    forests = materialize(
        forests.withColumn("parent", F.min("root").over(Window.partitionBy("node")))
    )

    root_edges = forests.selectExpr("root AS a", "parent AS b").distinct()
    root_components = connected_components(
        root_edges, links_per_task, _level + 1
    ).withColumnRenamed("node", "parent")
    nodes = (
        forests.where(F.col("root") == F.col("parent"))
        .select("node", "parent")
        .distinct()
    )
    parents = materialize(
        nodes.groupBy("parent").count().join(root_components, "parent", "left")
    )
    labelled_nodes = attach(nodes, parents, "parent", "count", ["node"])
    return materialize(
        labelled_nodes.select(
            "node", F.coalesce("component", "parent").alias("component")
        )
    )


def _union_find(edges: Iterable[tuple[int, int]], seed: int) -> dict[int, int]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        parent = parents.setdefault(node, node)
        while parent != node:
            parents[node] = parents[parent]
            node, parent = parent, parents[parent]
        return node

    def priority(node: int) -> int:
        return xxh3_64_intdigest(node.to_bytes(8, signed=True), seed)

    for edge in edges:
        root, other_root = sorted(map(find, edge), key=priority)
        parents[other_root] = root
    return {node: find(node) for node in parents}
