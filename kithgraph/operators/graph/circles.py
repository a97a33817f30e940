"""Circles: the connected components of each vertex's ego network, excluding the vertex itself."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.graph.triangles import SIDES, list_triangles
from kithgraph.runtime.components import find_component_roots
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import store
from kithgraph.runtime.skew import look_up, estimate_partitions


def find_neighbor_circles(graph: Graph) -> DataFrame:
    """Return ``(id, neighbor_id, circle_id, circle_size)`` for every vertex and each neighbor other than itself.

    ``circle_id`` is the circle's smallest member id. Each triangle connects two neighbors of each of its corners, so
    the circles of all vertices are the components of a single graph whose nodes are arcs. A non-hub vertex is processed
    in one task, after one shuffle. A hub's neighborhood is never collected into a single task.
    """
    triangles = store(list_triangles(graph))
    ego_edges = triangles.frame.selectExpr(SIDES).selectExpr("via AS id", *PAIR_COLUMNS)
    arcs = graph.adjacency.arcs.select("id", "nbr")
    num_partitions = estimate_partitions(
        graph.spark, 3 * triangles.rows + 2 * graph.pair_count
    )
    hubs = graph.adjacency.tiles.shards
    if hubs is None:
        return _find_circles_per_partition(arcs, ego_edges, num_partitions)
    non_hub_circles = _find_circles_per_partition(
        arcs.join(hubs, "id", "left_anti"),
        ego_edges.join(hubs, "id", "left_anti"),
        num_partitions,
    )
    return non_hub_circles.union(
        _find_hub_circles(
            arcs.join(hubs, "id", "left_semi"), ego_edges.join(hubs, "id", "left_semi")
        )
    )


def _find_circles_per_partition(
    arcs: DataFrame, ego_edges: DataFrame, num_partitions: int
) -> DataFrame:
    """Co-partition arcs and ego-network edges by vertex and find circles locally. Arcs are encoded as self-loops."""

    def compute_circles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        ego, src, dst = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        codes = (
            pa.array(np.concatenate([ego, src, dst]))
            .dictionary_encode()
            .indices.to_numpy()
            .reshape(3, -1)
        )
        arc_keys = (codes[0].astype(np.int64) << 32) | codes[1:]
        # Index the nodes in neighbor id order, so that a circle's lowest index is its smallest member.
        nodes = np.flatnonzero(src == dst)
        nodes = nodes[np.argsort(src[nodes])]
        u, v = (
            pc.index_in(
                pa.array(arc_keys[:, src != dst].ravel()), pa.array(arc_keys[0, nodes])
            )
            .to_numpy()
            .reshape(2, -1)
        )
        root = np.arange(len(nodes))
        while len(u):
            np.minimum.at(root, np.maximum(u, v), np.minimum(u, v))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            unmerged = root[u] != root[v]
            u, v = root[u[unmerged]], root[v[unmerged]]
        columns = ego[nodes], src[nodes], src[nodes][root], np.bincount(root)[root]
        order = np.lexsort((root, ego[nodes]))
        yield pa.record_batch(
            [column[order] for column in columns],
            ["id", "neighbor_id", "circle_id", "circle_size"],
        )

    partitioned = (
        arcs.selectExpr("id", "nbr AS src", "nbr AS dst")
        .unionByName(ego_edges)
        .repartition(num_partitions, "id")
    )
    id_type = partitioned.schema["id"].dataType.simpleString()
    return partitioned.mapInArrow(
        compute_circles,
        f"id {id_type}, neighbor_id {id_type}, circle_id {id_type}, circle_size bigint",
    )


def _find_hub_circles(arcs: DataFrame, ego_edges: DataFrame) -> DataFrame:
    """Find circles with distributed connected components, which scales to any number of neighbors per vertex."""
    arc_links = ego_edges.selectExpr(
        "struct(id, src AS nbr) AS src", "struct(id, dst AS nbr) AS dst"
    )
    non_roots = find_component_roots(arc_links).frame.selectExpr(
        "node.*", "root.nbr AS circle_id"
    )
    sizes = store(
        aggregate(
            non_roots.toDF("ego", "nbr", "circle_id"),
            ["ego", "circle_id"],
            size="count(1) + 1",
        )
    )
    joined = arcs.join(non_roots, ["id", "nbr"], "left")
    labeled = joined.selectExpr(
        "id AS ego", "nbr", "coalesce(circle_id, nbr) AS circle_id"
    )
    with_sizes = look_up(labeled, sizes, ["ego", "circle_id"], "nbr", "left")
    return with_sizes.selectExpr(
        "ego AS id",
        "nbr AS neighbor_id",
        "circle_id",
        "coalesce(size, 1) AS circle_size",
    )
