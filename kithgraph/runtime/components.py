"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Node IDs may have any orderable type. Best suited to many small, nearly star-shaped components, which converge quickly.
"""

from dataclasses import replace
from itertools import cycle

from pyspark.sql import DataFrame

from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import StoredTable, store
from kithgraph.runtime.skew import look_up, estimate_partitions


def find_component_roots(edges_df: DataFrame) -> StoredTable:
    """Store ``(node, root)`` for the endpoints of ``(src, dst)`` edges. The root is the component's smallest node.

    The result has no rows for the roots themselves.
    """
    edges = store(
        edges_df.filter("src != dst").selectExpr(
            "greatest(src, dst) AS node", "least(src, dst) AS root"
        )
    )
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while edges.rows and unchanged_steps < 2:
        updated_df = aggregate(
            next(steps)(edges), ["node", "root"], moved="bool_or(moved)"
        )
        next_edges = store(
            updated_df.coalesce(estimate_partitions(edges_df.sparkSession, edges.rows)),
            moves="count_if(moved)",
        )
        edges.release()
        edges = replace(next_edges, frame=next_edges.frame.drop("moved"))
        unchanged_steps = 0 if edges.totals["moves"] else unchanged_steps + 1
    return edges


def _small_star(edges: StoredTable) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined_df = look_up(
        edges.frame, _find_min_neighbors(edges, "node"), ["node"], "root"
    )
    return joined_df.selectExpr(
        "if(root = smallest, node, root) AS node",
        "smallest AS root",
        "root != smallest AS moved",
    )


def _large_star(edges: StoredTable) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    joined_df = look_up(
        edges.frame, _find_min_neighbors(edges, "root"), ["root"], "node", "left"
    )
    return joined_df.selectExpr(
        "node", "coalesce(smallest, root) AS root", "smallest IS NOT NULL AS moved"
    )


def _find_min_neighbors(edges: StoredTable, key_col: str) -> StoredTable:
    """Lazily compute minimum neighbors as ``(key_col, smallest)``, using the edge count as an upper bound on rows."""
    return replace(
        edges,
        frame=aggregate(edges.frame, ["node"], smallest="min(root)").toDF(
            key_col, "smallest"
        ),
    )
