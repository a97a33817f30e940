"""Incremental graph updates from an edge change feed ``(change_id, src, dst, change_kind, changed_at)``.

Valid changes are resolved last-write-wins per unordered pair, by ``changed_at`` and then ``change_id``. The result
therefore does not depend on arrival order or redelivery.
"""

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import ENDPOINTS_NOT_NULL, ORDERED_PAIR, PAIR_COLUMNS
from kithgraph.operators.graph.edges import BOTH_DIRECTIONS, explode_endpoints
from kithgraph.operators.graph.triangles import CORNERS, list_triangles_with_edges
from kithgraph.runtime.frames import aggregate

IS_VALID_CHANGE = f"coalesce({ENDPOINTS_NOT_NULL} AND changed_at IS NOT NULL AND change_kind IN ('add', 'remove'), false)"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per pair as ``(src, dst, present, changed_at, change_id)``, with ``src <= dst``."""
    valid_changes = changes.filter(IS_VALID_CHANGE).selectExpr(
        *ORDERED_PAIR, "changed_at", "change_id", "change_kind = 'add' AS present"
    )
    latest_changes = aggregate(
        valid_changes,
        PAIR_COLUMNS,
        winner="max(struct(changed_at, change_id, present))",
    )
    return latest_changes.select(
        *PAIR_COLUMNS, "winner.present", "winner.changed_at", "winner.change_id"
    )


def filter_effective_changes(
    latest_changes: DataFrame, stored_state: DataFrame
) -> DataFrame:
    """Keep the ``latest_changes`` that are newer than their pair's ``stored_state``, and add a ``shift`` column.

    ``shift`` is 1 if the pair is added, -1 if it is removed, and 0 if only its change metadata is updated.
    """
    previous = stored_state.selectExpr(
        *PAIR_COLUMNS,
        "present AS was_present",
        "changed_at AS since",
        "change_id AS since_id",
    )
    newer_changes = latest_changes.join(previous, list(PAIR_COLUMNS), "left").filter(
        "since IS NULL OR changed_at > since OR (changed_at = since AND change_id > since_id)"
    )
    return newer_changes.selectExpr(
        *latest_changes.columns,
        "int(present) - int(coalesce(was_present, false)) AS shift",
    )


def compute_degree_deltas(changed_pairs: DataFrame) -> DataFrame:
    """Return ``(id, shift)``: the degree delta for each endpoint of ``changed_pairs``."""
    return aggregate(
        explode_endpoints(changed_pairs, "shift"), ["id"], shift="sum(shift)"
    )


def compute_triangle_deltas(old_arcs: DataFrame, changed_pairs: DataFrame) -> DataFrame:
    """Return ``(id, shift)``: the triangle count delta caused by ``changed_pairs``, for vertices where it is nonzero.

    ``old_arcs`` must contain ``(id, nbr)`` for at least the previous edges at the changed endpoints. Only triangles
    with a changed edge are evaluated, each once. A triangle with both an added and a removed edge exists neither
    before nor after the update.
    """
    toggled_pairs = changed_pairs.filter("shift <> 0").select(*PAIR_COLUMNS, "shift")
    toggled_arcs = toggled_pairs.selectExpr(BOTH_DIRECTIONS, "shift")
    unchanged_arcs = old_arcs.join(toggled_arcs, ["id", "nbr"], "left_anti").selectExpr(
        "id", "nbr", "0 AS shift"
    )
    corner_deltas = list_triangles_with_edges(
        unchanged_arcs.union(toggled_arcs), toggled_pairs, "shift"
    ).selectExpr(
        f"explode(array({', '.join(CORNERS)})) AS id",
        "int(sides[0] >= 0) - int(sides[2] <= 0) AS shift",
    )
    return aggregate(corner_deltas, ["id"], shift="sum(shift)").filter("shift <> 0")
