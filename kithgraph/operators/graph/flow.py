"""Strongly connected components (SCCs) of a directed graph, and their bow-tie roles relative to the largest one.

Each vertex gets a random priority (the ``lot`` column), and the minimum is propagated both forward and backward.
If a vertex gets the same minimum from both directions, it is in the SCC of the vertex that priority came from. Arcs
between vertices with different minimums cannot be inside an SCC and are dropped, so each round splits the remaining
graph and few rounds are needed.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal, literal
from kithgraph.functions.pairs import ENDPOINTS_NOT_NULL, PAIR_COLUMNS
from kithgraph.operators.graph.adjacency import Adjacency
from kithgraph.operators.graph.components import resolve_components, uniform_hash_sql
from kithgraph.operators.graph.edges import BOTH_DIRECTIONS
from kithgraph.runtime.buckets import Bucketed
from kithgraph.runtime.frames import aggregate, explode_structs_sql, union_by_name
from kithgraph.runtime.scratch import (
    StoredTable,
    materialize,
    read_in_single_scan,
    store,
    tracked_tables,
)
from kithgraph.runtime.skew import HotKeys, look_up

logger = logging.getLogger(__name__)

_FORWARD_AND_REVERSE_ARCS = explode_structs_sql(
    [
        {"forward": "true", "id": "src", "nbr": "dst"},
        {"forward": "false", "id": "dst", "nbr": "src"},
    ]
)
_DIRECTION_VERTEX_KEYS = ["forward", "id"]
# The initial BFS continues only while its frontier exceeds this fraction of all visited vertices, to keep it short.
_MIN_FRONTIER_FRACTION = 0.2


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, group_id, group_size, role)`` for every endpoint of the directed edges ``(src, dst)``.

    Two vertices are in the same SCC if each reaches the other, and ``group_id`` is its smallest vertex id. The largest
    SCC is the ``core``, with ties broken by smallest id. Any other vertex is ``upstream`` if it reaches the core,
    ``downstream`` if the core reaches it, and otherwise ``other``. Duplicates and rows with a null endpoint are ignored.
    """
    arcs = materialize(
        edges.filter(ENDPOINTS_NOT_NULL).select(*PAIR_COLUMNS).distinct()
    )
    adjacency = Adjacency.from_arcs(arcs.selectExpr(BOTH_DIRECTIONS))
    membership = resolve_components([_find_scc_roots(arcs, adjacency)]).toDF(
        "id", "group_id", "group_size"
    )
    components = store(membership, core="min(struct(-group_size, group_id)).group_id")
    core_id_sql = literal(components.totals["core"])
    roles = _assign_bow_tie_roles(core_id_sql, arcs, components.frame, adjacency.hubs)
    role_sql = f"if(group_id = {core_id_sql}, 'core', coalesce(role, 'other')) AS role"
    return look_up(components.frame, roles, ["group_id"], "id", "left").selectExpr(
        *components.frame.columns, role_sql
    )


def _find_scc_roots(arcs: DataFrame, adjacency: Adjacency) -> StoredTable:
    """Store ``(id, root)`` for all vertices, with one root per SCC."""
    remaining = store(arcs.filter("src <> dst"))
    resolved = []
    while remaining.rows:
        logger.info(
            "draw %d: %d arcs may still lie in a group", len(resolved), remaining.rows
        )
        with tracked_tables(arcs.sparkSession) as temp_tables:
            bidirectional = _build_bidirectional_adjacency(remaining)
            min_priorities = _propagate_min_priority(
                bidirectional,
                _assign_random_priorities(bidirectional, salt=len(resolved)),
            )
        label_aggs = {
            "above": "max(if(forward, lot.id, NULL))",
            "below": "max(if(forward, NULL, lot.id))",
        }
        labels = materialize(aggregate(min_priorities, ["id"], **label_aggs))
        resolved.append(
            labels.filter("above = below").selectExpr("id", "above AS root")
        )
        unresolved_arcs = adjacency.hubs.join_ends(
            remaining.frame, labels.filter("above <> below")
        )
        same_label_arcs = unresolved_arcs.filter(
            "src_above = dst_above AND src_below = dst_below"
        )
        previous = remaining
        remaining = store(same_label_arcs.select(*PAIR_COLUMNS))
        previous.release()
        temp_tables.release()
    all_vertices = union_by_name(
        adjacency.sizes.frame.selectExpr("id", "bigint(NULL) AS root"), *resolved
    )
    return store(aggregate(all_vertices, ["id"], root="coalesce(max(root), id)"))


def _assign_bow_tie_roles(
    core_id_sql: str, arcs: DataFrame, components: DataFrame, hubs: HotKeys
) -> StoredTable:
    """Store ``(group_id, role)`` for the SCCs upstream or downstream of the core in the condensation graph."""
    component_arcs = hubs.join_ends(arcs, components).selectExpr(
        "src_group_id AS src", "dst_group_id AS dst"
    )
    bidirectional = _build_bidirectional_adjacency(
        store(component_arcs.filter("src <> dst").distinct())
    )
    priority_sql = (
        f"struct(if(id = {core_id_sql}, 0D, {uniform_hash_sql(0)}) AS draw, id) AS lot"
    )
    min_priorities = _propagate_min_priority(
        bidirectional,
        bidirectional.sizes.frame.select("id")
        .distinct()
        .selectExpr("id", priority_sql),
    )
    reachable = min_priorities.filter(f"lot.id = {core_id_sql} AND id <> {core_id_sql}")
    return store(
        reachable.selectExpr(
            "id AS group_id", "if(forward, 'downstream', 'upstream') AS role"
        )
    )


def _build_bidirectional_adjacency(arcs: StoredTable) -> Adjacency:
    """Combine the graph and its reverse, keyed by ``forward``, so that one loop processes both directions."""
    return Adjacency.from_arcs(
        arcs.frame.selectExpr(_FORWARD_AND_REVERSE_ARCS), ["forward"]
    )


def _assign_random_priorities(bidirectional: Adjacency, salt: int) -> DataFrame:
    """Return ``(id, lot)`` for the vertices with both incoming and outgoing arcs; no others can be on a cycle.

    High-degree vertices tend to get low values, so a giant SCC is resolved in the first round.
    """
    vertex_stats = aggregate(
        bidirectional.sizes.frame,
        ["id"],
        ways="count(1)",
        paths="double(min(neighbors)) * max(neighbors)",
    )
    priority_sql = f"struct(-ln({uniform_hash_sql(salt)}) / paths AS draw, id) AS lot"
    return vertex_stats.filter("ways = 2").selectExpr("id", priority_sql)


def _propagate_min_priority(
    bidirectional: Adjacency, priorities: DataFrame
) -> DataFrame:
    """Return ``(forward, id, lot)``: the minimum priority reaching each vertex of ``priorities`` in each direction.

    Every vertex with both incoming and outgoing arcs must have a priority. The global minimum is propagated first by
    BFS, and the vertices it expands are excluded afterwards, so a giant SCC is traversed once instead of once for each
    successively lower priority.

    Each iteration reads only the arcs of the vertices whose priority just decreased. A vertex also adopts the current
    minimum of the vertex its priority came from (pointer jumping), so chains and cycles do not take an iteration per hop.
    """
    keys = _DIRECTION_VERTEX_KEYS
    stored_priorities = store(priorities, lowest="min(lot)")
    all_vertices = stored_priorities.frame.selectExpr(
        "explode(array(true, false)) AS forward", "*"
    )
    if not stored_priorities.rows:
        return all_vertices
    pivot_id_sql = literal(stored_priorities.totals["lowest"]["id"])
    global_min_sql = f"struct({double_literal(stored_priorities.totals['lowest']['draw'])} AS draw, {pivot_id_sql} AS id)"
    arcs = Bucketed.of(
        bidirectional.arcs,
        keys,
        bidirectional.sizes.totals["arcs"],
        bidirectional.hubs,
        "nbr",
    )
    visited = _expand_initial_frontiers(
        arcs, all_vertices.filter(f"id = {pivot_id_sql}").select(*keys)
    )
    active = all_vertices.join(visited, keys, "left").filter("handed_on IS NOT true")
    initial_state = active.selectExpr(
        *keys, f"if(handed_on IS NULL, lot, {global_min_sql}) AS lot", "true AS fell"
    )
    state = store(initial_state, fallen="count(1)")
    while state.totals["fallen"]:
        changed = state.frame.filter("fell").drop("fell")
        owner_priorities = replace(
            state,
            frame=state.frame.selectExpr("forward", "id AS owner", "lot AS learnt"),
        )
        pending = state.frame.selectExpr("*", "lot.id AS owner").filter(
            f"owner <> {pivot_id_sql}"
        )
        pointer_jumps = look_up(
            pending, owner_priorities, ["forward", "owner"], "id", "left"
        )
        messages = union_by_name(
            pointer_jumps.selectExpr(
                *keys, f"coalesce(learnt, {global_min_sql}) AS lot", "owner"
            ),
            arcs.at(changed).selectExpr("forward", "nbr AS id", "lot"),
        )
        minimums = aggregate(messages, keys, lot="min(lot)", owner="max(owner)").filter(
            "owner IS NOT NULL"
        )
        previous = state
        state = store(
            minimums.selectExpr(*keys, "lot", "lot.id <> owner AS fell"),
            fallen="count_if(fell)",
        )
        previous.release()
    final_state = all_vertices.drop("lot").join(state.frame, keys, "left")
    return final_state.selectExpr(*keys, f"coalesce(lot, {global_min_sql}) AS lot")


def _expand_initial_frontiers(arcs: Bucketed, sources: DataFrame) -> DataFrame:
    """Return ``(forward, id, handed_on)`` for the first BFS frontiers from ``sources``; only the last is unexpanded."""
    keys = _DIRECTION_VERTEX_KEYS
    frontiers = [store(sources)]
    while frontiers[-1].rows > _MIN_FRONTIER_FRACTION * sum(
        frontier.rows for frontier in frontiers
    ):
        neighbors = arcs.at(frontiers[-1].frame, few=False).selectExpr(
            "forward", "nbr AS id"
        )
        visited = aggregate(
            union_by_name(
                neighbors, read_in_single_scan(frontiers).selectExpr("*", "true AS old")
            ),
            keys,
            old="max(old)",
        )
        frontiers.append(store(visited.filter("old IS NULL").drop("old")))
    expanded = read_in_single_scan(frontiers[:-1]).selectExpr("*", "true AS handed_on")
    return expanded.union(frontiers[-1].frame.selectExpr("*", "false"))
