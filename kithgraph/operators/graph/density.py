"""Dense subgraph operators: k-core decomposition and the 4-truss."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.graph.components import find_connected_components
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.graph.triangles import SIDES, SORTED_CORNERS, list_triangles
from kithgraph.runtime.buckets import Bucketed
from kithgraph.runtime.frames import aggregate, explode_structs_sql, union_by_name
from kithgraph.runtime.scratch import StoredTable, store

_OLD_PER_FRESH_LOSS = 20
_OLD_LOSSES_PER_PAIR = 0.01

_HAS_NEWS = "core < told"
_FALL = explode_structs_sql(
    [{"level": "core", "holders": "1L"}, {"level": "told", "holders": "-1L"}]
)
_UPDATED = "map_zip_with(below, news, (level, old, change) -> coalesce(old, 0L) + coalesce(change, 0L))"
# The largest h <= ``core`` such that h neighbors have a bound >= h. Neighbors not counted in ``below`` always qualify.
_H_INDEX = """aggregate(sort_array(map_entries(below)), struct(0L AS h, neighbors AS rest),
    (seen, entry) -> struct(greatest(seen.h, least(entry.key, seen.rest)) AS h, seen.rest - entry.value AS rest),
    seen -> greatest(seen.h, least(core, seen.rest)))"""


def compute_core_numbers(graph: Graph) -> DataFrame:
    """Return ``(id, core)``: the largest k such that the vertex is in a subgraph where all have at least k neighbors.

    Each vertex's upper bound starts at its neighbor count and is lowered to the h-index of its neighbors' bounds until
    convergence. A vertex keeps a histogram of the neighbor bounds below its own, so only decreases are sent along the
    arcs. A decrease cannot affect a vertex whose bound is above the sender's previous bound, and no bound drops below 1,
    so such vertices have converged. Whenever they make up half of the remaining vertices, they and their arcs are
    pruned from later passes.
    """

    def is_active_sql(ceiling: int) -> str:
        return f"({_HAS_NEWS} OR core BETWEEN 2 AND {ceiling})"

    arcs, converged, ceiling = graph.by_vertex, [], graph.max_degree + 1
    initial_exprs = f"{ceiling}L AS told", "CAST(map() AS map<bigint, bigint>) AS below"
    bounds = store(
        graph.vertices.selectExpr(
            "id", "neighbors", "neighbors AS core", *initial_exprs
        )
    )
    while bounds.rows:
        metrics = {
            "ceiling": f"max(if({_HAS_NEWS}, told, 0))",
            "open": f"count_if({is_active_sql(ceiling)})",
        }
        previous = bounds
        bounds = store(_sweep(arcs, bounds.frame), **metrics)
        previous.release()
        if not bounds.totals["ceiling"]:
            break
        active_count = bounds.totals["open"]
        if bounds.totals["ceiling"] < ceiling:
            ceiling = bounds.totals["ceiling"]
            active_count = bounds.frame.filter(is_active_sql(ceiling)).count()
        if 2 * active_count <= bounds.rows:
            converged.append(bounds.frame.filter(f"NOT {is_active_sql(ceiling)}"))
            bounds = store(bounds.frame.filter(is_active_sql(ceiling)))
            arcs = _filter_induced_arcs(graph, arcs, bounds.frame.select("id"))
    return union_by_name(bounds.frame, *converged).selectExpr("id", "int(core) AS core")


def _sweep(arcs: Bucketed, bounds: DataFrame) -> DataFrame:
    """Run one message-passing step: send each decreased bound to the vertex's neighbors and recompute their bounds.

    ``told`` is the last bound a vertex sent. ``below`` maps each bound lower than the vertex's own to the number of
    neighbors that have it. Messages are summed per bound before being collected, so a hub receives a histogram instead
    of one row per arc.
    """

    def filter_below_core_sql(histogram: str) -> str:
        return (
            f"map_filter({histogram}, (level, holders) -> level < core AND holders > 0)"
        )

    sender_arcs = arcs.at(
        bounds.filter(_HAS_NEWS).select("id", "core", "told"), few=False
    ).filter("id <> nbr")
    messages = sender_arcs.selectExpr("nbr AS id", "nbr_degree", _FALL).filter(
        "level < nbr_degree"
    )
    deltas = aggregate(messages, ["id", "level"], holders="sum(holders)")
    delta_histograms = aggregate(
        deltas, ["id"], news="map_from_entries(collect_list(struct(level, holders)))"
    )
    updated = bounds.withColumn("told", col("core")).join(
        delta_histograms, "id", "left"
    )
    for name, sql in (
        ("below", filter_below_core_sql(_UPDATED)),
        ("core", _H_INDEX),
        ("below", filter_below_core_sql("below")),
    ):
        updated = updated.withColumn(name, expr(f"if(news IS NULL, {name}, {sql})"))
    return updated.drop("news")


def _filter_induced_arcs(graph: Graph, arcs: Bucketed, vertices: DataFrame) -> Bucketed:
    """Keep the arcs that have both endpoints in ``vertices``."""
    induced_arcs = store(
        graph.from_neighbors(
            vertices, arcs.at(vertices, few=False).select("id", "nbr", "nbr_degree")
        )
    )
    bucketed_arcs = Bucketed.of(
        induced_arcs.frame, ["id"], induced_arcs.rows, graph.hubs, "nbr"
    )
    induced_arcs.release()
    return bucketed_arcs


def find_triangle_truss(graph: Graph) -> DataFrame:
    """Return ``(src, dst, support, group_id)`` for the pairs of the 4-truss, labeled by connected component.

    In the 4-truss every pair is in at least two triangles of the truss. Each pair stores only its support (triangle
    count) and the XOR of its triangles' third corners. When the support is 1 the XOR equals that corner, so the triangle
    can be subtracted from its other edges without storing or recounting triangles. Each pass looks up only the pairs
    that just lost a triangle, and writes only decrements. Old decrements are compacted into the support counts once
    enough have accumulated.
    """

    def compute_decrements(pairs: DataFrame) -> DataFrame:
        removed_triangles = (
            pairs.filter("support = 1").selectExpr(*SORTED_CORNERS).distinct()
        )
        return removed_triangles.selectExpr(
            SIDES, "1L AS lost", "true AS fresh"
        ).withColumnRenamed("via", "lost_via")

    def sum_decrements(decrements: DataFrame) -> StoredTable:
        summed = aggregate(
            decrements,
            PAIR_COLUMNS,
            lost="sum(lost)",
            lost_via="bit_xor(lost_via)",
            fresh="count(fresh) > 0",
        )
        return store(summed, fresh="count_if(fresh)")

    def apply_decrements(joined: DataFrame) -> DataFrame:
        return joined.selectExpr(
            *PAIR_COLUMNS,
            "support - coalesce(lost, 0) AS support",
            "via ^ coalesce(lost_via, 0) AS via",
        )

    def get_remaining_pairs(decrements: DataFrame) -> DataFrame:
        return apply_decrements(
            support_counts.rows.join(decrements, list(PAIR_COLUMNS), "left")
        ).filter("support > 0")

    initial_support = aggregate(
        list_triangles(graph).selectExpr(SIDES),
        PAIR_COLUMNS,
        support="count(1)",
        via="bit_xor(via)",
    )
    support_counts = Bucketed.of(initial_support, PAIR_COLUMNS, graph.pair_count)
    decrements = sum_decrements(compute_decrements(support_counts.rows))
    while fresh_count := decrements.totals["fresh"]:
        pending = decrements.frame
        if decrements.rows - fresh_count > max(
            _OLD_PER_FRESH_LOSS * fresh_count, _OLD_LOSSES_PER_PAIR * graph.pair_count
        ):
            support_counts = Bucketed.of(
                get_remaining_pairs(pending.filter("NOT fresh")),
                PAIR_COLUMNS,
                graph.pair_count,
            )
            pending = pending.filter("fresh")
        new_decrements = compute_decrements(
            apply_decrements(support_counts.at(pending.filter("fresh")))
        )
        previous, decrements = decrements, sum_decrements(
            union_by_name(pending.drop("fresh"), new_decrements)
        )
        previous.release()
    truss = Graph.from_links(get_remaining_pairs(decrements.frame).drop("via"))
    components = find_connected_components(truss).selectExpr(
        "id AS src", "component_id AS group_id"
    )
    return truss.hubs.join(truss.pairs, components, ["src"], "dst").select(
        *PAIR_COLUMNS, "support", "group_id"
    )
