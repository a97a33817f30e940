"""Hill climbing on a graph: each vertex points to its highest-scoring neighbor, and walkers follow the pointers."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import vertex_score_key_sql
from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.scratch import StoredTable, materialize, store
from kithgraph.runtime.skew import HotKeys, salted_join_across_runs
from kithgraph.settings import require_count

_STEPS_PER_CHECKPOINT = 6


def build_ascent_pointers(
    graph: Graph, scores: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return ``(*by, id, next_id)`` for every vertex, or only for the distinct ``(*by, id)`` or ``(id)`` in ``among``.

    A vertex points to its highest-scoring neighbor if that neighbor's score exceeds its own. A neighbor with an equal
    score is eligible only via an incoming edge, so pointers may form cycles. Ties are broken by the smallest id, and
    a vertex with no eligible neighbor points to itself.
    """
    keys = [*graph.by, "id"]
    selected_scores = (
        scores if among is None else scores.join(among, among.columns, "left_semi")
    )
    arcs = graph.at_vertices(
        selected_scores.selectExpr(*keys, f"{vertex_score_key_sql()} AS own_level")
    )
    # Rounding is expensive, so apply it to the smaller input: all vertices, or the arcs of the selected subset.
    if among is None:
        arcs = graph.from_neighbors(
            scores.selectExpr(*keys, f"{vertex_score_key_sql()} AS level"), arcs
        )
    else:
        arcs = graph.from_neighbors(scores.select(*keys, "score"), arcs).selectExpr(
            "*", f"{vertex_score_key_sql()} AS level"
        )
    is_eligible = "level > own_level OR (level = own_level AND incoming > 0)"
    return aggregate(
        arcs,
        keys,
        next_id=f"coalesce(min(if({is_eligible}, struct(-level, nbr), NULL)).nbr, id)",
    )


def walk_seeds(
    pointers: DataFrame, seeds: DataFrame, max_steps: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(step, ..., id, walkers)`` for every occupied vertex at each step from 0 to ``max_steps``.

    ``seeds`` are distinct vertices that start with one walker each. Any additional columns identify independent walks.
    """
    positions = _iter_walker_positions(pointers, seeds, max_steps, by)
    return union_by_name(
        *(
            walkers.selectExpr(f"{step} AS step", "*")
            for step, walkers in enumerate(positions)
        )
    )


def find_walk_ends(
    pointers: DataFrame, seeds: DataFrame, max_steps: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(..., id, walkers)`` for the vertices reached from the seeds after ``max_steps`` steps."""
    *_, final_positions = _iter_walker_positions(pointers, seeds, max_steps, by)
    return final_positions


def find_centers(
    pointers: DataFrame, seeds: DataFrame, max_steps: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(..., id, walkers, is_peak)``. Every walk endpoint is a center, even if it is not a local maximum."""
    centers = find_walk_ends(pointers, seeds, max_steps, by)
    with_pointers = salted_join_across_runs(
        centers, pointers, [*by, "id"], _get_run_columns(seeds, by)
    )
    return with_pointers.selectExpr(*centers.columns, "next_id = id AS is_peak")


def _get_run_columns(seeds: DataFrame, by: Sequence[str]) -> list[str]:
    return [name for name in seeds.columns if name not in (*by, "id")]


def _iter_walker_positions(
    pointers: DataFrame, seeds: DataFrame, max_steps: int, by: Sequence[str]
) -> Iterator[DataFrame]:
    require_count("max_steps", max_steps)
    walk_keys = [name for name in seeds.columns if name != "id"]
    walkers = seeds.selectExpr(*walk_keys, "id", "1L AS walkers")
    yield walkers
    for step in range(1, max_steps + 1):
        with_pointers = salted_join_across_runs(
            walkers, pointers, [*by, "id"], _get_run_columns(seeds, by)
        )
        next_positions = with_pointers.selectExpr(
            *walk_keys, "next_id AS id", "walkers"
        )
        walkers = aggregate(next_positions, [*walk_keys, "id"], walkers="sum(walkers)")
        if step % _STEPS_PER_CHECKPOINT == 0:
            walkers = materialize(walkers)
        yield walkers


def find_ascent_basins(pointers: DataFrame) -> DataFrame:
    """Follow the pointers from every vertex to its terminal cycle and return ``(id, peak_id, moves, cycle_length)``.

    Every walk ends in a cycle, usually a single peak. ``peak_id`` is the cycle's smallest id and ``moves`` is the
    distance to the cycle. Pointer jumping quadruples the jump length in each pass, so the number of passes is
    logarithmic in the length of the longest walk.
    """
    return _follow_to_cycles(pointers, materialize(_find_cycles(pointers)))


def follow_to_roots(pointers: DataFrame) -> DataFrame:
    """Return ``(id, root_id, moves)`` for a forest of materialized ``(id, next_id)`` pointers. Roots have a null ``next_id``."""
    roots = pointers.filter("next_id IS NULL").selectExpr(
        "id", "id AS peak_id", "1 AS cycle_length"
    )
    return _follow_to_cycles(pointers, roots).selectExpr(
        "id", "peak_id AS root_id", "moves"
    )


def _follow_to_cycles(pointers: DataFrame, cycles: DataFrame) -> DataFrame:
    initial_jumps = pointers.join(cycles, "id", "left").selectExpr(
        "id",
        "if(peak_id IS NULL, next_id, id) AS target",
        "int(peak_id IS NULL) AS moves",
        "peak_id",
        "cycle_length",
    )
    jumps = store(initial_jumps, walking="count_if(peak_id IS NULL)")
    while jumps.totals["walking"]:
        merge_exprs = (
            "far.target",
            "moves + far.moves AS moves",
            "far.peak_id",
            "far.cycle_length",
        )
        jumps = _quadruple_jumps(
            jumps, merge_exprs, walking="count_if(peak_id IS NULL)"
        )
    return jumps.frame.select("id", "peak_id", "moves", "cycle_length")


def _find_cycles(pointers: DataFrame) -> DataFrame:
    """Return ``(id, peak_id, cycle_length)`` for the vertices on cycles.

    Each jump tracks its target and the smallest id along its path. Once the set of targets stops shrinking, it is
    exactly the set of cycle vertices. A cycle's label has converged once the smallest id is the same at both ends of
    each of its pointers.
    """
    jumps = store(
        pointers.selectExpr(
            "id", "next_id AS target", "least(id, next_id) AS lowest", "next_id"
        )
    )
    while True:
        jumps = _quadruple_jumps(
            jumps, ("far.target", "least(lowest, far.lowest) AS lowest", "next_id")
        )
        targets = materialize(
            jumps.frame.join(jumps.frame.selectExpr("target AS id").distinct(), "id")
        )
        propagated_labels = targets.selectExpr("next_id AS id", "lowest").distinct()
        if targets.join(propagated_labels, ["id", "lowest"], "left_anti").isEmpty():
            break
    cycle_vertices = targets.selectExpr("id", "lowest AS peak_id")
    cycle_lengths = aggregate(cycle_vertices, ["peak_id"], cycle_length="int(count(1))")
    return HotKeys.counted(cycle_vertices, ["peak_id"], jumps.rows).join(
        cycle_vertices, cycle_lengths, ["peak_id"], "id"
    )


def _quadruple_jumps(
    jumps: StoredTable, merge_exprs: Sequence[str], **totals: str
) -> StoredTable:
    """Compose four jumps into one. ``merge_exprs`` combine a vertex's jump with ``far``, the jump from its ``target``."""
    next_jumps = jumps.frame.selectExpr("id AS target", "struct(*) AS far")
    composed = jumps.frame
    for _ in range(3):
        hot_targets = HotKeys.counted(composed, ["target"], jumps.rows)
        composed = hot_targets.join(composed, next_jumps, ["target"], "id").selectExpr(
            "id", *merge_exprs
        )
    extended_jumps = store(composed, **totals)
    jumps.release()
    return extended_jumps
