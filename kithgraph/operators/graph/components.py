"""Connected components by repeated random contraction, in a number of passes logarithmic in the graph's size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kithgraph.operators.graph.edges import normalize_pairs
from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.scratch import StoredTable, materialize, store
from kithgraph.runtime.skew import HotKeys, max_rows_per_key

_HOPS_PER_PASS = 5


def find_connected_components(graph: Graph) -> DataFrame:
    """Return ``(id, component_id, component_size)`` for every vertex; ``component_id`` is the component's smallest id.

    In each pass every vertex follows its highest-priority neighbor for a few hops, and vertices that reach the same
    root are merged. Priorities are pseudo-random, so even long chains shrink by a constant factor per pass, and
    weighted by degree, so a hub's neighbors merge into it right away.
    """
    merges = []
    while not merges or graph.pair_count:
        merges.append(_choose_roots(graph, salt=len(merges)))
        relabeled = graph.with_ends(graph.pairs, merges[-1].frame).selectExpr(
            "src_root AS src", "dst_root AS dst"
        )
        graph = Graph.from_links(normalize_pairs(relabeled).distinct())
    return resolve_components(merges)


def resolve_components(merges: Sequence[StoredTable]) -> DataFrame:
    """Compose successive ``(id, root)`` mappings into ``(id, component_id, component_size)`` for the ids in the first."""
    roots = merges[-1].frame
    capacity = max_rows_per_key(merges[0].frame.sparkSession, merges[0].rows)
    for merge in reversed(merges[:-1]):
        roots = _compose_mappings(merge.frame, roots, merge.rows)
    roots = materialize(roots) if len(merges) > 1 else roots

    component_stats = aggregate(
        roots, ["root"], component_id="min(id)", component_size="count(1)"
    )
    components = store(
        component_stats.withColumnRenamed("root", "id"),
        largest="coalesce(max(component_size), 0)",
    )
    hot_roots = HotKeys.from_sizes(
        components.frame, "component_size", capacity, components.totals["largest"]
    )
    return hot_roots.join(
        roots, components.frame.withColumnRenamed("id", "root"), ["root"], "id"
    ).drop("root")


def uniform_hash_sql(salt: int) -> str:
    """Return SQL for a pseudo-random number in (0, 1] that depends only on a vertex's ``id`` and the ``salt``."""
    return f"(pmod(xxhash64(id, {salt}), {2**52}) + 1) / {2**52}"


def _choose_roots(graph: Graph, salt: int) -> StoredTable:
    """Map every vertex to a root within a few hops, as ``(id, root)``."""
    priorities = graph.vertices.selectExpr(
        "id", f"ln({uniform_hash_sql(salt)}) / degree AS priority"
    )
    candidates = union_by_name(
        graph.from_neighbors(priorities), priorities.selectExpr("*", "id AS nbr")
    )
    roots = parents = materialize(
        aggregate(candidates, ["id"], root="max_by(nbr, priority)")
    )
    for _ in range(_HOPS_PER_PASS - 1):
        roots = _compose_mappings(roots, parents, graph.vertex_count)
    return store(roots)


def _compose_mappings(first: DataFrame, second: DataFrame, row_count: int) -> DataFrame:
    """Compose two ``(id, root)`` mappings; roots missing from ``second`` are left unchanged."""
    joined = HotKeys.counted(first, ["root"], row_count).join(
        first, second.toDF("root", "onward"), ["root"], "id", "left"
    )
    return joined.selectExpr("id", "coalesce(onward, root) AS root")
