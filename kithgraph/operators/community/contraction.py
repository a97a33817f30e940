"""Initialize communities around centers and contract each community into a single vertex.

A vertex that belongs to no community is called *free*. The operators here and in ``offers`` share two tables:

``links``
    ``(*keys, src, dst, forward, backward, bundle, outer_degree)`` with ``src <= dst``. Edge rows between free vertices
    are never merged, because community growth evaluates each row separately. ``forward`` and ``backward`` count those
    unit-weight rows by direction, and ``bundle`` is the weight of the pair's single aggregated row, or 0. One endpoint
    may be an *outer* vertex, which the search has not visited and which has no state; ``outer_degree`` is then its
    original degree.
``states``
    ``(*keys, id, community_id, in_community, collapsed, inside_edges, degree)``: each vertex's target community, with
    the number of original vertices, the internal edge weight and the weighted degree that it contributes.

``keys`` are the columns that identify independent searches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.frames import aggregate, explode_structs_sql, union_by_name
from kithgraph.runtime.scratch import StoredTable, materialize, store
from kithgraph.runtime.sieves import Sieve
from kithgraph.runtime.skew import HotKeys, max_rows_per_key, tile_side, tiled_join

# Upper bound on the rows that a join can match to one contracted vertex: its links or its members.
_ROWS_PER_VERTEX = "greatest(degree, collapsed)"
MAX_ROWS_PER_VERTEX = f"coalesce(max({_ROWS_PER_VERTEX}), 0)"
# The community that a vertex is assigned to, or null if it stays free.
TARGET_COMMUNITY = "if(in_community, community_id, NULL) AS to"

_EDGE_ROWS = explode_structs_sql(
    [
        {"src": "src", "dst": "dst", "weight": "1L", "copies": "forward"},
        {"src": "dst", "dst": "src", "weight": "1L", "copies": "backward"},
        {"src": "src", "dst": "dst", "weight": "bundle", "copies": "least(bundle, 1)"},
    ]
)

_LINK_METRICS = ("forward", "backward", "bundle", "outer_degree")
_LINK_COLUMNS = (
    *PAIR_COLUMNS,
    *_LINK_METRICS,
    "0L AS collapsed",
    "0L AS inside_edges",
    "0L AS degree",
)
_IS_BUNDLE_ONLY = "bundle > 0L AND forward + backward = 0L AND src <> dst"
# The weight subtracted from each endpoint's degree once a link's endpoints are remapped to ``a`` and ``b``.
_CONSUMED_WEIGHT = "CASE WHEN free THEN greatest(bundle - 1L, 0L) WHEN a = b THEN forward + backward + bundle ELSE 0L END"


@dataclass(frozen=True)
class ContractedGraph:
    """A graph in which a single vertex can represent an entire community.

    Attributes:
        stored: The links, with each vertex's metrics on its ``src = dst`` row. Keeping both in one table allows
            contracting them in a single shuffle.
        outer_hubs: The hubs of the original graph, which can have many links in this graph even as outer vertices.
    """

    stored: StoredTable
    keys: tuple[str, ...] = ()
    outer_hubs: HotKeys = HotKeys()

    @cached_property
    def hubs(self) -> HotKeys:
        """The vertices with too many links or members for one task. Computing them requires a table scan."""
        hot_vertices = find_hot_vertices(
            self.vertices, self.stored.totals["largest"], self.stored.rows, self.keys
        )
        return self.outer_hubs.union(hot_vertices)

    @property
    def table(self) -> DataFrame:
        """The combined link and vertex rows."""
        return self.stored.frame

    @property
    def vertices(self) -> DataFrame:
        """The vertices as ``(*keys, id, collapsed, inside_edges, degree, in_community)``.

        An outer vertex has a row only if its degree has decreased: ``collapsed`` is 0 and ``degree`` is the delta.
        """
        metrics = (
            "collapsed",
            "inside_edges",
            "degree",
            "inside_edges > 0 AS in_community",
        )
        # Computing the id instead of aliasing src or dst lets Spark reuse one exchange for the joins on both endpoints.
        return self.table.filter("src = dst").selectExpr(
            *self.keys, "least(src, dst) AS id", *metrics
        )

    @property
    def links(self) -> DataFrame:
        """The links, with the schema described in the module docstring."""
        return self.table.filter("forward + backward + bundle > 0").drop(
            "collapsed", "inside_edges", "degree"
        )


def explode_edge_rows(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode links into directed rows ``(*keys, src, dst, weight, copies)``, where ``copies`` counts identical rows."""
    return links.selectExpr(*keys, _EDGE_ROWS).filter("copies > 0")


def compute_center_offers(
    graph: Graph, centers: DataFrame, run_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, *run_columns, id, offer)`` for the centers and the vertices that receive an offer from them.

    A center offers its id as a community label along each edge whose endpoints have a common neighbor; a self-loop
    makes a vertex its own neighbor. If both endpoints are centers, both are offered the smaller id. ``offer`` is the
    smallest label a vertex received, or null for a center that received none.
    """
    keys = [*graph.by, *run_columns]
    if run_columns:
        shared_edges = _find_triangle_edges(
            graph, materialize(centers.select(*graph.by, "id").distinct())
        )
        triangle_edges = _replicate_per_run(
            graph, shared_edges.distinct(), centers, run_columns
        )
    else:
        triangle_edges = _find_triangle_edges(graph, centers.select(*keys, "id"))
    candidates = union_by_name(
        triangle_edges.selectExpr(*keys, "dst AS id", "src"),
        centers.selectExpr(*keys, "id", "id AS center"),
    )
    return aggregate(
        candidates,
        [*keys, "id"],
        offer="if(min(src) IS NULL, NULL, least(min(src), min(center)))",
    )


def _find_triangle_edges(graph: Graph, centers: DataFrame) -> DataFrame:
    """Return ``(*by, src, dst)``, possibly with duplicates, for each edge of a center ``src`` whose endpoints share a neighbor.

    Two edges of a center form a triangle if their other endpoints are adjacent. The closing edge is looked up from its
    lower-degree endpoint, which avoids scanning the edges of a hub adjacent to a center.
    """
    by = graph.by
    self_loops = graph.vertices.filter("has_loop").selectExpr(*by, "id", "has_loop")
    with_loop_flags = graph.with_ends(
        graph.at_vertices(centers).selectExpr(*by, "id AS src", "nbr AS dst"),
        self_loops,
        "left",
    )
    center_edges = materialize(
        with_loop_flags.selectExpr(
            *by, *PAIR_COLUMNS, "src_has_loop OR dst_has_loop AS looped"
        )
    )
    closed_by_loop = center_edges.filter("looped").drop("looped")
    neighbor_lists = graph.hubs.join(
        center_edges.withColumnRenamed("dst", "id"),
        graph.upward_lists,
        [*by, "id"],
        "src",
    )
    triangles = neighbor_lists.selectExpr(
        *by, "src", "id", "explode(above) AS dst"
    ).join(center_edges, [*by, *PAIR_COLUMNS], "left_semi")
    return closed_by_loop.union(
        triangles.selectExpr(*by, "src", "explode(array(id, dst))")
    )


def _replicate_per_run(
    graph: Graph,
    center_edges: DataFrame,
    centers: DataFrame,
    run_columns: Sequence[str],
) -> DataFrame:
    """Replicate each center's edges to every run containing that center, tiling the join where both sides are skewed."""
    by = graph.by
    run_centers = centers.selectExpr(
        *by, *run_columns, "id AS via", f"xxhash64({', '.join(run_columns)}) AS src"
    )
    hot_centers = HotKeys.counted(centers, [*by, "id"], capacity=tile_side(graph.spark))
    edges_by_center = center_edges.withColumnRenamed("src", "via")
    replicated = tiled_join(
        run_centers,
        edges_by_center,
        [*by, "via"],
        hot_centers,
        graph.adjacency.tiles,
        graph.pair_count,
    )
    return replicated.selectExpr(*by, *run_columns, "via AS src", "dst")


def build_initial_states(vertices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build states from original vertices that have ``degree`` and ``offer`` columns."""
    return vertices.selectExpr(
        *keys,
        "id",
        "coalesce(offer, id) AS community_id",
        "offer IS NOT NULL AS in_community",
        "1L AS collapsed",
        "0L AS inside_edges",
        "degree",
    )


def initialize_communities(graph: Graph, centers: DataFrame) -> DataFrame:
    """Return the initial states of all vertices.

    Offers are made once and are not propagated. A center that receives no offer stays free, even if other vertices
    are labeled with its id.
    """
    return build_initial_states(
        graph.vertices.join(
            compute_center_offers(graph, centers), [*graph.by, "id"], "left"
        ),
        graph.by,
    )


def get_original_links(graph: Graph) -> DataFrame:
    """Return all links of an uncontracted graph, for use with states that cover every vertex."""
    return graph.pairs.selectExpr(
        *graph.by,
        *PAIR_COLUMNS,
        "forward",
        "backward",
        "0L AS bundle",
        "bigint(NULL) AS outer_degree",
    )


def contract_graph(
    links: DataFrame | None,
    states: DataFrame,
    hubs: HotKeys,
    keys: Sequence[str] = (),
    labeled_links: DataFrame | None = None,
    changing_vertices: Sieve | DataFrame | None = None,
    broadcast_states: bool = False,
) -> ContractedGraph:
    """Merge the vertices that share a ``community_id`` and store the contracted graph.

    Rows between free vertices stay separate, each with its weight reset to 1. Other rows are summed into a bundle if
    their endpoints map to different ids, count as internal if both endpoints are in the same community, and are dropped
    if they connect a free center to a vertex labeled with its id. A contracted vertex is in a community only if it has
    internal weight; otherwise it is free, regardless of its members.

    A state may have a ``copies`` column if it represents that many equivalent vertices. It acts as a single vertex
    while free, but the weight its links subtract from their other endpoints, and its contribution to a community, are
    multiplied by ``copies``.

    ``labeled_links`` are additional links whose endpoint communities, or nulls, are already in ``src_to`` and ``dst_to``.
    If there are no duplicate pairs, pass the result of :func:`find_changing_vertices` as ``changing_vertices`` to avoid
    shuffling unaffected links. Set ``broadcast_states`` if the states are small enough for a broadcast join.
    """
    mergeable_links = unchanged_links = None
    if isinstance(changing_vertices, Sieve):
        links, mergeable_links, unchanged_links = _split_links_by_filter(
            links, changing_vertices, keys
        )
    elif changing_vertices:
        links, unchanged_links = _split_links_by_lookup(links, changing_vertices, keys)
    copies, src_copies, dst_copies = (
        f"coalesce({prefix}copies, 1L)" if "copies" in states.columns else "1L"
        for prefix in ("", "src_", "dst_")
    )
    assignments = states.filter(f"in_community OR {copies} > 1L").selectExpr(
        *keys, "id", TARGET_COMMUNITY, f"{copies} AS copies"
    )
    multiplier = (
        f"if(src_to IS NULL, 1L, {src_copies}) * if(dst_to IS NULL, 1L, {dst_copies})"
    )
    if broadcast_states:
        hubs = HotKeys()
        assignments = broadcast(assignments)
    joined_links = links and hubs.join_ends(links, assignments, keys, "left")
    remapped_links = union_by_name(
        *filter(None, (joined_links, labeled_links))
    ).selectExpr(
        *keys,
        *(
            f"{name} * {multiplier} AS {name}"
            for name in ("forward", "backward", "bundle")
        ),
        "outer_degree",
        f"{src_copies} AS src_copies",
        f"{dst_copies} AS dst_copies",
        "least(coalesce(src_to, src), coalesce(dst_to, dst)) AS a",
        "greatest(coalesce(src_to, src), coalesce(dst_to, dst)) AS b",
        "src_to IS NULL AND dst_to IS NULL AS free",
        "src_to = dst_to AS within",
    )
    # Only a bundle reset to weight 1 between distinct vertices needs extra rows (sides 1 and 2) to update their degrees.
    side_expr = (
        "explode(if(free AND bundle > 1L AND a <> b, array(0, 1, 2), array(0))) AS side"
    )
    link_contributions = remapped_links.selectExpr(
        "*", f"{_CONSUMED_WEIGHT} AS spent", side_expr
    ).selectExpr(
        *keys,
        "if(side = 2, b, a) AS src",
        "if(side = 1, a, b) AS dst",
        "if(side = 0 AND free, forward, 0L) AS forward",
        "if(side = 0 AND free, backward, 0L) AS backward",
        "if(side = 0, if(free, 0L, forward + backward) + bundle - spent, 0L) AS bundle",
        "if(a <> b AND side = 0, outer_degree, NULL) AS outer_degree",
        "0L AS collapsed",
        "if(within, spent, 0L) AS inside_edges",
        "-spent * if(a = b, 2L, CASE side WHEN 1 THEN dst_copies WHEN 2 THEN src_copies ELSE 0L END) AS degree",
    )
    scaled_metrics = (
        f"{name} * if(in_community, {copies}, 1L)"
        for name in ("collapsed", "inside_edges", "degree")
    )
    vertex_contributions = states.selectExpr(
        *keys,
        "community_id",
        "community_id",
        "0L",
        "0L",
        "0L",
        "bigint(NULL)",
        *scaled_metrics,
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in (*_LINK_METRICS, "collapsed", "inside_edges", "degree")
    }
    contributions = (
        link_contributions.union(vertex_contributions).union(mergeable_links)
        if mergeable_links
        else link_contributions.union(vertex_contributions)
    )
    aggregated = aggregate(
        contributions,
        [*keys, *PAIR_COLUMNS],
        **sum_exprs | {"outer_degree": "max(outer_degree)"},
    )
    contracted = aggregated.union(unchanged_links) if changing_vertices else aggregated
    stored = store(
        contracted, largest=MAX_ROWS_PER_VERTEX, vertices="count_if(src = dst)"
    )
    return ContractedGraph(stored, tuple(keys))


def find_changing_vertices(
    states: DataFrame,
    num_states: int,
    keys: Sequence[str] = (),
    broadcast_states: bool = False,
) -> Sieve | DataFrame:
    """Build a membership filter of the vertices that contraction affects, sized for about ``num_states`` states.

    Entries are ``(*keys, id, true)`` for vertices that move or are free, and ``(*keys, id, false)`` for those that grow.
    With ``broadcast_states``, return both kinds as a DataFrame of distinct ``(*keys, id)`` instead.
    """
    entries_expr = explode_structs_sql(
        [{"id": "id", "loose": "true"}, {"id": "community_id", "loose": "false"}]
    )
    changes = states.filter("id <> community_id OR NOT in_community").selectExpr(
        *keys, entries_expr
    )
    return (
        changes.drop("loose").coalesce(1).distinct()
        if broadcast_states
        else Sieve.of(changes, 2 * num_states)
    )


def _split_links_by_lookup(
    links: DataFrame, changing_vertices: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split links into those that may change and those that cannot. The latter use the contracted table's schema."""
    flagged = HotKeys().join_ends(
        links,
        broadcast(changing_vertices.selectExpr("*", "true AS changes")),
        keys,
        "left",
    )
    is_unchanged = f"{_IS_BUNDLE_ONLY} AND src_changes IS NULL AND dst_changes IS NULL"
    return flagged.filter(f"NOT ({is_unchanged})").select(
        *links.columns
    ), flagged.filter(is_unchanged).selectExpr(*keys, *_LINK_COLUMNS)


def _split_links_by_filter(
    links: DataFrame, changing_vertices: Sieve, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split links into those that need their endpoint states, those that other links may merge into, and the rest.

    The last two are bundles incident to a community that keeps its id, and use the contracted table's schema.
    """
    flagged = changing_vertices.mark(
        links,
        **{f"{endpoint}_loose": [*keys, endpoint, "true"] for endpoint in PAIR_COLUMNS},
    )
    is_stable = f"{_IS_BUNDLE_ONLY} AND NOT (src_loose OR dst_loose)"
    stable_links = changing_vertices.mark(
        flagged.filter(is_stable),
        **{
            f"{endpoint}_grows": [*keys, endpoint, "false"] for endpoint in PAIR_COLUMNS
        },
    )
    output_columns = *keys, *_LINK_COLUMNS
    return (
        flagged.filter(f"NOT ({is_stable})").select(*links.columns),
        stable_links.filter("src_grows OR dst_grows").selectExpr(*output_columns),
        stable_links.filter("NOT (src_grows OR dst_grows)").selectExpr(*output_columns),
    )


def find_hot_vertices(
    vertices: DataFrame, max_vertex_rows: int, total_rows: int, keys: Sequence[str] = ()
) -> HotKeys:
    """Return the vertices with too many links or members for one task, in a contracted graph of ``total_rows`` rows."""
    return HotKeys.from_sizes(
        vertices,
        _ROWS_PER_VERTEX,
        max_rows_per_key(vertices.sparkSession, total_rows),
        max_vertex_rows,
        keys,
    )
