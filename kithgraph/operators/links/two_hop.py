"""Score vertex pairs by the weighted two-hop paths between them.

These operators return every scored pair, so their output is inherently quadratic in a hub's degree; they distribute
that work over many tasks. ``recommend`` and ``census`` query the same scores without enumerating every pair.
"""

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.graph.adjacency import Adjacency
from kithgraph.operators.graph.edges import explode_endpoints
from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.frames import aggregate, prefix_columns, union_by_name
from kithgraph.runtime.scratch import materialize, store, store_bucketed
from kithgraph.runtime.skew import look_up, estimate_partitions, tile_side


def two_hop_paths(graph: Graph, via_adjacency: Adjacency | None = None) -> DataFrame:
    """Return ``(*by, src, dst, via, kind, weight)``, with ``src < dst``, for each term of each score.

    A ``path`` passes through a third vertex, and its weight is the product of its two link weights. The other two kinds
    are described in :func:`compute_direct_link_terms`. ``via_adjacency`` restricts the paths to those via its vertices.
    """
    wedges = (via_adjacency or graph.adjacency).wedges("weight")
    paths = wedges.selectExpr(
        *graph.by,
        *PAIR_COLUMNS,
        "via",
        "'path' AS kind",
        "src_weight * dst_weight AS weight",
    )
    return paths.union(compute_direct_link_terms(graph))


def compute_direct_link_terms(graph: Graph) -> DataFrame:
    """Return the score terms contributed by a pair's direct link; only the smaller id, ``src``, can trigger them.

    ``loop``: ``src`` has a self-loop, which can be traversed in two directions before the link.
    ``direct``: ``src`` is the centre of a star, so no two-hop path starts there and its links keep their own weight.
    """
    by = graph.by
    leaves = graph.vertices.filter("neighbors = 1").select(*by, "id")
    leaf_counts = aggregate(
        graph.from_neighbors(leaves, graph.adjacency.arcs),
        [*by, "id"],
        neighbors="count(1)",
    )
    star_centers = leaf_counts.join(
        graph.vertices.filter("NOT has_loop"), [*by, "id", "neighbors"], "left_semi"
    )
    self_loops = graph.pairs.filter("src = dst").selectExpr(
        *by, "src", "weight AS loop"
    )
    eligible_sources = union_by_name(
        self_loops, star_centers.selectExpr(*by, "id AS src")
    )
    return graph.hubs.join(
        graph.pairs.filter("src <> dst"), eligible_sources, [*by, "src"], "dst"
    ).selectExpr(
        *by,
        *PAIR_COLUMNS,
        "if(loop IS NULL, dst, src) AS via",
        "if(loop IS NULL, 'direct', 'loop') AS kind",
        "if(loop IS NULL, weight, 2 * loop * weight) AS weight",
    )


def compute_link_scores(
    graph: Graph, via_adjacency: Adjacency | None = None
) -> DataFrame:
    """Return ``(*by, src, dst, score)``, the sum of each pair's terms. Pairs that are already linked are included.

    The partition count is based on the number of terms. Unless there are hubs, pairs are partitioned by ``src``,
    which greatly reduces their shuffle and storage size.
    """
    adjacency = via_adjacency or graph.adjacency
    keys = [*graph.by, *PAIR_COLUMNS]
    partition_keys = (
        keys[:-1] if graph.adjacency.largest <= tile_side(graph.spark) else keys
    )
    num_partitions = estimate_partitions(
        graph.spark, adjacency.sizes.totals["squares"] / 2
    )
    terms = (
        two_hop_paths(graph, via_adjacency)
        .select(*keys, "weight")
        .repartition(num_partitions, *partition_keys)
    )
    return aggregate(terms, keys, score="sum(weight)")


def find_scored_vertices(graph: Graph) -> DataFrame:
    """Return ``(*by, id)`` for the endpoints of all scored pairs, derived from the links without enumerating pairs."""
    intermediates = graph.vertices.filter("neighbors > 1").select(*graph.by, "id")
    path_endpoints = graph.from_neighbors(intermediates, graph.adjacency.arcs).select(
        *graph.by, "id"
    )
    return path_endpoints.unionByName(
        explode_endpoints(compute_direct_link_terms(graph), *graph.by)
    ).distinct()


def split_arcs_by_hubs(graph: Graph, hubs: DataFrame) -> tuple[Adjacency, Adjacency]:
    """Split the arcs into those of the vertices ``(*by, id)`` in ``hubs`` and those of all other vertices."""
    keys = [*graph.by, "id"]
    flagged_arcs = graph.hubs.join(
        graph.adjacency.arcs,
        hubs.selectExpr(*keys, "true AS at_hub"),
        keys,
        "nbr",
        "left",
    )
    arcs = materialize(flagged_arcs.select(*keys, "nbr", "weight", "at_hub"))
    hub_arcs, non_hub_arcs = (
        arcs.filter(condition).drop("at_hub")
        for condition in ("at_hub", "at_hub IS NULL")
    )
    return Adjacency.from_arcs(hub_arcs, graph.by), Adjacency.from_arcs(
        non_hub_arcs, graph.by
    )


def compute_neighborhood_scores(
    graph: Graph, vertex_values: DataFrame | None = None
) -> DataFrame:
    """Return the standard link prediction scores and the weighted ``path_score`` for pairs with a common neighbour.

    The columns are ``src, dst, linked, common, jaccard, adamic_adar, resource_allocation, degree_product`` and
    ``path_score``, plus ``src_x`` and ``dst_x`` for each numeric column ``x`` in ``vertex_values``. Self-loops are
    ignored. Degrees and values are joined onto the arcs first, so the pairs are shuffled only once.
    """
    degrees = graph.vertices.select("id", "neighbors")
    vertex_attrs = (
        degrees if vertex_values is None else degrees.join(vertex_values, "id", "left")
    )
    value_columns = [
        name for name in vertex_attrs.columns if name not in degrees.columns
    ]
    arcs = graph.from_neighbors(
        vertex_attrs,
        graph.at_vertices(degrees.toDF("id", "crowd"), graph.adjacency.arcs),
    )
    wedges = Adjacency(arcs, graph.adjacency.sizes).wedges(
        "weight", "neighbors", "crowd", *value_columns
    )
    terms = union_by_name(
        wedges.selectExpr("*", "src_weight * dst_weight AS path"),
        graph.pairs.selectExpr(*PAIR_COLUMNS, "true AS link"),
    )
    scores = aggregate(
        terms.repartition(
            estimate_partitions(graph.spark, graph.adjacency.sizes.totals["squares"]),
            *PAIR_COLUMNS,
        ),
        PAIR_COLUMNS,
        linked="count(link) > 0",
        common="count(src_crowd)",
        jaccard="count(src_crowd) / (max(src_neighbors + dst_neighbors) - count(src_crowd))",
        adamic_adar="sum(1 / ln(src_crowd))",
        resource_allocation="sum(1 / src_crowd)",
        degree_product="max(src_neighbors * dst_neighbors)",
        path_score="sum(path)",
        **{
            f"{end}_{name}": f"max({end}_{name})"
            for name in value_columns
            for end in PAIR_COLUMNS
        },
    )
    return scores.filter("common > 0")


def compute_three_hop_scores(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Count and score the paths of exactly two and exactly three hops for each distinct ``(src, dst)`` in ``pairs``.

    Returns ``(src, dst, two_hop_count, two_hop_score, three_hop_count, three_hop_score)``, with zeros where there is
    no path. Each pair is expanded by one hop from its lower-degree endpoint, which reduces the problem to two-hop
    queries. For pairs not adjacent to a hub, these are answered by intersecting two short adjacency lists.
    """
    adjacency = graph.adjacency
    hub_size = tile_side(graph.spark)
    if adjacency.largest <= hub_size:
        path_counts = _count_paths_from_lists(adjacency, pairs)
    else:
        at_hubs, at_non_hubs = split_arcs_by_hubs(
            graph, graph.vertices.filter(f"neighbors > {hub_size}")
        )
        near_hub_vertices = at_hubs.arcs.selectExpr(
            "explode(array(id, nbr)) AS id", "true AS near"
        ).distinct()
        endpoint_flags = graph.with_ends(
            pairs.select(*PAIR_COLUMNS), near_hub_vertices, "left"
        )
        flagged_pairs = materialize(
            endpoint_flags.selectExpr(
                *PAIR_COLUMNS, "coalesce(src_near, dst_near, false) AS near"
            )
        )
        near_hub_pairs, other_pairs = (
            flagged_pairs.filter(condition).drop("near")
            for condition in ("near", "NOT near")
        )
        path_counts = union_by_name(
            _count_paths_near_hubs(graph, near_hub_pairs),
            _count_paths_from_lists(at_non_hubs, other_pairs),
        )
    return aggregate(
        union_by_name(path_counts, pairs.select(*PAIR_COLUMNS)),
        PAIR_COLUMNS,
        two_hop_count="sum(if(step IS NULL AND paths > 0, paths, 0))",
        two_hop_score="sum(if(step IS NULL AND paths > 0, total, 0))",
        three_hop_count="sum(if(step IS NOT NULL AND paths > 0, paths, 0))",
        three_hop_score="sum(if(step IS NOT NULL AND paths > 0, step * total, 0))",
    )


def _count_paths_from_lists(adjacency: Adjacency, pairs: DataFrame) -> DataFrame:
    """Return ``(src, dst, step, paths, total)``: the two-hop paths that follow each first hop, of weight ``step``.

    A null ``step`` marks the two-hop paths of the pair itself. Adjacency lists are stored once, bucketed by vertex,
    and only the target's list is shuffled with each first hop.
    """
    num_buckets = estimate_partitions(
        pairs.sparkSession, 4 * adjacency.sizes.totals["arcs"]
    )
    arcs = adjacency.arcs.select("id", "nbr", "weight").repartition(num_buckets, "id")
    grouped_arcs = aggregate(arcs, ["id"], ends="collect_list(struct(nbr, weight))")
    neighbor_arrays = grouped_arcs.selectExpr(
        "id", "ends.nbr AS nbrs", "ends.weight AS weights"
    )
    adjacency_lists = store_bucketed(neighbor_arrays, ["id"], num_buckets).hint(
        "shuffle_hash"
    )

    pairs_with_lists = (
        pairs.select(*PAIR_COLUMNS)
        .join(prefix_columns(adjacency_lists, "src"), "src")
        .join(prefix_columns(adjacency_lists, "dst"), "dst")
    )
    src_struct, dst_struct = (
        f"struct({end} AS id, {end}_nbrs AS nbrs, {end}_weights AS weights)"
        for end in PAIR_COLUMNS
    )
    is_forward = "size(src_nbrs) <= size(dst_nbrs)"
    oriented_pairs = pairs_with_lists.selectExpr(
        *PAIR_COLUMNS,
        f"if({is_forward}, {src_struct}, {dst_struct}) AS start",
        f"if({is_forward}, {dst_struct}, {src_struct}) AS goal",
    )
    # The last array element is the start vertex itself. It has no weight and represents taking no first hop.
    first_hops = oriented_pairs.selectExpr(
        "*", "posexplode(concat(start.nbrs, array(start.id))) AS (place, id)"
    )
    queries = first_hops.filter("id <> goal.id OR id = start.id").selectExpr(
        *PAIR_COLUMNS,
        "id",
        "start.id = src AS forward",
        "get(start.weights, place) AS step",
        "goal.nbrs AS goal_nbrs",
        "goal.weights AS goal_weights",
    )
    common_neighbors_sql = "explode(array_intersect(nbrs, goal_nbrs)) AS via"
    paths = (
        queries.join(adjacency_lists, "id")
        .selectExpr("*", common_neighbors_sql)
        .filter("via <> if(forward, src, dst)")
    )
    weight_exprs = (
        f"{prefix}weights[array_position({prefix}nbrs, via) - 1]"
        for prefix in ("", "goal_")
    )
    return paths.selectExpr(
        *PAIR_COLUMNS, "step", "1L AS paths", f"{' * '.join(weight_exprs)} AS total"
    )


def _count_paths_near_hubs(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Like :func:`_count_paths_from_lists`, but for neighbour sets of any size.

    Two-hop queries are deduplicated, so each is evaluated once regardless of how many pairs need it. Walks that
    backtrack through the start vertex are then subtracted.
    """
    adjacency = graph.adjacency
    links = graph.pairs.selectExpr(*PAIR_COLUMNS, "weight AS direct")
    pairs_with_degrees = graph.with_ends(
        pairs.join(links, list(PAIR_COLUMNS), "left"),
        graph.vertices.select("id", "neighbors"),
    )
    oriented_pairs = pairs_with_degrees.selectExpr(
        "struct(src, dst) AS pair",
        "direct",
        "if(src_neighbors <= dst_neighbors, src, dst) AS id",
        "if(src_neighbors <= dst_neighbors, dst, src) AS goal",
    )
    first_hops = graph.at_vertices(oriented_pairs, adjacency.arcs).filter("nbr <> goal")
    subqueries = first_hops.selectExpr(
        "pair",
        "least(nbr, goal) AS src",
        "greatest(nbr, goal) AS dst",
        "weight AS step",
        "direct",
    )
    queries = materialize(
        union_by_name(
            subqueries, pairs.selectExpr("struct(src, dst) AS pair", *PAIR_COLUMNS)
        )
    )

    common_neighbors = adjacency.common_neighbors(
        queries.select(*PAIR_COLUMNS).distinct(), "weight"
    )
    walk_totals = store(
        aggregate(
            common_neighbors,
            PAIR_COLUMNS,
            walks="count(1)",
            total="sum(src_weight * dst_weight)",
        )
    )
    return look_up(queries, walk_totals, PAIR_COLUMNS, "pair", "left").selectExpr(
        "pair.*",
        "step",
        "walks - int(direct IS NOT NULL) AS paths",
        "total - coalesce(step * direct, 0) AS total",
    )
