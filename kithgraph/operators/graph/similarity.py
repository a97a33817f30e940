"""Jaccard similarity self-join over the neighbour sets of vertices."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal
from kithgraph.functions.pairs import ORDERED_PAIR, PAIR_COLUMNS
from kithgraph.operators.graph.adjacency import Adjacency
from kithgraph.operators.graph.edges import vertices
from kithgraph.operators.graph.model import Graph, mark_prefix_arcs
from kithgraph.runtime.frames import aggregate, prefix_columns, union_by_name
from kithgraph.runtime.scratch import materialize, store, store_bucketed
from kithgraph.runtime.skew import look_up, estimate_partitions, tile_side, tiled_join
from kithgraph.settings import require_count, require_number

# Sets up to this size are inlined in the prefix rows of members with more neighbours than this, where many sets can match.
_MAX_INLINE_MEMBERS = 32
_COMMON = "array_intersect(src_members, dst_members)"
_OVERLAP = (
    f"bigint(array_size({_COMMON})) AS common",
    "array_contains(src_members, dst) AS linked",
)


def find_similar_neighborhoods(
    graph: Graph, min_jaccard: float = 0.5, min_common: int = 3
) -> DataFrame:
    """Return ``(src, dst, common, jaccard, linked)`` for the vertex pairs that meet both thresholds.

    Two sets with this much overlap must share one of their least frequent members. Candidates are therefore joined only
    on each vertex's lowest-degree neighbours, and sharing a hub or two is never enough to become a candidate. Unlike
    MinHash banding, this prefix filter has no false negatives and no bucket skewed by a hub's neighbours.

    Before the overlap is counted, a 64-bit signature (``digest``) in which every neighbour flips one bit prunes most
    candidates: the Hamming distance of two signatures is at most the size of the sets' symmetric difference. Small sets
    that share only high-degree neighbours can produce quadratically many candidates, so they are compared within the
    join and those pairs are never shuffled.
    """
    require_number("min_jaccard", min_jaccard, above=0)
    require_count("min_common", min_common)

    def threshold_sql(common: str, union: str) -> str:
        return f"{common} >= {min_common} AND {common} / ({union}) >= {double_literal(min_jaccard)}"

    # The overlap must cover a greater fraction of the smaller set than of the larger one, so its prefix is shorter.
    prefix_conditions = {
        "as_smaller": threshold_sql("taken", "2 * neighbors - taken"),
        "as_larger": threshold_sql("taken", "neighbors"),
    }
    num_buckets = estimate_partitions(graph.spark, graph.adjacency.sizes.totals["arcs"])
    max_list_size = tile_side(graph.spark)
    neighbor_lists = _store_neighbors_by_frequency(graph, num_buckets)
    prefixes = _build_list_prefixes(neighbor_lists, prefix_conditions)
    if graph.adjacency.largest > max_list_size:
        prefixes = union_by_name(
            prefixes, _build_hub_prefixes(graph, prefix_conditions)
        )
    candidates = store(
        _candidates(prefixes, threshold_sql),
        at_hubs=f"count_if(dst_size > {max_list_size})",
    )

    unverified = candidates.frame.filter("common IS NULL").drop("common", "linked")
    non_hub_pairs = (
        unverified.filter(f"dst_size <= {max_list_size}")
        .repartition(num_buckets, "src")
        .distinct()
    )
    overlaps = [
        candidates.frame.filter("common IS NOT NULL"),
        _add_overlap_from_lists(non_hub_pairs, neighbor_lists),
    ]
    if candidates.totals["at_hubs"]:
        overlaps.append(
            _add_overlap_from_arcs(
                unverified.filter(f"dst_size > {max_list_size}").distinct(), graph
            )
        )
    similar_pairs = union_by_name(*overlaps).filter(
        threshold_sql("common", "sizes - common")
    )
    return similar_pairs.selectExpr(
        *ORDERED_PAIR, "common", "common / (sizes - common) AS jaccard", "linked"
    )


def _signature_bit_sql(vertex_column: str) -> str:
    return f"shiftleft(1L, hash({vertex_column}) & 63)"


def _store_neighbors_by_frequency(graph: Graph, num_buckets: int) -> DataFrame:
    """Store ``(id, members, rare)`` for non-hubs, bucketed by id: neighbours, rarest first, and the low-degree count."""
    arcs = graph.adjacency.arcs
    hubs = graph.adjacency.tiles.shards
    arcs = arcs if hubs is None else arcs.join(hubs, "id", "left_anti")
    arcs_with_sizes = graph.from_neighbors(
        graph.vertices.selectExpr("id", "neighbors AS size"), arcs.select("id", "nbr")
    )
    neighbor_lists = aggregate(
        arcs_with_sizes.repartition(num_buckets, "id"),
        ["id"],
        ends="sort_array(collect_list(struct(size, nbr)))",
    )
    rare_count_sql = f"size(filter(ends.size, n -> n <= {_MAX_INLINE_MEMBERS})) AS rare"
    return store_bucketed(
        neighbor_lists.selectExpr("id", "ends.nbr AS members", rare_count_sql),
        ["id"],
        num_buckets,
    )


def _build_list_prefixes(
    neighbor_lists: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Return ``(id, nbr, size, digest, members, *conditions)`` for each member ``id`` in the prefix of set ``nbr``."""
    signature_sql = f"aggregate(members, 0L, (bits, member) -> bits ^ {_signature_bit_sql('member')}) AS digest"
    neighbor_sets = neighbor_lists.selectExpr(
        "id AS nbr", "members", "rare", "size(members) AS neighbors", signature_sql
    )
    exploded = neighbor_sets.selectExpr(
        "*", "posexplode(members) AS (place, id)"
    ).selectExpr("*", "neighbors - place AS taken")
    return exploded.selectExpr(
        "id",
        "nbr",
        "bigint(neighbors) AS size",
        "digest",
        f"if(place >= rare AND neighbors <= {_MAX_INLINE_MEMBERS}, members, NULL) AS members",
        *(f"{sql} AS {name}" for name, sql in conditions.items()),
    ).filter("as_larger")


def _build_hub_prefixes(graph: Graph, conditions: Mapping[str, str]) -> DataFrame:
    """Materialize prefix rows, without ``members``, for the sets that are too large to collect into an array."""
    hub_arcs = graph.adjacency.arcs.join(
        graph.adjacency.tiles.shards, "id", "left_semi"
    )
    summaries = aggregate(
        hub_arcs,
        ["id"],
        size="count(1)",
        digest=f"bit_xor({_signature_bit_sql('nbr')})",
    )
    prefixes = graph.at_vertices(
        summaries,
        mark_prefix_arcs(graph, "1", hub_arcs, **conditions).filter("as_larger"),
    )
    return materialize(
        prefixes.selectExpr("nbr AS id", "id AS nbr", "size", "digest", *conditions)
    )


def _candidates(
    prefixes: DataFrame, threshold_sql: Callable[[str, str], str]
) -> DataFrame:
    """Return ``(src, dst, dst_size, sizes, common, linked)`` for the pairs that pass the prefix and signature filters.

    ``src`` is the smaller set. If both sets are inlined, the pair is emitted only for its least frequent common member.
    Other pairs have a null ``common`` and may be duplicated.
    """
    smaller = Adjacency.from_arcs(prefixes.filter("as_smaller"))
    larger = Adjacency.from_arcs(prefixes)
    joined = tiled_join(
        smaller.towards("src", "size", "digest", "members"),
        larger.towards("dst", "size", "digest", "members"),
        ["via"],
        smaller.tiles,
        larger.tiles,
        (smaller.sizes.totals["squares"] * larger.sizes.totals["squares"]) ** 0.5,
    )
    max_overlap_sql = "least(src_size, (src_size + dst_size - bit_count(src_digest ^ dst_digest)) div 2)"
    ordered_pairs = joined.filter(
        "src_size < dst_size OR (src_size = dst_size AND src < dst)"
    )
    filtered_pairs = ordered_pairs.filter(
        threshold_sql(max_overlap_sql, f"src_size + dst_size - {max_overlap_sql}")
    )
    candidates = filtered_pairs.filter(f"coalesce(get({_COMMON}, 0) = via, true)")
    return candidates.selectExpr(
        *PAIR_COLUMNS, "dst_size", "src_size + dst_size AS sizes", *_OVERLAP
    )


def _add_overlap_from_lists(pairs: DataFrame, neighbor_lists: DataFrame) -> DataFrame:
    """Add ``common`` and ``linked`` to pairs using their neighbour lists. Only the smaller set's list is shuffled."""
    joined = pairs
    for endpoint in PAIR_COLUMNS:
        joined = joined.join(
            prefix_columns(neighbor_lists.select("id", "members"), endpoint).hint(
                "shuffle_hash"
            ),
            endpoint,
        )
    return joined.selectExpr(*pairs.columns, *_OVERLAP)


def _add_overlap_from_arcs(pairs: DataFrame, graph: Graph) -> DataFrame:
    """Add ``common`` and ``linked`` to distinct pairs by joining arcs, which works for sets of any size."""
    arcs = materialize(
        look_up(
            graph.adjacency.arcs, store(vertices(pairs)), ["id"], "nbr", "left_semi"
        )
    )
    overlaps = aggregate(
        Adjacency.from_arcs(arcs).common_neighbors(pairs),
        pairs.columns,
        common="count(1)",
    )
    links = arcs.selectExpr("id AS src", "nbr AS dst", "true AS link")
    return overlaps.join(links, list(PAIR_COLUMNS), "left").selectExpr(
        *overlaps.columns, "link IS NOT NULL AS linked"
    )
