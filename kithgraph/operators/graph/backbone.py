"""The backbone of a weighted graph: its maximum spanning forest, computed with Boruvka's algorithm."""

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import PAIR_COLUMNS, link_score_key_sql
from kithgraph.operators.community.ascent import follow_to_roots
from kithgraph.operators.graph.components import resolve_components
from kithgraph.operators.graph.edges import BOTH_DIRECTIONS, normalize_pairs
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import StoredTable, read_in_single_scan, store
from kithgraph.runtime.skew import HotKeys, max_rows_per_key


def build_spanning_backbone(links: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight, tree_id, tree_size)`` for the links in the maximum spanning forest.

    ``links`` are distinct pairs ``(src, dst, weight)`` with ``src <= dst``; self-loops are ignored. Weights are compared
    to 6 decimals, and ties go to the pair with the smaller ids. ``tree_id`` is the smallest vertex id in the tree.

    In each pass every component selects its strongest link and the linked components are contracted into one vertex,
    so their number at least halves. Only the strongest link between two components is kept for the next pass.
    """
    sort_key_sql = (
        f"struct(-{link_score_key_sql('weight')} AS level, src, dst, weight) AS link"
    )
    remaining = store(
        links.filter("src <> dst").selectExpr(*PAIR_COLUMNS, sort_key_sql)
    )
    capacity = max_rows_per_key(links.sparkSession, 2 * remaining.rows)
    selections, merges, hubs = [], [], []
    while not merges or remaining.rows:
        selections.append(selected := _select_strongest_links(remaining))
        merges.append(
            store(
                follow_to_roots(selected.frame.select("id", "next_id")).selectExpr(
                    "id", "root_id AS root"
                )
            )
        )
        hubs.append(
            HotKeys.from_sizes(
                selected.frame, "links", capacity, selected.totals["largest"]
            )
        )
        with_roots = hubs[-1].join_ends(remaining.frame, merges[-1].frame)
        cross_links = normalize_pairs(
            with_roots.selectExpr("src_root AS src", "dst_root AS dst", "link"), "link"
        )
        previous = remaining
        remaining = store(aggregate(cross_links, PAIR_COLUMNS, link="min(link)"))
        previous.release()
    backbone = (
        read_in_single_scan(selections)
        .filter("next_id IS NOT NULL")
        .select("link.src", "link.dst", "link.weight")
    )
    return hubs[0].join(
        backbone,
        resolve_components(merges).toDF("src", "tree_id", "tree_size"),
        ["src"],
        "dst",
    )


def _select_strongest_links(links: StoredTable) -> StoredTable:
    """Materialize ``(id, link, links, next_id)``: each component's strongest link, link count, and parent pointer.

    Links are strictly ordered, so a cycle only occurs when two components select the same link. The one with the
    smaller id becomes the root.
    """
    arcs = links.frame.selectExpr(BOTH_DIRECTIONS, "link")
    strongest = aggregate(
        arcs, ["id"], best="min(struct(link, nbr))", links="count(1)"
    ).select("id", "links", "best.*")
    is_mutual = "count(1) OVER (PARTITION BY link.src, link.dst) = 2"
    pointers = strongest.selectExpr(
        "id", "link", "links", f"if({is_mutual} AND id < nbr, NULL, nbr) AS next_id"
    )
    return store(pointers, largest="coalesce(max(links), 0)")
