"""Count and rank, in bulk, the vertex pairs that share a supernode (a very high-degree hub).

Vertices linked to the same supernodes with the same weights form an equivalence *class*, and a pair of classes
represents as many vertex pairs as the product of their sizes. When there are too many classes for that, ``products``
counts the pairs of the vertices linked to a single supernode. Scores in this module cover only paths via supernodes.
"""

import math

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import (
    LINK_SCORE_DECIMALS,
    ORDERED_PAIR,
    link_score_key_sql,
)
from kithgraph.operators.graph.adjacency import Adjacency
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.ranking import SortedRows, top_n_per_group
from kithgraph.runtime.scratch import materialize, store
from kithgraph.runtime.skew import HotKeys, repeat_rows, tiled_join

# The score of two vertices or classes, from their ``src_ties`` and ``dst_ties``; null if they share no supernode.
SUPERNODE_SCORE = """aggregate(src_ties, double(NULL), (total, mine) ->
    aggregate(dst_ties, total, (sum, theirs) ->
        if(mine.hub = theirs.hub, coalesce(sum, 0) + mine.weight * theirs.weight, sum)))"""

_FIRST_SHARED_SUPERNODE = "array_min(array_intersect(src_ties.hub, dst_ties.hub))"
_NORM = "sqrt(aggregate(ties, 0D, (total, tie) -> total + tie.weight * tie.weight))"


class SupernodePairs:
    """The neighbour pairs of the vertices in ``supernode_adjacency``, which must hold few supernodes per graph.

    Attributes:
        ties: ``(*by, id, ties)``: the sorted supernodes that each vertex is linked to, with the link weights.
    """

    def __init__(self, supernode_adjacency: Adjacency):
        self._at_giants = supernode_adjacency
        self._by = supernode_adjacency.by
        links = supernode_adjacency.arcs.selectExpr(
            *self._by, "nbr AS id", "struct(id AS hub, weight) AS tie"
        )
        self.ties = materialize(
            aggregate(links, [*self._by, "id"], ties="sort_array(collect_list(tie))")
        )

    def by_score(self, min_ties: int = 1) -> DataFrame:
        """Return pair counts ``(*by, score, pairs)`` for the vertices linked to at least ``min_ties`` supernodes."""
        return self._class_pairs(self.ties.filter(f"size(ties) >= {min_ties}")).select(
            *self._by, "score", "pairs"
        )

    def counts(self) -> DataFrame:
        """Count all pairs in rows ``(*by, pairs)``. Weights are ignored, which leaves very few classes."""
        unweighted_ties_sql = (
            "transform(ties, tie -> struct(tie.hub AS hub, 1D AS weight)) AS ties"
        )
        return self._class_pairs(
            self.ties.selectExpr(*self._by, "id", unweighted_ties_sql)
        ).select(*self._by, "pairs")

    def leading(self, top_n: int) -> DataFrame:
        """Return ``(*by, src, dst, score)`` for at least the ``top_n`` best pairs by rounded score and then ids.

        With the members of a class numbered by id, the pair of the i-th and j-th members ranks after every pair of
        earlier members, and there are at least i * j / 2 of those. A large group of equally scored pairs is therefore
        never fully enumerated.
        """
        by = self._by
        src_positions = repeat_rows(
            self._best_class_pairs(top_n),
            f"least(src_size, {2 * top_n})",
            number="src_place",
        )
        position_pairs = repeat_rows(
            src_positions,
            f"least(dst_size, {2 * top_n} div src_place)",
            number="dst_place",
        )
        candidates = store(
            position_pairs.filter("src_ties <> dst_ties OR src_place < dst_place")
        )

        members = materialize(
            SortedRows(self.ties, [*by, "ties"], ["id"]).with_totals_before(place="1")
        )
        pairs = candidates.frame
        for end, other_end in (("src", "dst"), ("dst", "src")):
            join_keys = [*by, f"{end}_ties", f"{end}_place"]
            lookup = members.selectExpr(
                *by, f"ties AS {end}_ties", f"place + 1 AS {end}_place", f"id AS {end}"
            )
            pairs = HotKeys.counted(candidates.frame, join_keys, candidates.rows).join(
                pairs, lookup, join_keys, f"{other_end}_place"
            )
        return pairs.selectExpr(*by, *ORDERED_PAIR, "score")

    def _best_class_pairs(self, top_n: int) -> DataFrame:
        """Return the class pairs down to the rounded score at which the cumulative pair count reaches ``top_n``."""
        by = self._by
        candidates = self._class_pairs(self.ties, self._floors(top_n)).selectExpr(
            "*", f"{link_score_key_sql()} AS level"
        )
        ranked = SortedRows(candidates, by, ["-level"])
        top_levels = (
            ranked.with_totals_before(f"ahead < {top_n}", ahead="pairs")
            .select(*by, "level")
            .distinct()
        )
        return ranked.rows.join(materialize(top_levels), [*by, "level"], "left_semi")

    def _floors(self, top_n: int) -> DataFrame:
        """Return ``(*by, id, floor)``: a conservative lower bound on the scores of a supernode's ``top_n`` pairs."""
        cutoff_rank = math.isqrt(2 * top_n) + 2
        cutoff_arcs = top_n_per_group(
            self._at_giants.arcs, [*self._by, "id"], ["-weight", "nbr"], cutoff_rank
        ).filter(f"rank = {cutoff_rank}")
        return cutoff_arcs.selectExpr(
            *self._by,
            "id",
            f"0.999 * weight * weight - 1e-{LINK_SCORE_DECIMALS} AS floor",
        )

    def _class_pairs(
        self, ties: DataFrame, lower_bounds: DataFrame | None = None
    ) -> DataFrame:
        """Pair classes that share a supernode, and each class with itself, and compute their ``score`` and ``pairs``.

        A score is at most the product of the two classes' norms. To reach a supernode's lower bound, at least one of
        the two must have a squared norm that reaches it, so one side of the join is pruned to those classes.
        """
        by = self._by
        classes = aggregate(ties, [*by, "ties"], nbr="min(id)", size="count(1)")
        classes = materialize(classes.selectExpr("*", f"{_NORM} AS norm"))
        arcs = classes.selectExpr("*", "explode(ties.hub) AS id")
        if lower_bounds is None:
            arcs = arcs.selectExpr("*", "0D AS floor")
        else:
            arcs = materialize(
                self._at_giants.hubs.join(
                    arcs, lower_bounds, [*by, "id"], "nbr", "left"
                ).fillna(0, ["floor"])
            )
        pruned_adjacency = Adjacency.from_arcs(arcs.filter("norm * norm >= floor"), by)
        full_adjacency = Adjacency.from_arcs(arcs, by)
        joined = tiled_join(
            pruned_adjacency.towards("src", "ties", "size", "norm", "floor"),
            full_adjacency.towards("dst", "ties", "size", "norm"),
            [*by, "via"],
            pruned_adjacency.tiles,
            full_adjacency.tiles,
            pruned_adjacency.sizes.totals["arcs"] * full_adjacency.largest,
        )
        candidates = joined.filter("src_norm * dst_norm >= src_floor")
        deduplicated = candidates.filter(
            f"(src < dst OR dst_norm * dst_norm < src_floor) AND via = {_FIRST_SHARED_SUPERNODE}"
        )
        inter_class = deduplicated.selectExpr(
            *by,
            "src_ties",
            "src_size",
            "dst_ties",
            "dst_size",
            "src_size * dst_size AS pairs",
        )
        intra_class = classes.filter("size > 1").selectExpr(
            *by, "ties", "size", "ties", "size", "size * (size - 1) div 2"
        )
        return inter_class.union(intra_class).selectExpr(
            "*", f"{SUPERNODE_SCORE} AS score"
        )
