"""Compute the exact distribution of pair scores without enumerating pairs connected only through supernodes.

Curves, quantiles and cut-offs need only the number of pairs per score, not their ids. Pairs that share a supernode are
counted in bulk. Pairs that have any other score term, or that the caller has flagged, are enumerated individually and
subtracted from the bulk count.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.graph.adjacency import Adjacency
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.links.giants import SUPERNODE_SCORE, SupernodePairs
from kithgraph.operators.links.products import HubProducts
from kithgraph.operators.links.two_hop import split_arcs_by_hubs, two_hop_paths
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.ranking import top_n_per_group
from kithgraph.runtime.scratch import StoredTable, materialize, store
from kithgraph.runtime.skew import tile_side

# Capped because a vertex's supernode weights are stored in one array. Pairs at other hubs are enumerated in tiles.
MAX_SUPERNODES = 64


class ScoreDistribution:
    """The score distribution of the pairs in ``graph``, annotated with ``pair_flags``.

    ``pair_flags`` has one row per ``(*by, src, dst)`` and any number of boolean columns, false for all other pairs.
    A supernode is a vertex whose neighbour pairs exceed both the per-task row budget and the graph's total arc count.
    """

    def __init__(self, graph: Graph, pair_flags: DataFrame | None = None):
        self._graph = graph
        self._facts = pair_flags
        self._keys = [*self._by, *PAIR_COLUMNS]
        self._flags = (
            []
            if pair_flags is None
            else [name for name in pair_flags.columns if name not in self._keys]
        )
        supernode_threshold = max(
            tile_side(graph.spark), math.isqrt(2 * graph.pair_count)
        )
        self._bulk = self._elsewhere = None
        if graph.adjacency.largest > supernode_threshold:
            candidates = graph.vertices.filter(f"neighbors > {supernode_threshold}")
            supernodes = top_n_per_group(
                candidates, graph.by, ["-neighbors", "id"], MAX_SUPERNODES
            )
            supernode_adjacency, self._elsewhere = split_arcs_by_hubs(
                graph, materialize(supernodes)
            )
            self._bulk = self._giant_pairs(supernode_adjacency)

    @property
    def _by(self) -> tuple[str, ...]:
        return self._graph.by

    def _giant_pairs(self, supernode_adjacency: Adjacency) -> SupernodePairs:
        return SupernodePairs(supernode_adjacency)

    @cached_property
    def products(self) -> HubProducts | None:
        """The pairs countable from sorted weights, or None without supernodes. Requires a graph with no ``by`` columns."""
        return self._bulk and HubProducts(self._bulk.ties)

    @cached_property
    def shared_classes(self) -> StoredTable:
        """``(ties, id, size)`` for the vertex classes with multiple supernodes. Requires ``products`` to be set."""
        return store(
            aggregate(
                self._bulk.ties.filter("size(ties) > 1"),
                ["ties"],
                id="min(id)",
                size="count(1)",
            )
        )

    def groups(
        self, without_products: bool = False, shared: Sequence[DataFrame] | None = None
    ) -> DataFrame:
        """Return rows ``(*by, score, *flags, pairs)`` whose ``pairs`` sum to the exact count per score and flags.

        Individual rows can be negative corrections, so aggregate before use. A caller that counts ``products`` itself
        can exclude them, and may then pass its own ``(score, pairs)`` rows for ``shared_classes`` as ``shared``.
        """
        columns = [*self._by, "score", *self._flags, "pairs"]
        if self._bulk is None:
            return self.listed.select(*columns)
        bulk_counts = (
            [self._bulk.by_score(min_ties=2 if without_products else 1)]
            if shared is None
            else shared
        )
        return self._with_unlisted(self._corrections, *bulk_counts).select(*columns)

    def leading(self, count: int) -> DataFrame:
        """Return rows ``(*by, src, dst, score, *flags, pairs)`` that include at least the top ``count`` pairs.

        Pairs are ranked by rounded score and then by ids, and the guarantee still holds if any flagged pairs are
        filtered out. The remaining pairs are counted in summary rows with null ids and score, so ``pairs`` still sums
        to the number of scored pairs.
        """
        columns = [*self._keys, "score", *self._flags, "pairs"]
        if self._bulk is None:
            return self.listed.select(*columns)
        by = self._by
        supernode_pairs = self.listed.filter("at_giants IS NOT NULL")
        num_flagged = supernode_pairs.filter(
            " OR ".join(["false", *self._flags])
        ).count()
        top_pairs = materialize(
            self._bulk.leading(count + num_flagged).join(
                supernode_pairs, self._keys, "left_anti"
            )
        )
        signed_counts = union_by_name(
            self._bulk.counts(),
            self._corrections,
            top_pairs.selectExpr(*by, "-1L AS pairs"),
        )
        remaining_counts = aggregate(signed_counts, by, pairs="coalesce(sum(pairs), 0)")
        return self._with_unlisted(
            top_pairs.selectExpr("*", "1L AS pairs"), remaining_counts
        ).select(*columns)

    def _with_unlisted(self, *dfs: DataFrame) -> DataFrame:
        return union_by_name(
            self.listed,
            union_by_name(*dfs).selectExpr(
                "*", *(f"false AS {name}" for name in self._flags)
            ),
        )

    @cached_property
    def listed(self) -> DataFrame:
        """The individually scored pairs. Flags are aggregated in the same shuffle as the scores to avoid a join."""
        graph = self._graph
        paths = two_hop_paths(graph, self._elsewhere)
        flag_aggs = {name: f"coalesce(bool_or({name}), false)" for name in self._flags}
        pairs = aggregate(
            union_by_name(paths, self._facts) if flag_aggs else paths,
            self._keys,
            score="sum(weight)",
            **flag_aggs,
        )
        if self._bulk is None:
            return pairs.filter("score IS NOT NULL").selectExpr("*", "1L AS pairs")
        with_supernode_score = graph.with_ends(
            pairs, self._bulk.ties, "left"
        ).selectExpr(*pairs.columns, f"{SUPERNODE_SCORE} AS at_giants")
        total_score_expr = "coalesce(score + at_giants, score, at_giants) AS score"
        stored = materialize(
            with_supernode_score.selectExpr(
                "* EXCEPT (score)", total_score_expr, "1L AS pairs"
            )
        )
        return stored.filter("score IS NOT NULL")

    @property
    def _corrections(self) -> DataFrame:
        double_counted = self.listed.filter("at_giants IS NOT NULL")
        return double_counted.selectExpr(
            *self._by, "at_giants AS score", "-1L AS pairs"
        )
