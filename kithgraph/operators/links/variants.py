"""Score several weight variants of one graph together, using one row per path or pair for all variants."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from kithgraph.functions.pairs import PAIR_COLUMNS, link_score_key_sql
from kithgraph.operators.graph.adjacency import Adjacency
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.links.census import ScoreDistribution
from kithgraph.operators.links.giants import SUPERNODE_SCORE, SupernodePairs
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.scratch import materialize
from kithgraph.runtime.skew import estimate_partitions

EXPLODE_WEIGHTS = "posexplode(weight) AS (variant, weight)"

# Bucket rounded scores into logarithmic bands about 1% wide, so the range of a double bounds the number of bands.
_BAND = f"floor(100 * ln(1 + {link_score_key_sql()})) AS band"
# For partition sizing, this many score columns take about as much space as one additional narrow row.
_VARIANTS_PER_ROW = 4


class VariantScoreDistribution(ScoreDistribution):
    """The score distribution of a graph whose ``weight`` is an array with one entry per variant (null for no link).

    The results match those of one graph per variant, distinguished by the zero-based ``variant`` column.
    ``pair_flags`` has one row per ``(src, dst)`` and applies to all variants.
    """

    def __init__(self, graph: Graph, variants: int, pair_flags: DataFrame):
        self._variants = range(variants)
        super().__init__(graph, pair_flags)

    @property
    def _by(self) -> tuple[str, ...]:
        return ("variant",)

    def _giant_pairs(self, supernode_adjacency: Adjacency) -> SupernodePairs:
        arcs = supernode_adjacency.arcs.selectExpr("id", "nbr", EXPLODE_WEIGHTS).filter(
            "weight IS NOT NULL"
        )
        return SupernodePairs(Adjacency.from_arcs(arcs, self._by))

    def leading(self, top_n: int) -> DataFrame:
        """Return individual pairs down to the score band that reaches ``top_n`` unflagged pairs, and counts below it."""
        keys = ["variant", "band"]
        banded_rows = super().leading(top_n).selectExpr("*", _BAND)
        band_counts = materialize(
            aggregate(banded_rows, [*keys, *self._flags], pairs="sum(pairs)")
        )
        unflagged_count_sql = (
            f"sum(if({' OR '.join(['false', *self._flags])}, 0, pairs))"
        )
        preceding_count_sql = (
            "sum(plain) OVER (PARTITION BY variant ORDER BY band DESC) - plain AS ahead"
        )
        bands = aggregate(
            band_counts.filter("band IS NOT NULL"), keys, plain=unflagged_count_sql
        ).selectExpr(*keys, preceding_count_sql)
        top_bands = broadcast(materialize(bands.filter(f"ahead < {top_n}")))
        return union_by_name(
            banded_rows.join(top_bands, keys, "left_semi"),
            band_counts.join(top_bands, keys, "left_anti"),
        ).drop("band")

    @cached_property
    def listed(self) -> DataFrame:
        """The individually scored pairs, stored with all variants' scores in one row and exploded on read."""
        graph, flags = self._graph, self._flags
        adjacency = self._elsewhere or graph.adjacency
        score_columns = self._each("score_{i}")
        product_exprs = self._each("src_weight[{i}] * dst_weight[{i}] AS score_{i}")
        terms = union_by_name(
            adjacency.wedges("weight").selectExpr(*PAIR_COLUMNS, *product_exprs),
            self._own_link_terms(),
            self._facts,
        )
        estimated_rows = (adjacency.sizes.totals["squares"] / 2 + graph.pair_count) * (
            1 + len(score_columns) / _VARIANTS_PER_ROW
        )
        pairs = aggregate(
            terms.repartition(
                estimate_partitions(graph.spark, estimated_rows), *PAIR_COLUMNS
            ),
            PAIR_COLUMNS,
            **{name: f"sum({name})" for name in score_columns},
            **{name: f"coalesce(bool_or({name}), false)" for name in flags},
        )
        supernode_score_sql = "double(NULL)"
        if self._bulk is not None:
            ties = aggregate(
                self._bulk.ties,
                ["id"],
                all="map_from_entries(collect_list(struct(variant, ties)))",
            )
            shared_scores_sql = f"map_zip_with(src_all, dst_all, (variant, src_ties, dst_ties) -> {SUPERNODE_SCORE}) AS shared"
            pairs = graph.with_ends(pairs, materialize(ties), "left").selectExpr(
                *pairs.columns, shared_scores_sql
            )
            supernode_score_sql = "shared[variant]"
        exploded = materialize(pairs).selectExpr(
            "*", f"posexplode({self._array('score_{i}')}) AS (variant, paths)"
        )
        total_score_sql = f"coalesce(paths + {supernode_score_sql}, paths, {supernode_score_sql}) AS score"
        scored = exploded.selectExpr(
            "variant",
            *PAIR_COLUMNS,
            *flags,
            f"{supernode_score_sql} AS at_giants",
            total_score_sql,
            "1L AS pairs",
        )
        return scored.filter("score IS NOT NULL")

    def _own_link_terms(self) -> DataFrame:
        """Return ``(src, dst, score_0, ...)``: the terms of ``two_hop.compute_direct_link_terms`` for each variant."""
        graph = self._graph
        arcs = graph.adjacency.arcs.selectExpr(
            "id", "nbr", f"{self._array('weight[{i}] IS NOT NULL')} AS linked"
        )
        leaf_flags = aggregate(
            arcs, ["id"], leaf=self._array("count_if(linked[{i}]) = 1")
        )
        is_star_sql = self._array(
            "coalesce(bool_and(if(linked[{i}], leaf[{i}], NULL)), false)"
        )
        star_flags = aggregate(
            graph.from_neighbors(leaf_flags, arcs), ["id"], star=is_star_sql
        ).withColumnRenamed("id", "src")
        self_loops = graph.pairs.filter("src = dst").selectExpr("src", "weight AS loop")
        eligible_sources = star_flags.join(self_loops, "src", "left").filter(
            "loop IS NOT NULL OR array_contains(star, true)"
        )
        term_exprs = self._each(
            "coalesce(2 * loop[{i}] * weight[{i}], if(star[{i}], weight[{i}], NULL)) AS score_{i}"
        )
        return graph.hubs.join(
            graph.pairs.filter("src <> dst"), eligible_sources, ["src"], "dst"
        ).selectExpr(*PAIR_COLUMNS, *term_exprs)

    def _each(self, sql_template: str) -> list[str]:
        return [sql_template.format(i=i) for i in self._variants]

    def _array(self, sql_template: str) -> str:
        return f"array({', '.join(self._each(sql_template))})"
