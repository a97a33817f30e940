"""Count the pairs at supernodes that score below given levels, using sorted weights instead of enumerating pairs."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal
from kithgraph.functions.pairs import LINK_SCORE_DECIMALS, link_score_key_sql
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.ranking import SortedRows
from kithgraph.runtime.scratch import StoredTable, store
from kithgraph.runtime.skew import look_up, estimate_partitions, tile_side


@dataclass(frozen=True)
class ScoreScale:
    """SQL templates that bucket scores into integer levels: a score's ``level``, and where a level ``begins``."""

    level: str
    begins: str


ROUNDED_SCORES = ScoreScale(
    link_score_key_sql("{}"), f"({{}} - 0.5) / 1e{LINK_SCORE_DECIMALS}"
)


class HubProducts:
    """The pairs in which at least one vertex is linked to a single supernode. Each scores the product of two weights.

    ``ties`` holds ``(id, ties)``: the supernodes that each vertex is linked to, with the link weights.

    Attributes:
        pairs: The number of such pairs.
        widest: The maximum number of distinct weights at any one supernode.
    """

    def __init__(self, ties: DataFrame):
        arcs = ties.selectExpr("inline(ties)", "size(ties) = 1 AS single")
        weight_counts = aggregate(
            arcs,
            ["hub", "weight"],
            singles="count_if(single)",
            others="count_if(NOT single)",
        )
        self._weights = store(weight_counts)
        pair_count_sql = (
            "sum(singles) * (sum(singles) - 1) div 2 + sum(singles) * sum(others)"
        )
        hub_stats = aggregate(
            self._weights.frame, ["hub"], pairs=pair_count_sql, weights="count(1)"
        )
        self.pairs, self.widest = hub_stats.selectExpr(
            "coalesce(sum(pairs), 0)", "coalesce(max(weights), 0)"
        ).first()

    def level_range(self, scale: ScoreScale) -> tuple[int, int]:
        """Return inclusive lower and upper bounds on the score levels of all pairs."""
        bound_exprs = (
            scale.level.format(f"{agg_func}(weight * weight)")
            for agg_func in ("min", "max")
        )
        return tuple(self._weights.frame.selectExpr(*bound_exprs).first())

    def below(self, levels: StoredTable, scale: ScoreScale) -> DataFrame:
        """Return ``(level, pairs)``, the number of pairs below each of the distinct ``levels``.

        For each weight and level there is a minimum partner weight that reaches the level. These thresholds are sorted
        together with the hub's weights, and a running total gives the number of partners below each. The cost is
        proportional to the number of weights times the number of levels.
        """
        weights = self._weights.frame
        spark = levels.frame.sparkSession
        num_pages = math.ceil(levels.rows / tile_side(spark))
        paged_levels = levels.frame.selectExpr(
            "level", f"pmod(hash(level), {num_pages}) AS page"
        )
        pages = store(
            aggregate(paged_levels, ["page"], levels="collect_list(level)"),
            bytes="sum(8 * size(levels))",
        )
        replicated_weights = weights.filter("singles > 0").selectExpr(
            "*", f"explode(sequence(0, {num_pages - 1})) AS page"
        )
        repartitioned = replicated_weights.repartition(
            estimate_partitions(spark, self._weights.rows * levels.rows),
            "hub",
            "weight",
            "page",
        )
        weight_levels = look_up(
            repartitioned, pages, ["page"], "hub, weight"
        ).selectExpr("*", "explode(levels) AS level")

        # Floating-point division can miss the threshold by a few ULPs, so test the adjacent values too.
        estimated = weight_levels.selectExpr(
            "*", f"({scale.begins.format('level')}) / weight AS estimate"
        )
        candidate_exprs = (
            f"(estimate + estimate * {double_literal(step * 2.0**-53)})"
            for step in range(-6, 7)
        )
        when_clauses = " ".join(
            f"WHEN {scale.level.format(f'weight * {threshold}')} >= level THEN {threshold}"
            for threshold in candidate_exprs
        )
        position_sql = f"CASE {when_clauses} ELSE estimate END AS position"
        thresholds = estimated.selectExpr(
            "hub", "level", "weight", "singles", position_sql
        )
        # A pair of two single-supernode vertices is counted from both endpoints, so count every pair twice and halve.
        partners = weights.selectExpr(
            "hub", "weight AS position", "singles + 2 * others AS ends"
        )
        merged = SortedRows(
            union_by_name(thresholds, partners), ["hub"], ["position", "level IS NULL"]
        )
        partner_counts = merged.with_totals_before(lower="ends").filter(
            "level IS NOT NULL"
        )
        return aggregate(
            partner_counts,
            ["level"],
            pairs="sum(singles * (lower - int(weight < position))) div 2",
        )
