"""Bin pairs of vertices adjacent to multiple supernodes by score threshold, without enumerating most of the pairs.

The score of such a pair is an inner product of weights, so no single sort order can be used to count them. Vertices
with the same supernodes and similar weights are therefore grouped into a *bounding box*. A pair of boxes represents all
vertex pairs between them and bounds their scores. Boxes are split only where those bounds straddle a threshold. For n
vertices with two supernodes, each threshold costs about n^1.5 box pairs.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal
from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.graph.adjacency import Adjacency
from kithgraph.operators.links.giants import SUPERNODE_SCORE
from kithgraph.runtime.frames import aggregate, prefix_columns
from kithgraph.runtime.scratch import StoredTable, store
from kithgraph.runtime.skew import (
    HotKeys,
    look_up,
    get_rows_per_task,
    tile_side,
    tiled_join,
)

logger = logging.getLogger(__name__)

# Number of intervals per box dimension in each split. A power of two ensures that no child box spans two parents.
_SPLIT_FACTOR = 4
# Boxes that would be narrower than this in log-weight space are split into individual classes.
_MIN_BOX_WIDTH = 1e-9
_ROUNDING_ERROR = 1e-12


class BoundingBoxPairs:
    """Score bounds for the pairs of stored ``classes`` ``(ties, id, size)`` that share a supernode.

    Weights must be positive.

    Attributes:
        open: Rows ``(low, score, high, pairs)`` for the unresolved pairs, or None once all are resolved.
        settled: DataFrames of ``(score, pairs)`` for the resolved pairs, where ``score`` lies within their bounds.
    """

    def __init__(self, classes: StoredTable):
        self._classes = classes
        self._spark = classes.frame.sparkSession
        self._box = _replace_weights_sql("1D")
        self._width = float(_SPLIT_FACTOR)
        boxes = aggregate(
            classes.frame.selectExpr("id", f"{self._box} AS box"), ["box"], id="min(id)"
        )
        self._boxes = _store_boxes(boxes)
        arcs = self._boxes.frame.selectExpr("id AS nbr", "explode(box.hub) AS id")
        cross_box_pairs = (
            Adjacency.from_arcs(arcs).wedges().select(*PAIR_COLUMNS).distinct()
        )
        initial_pairs = cross_box_pairs.union(self._boxes.frame.select("id", "id"))
        self.settled: list[DataFrame] = []
        self.open: DataFrame | None = self._divided(
            initial_pairs, self._boxes.rows**2, classes.rows**2 / 2
        )

    def refine(self, split_condition: str) -> None:
        """Split the open rows that match a SQL condition on ``low`` and ``high``, and move the rest to ``settled``."""
        needs_split = f"low < high AND ({split_condition})"
        self.settled.append(
            self.open.filter(f"NOT ({needs_split})").select("score", "pairs")
        )
        parent_pairs = self.open.filter(needs_split)
        num_rows, num_class_pairs = parent_pairs.selectExpr(
            "count(1)", "sum(class_pairs)"
        ).first()
        self.open = (
            self._divided(parent_pairs, num_rows, num_class_pairs) if num_rows else None
        )

    def _divided(
        self, parent_pairs: DataFrame, num_rows: int, num_class_pairs: float
    ) -> DataFrame:
        """Expand each box pair ``(src, dst)`` into pairs of child boxes, joining one side at a time."""
        num_parents = self._boxes.rows
        children = self._smaller_boxes(
            to_classes=num_class_pairs <= get_rows_per_task(self._spark)
        )
        hot_parents = HotKeys.counted(
            children.frame, ["parent"], children.rows, tile_side(self._spark)
        )
        estimated_rows = min(
            num_class_pairs, num_rows * (children.rows / max(num_parents, 1)) ** 2
        )
        columns = ("ties", "size", "classes", "slack")
        dst_children = prefix_columns(
            children.frame.select("parent", "id", *columns), "dst", ["parent"]
        )

        def join_children(df: DataFrame) -> DataFrame:
            return tiled_join(
                df, dst_children, ["parent"], HotKeys(), hot_parents, estimated_rows
            )

        half_expanded = join_children(
            parent_pairs.selectExpr("src", "dst AS parent")
        ).selectExpr(
            "src AS parent",
            "src = parent AS inside",
            "dst AS src",
            *(f"dst_{x} AS src_{x}" for x in columns),
        )
        child_pairs = join_children(half_expanded).filter(
            "NOT inside OR src < dst OR (src = dst AND src_size > 1)"
        )
        bounds = child_pairs.selectExpr(
            "*", f"{SUPERNODE_SCORE} AS score", "exp(src_slack + dst_slack) AS factor"
        ).selectExpr(
            *PAIR_COLUMNS,
            "score / factor AS low",
            "score",
            "score * factor AS high",
            "if(src = dst, src_size * (src_size - 1) div 2, src_size * dst_size) AS pairs",
            "double(src_classes) * dst_classes AS class_pairs",
        )
        stored = store(bounds)
        logger.info("formed %d pairs of %d boxes", stored.rows, children.rows)
        return stored.frame

    def _smaller_boxes(self, to_classes: bool) -> StoredTable:
        """Split all boxes. The log-weights in each child box are within ``slack`` of those in its ``ties`` column."""
        self._width /= _SPLIT_FACTOR
        width = double_literal(self._width)
        parent_box_expr = self._box
        midpoint_expr = f"exp((floor(ln(tie.weight) / {width}) + 0.5D) * {width})"
        self._box = (
            "ties"
            if to_classes or self._width < _MIN_BOX_WIDTH
            else _replace_weights_sql(midpoint_expr)
        )
        children = aggregate(
            self._classes.frame.selectExpr(
                "*", f"{parent_box_expr} AS box", f"{self._box} AS part"
            ),
            ["box", "part"],
            first="min(id)",
            members="sum(size)",
            kinds="count(1)",
            least_ties="min(ties)",
        )
        parents = replace(self._boxes, frame=self._boxes.frame.select("box", "id"))
        with_parent_ids = look_up(children, parents, ["box"], "first").selectExpr(
            "id AS parent",
            "part AS box",
            "first AS id",
            "members AS size",
            "kinds AS classes",
            "if(kinds = 1, least_ties, part) AS ties",
            f"if(kinds = 1, 0D, {double_literal(self._width / 2 + _ROUNDING_ERROR)}) AS slack",
        )
        self._boxes = _store_boxes(with_parent_ids)
        return self._boxes


def _replace_weights_sql(weight_expr: str) -> str:
    return f"transform(ties, tie -> struct(tie.hub AS hub, {weight_expr} AS weight))"


def _store_boxes(boxes: DataFrame) -> StoredTable:
    return store(boxes, bytes="sum(32 * size(box))")
