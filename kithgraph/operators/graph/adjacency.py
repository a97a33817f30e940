"""Adjacency lists stored as rows, with wedge enumeration and common-neighbor lookup."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from kithgraph.runtime.frames import aggregate, prefix_columns
from kithgraph.runtime.scratch import StoredTable, store
from kithgraph.runtime.skew import HotKeys, max_rows_per_key, tile_side, tiled_join

SIZE_TOTALS = {
    "largest": "coalesce(max(neighbors), 0)",
    "arcs": "coalesce(sum(neighbors), 0)",
    "squares": "coalesce(sum(double(neighbors) * neighbors), 0)",
}


@dataclass(frozen=True)
class Adjacency:
    """One row ``(*by, id, nbr, ...)`` per vertex and distinct neighbor, plus each vertex's neighbor count.

    The relation need not be symmetric: operators also build it from a subset of a graph's arcs.
    """

    arcs: DataFrame
    sizes: StoredTable
    by: tuple[str, ...] = ()

    @classmethod
    def from_arcs(cls, arcs: DataFrame, by: Sequence[str] = ()) -> "Adjacency":
        """Build an adjacency by counting the neighbors per vertex in ``arcs``, which should be cheap to rescan."""
        return cls(
            arcs,
            store(aggregate(arcs, [*by, "id"], neighbors="count(1)"), **SIZE_TOTALS),
            tuple(by),
        )

    @property
    def largest(self) -> int:
        """The maximum neighbor count of any vertex."""
        return self.sizes.totals["largest"]

    @cached_property
    def hub_size(self) -> int:
        """The maximum number of arcs of a single vertex assigned to one task."""
        return max_rows_per_key(self.arcs.sparkSession, self.sizes.totals["arcs"])

    @cached_property
    def hubs(self) -> HotKeys:
        """The vertices with too many arcs for one task."""
        return self.larger_than(self.hub_size)

    @cached_property
    def tiles(self) -> HotKeys:
        """The vertices with too many arcs to self-join in one task."""
        return self.larger_than(tile_side(self.arcs.sparkSession))

    def larger_than(self, capacity: int) -> HotKeys:
        """Return the hot keys that split large neighbor sets into shards of about ``capacity`` arcs."""
        return HotKeys.from_sizes(
            self.sizes.frame, "neighbors", capacity, self.largest, self.by
        )

    def wedges(self, *extra_cols: str) -> DataFrame:
        """List the two-arc paths ``(*by, src, via, dst)``, ``src < dst``, whose endpoints are both neighbors of ``via``.

        Each arc column ``x`` in ``extra_cols`` is returned as ``src_x`` and ``dst_x``. Paths through a hub are tiled
        across tasks, but their count is quadratic in its neighbor count, so use this only when they are the output.
        """
        legs = [self.towards(endpoint, *extra_cols) for endpoint in ("src", "dst")]
        return tiled_join(
            *legs,
            [*self.by, "via"],
            self.tiles,
            self.tiles,
            self.sizes.totals["squares"],
        ).filter("src < dst")

    def towards(self, endpoint: str, *extra_cols: str) -> DataFrame:
        """Alias the arc columns as one leg of a wedge: ``(*by, via, <endpoint>, <endpoint>_x, ...)``."""
        return self.arcs.selectExpr(
            *self.by,
            "id AS via",
            f"nbr AS {endpoint}",
            *(f"{x} AS {endpoint}_{x}" for x in extra_cols),
        )

    def common_neighbors(self, pairs: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each row of ``pairs`` once per common neighbor ``via`` of ``src`` and ``dst``.

        Scans the smaller neighbor set and probes the larger, so the cost of a pair with a hub depends only on its
        other endpoint. Each arc column ``x`` in ``extra_cols`` is returned as ``src_x`` and ``dst_x``.
        """
        by = self.by
        with_sizes = self.hubs.join_ends(
            pairs, self.sizes.frame.selectExpr(*by, "id", "neighbors AS _size"), by
        )
        oriented_pairs = with_sizes.selectExpr(
            *pairs.columns,
            "if(src__size <= dst__size, src, dst) AS near",
            "if(src__size <= dst__size, dst, src) AS far",
        )
        legs = self.arcs.selectExpr(*by, "id", "nbr AS via", *extra_cols)
        candidates = self.tiles.join(
            prefix_columns(legs, "near", [*by, "via"]),
            oriented_pairs,
            [*by, "near"],
            "via",
        )
        matches = candidates.join(
            prefix_columns(legs, "far", [*by, "via"]), [*by, "far", "via"]
        )
        extra_exprs = (
            f"if(near = {end}, near_{x}, far_{x}) AS {end}_{x}"
            for x in extra_cols
            for end in ("src", "dst")
        )
        return matches.selectExpr(*pairs.columns, "via", *extra_exprs)
