"""Deduplication of structurally equivalent vertices (twins), such as the leaves of a hub, to one representative."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import StoredTable, materialize, store
from kithgraph.runtime.skew import HotKeys, look_up, tile_side, tiled_join

# Deduplicating smaller groups saves little and would bloat the leaders table.
_MIN_DUPLICATES = 4


@dataclass(frozen=True)
class Twins:
    """Groups of vertices with identical neighbors and edge multiplicities, whose neighbors are all better connected.

    Twins get the same offers in every step, so they all stay unassigned or all join the same community at once.

    Attributes:
        leaders: ``(*by, id, copies)``: each group's representative (its smallest id) and the group size.
        followers: ``(*by, id, leader)``: the remaining vertices of each group, mapped to their representative.
    """

    leaders: StoredTable
    followers: StoredTable
    by: tuple[str, ...] = ()

    @classmethod
    def find(
        cls,
        graph: Graph,
        upward_pairs: DataFrame,
        centers: DataFrame,
        min_threshold: float,
    ) -> "Twins":
        """Find the twins in ``graph`` by comparing its materialized ``upward_pairs``.

        Centers are excluded because their ids are used as community ids. With a threshold below 0.5, a vertex with
        several neighbors can get competing offers whose ranks depend on its id, so twins must then have a single
        neighbor.
        """
        by, keys = graph.by, [*graph.by, "id"]
        no_conflict_sql = "true" if min_threshold >= 0.5 else "neighbors = 1"
        eligible = graph.vertices.filter(f"NOT has_loop AND {no_conflict_sql}")
        eligible = eligible.join(centers.select(*keys).distinct(), keys, "left_anti")
        neighbor_lists = aggregate(
            upward_pairs,
            keys,
            ties="sort_array(collect_list(struct(nbr, forward + backward AS rows)))",
        )
        candidates = materialize(
            neighbor_lists.join(eligible, keys)
            .filter("size(ties) = neighbors")
            .select(*keys, "ties")
        )
        groups = aggregate(
            candidates, [*by, "ties"], leader="min(id)", copies="count(1)"
        )
        twin_groups = store(
            groups.filter(f"copies >= {_MIN_DUPLICATES}"), bytes="32 * sum(size(ties))"
        )
        followers = (
            look_up(candidates, twin_groups, [*by, "ties"], "id")
            .filter("id <> leader")
            .select(*keys, "leader")
        )
        return cls(
            store(twin_groups.frame.selectExpr(*by, "leader AS id", "copies")),
            store(followers),
            by,
        )

    def without_followers(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Drop the rows whose ``id`` is a follower."""
        return look_up(df, self.followers, [*self.by, "id"], salt_col, "left_anti")

    def with_copies(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add the ``copies`` column, which is null unless the row's ``id`` is a leader."""
        return look_up(df, self.leaders, [*self.by, "id"], salt_col, "left")

    def unfold(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add a copy of each leader row per follower, with that follower's ``id``. The new rows are not shuffled."""
        by = self.by
        tile_size = tile_side(df.sparkSession)
        join_keys = [*by, "leader"]
        stored = store(
            self.with_copies(df, salt_col), added="coalesce(sum(copies - 1), 0)"
        )
        leader_rows = stored.frame.filter("copies > 1").selectExpr(
            "*", "id AS leader", f"xxhash64({salt_col}) AS src"
        )
        follower_rows = tiled_join(
            leader_rows,
            self.followers.frame.withColumnRenamed("id", "dst"),
            join_keys,
            HotKeys.counted(leader_rows, join_keys, stored.rows, tile_size),
            HotKeys.from_sizes(
                self.leaders.frame, "copies", tile_size, self.followers.rows, by
            ),
            stored.totals["added"],
        )
        columns = ("dst" if name == "id" else name for name in df.columns)
        return stored.frame.select(*df.columns).union(follower_rows.select(*columns))
