"""A log of a search's state updates, which can be replayed to get the community of each original vertex."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from kithgraph.operators.community.contraction import TARGET_COMMUNITY
from kithgraph.runtime.scratch import materialize
from kithgraph.runtime.skew import HotKeys

_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class StateUpdates:
    """The vertex states applied by one contraction, with at least the columns ``(*keys, id, community_id, entering)``.

    Attributes:
        path: The uniquely named Parquet directory of the states. It may also contain states of stopped searches.
        hubs: The vertices with too many links or members for one task, before the updates are applied.
        few: Whether the states are known to be small enough to broadcast.
        most_entering: An upper bound on the number of ``entering`` states, if known.
    """

    states: DataFrame
    path: str
    hubs: HotKeys
    few: bool = False
    most_entering: int | None = None


@dataclass(frozen=True)
class Trail:
    """The state updates of all contractions so far. They are already materialized, so appending needs no write."""

    keys: tuple[str, ...]
    moves: tuple[StateUpdates, ...]

    def then(self, updates: StateUpdates) -> "Trail":
        """Return a new trail with one contraction's updates appended."""
        return Trail(self.keys, (*self.moves, updates))

    def entered(self) -> DataFrame:
        """Return ``(*keys, id, last, to)`` for the original vertices marked ``entering`` in any update.

        ``last`` is true if the vertex entered in the latest update, and ``to`` is its target community, if any.
        """
        latest = self.moves[-1]
        states = latest.states.sparkSession.read.schema(latest.states.schema).parquet(
            *(m.path for m in self.moves)
        )
        is_latest = col("_metadata.file_path").contains(
            f"/{latest.path.rpartition('/')[2]}/"
        )
        return states.filter("entering").select(
            *self.keys, "id", is_latest.alias("last"), expr(TARGET_COMMUNITY)
        )

    def placement(self) -> DataFrame:
        """Replay the updates and return ``(*keys, id, community_id)`` for the same vertices as ``entered``."""
        keys, assignments = self.keys, None
        for step, updates in enumerate(self.moves, 1):
            step_assignments = updates.states.filter("entering").selectExpr(
                *keys, "id", "community_id"
            )
            if assignments is not None:
                merges = updates.states.filter(
                    "id <> community_id AND NOT entering"
                ).selectExpr(*keys, "id AS community_id", "community_id AS onward")
                hubs, merges = (
                    (HotKeys(), broadcast(merges))
                    if updates.few
                    else (updates.hubs, merges)
                )
                joined = hubs.join(
                    assignments, merges, [*keys, "community_id"], "id", "left"
                )
                step_assignments = step_assignments.union(
                    joined.selectExpr(*keys, "id", "coalesce(onward, community_id)")
                )
            assignments = (
                step_assignments
                if step % _STEPS_PER_CHECKPOINT
                else materialize(step_assignments)
            )
        return assignments
