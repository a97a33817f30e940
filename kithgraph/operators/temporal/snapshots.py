"""Split a contact log into snapshots and weight each pair by the recent growth of its contact count.

Snapshots are numbered backwards from the latest contact, so 0 is the most recent. Indices are not clamped, so the
earliest contact falls in snapshot ``windows`` or higher. Contacts are treated as undirected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from kithgraph.functions.literals import double_literal
from kithgraph.functions.pairs import ORDERED_PAIR, PAIR_COLUMNS
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import store
from kithgraph.settings import PredictionSettings, require_count

# A weight is positive only above this fraction of its terms' magnitude; anything smaller is floating-point error.
CANCELLATION_TOLERANCE = 1e-12
IS_LINK = f"weight > {double_literal(CANCELLATION_TOLERANCE)} * magnitude"


class ZeroWidthError(ValueError):
    """Raised when the log spans fewer seconds than there are windows, which would give zero-width snapshots."""


@dataclass(frozen=True)
class Timeline:
    """Snapshots of ``width`` seconds that end at ``latest`` and extend back to ``earliest``."""

    earliest: int
    latest: int
    width: int

    @classmethod
    def over(cls, earliest: int | None, latest: int | None, windows: int) -> "Timeline":
        """Divide a time range into ``windows``. An empty log (``None`` bounds) gives a timeline with no snapshots."""
        require_count("windows", windows)
        if earliest is None:
            return cls(earliest=1, latest=0, width=1)
        if latest - earliest < windows:
            raise ZeroWidthError(
                f"zero snapshot width: {latest - earliest} seconds cannot make {windows} windows"
            )
        return cls(earliest, latest, (latest - earliest) // windows)

    @property
    def oldest_snapshot(self) -> int:
        """The index of the snapshot containing the earliest contact, or -1 for an empty log."""
        return (self.latest - self.earliest) // self.width

    def snapshot_of(self, ts_expr: str = "ts") -> str:
        """Return a SQL expression for the index of the snapshot containing a timestamp."""
        return f"({self.latest}L - {ts_expr}) div {self.width}L"

    def last_second(self, snapshot: int | str) -> str:
        """Return a SQL expression for the last second of a snapshot."""
        return f"({self.latest}L - {snapshot} * {self.width}L)"


@dataclass(frozen=True)
class StoredLog:
    """A parsed contact log materialized for reuse, with the smaller id first and its time range precomputed."""

    contacts: DataFrame
    earliest: int | None
    latest: int | None

    @classmethod
    def of(cls, contacts: DataFrame) -> "StoredLog":
        """Materialize valid contacts ``(src, dst, ts)``."""
        stored = store(
            contacts.selectExpr(*ORDERED_PAIR, "ts"),
            earliest="min(ts)",
            latest="max(ts)",
        )
        return cls(stored.frame, stored.totals["earliest"], stored.totals["latest"])

    def timeline(self, windows: int) -> Timeline:
        """Divide the log's time range into ``windows``."""
        return Timeline.over(self.earliest, self.latest, windows)


def compute_timeline(
    contacts: DataFrame, windows: int = PredictionSettings.windows
) -> Timeline:
    """Compute the log's time range and divide it into ``windows``; raises :class:`ZeroWidthError` if it is too short."""
    require_count("windows", windows)
    return Timeline.over(*contacts.selectExpr("min(ts)", "max(ts)").first(), windows)


def assign_snapshots(contacts: DataFrame, timeline: Timeline) -> DataFrame:
    """Return ``(src, dst, ts, snapshot)`` for every contact, with the smaller id first."""
    return contacts.selectExpr(
        *ORDERED_PAIR, "ts", f"{timeline.snapshot_of()} AS snapshot"
    )


def snapshot_counts(
    snapshot_contacts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*group_cols, src, dst, snapshot, contacts)`` for each pair and snapshot with contacts."""
    return aggregate(
        snapshot_contacts, [*group_cols, *PAIR_COLUMNS, "snapshot"], contacts="count(1)"
    )


def compute_snapshot_deltas(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``diff``, the change in contact count since the preceding snapshot, treating a missing row as 0 contacts.

    Gaps are not filled, so a drop to zero produces no row. Each window partition has at most one row per snapshot,
    regardless of the pair's contact volume.
    """
    previous_snapshot_window = f"PARTITION BY {', '.join([*group_cols, *PAIR_COLUMNS])} ORDER BY snapshot RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING"
    return counts.selectExpr(
        "*",
        f"contacts - coalesce(sum(contacts) OVER ({previous_snapshot_window}), 0) AS diff",
    )


def compute_decayed_weights(
    deltas: DataFrame, decay: float | Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*group_cols, src, dst, weight, magnitude)`` for every pair with a contact.

    ``weight`` is the sum of the terms ``diff * decay ** snapshot``, and ``magnitude`` the sum of their absolute values.
    """
    terms = deltas.withColumn("term", expr("diff") * F.pow(lit(decay), "snapshot"))
    return aggregate(
        terms,
        [*group_cols, *PAIR_COLUMNS],
        weight="sum(term)",
        magnitude="sum(abs(term))",
    )


def filter_growing_links(weights: DataFrame) -> DataFrame:
    """Keep the pairs whose weight is positive beyond rounding error. Vertices with no remaining pairs are dropped."""
    return weights.filter(IS_LINK).drop("magnitude")


def compute_signed_weights(weights: DataFrame) -> DataFrame:
    """Add ``is_link`` to all pairs, including declining ones. Weights whose terms cancel out are set to exactly 0."""
    weight_expr = f"if(abs(weight) > {double_literal(CANCELLATION_TOLERANCE)} * magnitude, weight, 0) AS weight"
    return weights.selectExpr(
        "* EXCEPT (weight, magnitude)", weight_expr, f"{IS_LINK} AS is_link"
    )


def compute_pair_weights(
    contacts: DataFrame,
    settings: PredictionSettings = PredictionSettings(),
    timeline: Timeline | None = None,
) -> DataFrame:
    """Return :func:`compute_decayed_weights` for a contact log; pass ``timeline`` if its time range is already known."""
    timeline = timeline or compute_timeline(contacts, settings.windows)
    return compute_decayed_weights(
        compute_snapshot_deltas(snapshot_counts(assign_snapshots(contacts, timeline))),
        settings.decay,
    )


def temporal_graph(
    contacts: DataFrame,
    settings: PredictionSettings = PredictionSettings(),
    timeline: Timeline | None = None,
) -> DataFrame:
    """Return the links ``(src, dst, weight)`` for pairs with a growing contact count, including self-loops."""
    return filter_growing_links(compute_pair_weights(contacts, settings, timeline))
