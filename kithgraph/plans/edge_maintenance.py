"""Incrementally maintain a stored edge table and its triangle counts from a change feed."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.functions.pairs import ENDPOINTS_NOT_NULL, ORDERED_PAIR, PAIR_COLUMNS
from kithgraph.operators.graph.changes import (
    IS_VALID_CHANGE,
    filter_effective_changes,
    compute_triangle_deltas,
    get_latest_changes,
)
from kithgraph.operators.graph.edges import BOTH_DIRECTIONS, normalize_pairs
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.graph.triangles import triangle_counts
from kithgraph.runtime.threads import run_concurrently
from kithgraph.settings import require_count
from kithgraph.sources.tables import SCHEMAS
from kithgraph.sources.versioned import BatchLog, KeyedTable


class EdgeStore:
    """The distinct undirected edges of a graph, stored in ``folder``.

    A deleted edge is kept as a tombstone so that an older, late-arriving change cannot override the deletion. Invalid
    changes are deduplicated and written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "src bigint, dst bigint, present boolean, changed_at timestamp, change_id bigint, shift int"
        self._pairs = KeyedTable(spark, f"{folder}/pairs", schema, PAIR_COLUMNS)
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", SCHEMAS["edge_changes"]
        )

    def initialize(self, edges: DataFrame) -> None:
        """Write the initial edges as version 0, unless the store is already initialized."""
        if not self._pairs.versions():
            pairs = (
                edges.filter(ENDPOINTS_NOT_NULL).selectExpr(*ORDERED_PAIR).distinct()
            )
            null_change_exprs = (
                "timestamp(NULL) AS changed_at",
                "bigint(NULL) AS change_id",
            )
            self._pairs.upsert(
                0,
                pairs.selectExpr(
                    *PAIR_COLUMNS, "true AS present", *null_change_exprs, "1 AS shift"
                ),
            )

    def apply(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Merge a batch of changes and return those that took effect, with their ``shift``.

        Previously applied changes have no effect. Pass a ``version`` to get the same result on a retry.
        """
        version = (
            max(self._pairs.versions(), default=0) + 1 if version is None else version
        )
        require_count("version", version)
        invalid_changes = changes.filter(f"NOT {IS_VALID_CHANGE}").distinct()
        latest_changes, _ = run_concurrently(
            changes.sparkSession,
            lambda: self._pairs.probe(get_latest_changes(changes)),
            lambda: self.quarantine.write(
                version,
                invalid_changes.join(self.quarantine.read(), "change_id", "left_anti"),
            ),
        )
        self._pairs.upsert(
            version,
            filter_effective_changes(
                latest_changes.frame,
                self._pairs.matching(latest_changes, before=version),
            ),
        )
        return self._pairs.written_in(version)

    def edges(self, before: int | None = None) -> DataFrame:
        """Return ``(src, dst, change_id)`` for non-deleted edges; ``change_id`` is null if an edge never changed."""
        return (
            self._pairs.read(before)
            .filter("present")
            .select(*PAIR_COLUMNS, "change_id")
        )


class TriangleStore:
    """An :class:`EdgeStore` with per-vertex triangle counts, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.edge_store = EdgeStore(spark, folder)
        self._counts = KeyedTable(
            spark,
            f"{folder}/triangles",
            "id bigint, triangles bigint, previous bigint",
            ["id"],
        )
        self._arcs = KeyedTable(
            spark, f"{folder}/arcs", "id bigint, nbr bigint", ["id", "nbr"], ["id"]
        )

    def initialize(self, edges: DataFrame) -> None:
        """Write the initial edges and their triangle counts, unless the store is already initialized."""

        def initialize_counts() -> None:
            if not self._counts.versions():
                self._counts.upsert(
                    0,
                    triangle_counts(Graph.from_edges(edges)).selectExpr(
                        "*", "0L AS previous"
                    ),
                )

        def initialize_arcs() -> None:
            self._arcs.upsert(
                0, normalize_pairs(edges).distinct().selectExpr(BOTH_DIRECTIONS)
            )

        run_concurrently(
            edges.sparkSession,
            lambda: self.edge_store.initialize(edges),
            initialize_counts,
            initialize_arcs,
        )

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` and return ``(id, old_triangles, new_triangles)`` for the vertices whose count changed.

        Only triangles that contain a changed edge are counted. After a failure, retry with the same changes.
        """
        version = max(self._counts.versions(), default=0) + 1
        applied_changes = self.edge_store.apply(changes, version)
        changed_arcs = self._arcs.probe(
            applied_changes.filter("shift <> 0 AND src <> dst").selectExpr(
                BOTH_DIRECTIONS, "shift"
            )
        )
        self._arcs.upsert(version, changed_arcs.frame, deleted="shift < 0")
        deltas = self._counts.probe(
            compute_triangle_deltas(
                self._arcs.around(changed_arcs, before=version), applied_changes
            )
        )
        deltas_with_counts = deltas.frame.join(
            self._counts.matching(deltas, before=version), "id", "left"
        )
        previous_expr = "coalesce(triangles, 0)"
        self._counts.upsert(
            version,
            deltas_with_counts.selectExpr(
                "id",
                f"{previous_expr} + shift AS triangles",
                f"{previous_expr} AS previous",
            ),
        )
        return self._counts.written_in(version).selectExpr(
            "id", "previous AS old_triangles", "triangles AS new_triangles"
        )

    def counts(self) -> DataFrame:
        """Return the current ``(id, triangles)``. A vertex without a row has no triangles."""
        return self._counts.read().select("id", "triangles")
