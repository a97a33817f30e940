"""Streaming jobs that incrementally maintain vertex degrees and triangles."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.graph.changes import compute_degree_deltas
from kithgraph.operators.graph.edges import (
    BOTH_DIRECTIONS,
    compute_degrees,
    normalize_pairs,
)
from kithgraph.operators.graph.triangles import CORNERS, list_triangles_with_edges
from kithgraph.operators.temporal.contacts import valid_contacts
from kithgraph.plans.edge_maintenance import EdgeStore
from kithgraph.runtime.frames import aggregate
from kithgraph.sources.tables import SCHEMAS
from kithgraph.sources.versioned import KeyedTable
from kithgraph.streaming.job import StreamJob


class LiveDegrees(StreamJob):
    """Maintains each vertex's degree from a stream of edge changes. A self-loop counts twice.

    Table version 0 holds the initial graph, so batch n writes version n + 1.
    """

    source_schema = SCHEMAS["edge_changes"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edge_store = EdgeStore(spark, folder)
        self._degrees = KeyedTable(
            spark, f"{folder}/degrees", "id bigint, degree bigint", ["id"]
        )

    def initialize(self, edges: DataFrame) -> "LiveDegrees":
        """Store the initial graph before the first batch. Does nothing if already initialized."""
        if not self._degrees.versions():
            self.edge_store.initialize(edges)
            self._degrees.upsert(0, compute_degrees(self.edge_store.edges(before=1)))
        return self

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the edge changes and update the endpoint degrees for those that took effect."""
        version = batch_id + 1
        applied_changes = self.edge_store.apply(batch, version)
        deltas = self._degrees.probe(
            compute_degree_deltas(applied_changes).withColumnRenamed("shift", "degree")
        )
        combined = deltas.frame.unionByName(
            self._degrees.matching(deltas, before=version)
        )
        self._degrees.upsert(version, aggregate(combined, ["id"], degree="sum(degree)"))

    def result(self) -> DataFrame:
        """Return ``(id, degree)``. A vertex whose edges were all removed is kept with degree 0."""
        return self._degrees.read()


class TriangleClosures(StreamJob):
    """Tracks each triangle in the contact graph, its closing time, and the delay between its second and third edges.

    An edge's timestamp is its pair's earliest contact. A batch recomputes only the triangles containing an edge that
    it adds or backdates. Edges are stored in both directions, so only the buckets of the batch's endpoints are read.
    """

    source_schema = SCHEMAS["contacts"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._arcs = KeyedTable(
            spark,
            f"{folder}/arcs",
            "id bigint, nbr bigint, joined bigint",
            ["id", "nbr"],
            ["id"],
        )
        schema = "id_a bigint, id_b bigint, id_c bigint, closed_ts bigint, open_seconds bigint"
        self._triangles = KeyedTable(spark, f"{folder}/triangles", schema, CORNERS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert new and backdated edges, then the triangles that contain them."""
        pairs = aggregate(
            normalize_pairs(valid_contacts(batch), "ts"), PAIR_COLUMNS, joined="min(ts)"
        )
        incoming = self._arcs.probe(pairs.selectExpr(BOTH_DIRECTIONS, "joined"))
        existing = self._arcs.matching(incoming, before=batch_id).withColumnRenamed(
            "joined", "so_far"
        )
        compared = incoming.frame.join(existing, ["id", "nbr"], "left")
        self._arcs.upsert(
            batch_id, compared.filter("so_far IS NULL OR joined < so_far")
        )
        changed_edges = (
            self._arcs.written_in(batch_id)
            .filter("id < nbr")
            .toDF(*PAIR_COLUMNS, "joined")
        )
        triangles = list_triangles_with_edges(
            self._arcs.around(incoming, before=batch_id + 1), changed_edges, "joined"
        )
        time_exprs = "sides[2] AS closed_ts", "sides[2] - sides[1] AS open_seconds"
        self._triangles.upsert(batch_id, triangles.selectExpr(*CORNERS, *time_exprs))

    def result(self) -> DataFrame:
        """Return ``(id_a, id_b, id_c, closed_ts, open_seconds)``."""
        return self._triangles.read()
