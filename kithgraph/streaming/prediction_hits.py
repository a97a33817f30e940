"""Match a stream of held-out links against stored recommendations to track prediction hits."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.graph.edges import BOTH_DIRECTIONS
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.sieves import Sieve
from kithgraph.sources.tables import SCHEMAS
from kithgraph.sources.versioned import KeyedTable
from kithgraph.streaming.job import StreamJob

_RECOMMENDATION_SCHEMA = "id bigint, other_id bigint, rank int"
_KEYS = ["id", "other_id"]


class PredictionHits(StreamJob):
    """Counts the streamed links that match each stored recommendation, in either direction."""

    source_schema = SCHEMAS["heldout_links"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._recommendations = KeyedTable(
            spark, f"{folder}/recommendations", _RECOMMENDATION_SCHEMA, _KEYS
        )
        self._hits = KeyedTable(
            spark,
            f"{folder}/hits",
            f"{_RECOMMENDATION_SCHEMA}, sightings bigint",
            _KEYS,
        )

    def initialize(self, recommendations: DataFrame) -> "PredictionHits":
        """Store the recommendations ``(id, other_id, rank)`` before the first batch, unless already initialized."""
        self._recommendations.upsert(0, recommendations)
        return self

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the hit counts. Links are pre-aggregated, so a frequently repeated link is a single row in the join.

        Stored recommendations are prefiltered by the batch's links to avoid shuffling all of them in every batch.
        """
        links = batch.selectExpr(BOTH_DIRECTIONS).withColumnRenamed("nbr", "other_id")
        link_counts = self._recommendations.probe(
            aggregate(links, _KEYS, sightings="count(1)")
        )
        candidates = Sieve.of(link_counts.frame.select(*_KEYS), link_counts.rows).mark(
            self._recommendations.around(link_counts), named=_KEYS
        )
        batch_hits = self._hits.probe(
            link_counts.frame.join(candidates.filter("named").drop("named"), _KEYS)
        )
        combined = batch_hits.frame.unionByName(
            self._hits.matching(batch_hits, before=batch_id)
        )
        self._hits.upsert(
            batch_id, aggregate(combined, [*_KEYS, "rank"], sightings="sum(sightings)")
        )

    def result(self) -> DataFrame:
        """Return ``(id, other_id, rank, sightings)`` for recommendations with at least one hit."""
        return self._hits.read()
