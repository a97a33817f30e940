"""Backfill each streaming job from a stored table in several batches, restarting the job after each batch."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.queries.links import top_new_links
from kithgraph.runtime.scratch import new_workspace
from kithgraph.sources.tables import load_table
from kithgraph.streaming.deliveries import split_by_hash, split_by_arrival_order
from kithgraph.streaming.graph_updates import LiveDegrees, TriangleClosures
from kithgraph.streaming.ingest import ContactIngest
from kithgraph.streaming.pair_activity import (
    ContactBursts,
    DailyPairCounts,
    LinkRegister,
    WeeklyTemporalGraph,
)
from kithgraph.streaming.prediction_hits import PredictionHits

DELIVERIES = 3


def stream_contact_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest contacts into a table partitioned by day, deduplicating redelivered rows."""
    return ContactIngest(spark, new_workspace(spark, "ingest")).backfill(
        _load_contact_batches(spark, folder)
    )


def stream_daily_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily contact counts per pair, including late-arriving rows."""
    return DailyPairCounts(spark, new_workspace(spark, "daily-counts")).backfill(
        _load_contact_batches(spark, folder)
    )


def stream_temporal_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the time-weighted contact graph, using calendar weeks as snapshots."""
    return WeeklyTemporalGraph(spark, new_workspace(spark, "weekly-graph")).backfill(
        _load_contact_batches(spark, folder)
    )


def stream_new_links(spark: SparkSession, folder: str) -> DataFrame:
    """Track the first and last contact timestamps of each pair."""
    return LinkRegister(spark, new_workspace(spark, "link-register")).backfill(
        _load_contact_batches(spark, folder)
    )


def stream_contact_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise each pair's contacts into bursts with gaps of at most 30 minutes."""
    return ContactBursts(spark, new_workspace(spark, "bursts")).backfill(
        _load_contact_batches(spark, folder)
    )


def stream_triangle_closures(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each triangle when an incoming contact closes it."""
    return TriangleClosures(spark, new_workspace(spark, "closures")).backfill(
        _load_contact_batches(spark, folder)
    )


def stream_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update vertex degrees from the edge change feed."""
    job = LiveDegrees(spark, new_workspace(spark, "degrees")).initialize(
        load_table(spark, folder, "graph_edges")
    )
    return job.backfill(
        split_by_arrival_order(
            load_table(spark, folder, "edge_changes"), "change_id", DELIVERIES
        )
    )


def stream_prediction_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Record the recommendations that match incoming held-out links."""
    job = PredictionHits(spark, new_workspace(spark, "hits")).initialize(
        top_new_links(spark, folder)
    )
    return job.backfill(
        split_by_hash(load_table(spark, folder, "heldout_links"), DELIVERIES)
    )


def _load_contact_batches(spark: SparkSession, folder: str) -> list[DataFrame]:
    return split_by_arrival_order(
        load_table(spark, folder, "contacts"), "unix_date(delivered_on)", DELIVERIES
    )
