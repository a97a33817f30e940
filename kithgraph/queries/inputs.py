"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.community.search import SearchResult, search_communities
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.links.history import ContactHistory
from kithgraph.operators.temporal.contacts import valid_contacts
from kithgraph.operators.temporal.snapshots import (
    Timeline,
    assign_snapshots,
    snapshot_counts,
    temporal_graph,
    compute_timeline,
)
from kithgraph.sources.tables import load_table


def load_graph(spark: SparkSession, folder: str) -> Graph:
    """Build an undirected graph from ``graph_edges``."""
    return Graph.from_edges(load_table(spark, folder, "graph_edges"))


def load_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Read the seed vertices for all requests."""
    return load_table(spark, folder, "start_vertices")


def run_search(spark: SparkSession, folder: str) -> SearchResult:
    """Run community search on ``graph_edges`` using the combined seeds of all requests."""
    return search_communities(load_graph(spark, folder), load_seeds(spark, folder))


def load_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid rows of ``contacts`` as ``(src, dst, ts)``."""
    return valid_contacts(load_table(spark, folder, "contacts"))


def load_snapshot_counts(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Timeline]:
    """Return the contact counts per pair and snapshot, along with the timeline."""
    contacts = load_contacts(spark, folder)
    timeline = compute_timeline(contacts)
    return snapshot_counts(assign_snapshots(contacts, timeline)), timeline


def load_contact_graph(spark: SparkSession, folder: str) -> Graph:
    """Build the time-weighted contact graph."""
    return Graph.from_links(temporal_graph(load_contacts(spark, folder)))


def load_history(spark: SparkSession, folder: str) -> ContactHistory:
    """Build the time-weighted contact graph and the set of pairs with prior contact."""
    return ContactHistory.from_contacts(load_contacts(spark, folder))
