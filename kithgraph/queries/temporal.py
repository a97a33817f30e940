"""Temporal queries over the contact log."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.graph import edges, flow
from kithgraph.operators.temporal import activity, chains, contacts, snapshots
from kithgraph.plans.publishing import publish_backbone
from kithgraph.queries.inputs import load_contacts, load_seeds, load_snapshot_counts
from kithgraph.runtime.frames import create_literal_df
from kithgraph.runtime.scratch import new_workspace
from kithgraph.sources.sinks import Sink
from kithgraph.sources.tables import load_table


def contact_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the invalid, duplicate and late-arriving rows in each daily delivery."""
    return contacts.build_delivery_report(load_table(spark, folder, "contacts"))


def time_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log's earliest and latest timestamps and its snapshot width, or no rows if the log is empty."""
    timeline_df = create_literal_df(
        spark, [asdict(snapshots.compute_timeline(load_contacts(spark, folder)))]
    )
    return timeline_df.filter("earliest <= latest").selectExpr(
        *(f"bigint({name}) AS {name}" for name in timeline_df.columns)
    )


def assign_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid contact to a snapshot."""
    contacts_df = load_contacts(spark, folder)
    return snapshots.assign_snapshots(
        contacts_df, snapshots.compute_timeline(contacts_df)
    )


def snapshot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each pair's contacts per snapshot."""
    counts_df, _ = load_snapshot_counts(spark, folder)
    return counts_df


def snapshot_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Report each snapshot's time bounds and contact volume."""
    return activity.snapshot_calendar(*load_snapshot_counts(spark, folder))


def snapshot_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's contact count per snapshot and its change from the previous snapshot."""
    return snapshots.compute_snapshot_deltas(snapshot_counts(spark, folder))


def decayed_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each pair by the time-decayed change in its contact count, including pairs with declining contact."""
    return snapshots.compute_signed_weights(
        snapshots.compute_pair_weights(load_contacts(spark, folder))
    )


def temporal_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Build the graph of pairs whose contact frequency is increasing."""
    return snapshots.temporal_graph(load_contacts(spark, folder))


def weighted_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's weighted degree to find the accounts with the most growth in contact."""
    return edges.compute_weighted_degrees(temporal_graph(spark, folder))


def link_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new, retained, returning and lapsed pairs in each snapshot."""
    return activity.compute_link_turnover(*load_snapshot_counts(spark, folder))


def trace_contact_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Find the accounts reachable from the seeds by time-respecting paths, with earliest arrival and predecessor."""
    return chains.trace_contact_chains(
        load_contacts(spark, folder), load_seeds(spark, folder)
    )


def contact_backbone(
    spark: SparkSession, folder: str, destination: Sink | str | None = None
) -> DataFrame:
    """Extract and render the time-weighted contact graph's backbone: the strongest edges that keep it connected."""
    return publish_backbone(
        temporal_graph(spark, folder), destination or new_workspace(spark, "backbone")
    )


def contact_flow_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components, and the accounts only upstream or only downstream of the largest."""
    return flow.find_strongly_connected_components(load_contacts(spark, folder))


def approx_active_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active accounts and pairs over a rolling 30-day window."""
    return activity.approx_active_vertices(load_contacts(spark, folder))
