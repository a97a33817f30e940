"""End-to-end jobs that run on a data folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kithgraph.plans import (
    community_detection,
    link_prediction,
    publishing,
    resumable_search,
)
from kithgraph.plans.edge_maintenance import EdgeStore, TriangleStore
from kithgraph.plans.prediction_refresh import PredictionStore
from kithgraph.queries.inputs import load_contacts, load_seeds, run_search
from kithgraph.runtime.scratch import (
    materialize,
    new_workspace,
    new_scratch_path,
    scratch_scope,
)
from kithgraph.runtime.threads import run_concurrently
from kithgraph.settings import PredictionSettings
from kithgraph.sources.sinks import Sink, resolve_sink
from kithgraph.sources.tables import load_table
from kithgraph.sources.text import write_feed


def detect_local_communities(
    spark: SparkSession, folder: str, destination: Sink | str | None = None
) -> DataFrame:
    """Run community detection on CSV inputs, write its four output tables, and return the node table."""
    workspace = new_workspace(spark, "communities")
    with scratch_scope(spark):
        paths = _export_feeds(spark, folder, "graph_edges", "vertex_labels")
        job = community_detection.detect_local_communities(
            spark,
            *paths,
            load_seeds(spark, folder),
            destination or workspace,
            quarantine=workspace,
            max_rejected=1.0
        )
    return job.tables["lcd_node"]


def predict_links(
    spark: SparkSession, folder: str, destination: Sink | str | None = None
) -> DataFrame:
    """Run link prediction on CSV inputs, write its four output tables, and return the scored links."""
    workspace = new_workspace(spark, "links")
    with scratch_scope(spark):
        paths = _export_feeds(spark, folder, "contacts", "heldout_links")
        job = link_prediction.predict_links(
            spark,
            *paths,
            destination or workspace,
            quarantine=workspace,
            max_rejected=1.0
        )
    return job.tables["tlp_link"]


def publish_result_tables(
    spark: SparkSession, folder: str, destination: Sink | str | None = None
) -> DataFrame:
    """Overwrite the eight output tables of both jobs and return each table's row count, vertex count and total."""
    read_table = partial(load_table, spark, folder)
    search_fn = partial(run_search, spark, folder)
    community_tables = community_detection.build_community_tables(
        search_fn, read_table("graph_edges"), read_table("vertex_labels")
    )
    link_tables = link_prediction.prediction_tables(
        load_contacts(spark, folder), read_table("heldout_links")
    )
    return publishing.publish_result_tables(
        community_tables | link_tables, destination or new_workspace(spark, "tables")
    )


def roll_back_result_tables(
    spark: SparkSession, folder: str, destination: Sink | str | None = None
) -> DataFrame:
    """Publish the link tables, overwrite them with a trial run (decay 0.5), roll back, and summarise both versions."""
    sink = resolve_sink(
        destination or new_workspace(spark, "tables"), keep_previous=True
    )
    inputs = materialize(load_contacts(spark, folder)), load_table(
        spark, folder, "heldout_links"
    )
    baseline_tables, trial_tables = run_concurrently(
        spark,
        partial(link_prediction.prediction_tables, *inputs),
        partial(
            link_prediction.prediction_tables, *inputs, PredictionSettings(decay=0.5)
        ),
    )
    sink.replace(baseline_tables)
    trial_summary = materialize(publishing.publish_result_tables(trial_tables, sink))
    restored_summary = publishing.roll_back_result_tables(spark, sink, "tlp_link")
    return trial_summary.selectExpr("'trial' AS version", "*").union(
        restored_summary.selectExpr("'restored'", "*")
    )


def resume_community_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a community search after step 1, resume it from its persisted state, and return the members."""
    inputs = (
        load_table(spark, folder, "graph_edges"),
        load_seeds(spark, folder),
        new_workspace(spark, "search"),
    )
    resumable_search.resume_community_detection(*inputs, stop_after=1)
    return resumable_search.resume_community_detection(*inputs)


def refresh_link_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the scores for all earlier contact batches, ingest the latest batch, and return the score changes."""
    contacts = load_table(spark, folder, "contacts")
    latest_delivery_date = lit(contacts.selectExpr("max(delivered_on)").first()[0])
    store = PredictionStore(spark, new_workspace(spark, "predictions"))
    store.take_in(
        contacts.filter(col("delivered_on") < latest_delivery_date),
        may_be_too_short=True,
    )
    return store.take_in(contacts.filter(col("delivered_on") == latest_delivery_date))


def merge_edge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed of inserts and deletes into the stored edge table and return the active edges."""
    store = EdgeStore(spark, new_workspace(spark, "edges"))
    store.initialize(load_table(spark, folder, "graph_edges"))
    store.apply(load_table(spark, folder, "edge_changes"))
    return store.edges()


def refresh_triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored triangle counts from the edge change feed and return the vertices whose count changed."""
    store = TriangleStore(spark, new_workspace(spark, "triangles"))
    store.initialize(load_table(spark, folder, "graph_edges"))
    return store.refresh(load_table(spark, folder, "edge_changes"))


def _export_feeds(spark: SparkSession, folder: str, *tables: str) -> list[str]:
    """Export all rows of each table in the CSV format the jobs read, and return the paths."""
    paths = [new_scratch_path(spark) for _ in tables]
    dfs = (load_table(spark, folder, name).drop("delivered_on") for name in tables)
    run_concurrently(
        spark, *(partial(write_feed, df, path) for df, path in zip(dfs, paths))
    )
    return paths
