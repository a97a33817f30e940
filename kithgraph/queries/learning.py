"""Queries that train models on the tables in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.learning.decay import fit_snapshot_weights
from kithgraph.operators.learning.embeddings import train_vertex_embeddings
from kithgraph.plans.training import learn_link_probability, learn_member_probability
from kithgraph.queries.inputs import (
    load_contact_graph,
    load_contacts,
    load_seeds,
    load_snapshot_counts,
    run_search,
)
from kithgraph.runtime.scratch import new_workspace
from kithgraph.sources.sinks import Sink
from kithgraph.sources.tables import load_table


def learned_link_probability(
    spark: SparkSession, folder: str, destination: Sink | str | None = None
) -> DataFrame:
    """Model the probability that a pair makes first contact within 30 days, and save the model and its AUC."""
    held_out = load_table(spark, folder, "heldout_links")
    return learn_link_probability(
        load_contacts(spark, folder),
        held_out,
        destination or new_workspace(spark, "models"),
    )


def learned_member_probability(
    spark: SparkSession, folder: str, destination: Sink | str | None = None
) -> DataFrame:
    """Model the probability that a vertex belongs to a seed's community, and save the models and their AUC."""
    seeds = load_seeds(spark, folder)
    labels = load_table(spark, folder, "vertex_labels")
    return learn_member_probability(
        run_search(spark, folder),
        seeds,
        labels,
        destination or new_workspace(spark, "models"),
    )


def learned_snapshot_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the weights of four earlier snapshots as predictors of the latest snapshot."""
    counts, _ = load_snapshot_counts(spark, folder)
    return fit_snapshot_weights(counts)


def learned_vertex_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Train a low-dimensional, unit-length embedding per account on the time-weighted contact graph."""
    return train_vertex_embeddings(load_contact_graph(spark, folder))
