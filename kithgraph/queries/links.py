"""Link scores, recommendations and their evaluation against ``heldout_links``."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import result_tables
from kithgraph.operators.links import evaluation, forecast, recommend, two_hop
from kithgraph.plans import link_experiments
from kithgraph.queries.inputs import (
    load_contact_graph,
    load_contacts,
    load_history,
    load_snapshot_counts,
    run_search,
)
from kithgraph.runtime.scratch import materialize
from kithgraph.runtime.threads import run_concurrently
from kithgraph.sources.tables import load_table


def link_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every pair connected by a two-hop path, keyed by numeric vertex ID."""
    return two_hop.compute_link_scores(load_contact_graph(spark, folder))


def two_hop_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each link score into its contributing terms."""
    return two_hop.two_hop_paths(load_contact_graph(spark, folder))


def link_node_table(spark: SparkSession, folder: str) -> DataFrame:
    """Format each endpoint of a scored pair as a node for visualisation."""
    return result_tables.build_link_node_table(load_contact_graph(spark, folder))


def link_baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard neighbourhood-based baseline scores for all two-hop pairs."""
    return two_hop.compute_neighborhood_scores(load_contact_graph(spark, folder)).drop(
        "path_score"
    )


def three_hop_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the held-out pairs using two-hop and three-hop paths."""
    graph, pairs = run_concurrently(
        spark,
        lambda: load_contact_graph(spark, folder),
        lambda: materialize(
            evaluation.normalize_held_out_pairs(_load_held_out(spark, folder))
        ),
    )
    return two_hop.compute_three_hop_scores(graph, pairs)


def top_new_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 recommendations per account by link score, excluding previous contacts."""
    return recommend.top_new_links(load_history(spark, folder))


def approx_top_new_links(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate :func:`top_new_links`, stopping the search around hubs once 90% recall is guaranteed."""
    return recommend.top_new_links(load_history(spark, folder), recall=0.9).select(
        "id", "other_id", "score", "rank"
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate link score quantiles to help choose a publishing threshold."""
    return evaluation.approx_score_quantiles(load_contact_graph(spark, folder))


def closure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the triadic closure rate of previously unlinked pairs, by number of common neighbours."""
    counts, _ = load_snapshot_counts(spark, folder)
    return evaluation.compute_closure_rates(counts)


def link_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision@k and recall@k of the scored pairs for four values of k."""
    return evaluation.compute_link_precision_recall(
        load_history(spark, folder), _load_held_out(spark, folder)
    )


def link_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under the ROC curve over all vertex pairs."""
    return evaluation.compute_link_auc(
        load_history(spark, folder), _load_held_out(spark, folder)
    )


def link_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the recommendations by hit rate, recall and mean reciprocal rank (MRR)."""
    history = load_history(spark, folder)
    return evaluation.compute_ranking_metrics(
        recommend.top_new_links(history), history.known, _load_held_out(spark, folder)
    )


def link_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a grid of three decay factors and three window counts against the new held-out links."""
    return link_experiments.run_link_parameter_sweep(
        load_contacts(spark, folder), _load_held_out(spark, folder)
    )


def link_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest link prediction at three historical cut-offs, evaluating each against the following period."""
    return link_experiments.run_link_backtest(load_contacts(spark, folder))


def community_link_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast new links within and between communities."""
    history, assignments = run_concurrently(
        spark,
        lambda: load_history(spark, folder),
        lambda: materialize(run_search(spark, folder).growth.assignments()),
    )
    return forecast.forecast_community_links(history.graph, history.known, assignments)


def _load_held_out(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "heldout_links")
