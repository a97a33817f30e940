"""Queries for each stage of the seeded community search, and reports on its results."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import result_tables
from kithgraph.operators.community import (
    accuracy,
    ascent,
    contraction,
    offers,
    reports,
    scoring,
)
from kithgraph.operators.community import search as searching
from kithgraph.operators.graph.model import Graph, filter_seed_vertices
from kithgraph.plans import community_sweep
from kithgraph.plans.publishing import publish_lineage, publish_overview
from kithgraph.queries.inputs import (
    load_contact_graph,
    load_graph,
    load_seeds,
    load_snapshot_counts,
    run_search,
)
from kithgraph.runtime.scratch import materialize, new_workspace, store
from kithgraph.runtime.skew import repeat_rows
from kithgraph.runtime.threads import run_concurrently
from kithgraph.sources.sinks import Sink
from kithgraph.sources.tables import load_table


def triangle_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every vertex by the triangle density of its neighbourhood."""
    return scoring.compute_triangle_centrality(load_graph(spark, folder))


def smooth_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a weighted average of each vertex's centrality and its neighbours' mean centrality."""
    return scoring.compute_vertex_scores(load_graph(spark, folder))


def scale_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the smoothed scores to symbol sizes of at most 30."""
    scores = store(smooth_scores(spark, folder), top="max(score)")
    return result_tables.scale_scores(scores.frame, scores.totals["top"])


def ascent_pointers(spark: SparkSession, folder: str) -> DataFrame:
    """Map every vertex to its highest-scoring neighbour in the ascent direction."""
    return _build_ascent_pointers(load_graph(spark, folder))


def ascent_basins(spark: SparkSession, folder: str) -> DataFrame:
    """Group the vertices by the local maximum that their ascent pointers lead to."""
    return ascent.find_ascent_basins(materialize(ascent_pointers(spark, folder)))


def walk_seeds(spark: SparkSession, folder: str, max_steps: int = 5) -> DataFrame:
    """Count the seed walkers at each vertex after every ascent step."""
    graph = load_graph(spark, folder)
    return ascent.walk_seeds(
        materialize(_build_ascent_pointers(graph)),
        filter_seed_vertices(graph, load_seeds(spark, folder)),
        max_steps,
    )


def find_centers(spark: SparkSession, folder: str, max_steps: int = 1) -> DataFrame:
    """Find the centers reached by following the ascent pointers from the seeds."""
    graph = load_graph(spark, folder)
    return ascent.find_centers(
        materialize(_build_ascent_pointers(graph)),
        filter_seed_vertices(graph, load_seeds(spark, folder)),
        max_steps,
    )


def initial_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a community around each center from the neighbours that share a triangle with it."""
    return _first_states(load_graph(spark, folder), folder).select(
        "id", "in_community", "community_id"
    )


def contract_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Contract each initial community into one vertex."""
    return _build_first_contraction(spark, folder).vertices.select(
        "id", "collapsed", "inside_edges", "in_community"
    )


def contract_edges(spark: SparkSession, folder: str) -> DataFrame:
    """List the edge rows of the graph after contracting each initial community into one vertex."""
    edge_rows = contraction.explode_edge_rows(
        _build_first_contraction(spark, folder).links
    )
    return repeat_rows(edge_rows, "copies").select("src", "dst", "weight")


def community_fitness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overall internal weight, boundary weight and fitness of the initial communities."""
    states = offers.expand_once(_build_first_contraction(spark, folder))
    return offers.compute_community_fitness(states).select(
        "inside_weight", "boundary_weight", "fitness"
    )


def attraction_offers(spark: SparkSession, folder: str) -> DataFrame:
    """List the unassigned vertices that a community attracts in the first step."""
    return offers.compute_attraction_offers(_build_first_contraction(spark, folder))


def merge_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the connection strength of adjacent communities, and flag those that merge in the first step."""
    return offers.compute_merge_offers(_build_first_contraction(spark, folder))


def expand_once(spark: SparkSession, folder: str) -> DataFrame:
    """Run one step of attraction and merging."""
    return offers.expand_once(_build_first_contraction(spark, folder)).select(
        "id", "community_id", "in_community", "inside_edges"
    )


def grow_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Grow the communities until they stop improving, and return the metrics of every step."""
    return run_search(spark, folder).growth.trace()


def community_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the members of the seeds' communities."""
    return run_search(spark, folder).growth.members()


def community_node_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the node table for visualization, with vertices sized by score and coloured by membership."""
    search = run_search(spark, folder)
    return result_tables.build_community_node_table(
        search.scores, search.top_score, search.growth.members()
    )


def community_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final community of each assigned vertex."""
    return run_search(spark, folder).growth.assignments()


def community_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each detected community: size, internal and cut edges, conductance and top-scoring vertex."""
    search = run_search(spark, folder)
    return reports.compute_community_quality(
        search.graph, materialize(search.growth.assignments()), search.scores
    )


def community_overview_links(
    spark: SparkSession, folder: str, destination: Sink | str | None = None
) -> DataFrame:
    """Publish an overview graph with one node per community, and return its links."""
    search = run_search(spark, folder)
    destination = destination or new_workspace(spark, "overview")
    return publish_overview(
        search.graph, materialize(search.growth.assignments()), destination
    )["overview_link"]


def community_fringe(spark: SparkSession, folder: str) -> DataFrame:
    """List the top five unassigned vertices per community, ranked by the share of their edges that lead into it."""
    search = run_search(spark, folder)
    return reports.find_community_fringe(
        search.graph, materialize(search.growth.assignments())
    )


def community_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the precision and recall of the detected members against the seeds' ground-truth labels."""
    graph = load_graph(spark, folder)
    seeds = load_seeds(spark, folder)
    search, targets = run_concurrently(
        spark,
        lambda: searching.search_communities(graph, seeds),
        lambda: accuracy.seed_targets(
            graph, seeds, load_table(spark, folder, "vertex_labels")
        ),
    )
    return accuracy.community_accuracy(search.growth.members(), targets)


def community_label_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each detected community to the ground-truth label with the highest F1 score."""
    search = run_search(spark, folder)
    labels = load_table(spark, folder, "vertex_labels")
    return accuracy.community_label_match(
        search.graph, materialize(search.growth.assignments()), labels
    )


def community_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare three attraction thresholds and two step limits by size, fitness and accuracy."""
    labels = load_table(spark, folder, "vertex_labels")
    return community_sweep.community_parameter_sweep(
        load_graph(spark, folder), load_seeds(spark, folder), labels
    )


def communities_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Find the communities of each seed request independently, in a single run."""
    return searching.find_communities_per_request(
        load_graph(spark, folder), load_seeds(spark, folder)
    )


def contact_graph_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Find the seeds' communities in the graph of growing contacts, with the members' scores."""
    search = searching.search_communities(
        load_contact_graph(spark, folder), load_seeds(spark, folder)
    )
    return search.growth.members().join(search.scores, "id")


def membership_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Search each snapshot's contact graph independently, and report which vertices joined, stayed or left."""
    return reports.compute_membership_changes(
        _search_snapshots(spark, folder).growth.members()
    )


def track_communities(
    spark: SparkSession, folder: str, destination: Sink | str | None = None
) -> DataFrame:
    """Track the seeds' communities across snapshots with stable ids as they merge, split and dissolve."""
    assignments = materialize(_search_snapshots(spark, folder).growth.assignments())
    return publish_lineage(assignments, destination or new_workspace(spark, "lineage"))


def _search_snapshots(spark: SparkSession, folder: str) -> searching.SearchResult:
    contact_counts, _ = load_snapshot_counts(spark, folder)
    snapshot_graphs = Graph.from_links(
        contact_counts.withColumnRenamed("contacts", "weight"), by=["snapshot"]
    )
    return searching.search_communities(snapshot_graphs, load_seeds(spark, folder))


def _build_ascent_pointers(graph: Graph) -> DataFrame:
    return ascent.build_ascent_pointers(
        graph, materialize(scoring.compute_vertex_scores(graph))
    )


def _first_states(graph: Graph, folder: str) -> DataFrame:
    _, centers = searching.compute_scores_and_centers(
        graph, load_seeds(graph.spark, folder)
    )
    return contraction.initialize_communities(graph, centers)


def _build_first_contraction(
    spark: SparkSession, folder: str
) -> contraction.ContractedGraph:
    graph = load_graph(spark, folder)
    return contraction.contract_graph(
        contraction.get_original_links(graph),
        materialize(_first_states(graph, folder)),
        graph.hubs,
    )
