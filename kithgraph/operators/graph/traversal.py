"""Traversals from seed or labelled vertices: BFS distances, label propagation and personalised PageRank."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal
from kithgraph.operators.graph.model import Graph, filter_seed_vertices
from kithgraph.operators.graph.subgraphs import smallest_labels
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import materialize, read_in_single_scan, store
from kithgraph.settings import require_count, require_number

_ITERATIONS_PER_CHECKPOINT = 5


def compute_seed_distances(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Return ``(id, hops, nearest_seed)`` for every vertex; both are null if no seed is reachable.

    ``nearest_seed`` is the smallest seed id at that distance.
    """
    sources = filter_seed_vertices(graph, seeds).selectExpr("id", "id AS nearest_seed")
    distances = _run_bfs(
        graph,
        sources,
        lambda messages: aggregate(messages, ["id"], nearest_seed="min(nearest_seed)"),
    )
    return distances.selectExpr("id", "wave AS hops", "nearest_seed")


def propagate_labels(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return ``(id, label, labelled_in)`` for every vertex; both are null in a component without a known label.

    Known labels are assigned in iteration 0. In each later iteration an unlabelled vertex takes the most common label
    among its labelled neighbours, the smallest on a tie. Labels never change once assigned.
    """

    def select_most_common_label(messages: DataFrame) -> DataFrame:
        votes = aggregate(messages, ["id", "label"], votes="count(1)")
        return aggregate(votes, ["id"], label="min(struct(-votes, label)).label")

    sources = smallest_labels(labels).join(graph.vertices, "id", "left_semi")
    return _run_bfs(graph, sources, select_most_common_label).selectExpr(
        "id", "label", "wave AS labelled_in"
    )


def _run_bfs(
    graph: Graph, sources: DataFrame, choose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a breadth-first search; ``choose`` reduces the messages to each newly visited vertex to one row.

    Each iteration reads only the current frontier's arcs and writes only the next frontier. In an undirected graph a
    frontier has no neighbours older than the previous frontier, so only the last two need to be excluded.
    """
    frontiers = [store(sources.selectExpr("*", "0 AS wave"))]
    unvisited_count = graph.vertex_count - frontiers[0].rows
    while frontiers[-1].rows and unvisited_count:
        messages = graph.by_vertex.at(frontiers[-1].frame).selectExpr(
            "nbr AS id", "id AS nbr", *sources.columns[1:]
        )
        unvisited_messages = graph.hubs.join(
            messages,
            read_in_single_scan(frontiers[-2:]).select("id"),
            ["id"],
            "nbr",
            "left_anti",
        )
        frontiers.append(
            store(
                choose(unvisited_messages).selectExpr("*", f"{len(frontiers)} AS wave")
            )
        )
        unvisited_count -= frontiers[-1].rows
    return graph.vertices.select("id").join(
        read_in_single_scan(frontiers), "id", "left"
    )


def compute_transition_probabilities(graph: Graph) -> DataFrame:
    """Return ``(id, nbr, share)``: the probability that a random walk at ``nbr`` moves to ``id``."""
    arcs = graph.from_neighbors(graph.vertices.select("id", "degree"))
    return materialize(
        arcs.selectExpr("id", "nbr", "(forward + backward) / degree AS share")
    )


def compute_personalized_pagerank(
    graph: Graph, seeds: DataFrame, restart: float = 0.15, iterations: int = 20
) -> DataFrame:
    """Return ``(id, score)``: personalised PageRank after exactly ``iterations`` updates, starting from the seeds.

    The scores sum to 1, or are all 0 if no seed is in the graph.
    """
    require_number("restart", restart)
    require_count("iterations", iterations)
    valid_seeds = store(filter_seed_vertices(graph, seeds))
    scores = valid_seeds.frame.selectExpr(
        "id", f"{double_literal(1 / max(valid_seeds.rows, 1))} AS score"
    )
    restart_scores = scores.selectExpr(
        "id", f"{double_literal(restart)} * score AS score"
    )
    transitions = compute_transition_probabilities(graph)
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        contributions = graph.from_neighbors(scores, transitions).selectExpr(
            "id", f"{double_literal(1 - restart)} * share * score AS score"
        )
        scores = aggregate(
            contributions.union(restart_scores), ["id"], score="sum(score)"
        )
    return aggregate(
        scores.union(graph.vertices.selectExpr("id", "0D")), ["id"], score="sum(score)"
    )
