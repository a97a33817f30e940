"""Analyses of the static graph in ``graph_edges``."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import result_tables
from kithgraph.operators.graph import (
    circles,
    components,
    density,
    edges,
    estimates,
    model,
    modularity,
    profile,
    similarity,
    traversal,
    triangles,
)
from kithgraph.operators.graph.subgraphs import smallest_labels, subgraph
from kithgraph.queries.inputs import load_graph, load_seeds
from kithgraph.runtime.scratch import new_workspace
from kithgraph.sources.sinks import FolderSink, write_tables
from kithgraph.sources.tables import load_table


def edge_list_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls, duplicates, reciprocal edges and self-loops in the edge list."""
    return profile.profile_edge_list(load_table(spark, folder, "graph_edges"))


def degree_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket vertices by neighbour count and report the two-hop paths (wedges) each bucket generates."""
    return profile.profile_degrees(load_graph(spark, folder))


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct edge endpoints."""
    return edges.vertices(load_table(spark, folder, "graph_edges"))


def canonical_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the edge list into weighted undirected edges."""
    return edges.canonical_edges(load_table(spark, folder, "graph_edges"))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the degree of each vertex."""
    return edges.compute_degrees(load_table(spark, folder, "graph_edges"))


def neighbor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Build each vertex's full adjacency list, including duplicates."""
    return profile.neighbor_lists(load_graph(spark, folder))


def neighbor_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List each vertex's distinct neighbours in pages of bounded size."""
    return profile.paginate_neighbors(load_graph(spark, folder))


def link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Format each edge row as a link of weight 1 for visualisation."""
    return result_tables.link_table(load_table(spark, folder, "graph_edges"))


def seed_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct seeds that exist in the graph."""
    return model.filter_seed_vertices(
        load_graph(spark, folder), load_seeds(spark, folder)
    )


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's triangle count and local clustering coefficient."""
    return triangles.triangle_counts(load_graph(spark, folder)).drop("degree")


def edge_common_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Count the common neighbours of each edge's endpoints, to distinguish intra-community edges from bridges."""
    return triangles.count_edge_common_neighbors(load_graph(spark, folder))


def neighbor_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vertex's circles: the connected components of its ego network, excluding the vertex itself."""
    return circles.find_neighbor_circles(load_graph(spark, folder))


def label_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled vertices and the edges whose endpoints share a label, and return those edges."""
    labels = smallest_labels(load_table(spark, folder, "vertex_labels"))
    labelled_graph = subgraph(
        load_graph(spark, folder), labels, "label IS NOT NULL", "src_label = dst_label"
    )
    tables = {
        "vertices": labelled_graph.vertices.select("id", "label"),
        "edges": labelled_graph.edges.selectExpr("src", "dst", "src_label AS label"),
    }
    return write_tables(FolderSink(new_workspace(spark, "subgraph")), tables)["edges"]


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the graph."""
    return components.find_connected_components(load_graph(spark, folder))


def seed_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vertex's nearest seed and the hop distance to it."""
    return traversal.compute_seed_distances(
        load_graph(spark, folder), load_seeds(spark, folder)
    )


def seeded_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all vertices by proximity to the seeds with 20 iterations of personalised PageRank."""
    return traversal.compute_personalized_pagerank(
        load_graph(spark, folder), load_seeds(spark, folder)
    )


def spread_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in missing vertex labels by label propagation."""
    return traversal.propagate_labels(
        load_graph(spark, folder), load_table(spark, folder, "vertex_labels")
    )


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the k-core number of each vertex."""
    return density.compute_core_numbers(load_graph(spark, folder))


def triangle_truss(spark: SparkSession, folder: str) -> DataFrame:
    """Find triangle-dense groups as the connected components of the full graph's 4-truss."""
    return density.find_triangle_truss(load_graph(spark, folder))


def modularity_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the full graph into communities by modularity optimisation."""
    return modularity.find_modularity_communities(load_graph(spark, folder))


def approx_triangle_total(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of triangles and the transitivity."""
    return estimates.approx_triangle_total(load_graph(spark, folder))


def approx_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of vertices within two hops of each vertex."""
    return estimates.approx_two_hop_reach(load_graph(spark, folder))


def approx_similar_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Find vertex pairs with at least three common neighbours and a Jaccard similarity of at least 0.5."""
    return similarity.find_similar_neighborhoods(load_graph(spark, folder))
