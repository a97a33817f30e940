"""Train unit-length vertex embeddings whose dot product measures vertex similarity."""

import logging

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal
from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import materialize, store_bucketed, tracked_tables
from kithgraph.runtime.skew import estimate_partitions
from kithgraph.settings import require_count

logger = logging.getLogger(__name__)

_LEARNING_RATE = 2.0
# Approximate number of values in a narrow row, the unit used to size tasks.
_VALUES_PER_ROW = 8


def train_vertex_embeddings(
    graph: Graph, dimensions: int = 32, epochs: int = 8, seed: int = 0
) -> DataFrame:
    """Return ``(id, embedding)`` for every vertex, where ``embedding`` is a unit vector of ``dimensions`` doubles.

    Training maximises the sum over edges of ``affinity * (x_u . x_v)``, minus the expected value for random endpoints.
    This is modularity with vectors in place of community labels; the second term prevents the embeddings from
    collapsing to one vector. Edge affinity is ``ln(1 + weight)``, normalized by degree so that hubs do not dominate.

    Each epoch is one step of projected gradient ascent for all vertices: one join and one aggregation. Vectors and arcs
    are co-bucketed, so an epoch shuffles only the messages between vertices. Vectors are initialized from a hash of the
    id and ``seed``, so the result is reproducible and the first epoch can compute neighbour vectors without a join.
    """
    require_count("dimensions", dimensions, minimum=2)
    require_count("epochs", epochs)
    vector_cols = [f"x{i}" for i in range(dimensions)]
    degrees = graph.vertices.select("id", "degree")
    arcs = graph.from_neighbors(
        degrees, graph.at_vertices(degrees.toDF("id", "own_degree"))
    )
    affinities = materialize(
        arcs.selectExpr(
            "id", "nbr", "log1p(weight) / sqrt(double(degree) * own_degree) AS affinity"
        )
    )
    num_buckets = estimate_partitions(
        graph.spark, 2 * graph.pair_count * dimensions / _VALUES_PER_ROW
    )
    hubs = graph.hubs.shards and graph.hubs.shards.selectExpr("id AS nbr")
    non_hub_arcs = store_bucketed(
        affinities.join(hubs, "nbr", "left_anti") if hubs else affinities,
        ["nbr"],
        num_buckets,
    )
    gradient_aggs = {
        f"pull_{x}": f"sum({double_literal(_LEARNING_RATE)} * affinity * {x})"
        for x in vector_cols
    }

    def initialize_vectors(df: DataFrame, id_col: str) -> DataFrame:
        init_exprs = (
            f"xxhash64({id_col}, {seed}, {i}) / {double_literal(2**63)} AS {x}"
            for i, x in enumerate(vector_cols)
        )
        return _normalize_vectors(df.selectExpr("*", *init_exprs), vector_cols)

    def join_neighbor_vectors(vectors: DataFrame) -> DataFrame:
        neighbor_vectors = vectors.selectExpr("id AS nbr", *vector_cols)
        non_hub_messages = non_hub_arcs.join(
            neighbor_vectors.hint("shuffle_hash"), "nbr"
        )
        if not hubs:
            return non_hub_messages
        hub_dfs = (
            df.join(hubs, "nbr", "left_semi") for df in (affinities, neighbor_vectors)
        )
        return non_hub_messages.unionByName(graph.hubs.join(*hub_dfs, ["nbr"], "id"))

    affinity_sums = store_bucketed(
        aggregate(affinities, ["id"], mass="sum(affinity)"), ["id"], num_buckets
    )
    vectors, previous_tables = initialize_vectors(affinity_sums, "id"), None
    for epoch in range(epochs if graph.vertex_count else 0):
        centroid = vectors.selectExpr(
            *(f"sum(mass * {x}) / sum(mass) AS {x}" for x in vector_cols)
        ).first()
        messages = (
            join_neighbor_vectors(vectors) if epoch else affinities
        ).repartition(num_buckets, "id")
        gradients = aggregate(
            messages if epoch else initialize_vectors(messages, "nbr"),
            ["id"],
            **gradient_aggs,
        )
        update_exprs = (
            f"(mass * {x} + pull_{x}) / mass - {double_literal(_LEARNING_RATE * centroid[x])} AS {x}"
            for x in vector_cols
        )
        updated = gradients.join(vectors.hint("shuffle_hash"), "id").selectExpr(
            "id", "mass", *update_exprs
        )
        with tracked_tables(graph.spark) as current_tables:
            vectors = store_bucketed(
                _normalize_vectors(updated, vector_cols), ["id"], num_buckets
            )
        if previous_tables:
            previous_tables.release()
        previous_tables = current_tables
        logger.info("epoch %d of %d done", epoch + 1, epochs)
    return vectors.selectExpr("id", f"array({', '.join(vector_cols)}) AS embedding")


def add_embedding_similarity(
    graph: Graph, embeddings: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add the cosine ``similarity`` of each ``(src, dst)`` pair, dropping pairs with a missing embedding."""
    dot_product = "aggregate(zip_with(src_embedding, dst_embedding, (a, b) -> a * b), 0D, (total, x) -> total + x)"
    return graph.with_ends(pairs, embeddings).selectExpr(
        *pairs.columns, f"{dot_product} AS similarity"
    )


def _normalize_vectors(vectors: DataFrame, vector_cols: list[str]) -> DataFrame:
    """Scale the vectors to unit L2 norm."""
    with_norm = vectors.selectExpr(
        "*", f"sqrt({' + '.join(f'{x} * {x}' for x in vector_cols)}) AS length"
    )
    other_cols = (name for name in vectors.columns if name not in vector_cols)
    return with_norm.selectExpr(
        *other_cols, *(f"{x} / length AS {x}" for x in vector_cols)
    )
