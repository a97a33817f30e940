"""Helpers for building small test DataFrames and graphs."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithgraph.operators.graph.model import Graph

# A clique with two leaves, a bridge and a triangle.
CLIQUE_AND_TRIANGLE = [
    *[(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)],
    *[(1, 5), (3, 10), (4, 6), (6, 7)],
    *[(7, 8), (7, 9), (8, 9)],
]


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow, which avoids starting Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def make_edges_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return frame(spark, "src bigint, dst bigint", edges)


def make_ids_df(spark: SparkSession, ids: Iterable[int]) -> DataFrame:
    return frame(spark, "id bigint", ((vertex,) for vertex in ids))


def make_graph(spark: SparkSession, edges: Iterable[tuple]) -> Graph:
    return Graph.from_edges(make_edges_df(spark, edges))


def make_keyed_graphs(spark: SparkSession, graphs: dict[int, list[tuple]]) -> Graph:
    """Combine independent graphs into one ``Graph`` keyed by column ``g``."""
    rows = ((key, *edge) for key, edges in graphs.items() for edge in edges)
    return Graph.from_edges(frame(spark, "g int, src bigint, dst bigint", rows), ["g"])


def make_weighted_graph(
    spark: SparkSession, links: dict[tuple[int, int], float]
) -> Graph:
    rows = ((*pair, float(weight)) for pair, weight in links.items())
    return Graph.from_links(frame(spark, "src bigint, dst bigint, weight double", rows))


def random_edges(
    rng: random.Random, num_vertices: int, num_edges: int
) -> list[tuple[int, int]]:
    """Sample edges between nearby vertices, producing triangles, duplicates, reversed edges and a few self-loops."""
    ids = rng.sample(range(-num_vertices, 2 * num_vertices), num_vertices)
    offsets = [0, *[1, -1, 2, -2] * 6, *range(3, 9)]
    return [
        (ids[i], ids[(i + rng.choice(offsets)) % num_vertices])
        for i in rng.choices(range(num_vertices), k=num_edges)
    ]
