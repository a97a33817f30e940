"""Single-pass operators on an edge list ``(src, dst)``.

Rows with a null endpoint are ignored. Duplicate rows count separately, and a self-loop counts twice at its vertex.
"""

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import ENDPOINTS_NOT_NULL, ORDERED_PAIR, PAIR_COLUMNS
from kithgraph.runtime.frames import aggregate, explode_structs_sql

BOTH_DIRECTIONS = explode_structs_sql(
    [{"id": "src", "nbr": "dst"}, {"id": "dst", "nbr": "src"}]
)


def explode_endpoints(edges: DataFrame, *columns: str) -> DataFrame:
    """Return one row ``(id, *columns)`` per endpoint of each edge."""
    return edges.filter(ENDPOINTS_NOT_NULL).selectExpr(
        "explode(array(src, dst)) AS id", *columns
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Return ``(id)`` for every distinct endpoint."""
    return explode_endpoints(edges).distinct()


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree)``, the number of edge endpoints at each vertex."""
    return aggregate(explode_endpoints(edges), ["id"], degree="count(1)")


def compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree, weighted_degree)`` for edges with a ``weight`` column."""
    return aggregate(
        explode_endpoints(edges, "weight"),
        ["id"],
        degree="count(1)",
        weighted_degree="sum(weight)",
    )


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight)`` per unordered pair, with ``src <= dst`` and the pair's row count as ``weight``."""
    return aggregate(
        edges.filter(ENDPOINTS_NOT_NULL).selectExpr(*ORDERED_PAIR),
        PAIR_COLUMNS,
        weight="count(1)",
    )


def normalize_pairs(edges: DataFrame, *columns: str) -> DataFrame:
    """Drop self-loops and return each remaining row as ``(src, dst, *columns)`` with ``src < dst``."""
    return edges.filter("src <> dst").selectExpr(*ORDERED_PAIR, *columns)
