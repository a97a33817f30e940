"""Build the node and link output tables in the schema that graph charts expect.

Nodes are ``(id, name, value, category, symbolSize, type)`` and links are ``(source, target, weight)``. Ids are
converted to display names only here and stay numeric everywhere else.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal
from kithgraph.functions.pairs import ENDPOINTS_NOT_NULL, node_name_sql
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.links.two_hop import find_scored_vertices

# Symbol sizes for the highest-scoring vertex and for vertices without a score.
MAX_SYMBOL_SIZE = 30.0
DEFAULT_SYMBOL_SIZE = 10.0


def scale_scores(
    scores: DataFrame, top_score: float, max_size: float = MAX_SYMBOL_SIZE
) -> DataFrame:
    """Add ``symbolSize``: ``score`` scaled so that ``top_score`` maps to ``max_size``, or 0 if ``top_score`` is 0."""
    size_expr = (
        f"{double_literal(max_size)} * score / {double_literal(top_score)}"
        if top_score
        else "0D"
    )
    return scores.selectExpr("*", f"{size_expr} AS symbolSize")


def build_node_table(
    df: DataFrame,
    category: str = "0",
    size: str = double_literal(DEFAULT_SYMBOL_SIZE),
    named_by: str = "id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project rows with an ``id`` to the node schema. ``category`` and ``size`` are SQL; ``keep`` columns come first."""
    return df.selectExpr(
        *keep,
        "id",
        f"{node_name_sql(named_by)} AS name",
        "id AS value",
        f"int({category}) AS category",
        f"{size} AS symbolSize",
        f"int({category}) AS type",
    )


def link_table(
    edges: DataFrame, weight_expr: str = "1", keep: Sequence[str] = ()
) -> DataFrame:
    """Project rows with non-null ``src`` and ``dst`` to the link schema, preserving direction and duplicates."""
    endpoint_exprs = (
        f"{node_name_sql('src')} AS source",
        f"{node_name_sql('dst')} AS target",
    )
    return edges.filter(ENDPOINTS_NOT_NULL).selectExpr(
        *keep, *endpoint_exprs, f"double({weight_expr}) AS weight"
    )


def build_community_node_table(
    scores: DataFrame, top_score: float, members: DataFrame
) -> DataFrame:
    """Return a node per scored vertex, sized by score, with category and type 1 for members and 0 otherwise."""
    flagged_df = scale_scores(scores, top_score).join(
        members.selectExpr("id", "true AS member"), "id", "left"
    )
    return build_node_table(
        flagged_df, category="member IS NOT NULL", size="symbolSize"
    )


def build_label_node_table(labels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return a node per non-null ``(id, label)`` row, categorized by label and named by ``written_id`` if present."""
    name_col = "written_id" if "written_id" in labels.columns else "id"
    return build_node_table(
        labels.filter("id IS NOT NULL AND label IS NOT NULL"),
        "label",
        named_by=name_col,
        keep=keep,
    )


def build_link_node_table(graph: Graph) -> DataFrame:
    """Return a node with the default category and size for each endpoint of the graph's scored pairs."""
    return build_node_table(find_scored_vertices(graph))
