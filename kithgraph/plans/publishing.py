"""Publish node and link tables and report statistics on the written data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kithgraph.functions.literals import literal
from kithgraph.operators.community.lineage import build_community_lineage
from kithgraph.operators.community.reports import compute_community_links
from kithgraph.operators.graph.backbone import build_spanning_backbone
from kithgraph.operators.graph.edges import vertices
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.result_tables import link_table, build_node_table, scale_scores
from kithgraph.runtime.frames import (
    aggregate,
    explode_structs_sql,
    create_literal_df,
    union_by_name,
)
from kithgraph.runtime.scratch import materialize, store
from kithgraph.sources.sinks import Sink, Table, resolve_sink, write_tables

_LINK_ENDS = explode_structs_sql(
    [
        {"name": "source", "amount": "weight"},
        {"name": "target", "amount": "double(NULL)"},
    ]
)


def publish_result_tables(
    tables: Mapping[str, Table], destination: Sink | str
) -> DataFrame:
    """Atomically replace the tables, read them back, and return their statistics; see :func:`compute_table_stats`."""
    return compute_table_stats(write_tables(resolve_sink(destination), tables))


def roll_back_result_tables(
    spark: SparkSession, destination: Sink | str, table: str | None = None
) -> DataFrame:
    """Roll back the latest publication, or the latest containing ``table``, and return the restored tables' stats."""
    sink = resolve_sink(destination)
    restored_tables = sink.roll_back(spark, table).incoming
    if not restored_tables:
        return spark.createDataFrame(
            [], "table_name string, row_count bigint, vertex_count bigint, total double"
        )
    return compute_table_stats(
        {name: sink.read(spark, name) for name in restored_tables}
    )


def compute_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_count, vertex_count, total)`` for node and link tables.

    ``vertex_count`` counts distinct names, and ``total`` sums the symbol sizes or weights. An empty table gives zeros.
    """
    vertex_dfs = [
        df.selectExpr(
            f"{literal(name)} AS table_name",
            *(
                [_LINK_ENDS]
                if "source" in df.columns
                else ["name", "symbolSize AS amount"]
            ),
        )
        for name, df in tables.items()
    ]
    table_names_df = create_literal_df(
        vertex_dfs[0].sparkSession, ({"table_name": name} for name in tables)
    )
    return aggregate(
        union_by_name(*vertex_dfs, table_names_df),
        ["table_name"],
        row_count="count(amount)",
        vertex_count="count(DISTINCT name)",
        total="coalesce(sum(amount), 0)",
    )


def publish_overview(
    graph: Graph, assignments: DataFrame, destination: Sink | str
) -> dict[str, DataFrame]:
    """Replace ``overview_node`` and ``overview_link`` with a graph of one node per community, sized by member count."""
    sizes = store(
        aggregate(
            assignments.selectExpr("community_id AS id"), ["id"], score="count(1)"
        ),
        top="max(score)",
    )
    tables = {
        "overview_node": build_node_table(
            scale_scores(sizes.frame, sizes.totals["top"]),
            category="1",
            size="symbolSize",
        ),
        "overview_link": link_table(
            compute_community_links(graph, assignments), "weight"
        ),
    }
    return write_tables(resolve_sink(destination), tables)


def publish_backbone(links: DataFrame, destination: Sink | str) -> DataFrame:
    """Replace ``backbone_link`` and ``backbone_node``, and return the backbone; see ``build_spanning_backbone``."""
    backbone = materialize(build_spanning_backbone(links))
    tables = {
        "backbone_link": link_table(backbone, "weight"),
        "backbone_node": build_node_table(vertices(backbone)),
    }
    resolve_sink(destination).replace(tables)
    return backbone


def publish_lineage(assignments: DataFrame, destination: Sink | str) -> DataFrame:
    """Replace ``tracked_members`` and ``community_descent``, and return the communities; see ``build_community_lineage``."""
    lineage = build_community_lineage(assignments)
    resolve_sink(destination).replace(
        {"tracked_members": lineage.members, "community_descent": lineage.descent}
    )
    return lineage.communities
