"""Parse the raw input files whose lines are collected in ``csv_lines``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.graph.edges import vertices
from kithgraph.operators.result_tables import build_label_node_table, link_table
from kithgraph.runtime.scratch import (
    new_workspace,
    new_scratch_path,
    store,
    tracked_tables,
)
from kithgraph.runtime.skew import HotKeys
from kithgraph.sources import feeds
from kithgraph.sources.sinks import FolderSink, Sink, write_tables
from kithgraph.sources.tables import load_table
from kithgraph.sources.text import read_numbered_lines, write_numbered_lines


def read_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the edge files into typed edges of weight 1."""
    return _parse_feed(spark, folder, "edges", feeds.read_edges)


def read_temporal_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the contact files into ordered pairs with epoch seconds."""
    return _parse_feed(spark, folder, "contacts", feeds.read_temporal_edges)


def read_node_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the label files into node rows."""
    return build_label_node_table(
        _parse_feed(spark, folder, "labels", feeds.read_node_labels), keep=["line_id"]
    )


def read_test_links(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the held-out files into link rows, keeping the ids as strings."""
    return link_table(
        _parse_feed(spark, folder, "heldout", feeds.read_test_links), keep=["line_id"]
    )


def read_seed_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the seed lists and flag whether each seed exists in the graph."""
    seeds = store(_parse_feed(spark, folder, "starts", feeds.read_seed_lists))
    graph_vertices = vertices(load_table(spark, folder, "graph_edges")).selectExpr(
        "id", "true AS present"
    )
    flagged_seeds = HotKeys.counted(seeds.frame, ["id"], seeds.rows).join(
        seeds.frame, graph_vertices, ["id"], "line_id", "left"
    )
    return flagged_seeds.selectExpr("line_id", "id", "present IS NOT NULL AS known")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the files of all feeds, then write and return the rejected lines with their rejection reasons."""
    rejected = feeds.find_rejected_lines(load_table(spark, folder, "csv_lines"))
    return write_tables(
        FolderSink(new_workspace(spark, "feeds")), {"quarantine": rejected}
    )["quarantine"]


def _parse_feed(
    spark: SparkSession,
    folder: str,
    feed: str,
    reader: Callable[[DataFrame, Sink], feeds.Parsed],
) -> DataFrame:
    """Write a feed's lines and their ids to temporary text files, and parse them with ``reader``."""
    with tracked_tables(spark) as temp_files:
        text_path = new_scratch_path(spark)
    write_numbered_lines(
        load_table(spark, folder, "csv_lines").filter(f"feed = '{feed}'"), text_path
    )
    parsed = reader(
        read_numbered_lines(spark, text_path),
        FolderSink(new_workspace(spark, "quarantine")),
    )
    temp_files.release()
    return parsed.rows
