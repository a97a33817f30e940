"""Community detection job: builds four node and link tables from edge files, label files and seeds."""

import re
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.community.search import SearchResult, search_communities
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.result_tables import (
    build_community_node_table,
    build_label_node_table,
    link_table,
)
from kithgraph.plans.results import JobResult
from kithgraph.runtime.scratch import new_workspace, scratch_scope
from kithgraph.runtime.threads import run_concurrently
from kithgraph.settings import SearchSettings, require_number
from kithgraph.sources.feeds import DEFAULT_MAX_REJECTED, read_edges, read_node_labels
from kithgraph.sources.sinks import Sink, Table, resolve_sink, write_tables
from kithgraph.sources.text import read_lines


def detect_local_communities(
    spark: SparkSession,
    edge_path: str,
    label_path: str,
    seeds: DataFrame | Iterable[int] | str,
    destination: Sink | str,
    *,
    threshold: float = SearchSettings.threshold,
    max_steps: int = SearchSettings.max_steps,
    quarantine: Sink | str | None = None,
    strict: bool = False,
    max_rejected: float = DEFAULT_MAX_REJECTED,
) -> JobResult:
    """Find the accounts in the seeds' communities and overwrite the four tables of :func:`build_community_tables`.

    Args:
        edge_path: Path to files of ``src,dst`` lines.
        label_path: Path to files of ``id,label`` lines. Labels are written for comparison and do not affect the search.
        seeds: A DataFrame with an ``id`` column, an iterable of ids, or a comma-separated string of ids.
        destination: A directory, a JDBC URL or a sink.
        threshold: The fraction of a vertex's edges that must lead into a community for the vertex to join it.
        max_steps: The number of hill-climbing steps per seed.
        quarantine: Destination for rejected lines. Defaults to a new directory under the checkpoint directory.
        strict: Fail on a rejected line instead of skipping it.
        max_rejected: Maximum fraction of rejected lines per feed. Above it, the job fails before overwriting any table.
    """
    settings = SearchSettings(threshold=threshold, max_steps=max_steps)
    seeds = build_seed_table(spark, seeds)
    require_number("max_rejected", max_rejected)
    sink, quarantine = resolve_sink(destination), resolve_sink(
        quarantine or new_workspace(spark, "quarantine")
    )
    with scratch_scope(spark):
        edges, labels = run_concurrently(
            spark,
            lambda: read_edges(
                read_lines(spark, edge_path, "edges"), quarantine, strict
            ).within(max_rejected),
            lambda: read_node_labels(
                read_lines(spark, label_path, "labels"), quarantine, strict
            ).within(max_rejected),
        )
        get_search_result = cache(
            lambda: search_communities(Graph.from_edges(edges.rows), seeds, settings)
        )
        tables = write_tables(
            sink, build_community_tables(get_search_result, edges.rows, labels.rows)
        )
    trace = get_search_result().growth.trace()
    return JobResult(
        tables, {"edges": edges.rejected, "labels": labels.rejected}, quarantine, trace
    )


def build_community_tables(
    get_search_result: Callable[[], SearchResult], edges: DataFrame, labels: DataFrame
) -> dict[str, Table]:
    """Return node and link tables for the detected members and, with a ``_test`` suffix, for the ground-truth groups.

    Only the detected node table waits for the search. The search runs as many small steps, which leaves cluster
    capacity to write the other tables concurrently.
    """

    def build_nodes() -> DataFrame:
        result = get_search_result()
        return build_community_node_table(
            result.scores, result.top_score, result.growth.members()
        )

    links = link_table(edges)
    return {
        "lcd_node": build_nodes,
        "lcd_link": links,
        "lcd_node_test": build_label_node_table(labels),
        "lcd_link_test": links,
    }


def build_seed_table(
    spark: SparkSession, seeds: DataFrame | Iterable[int] | str
) -> DataFrame:
    """Normalize seeds to an ``(id)`` DataFrame; raises ValueError if a listed seed is not a 64-bit integer."""
    if isinstance(seeds, DataFrame):
        return seeds.select("id")
    seed_ids = [
        str(seed).strip()
        for seed in (seeds.rstrip(",").split(",") if isinstance(seeds, str) else seeds)
    ]
    for seed in seed_ids:
        if not re.fullmatch(r"[+-]?[0-9]+", seed) or not -(2**63) <= int(seed) < 2**63:
            raise ValueError(f"a seed must be a 64-bit whole number, not {seed!r}")
    return spark.sql(
        "SELECT try_cast(col AS bigint) AS id FROM explode(split(:ids, ','))",
        {"ids": ",".join(seed_ids)},
    )
