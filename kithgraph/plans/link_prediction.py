"""Link prediction job: builds four node and link tables from contact files and held-out link files."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.functions.times import DEFAULT_TIME_FORMAT
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.links.two_hop import compute_link_scores
from kithgraph.operators.result_tables import build_link_node_table, link_table
from kithgraph.operators.temporal.snapshots import temporal_graph
from kithgraph.plans.results import JobResult
from kithgraph.runtime.scratch import materialize, new_workspace, scratch_scope
from kithgraph.runtime.threads import run_concurrently
from kithgraph.settings import PredictionSettings, require_number
from kithgraph.sources.feeds import (
    DEFAULT_MAX_REJECTED,
    read_temporal_edges,
    read_test_links,
)
from kithgraph.sources.sinks import Sink, resolve_sink, write_tables
from kithgraph.sources.text import read_lines


def predict_links(
    spark: SparkSession,
    contact_path: str,
    held_out_path: str,
    destination: Sink | str,
    *,
    decay: float = PredictionSettings.decay,
    windows: int = PredictionSettings.windows,
    time_format: str = DEFAULT_TIME_FORMAT,
    quarantine: Sink | str | None = None,
    strict: bool = False,
    max_rejected: float = DEFAULT_MAX_REJECTED,
) -> JobResult:
    """Score candidate links from a contact log and overwrite the four tables of :func:`prediction_tables`.

    Args:
        contact_path: Path to files of ``src,dst,time`` lines.
        held_out_path: Path to files of ``src,dst`` lines. They are written for comparison and do not affect the scores.
        destination: A directory, a JDBC URL or a sink.
        decay: The decay factor applied to contact growth for each snapshot of age.
        windows: The number of windows to divide the log's time range into. Too short a range raises ZeroWidthError.
        time_format: The Spark datetime pattern used to parse timestamps.
        quarantine: Destination for rejected lines. Defaults to a new directory under the checkpoint directory.
        strict: Fail on a rejected line instead of skipping it.
        max_rejected: Maximum fraction of rejected lines per feed. Above it, the job fails before overwriting any table.
    """
    settings = PredictionSettings(decay=decay, windows=windows)
    require_number("max_rejected", max_rejected)
    sink, quarantine = resolve_sink(destination), resolve_sink(
        quarantine or new_workspace(spark, "quarantine")
    )
    contact_lines = read_lines(spark, contact_path, "contacts")
    held_out_lines = read_lines(spark, held_out_path, "heldout")
    with scratch_scope(spark):
        contacts, held_out = run_concurrently(
            spark,
            lambda: read_temporal_edges(
                contact_lines, quarantine, strict, time_format
            ).within(max_rejected),
            lambda: read_test_links(held_out_lines, quarantine, strict).within(
                max_rejected
            ),
        )
        tables = write_tables(
            sink, prediction_tables(contacts.rows, held_out.rows, settings)
        )
    return JobResult(
        tables,
        {"contacts": contacts.rejected, "heldout": held_out.rejected},
        quarantine,
    )


def prediction_tables(
    contacts: DataFrame,
    held_out: DataFrame,
    settings: PredictionSettings = PredictionSettings(),
) -> dict[str, DataFrame]:
    """Return node and link tables for the scored links and, suffixed ``_test``, the held-out links on the same nodes."""
    graph = Graph.from_links(temporal_graph(contacts, settings))
    nodes = materialize(build_link_node_table(graph))
    return {
        "tlp_link": link_table(compute_link_scores(graph), "score"),
        "tlp_node": nodes,
        "tlp_link_test": link_table(held_out),
        "tlp_node_test": nodes,
    }


def score_contacts(
    contacts: DataFrame, settings: PredictionSettings = PredictionSettings()
) -> DataFrame:
    """Compute link scores ``(src, dst, score)`` from valid contacts ``(src, dst, ts)``."""
    return compute_link_scores(Graph.from_links(temporal_graph(contacts, settings)))
