"""A community search that checkpoints every completed step and can be resumed by another process."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from kithgraph.operators.community.contraction import (
    MAX_ROWS_PER_VERTEX,
    find_hot_vertices,
)
from kithgraph.operators.community.growth import (
    CommunityGrower,
    GrowthResult,
    GrowthStep,
)
from kithgraph.operators.community.search import compute_scores_and_centers
from kithgraph.operators.community.trail import StateUpdates, Trail
from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.frames import create_literal_df, union_by_name
from kithgraph.runtime.skew import HotKeys
from kithgraph.runtime.threads import run_concurrently
from kithgraph.settings import SearchSettings
from kithgraph.sources.sinks import FolderSink, write_tables
from kithgraph.sources.versioned import BatchLog

logger = logging.getLogger(__name__)


class StateMismatchError(ValueError):
    """The folder holds the checkpoint of a search with different edges, seeds or settings."""


def resume_community_detection(
    edges: DataFrame,
    seeds: DataFrame,
    folder: str,
    settings: SearchSettings = SearchSettings(),
    stop_after: int | None = None,
) -> DataFrame | None:
    """Start the search, or resume it from the last completed step in ``folder``; a partially written step is ignored.

    On completion the members ``(id, is_center)`` are written to ``<folder>/members`` and returned. With ``stop_after``
    the call returns None once that step, or the final one, is checkpointed, which suits clusters with job time limits.
    """
    graph = Graph.from_edges(edges)
    checkpoint = _SearchCheckpoint(
        graph, folder, _compute_fingerprint(graph, seeds, settings)
    )
    grower = CommunityGrower(graph, settings)
    if not checkpoint.centers.numbers():
        graph.lay_out()
        _, computed_centers = compute_scores_and_centers(graph, seeds, settings)
        checkpoint.centers.write(0, computed_centers)
    centers = checkpoint.centers.read()

    step = checkpoint.latest_step() or checkpoint.keep(grower.first_step(centers))
    logger.info("going on from step %d in %s", step.number, folder)
    remaining_steps = grower.steps_after(step)
    while step.moving and (stop_after is None or step.number < stop_after):
        step = checkpoint.keep(next(remaining_steps))
    if stop_after is not None:
        return None
    return write_tables(
        FolderSink(folder), {"members": GrowthResult(graph, centers, [step]).members()}
    )["members"]


class _SearchCheckpoint:
    """Checkpoint tables of a search, one batch per step. A step is committed by its progress row, written last."""

    def __init__(self, graph: Graph, folder: str, fingerprint: str):
        self._graph, self._spark = graph, graph.spark
        self._tables = {
            name: BatchLog(self._spark, f"{folder}/{name}")
            for name in ("links", "states", "moves")
        }
        self._progress = BatchLog(self._spark, f"{folder}/progress")
        self.centers = BatchLog(self._spark, f"{folder}/centers", "id bigint")
        fingerprint_log = BatchLog(
            self._spark, f"{folder}/inputs", "fingerprint string"
        )
        if not fingerprint_log.numbers():
            fingerprint_log.write(
                0, create_literal_df(self._spark, [{"fingerprint": fingerprint}])
            )
        elif fingerprint_log.read().first().fingerprint != fingerprint:
            raise StateMismatchError(
                f"{folder} belongs to a search with other edges, seeds or settings"
            )

    def keep(self, step: GrowthStep) -> GrowthStep:
        """Checkpoint a step. Only the latest state updates in its trail are written, as earlier ones are already stored."""
        updates = step.trail.moves[-1].states.filter("entering OR id <> community_id")
        tables = {"links": step.links, "states": step.states, "moves": updates}
        run_concurrently(
            self._spark,
            *(
                partial(self._tables[name].write, step.number, tables[name])
                for name in tables
            ),
        )
        self._progress.write(step.number, step.progress)
        return step

    def latest_step(self) -> GrowthStep | None:
        """Read the latest committed step and the state updates up to it, which is all that is needed to resume."""
        step_number = max(self._progress.numbers(), default=None)
        if step_number is None:
            return None
        links, states = (
            self._tables[name].read([step_number]) for name in ("links", "states")
        )
        max_rows_per_vertex, row_count = (
            union_by_name(links, states)
            .selectExpr(MAX_ROWS_PER_VERTEX, "count(1)")
            .first()
        )
        hubs = self._graph.hubs.union(
            find_hot_vertices(states, max_rows_per_vertex, row_count)
        )
        trail = Trail(
            (),
            tuple(
                self._moves("moves", i, states, hubs) for i in range(step_number + 1)
            ),
        )
        metrics = self._progress.read([step_number]).first().asDict()
        return GrowthStep(
            step_number,
            links,
            self._moves("states", step_number, states, hubs),
            trail,
            metrics,
            int(metrics["moving"]),
        )

    def _moves(
        self, table: str, step_number: int, template_df: DataFrame, hubs: HotKeys
    ) -> StateUpdates:
        (path,) = self._tables[table].paths([step_number])
        return StateUpdates(
            self._spark.read.schema(template_df.schema).parquet(path), path, hubs
        )


def _compute_fingerprint(
    graph: Graph, seeds: DataFrame, settings: SearchSettings
) -> str:
    """Hash the inputs into a fingerprint that is independent of row order."""
    row_hashes = graph.pairs.selectExpr(
        "xxhash64(src, dst, forward, backward) AS digest"
    ).union(seeds.filter("id IS NOT NULL").selectExpr("xxhash64(id)").distinct())
    return f"{row_hashes.selectExpr('bit_xor(digest)').first()[0]} {settings}"
