"""Iteratively expand and contract communities until they stop improving.

A single driver loop runs any number of independent searches. Each search has its own fitness and converges
independently; the loop only tracks how many are still active. Each step writes the contracted graph and the resulting
vertex states. Single-search metrics and the graph buckets that the next step will read are collected as observed
metrics during those two writes.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame

from kithgraph.functions.literals import double_literal, literal
from kithgraph.operators.community.contraction import (
    ContractedGraph,
    compute_center_offers,
    find_changing_vertices,
    contract_graph,
    build_initial_states,
)
from kithgraph.operators.community.offers import (
    BOUNDARY_WEIGHT,
    FITNESS,
    INSIDE_WEIGHT,
    expand_once,
)
from kithgraph.operators.community.regions import (
    Frontier,
    SharedRegions,
    SearchView,
    ExpandedView,
)
from kithgraph.operators.community.trail import StateUpdates, Trail
from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.frames import aggregate, explode_structs_sql, union_by_name
from kithgraph.runtime.scratch import StoredTable, materialize, store
from kithgraph.runtime.skew import (
    HotKeys,
    fits_broadcast,
    is_small,
    salted_join_across_runs,
)
from kithgraph.runtime.tuning import (
    prefer_hash_joins,
    reduce_planning_overhead,
    push_down_in_filters,
)
from kithgraph.settings import SearchSettings

logger = logging.getLogger(__name__)

# The number of vertices that contraction has removed so far.
_ABSORBED_COUNT = "coalesce(sum(greatest(collapsed - 1, 0)), 0)"


@dataclass(frozen=True)
class GrowthStep:
    """The result of one contraction, including all state needed to run the next.

    Attributes:
        links: The links of the contracted graph.
        choices: The vertex states of the contracted graph, with the offer that each vertex accepts.
        trail: The history of state updates leading up to this step.
        rating: The metrics and the ``improved`` and ``moving`` flags of each active search: a DataFrame, or a mapping
            for a single search.
        moving: The number of searches that continue to another contraction.
        region: The materialized original vertices in view, if they cannot be derived from the trail.
        buckets: The buckets of the graph's arcs that the next step reads, if known.
        scratch: The intermediate table that holds the links.
    """

    number: int
    links: DataFrame
    choices: StateUpdates
    trail: Trail
    rating: DataFrame | Mapping[str, Any]
    moving: int
    region: DataFrame | None = None
    buckets: Sequence[int] | None = None
    scratch: StoredTable | None = None

    @property
    def states(self) -> DataFrame:
        """The vertex states of the contracted graph, with the offer that each vertex accepts."""
        return self.choices.states

    @cached_property
    def progress(self) -> DataFrame:
        """The ``rating`` metrics as a DataFrame."""
        if isinstance(self.rating, DataFrame):
            return self.rating
        values = {name: literal(value) for name, value in self.rating.items()}
        return self.links.sparkSession.sql(
            "SELECT "
            + explode_structs_sql(
                [values | {"fitness": f"double({values['fitness']})"}]
            )
        )

    @cached_property
    def placement(self) -> DataFrame:
        """``(*keys, id, community_id)``: the mapping from each original vertex in view to its contracted vertex."""
        return (
            materialize(self.trail.placement()) if self.region is None else self.region
        )


@dataclass(frozen=True)
class CommunityGrower:
    """Configures and runs community growth on one graph.

    Attributes:
        runs: Columns of the centres table that identify separate searches on the same graph.
        run_threshold: An expression over ``runs`` that overrides ``settings.threshold``.
        many_runs: Whether there are too many runs to replicate a hub's edges for each one. If set, ``run_threshold``
            must never be below ``settings.threshold``.
        all_centers: With ``many_runs``, the centres of all runs. If given, the steps and their results contain only
            the representative vertices of ``regions.twins``, which can expand them back to the full sets.
        variants: The values, as ``{column: SQL}``, of the ``runs`` that all have the same centres. These searches
            share their first contraction.
    """

    graph: Graph
    settings: SearchSettings = SearchSettings()
    runs: tuple[str, ...] = ()
    run_threshold: Column | None = None
    many_runs: bool = False
    all_centers: DataFrame | None = None
    variants: Sequence[Mapping[str, str]] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns that identify a search."""
        return (*self.graph.by, *self.runs)

    @cached_property
    def regions(self) -> Frontier | SharedRegions:
        """The strategy that selects the subgraph each search reads."""
        if self.many_runs:
            return SharedRegions(
                self.graph, self.keys, self.settings.threshold, self.all_centers
            )
        return Frontier(self.graph, self.keys)

    def first_step(self, centers: DataFrame) -> GrowthStep:
        """Build and contract the initial communities around ``centers``, a stored table of distinct ``(*keys, id)``."""
        if self.variants and not self.many_runs:
            return self._shared_first_step(centers)
        trail = self._start(self._first_states(centers))
        return self._take_step(self.regions.open(trail), trail, None)

    def steps_after(self, step: GrowthStep) -> Iterator[GrowthStep]:
        """Yield the remaining steps. The loop terminates because a search only continues while its vertex count falls.

        The links of a step are released as soon as the next step is stored.
        """
        while step.moving:
            filter_active = partial(
                _filter_by_progress, step=step, condition="moving", keys=self.keys
            )
            trail = step.trail.then(
                replace(step.choices, states=filter_active(step.states))
            )
            view = SearchView(
                filter_active(step.links),
                trail,
                step.region and filter_active(step.region),
                step.buckets,
                filter_active,
            )
            previous = step
            step = self._take_step(self.regions.widen(view), trail, step)
            if previous.scratch:
                previous.scratch.release()
            yield step

    def _first_states(self, centers: DataFrame) -> DataFrame:
        graph = self.graph
        offers = compute_center_offers(graph, centers, self.runs)
        vertex_offers = salted_join_across_runs(
            offers, graph.vertices, [*graph.by, "id"], self.runs
        )
        return build_initial_states(vertex_offers, self.keys).selectExpr(
            "*", "true AS entering"
        )

    def _start(self, states: DataFrame) -> Trail:
        stored_states = store(states)
        return Trail(
            self.keys,
            (StateUpdates(stored_states.frame, stored_states.path, self.graph.hubs),),
        )

    def _shared_first_step(self, centers: DataFrame) -> GrowthStep:
        """Run the first contraction once and replicate the stored result for each variant."""
        shared_grower = replace(
            self, runs=tuple(name for name in self.runs if name not in self.variants[0])
        )
        trail = shared_grower._start(
            shared_grower._first_states(
                materialize(centers.select(*shared_grower.keys, "id").distinct())
            )
        )
        contracted = shared_grower._contract(
            shared_grower.regions.open(trail), trail, None
        )

        def replicate_per_variant(df: DataFrame) -> DataFrame:
            return df.selectExpr("*", explode_structs_sql(self.variants)).select(
                *self.keys, *df.drop(*self.keys).columns
            )

        shared_table = contracted.stored
        num_variants = len(self.variants)
        totals = {
            **shared_table.totals,
            "vertices": num_variants * shared_table.totals["vertices"],
        }
        stored = replace(
            shared_table,
            frame=replicate_per_variant(shared_table.frame),
            rows=num_variants * shared_table.rows,
            totals=totals,
        )
        variant_trail = self._start(replicate_per_variant(trail.moves[-1].states))
        return self._choose(
            replace(contracted, stored=stored, keys=self.keys),
            variant_trail,
            None,
            None,
        )

    def _take_step(
        self, view: ExpandedView, trail: Trail, previous: GrowthStep | None
    ) -> GrowthStep:
        return self._choose(
            self._contract(view, trail, previous), trail, view.placement, previous
        )

    def _contract(
        self, view: ExpandedView, trail: Trail, previous: GrowthStep | None
    ) -> ContractedGraph:
        updates, changing_vertices = trail.moves[-1], None
        can_broadcast = updates.few and view.states is updates.states
        if (
            self.regions.lists_pairs_once
            and previous
            and previous.scratch
            and not is_small(previous.scratch)
        ):
            changing_vertices = find_changing_vertices(
                view.states,
                2 * previous.scratch.totals["vertices"],
                self.keys,
                can_broadcast,
            )
        return contract_graph(
            view.links,
            view.states,
            updates.hubs,
            self.keys,
            view.placed,
            changing_vertices,
            can_broadcast,
        )

    def _choose(
        self,
        contracted: ContractedGraph,
        trail: Trail,
        region: DataFrame | None,
        previous: GrowthStep | None,
    ) -> GrowthStep:
        threshold = (
            self.settings.threshold
            if self.run_threshold is None
            else self.run_threshold
        )
        step_number = previous.number + 1 if previous else 0
        metric_exprs = {} if self.keys else _single_search_metrics(previous)
        contracted = replace(contracted, outer_hubs=self.graph.hubs)
        expanded = expand_once(contracted, threshold, self.settings.merge_threshold)
        states = store(
            expanded,
            **metric_exprs,
            buckets=self.regions.buckets_needed,
            entering="count_if(entering)",
        )
        if self.keys:
            metrics, active_count = self._rate_many(states.frame, previous, step_number)
        else:
            metrics = {name: states.totals[name] for name in metric_exprs}
            active_count = int(states.totals["moving"])
            vertex_count = self.graph.vertex_count - metrics["absorbed"]
            logger.info(
                "step %d: %d vertices, fitness %s",
                step_number,
                vertex_count,
                metrics["fitness"],
            )
        can_broadcast = fits_broadcast(self.graph.spark, states.rows)
        # A single search's small state table is only ever broadcast, so hot key detection can be skipped.
        hubs = HotKeys() if can_broadcast and not self.keys else contracted.hubs
        updates = StateUpdates(
            states.frame, states.path, hubs, can_broadcast, states.totals["entering"]
        )
        step_fields = contracted.links, updates, trail
        return GrowthStep(
            step_number,
            *step_fields,
            metrics,
            active_count,
            region,
            states.totals["buckets"],
            contracted.stored,
        )

    def _rate_many(
        self, states: DataFrame, previous: GrowthStep | None, step_number: int
    ) -> tuple[DataFrame, int]:
        """Store the progress metrics of each search and return them with the number of active searches."""
        keys = self.keys
        if previous:
            baselines = previous.progress.filter("moving").selectExpr(
                *keys, "absorbed AS absorbed_bar", "fitness AS fitness_bar"
            )
            metrics = aggregate(
                union_by_name(states, baselines),
                keys,
                **_progress_metrics("max(absorbed_bar)", "max(fitness_bar)"),
            )
        else:
            metrics = aggregate(states, keys, **_progress_metrics("0", "0"))
        progress = store(metrics, moving="count_if(moving)")
        logger.info(
            "step %d: %d of %d searches go on",
            step_number,
            progress.totals["moving"],
            progress.rows,
        )
        return progress.frame, progress.totals["moving"]


def _single_search_metrics(previous: GrowthStep | None) -> dict[str, str]:
    """Return the metric expressions for a single search, using its previous step as the baseline."""
    baseline = previous.rating if previous else {"absorbed": 0, "fitness": 0}
    return _progress_metrics(
        str(baseline["absorbed"]), double_literal(baseline["fitness"])
    )


def _progress_metrics(absorbed_baseline: str, fitness_baseline: str) -> dict[str, str]:
    """Return SQL aggregates for search progress. Improving requires strictly fewer vertices and strictly higher fitness."""
    improved = f"coalesce({_ABSORBED_COUNT} > {absorbed_baseline} AND {FITNESS} > {fitness_baseline}, false)"
    return {
        "absorbed": _ABSORBED_COUNT,
        "inside_weight": INSIDE_WEIGHT,
        "boundary_weight": BOUNDARY_WEIGHT,
        "fitness": FITNESS,
        "improved": improved,
        "moving": f"{improved} AND count_if(offered) > 0",
    }


@dataclass(frozen=True)
class GrowthResult:
    """The completed steps of one or more searches, and the outputs derived from them."""

    graph: Graph
    centers: DataFrame
    steps: Sequence[GrowthStep]
    keys: tuple[str, ...] = ()

    def trace(self) -> DataFrame:
        """Return ``(*keys, step, vertices, inside_weight, boundary_weight, fitness)`` for every step.

        A search that improved but has no offers left ends with a no-op step that changes no metric. That step is
        reported without being executed.
        """
        graph = self.graph
        step_metrics = union_by_name(
            *(
                step.progress.selectExpr("*", f"{step.number} AS number")
                for step in self.steps
            )
        )
        if graph.by:
            with_size = step_metrics.join(
                aggregate(graph.vertices, graph.by, size="count(1)"), list(graph.by)
            )
        else:
            with_size = step_metrics.selectExpr("*", f"{graph.vertex_count}L AS size")
        return with_size.filter("size > 0").selectExpr(
            *self.keys,
            "explode(sequence(number, number + int(improved AND NOT moving))) AS step",
            "size - absorbed AS vertices",
            "bigint(inside_weight) AS inside_weight",
            "bigint(boundary_weight) AS boundary_weight",
            "fitness",
        )

    def members(self) -> DataFrame:
        """Return ``(*keys, id, is_center)`` for the members; see :func:`get_community_members`."""
        last_step = self.steps[-1]
        original_vertices = (
            last_step.trail.entered()
            if last_step.region is None
            else self._at_the_end("region")
        )
        return get_community_members(
            original_vertices, self._at_the_end("states"), self.centers, self.keys
        )

    def assignments(self) -> DataFrame:
        """Return ``(*keys, id, community_id)`` for the original vertices that end up in a community."""
        keys, last_step = self.keys, self.steps[-1]
        placement = (
            last_step.placement
            if last_step.region is None
            else self._at_the_end("region")
        )
        communities = (
            self._at_the_end("states")
            .filter("inside_edges > 0")
            .selectExpr(*keys, "id AS community_id")
        )
        if last_step.choices.few and not keys:
            communities = communities.hint("broadcast")
        hubs = reduce(HotKeys.union, (step.choices.hubs for step in self._last_steps))
        assigned = hubs.join(
            placement, communities, [*keys, "community_id"], "id", "left_semi"
        )
        return assigned.select(*keys, "id", "community_id")

    @property
    def _last_steps(self) -> Sequence[GrowthStep]:
        """The steps at which a search may have stopped."""
        return self.steps if self.keys else self.steps[-1:]

    def _at_the_end(self, table: str) -> DataFrame:
        """Return each search's rows of ``table`` from the step at which that search stopped."""
        return union_by_name(
            *(
                _filter_by_progress(getattr(step, table), step, "NOT moving", self.keys)
                for step in self._last_steps
            )
        )


def grow_communities(grower: CommunityGrower, centers: DataFrame) -> GrowthResult:
    """Run the searches from ``centers`` to completion. The final step is kept even if it reduced fitness."""
    spark = grower.graph.spark
    with prefer_hash_joins(spark), reduce_planning_overhead(
        spark
    ), push_down_in_filters(spark):
        first_step = grower.first_step(centers)
        return GrowthResult(
            grower.graph,
            centers,
            [first_step, *grower.steps_after(first_step)],
            grower.keys,
        )


def get_community_members(
    original_vertices: DataFrame,
    final_vertices: DataFrame,
    centers: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*keys, id, is_center)`` for the centres and the original ids that match no free final vertex."""
    tagged_vertices = union_by_name(
        original_vertices.select(*keys, "id"),
        final_vertices.filter("inside_edges = 0").selectExpr(
            *keys, "id", "true AS free"
        ),
        centers.selectExpr(*keys, "id", "true AS center"),
    )
    vertex_flags = aggregate(
        tagged_vertices,
        [*keys, "id"],
        is_center="count(center) > 0",
        free="count(free) > 0",
    )
    return vertex_flags.filter("is_center OR NOT free").drop("free")


def _filter_by_progress(
    table: DataFrame, step: GrowthStep, condition: str, keys: Sequence[str]
) -> DataFrame:
    """Filter to the searches whose progress meets ``condition``. For a single search, the caller checks it instead."""
    return (
        table.join(
            step.progress.filter(condition).select(*keys), list(keys), "left_semi"
        )
        if keys
        else table
    )
