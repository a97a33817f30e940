"""Restrict each search to the subgraph that can affect it (its view). Results are the same as on the full graph.

Two strategies expand the view as the communities grow. :class:`Frontier` needs no precomputation and suits a few
searches per graph. :class:`SharedRegions` precomputes two tables so that thousands of searches can share a graph,
even if many of them absorb the same hub.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal
from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.community.contraction import TARGET_COMMUNITY
from kithgraph.operators.community.trail import Trail
from kithgraph.operators.community.twins import Twins
from kithgraph.operators.graph.model import Graph, mark_prefix_arcs
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.scratch import materialize, store
from kithgraph.runtime.skew import salted_join_across_runs
from kithgraph.runtime.threads import run_concurrently

# Expansion levels: which neighbours a vertex has added to the region (none, those it is essential to, or all).
_NOBODY, _DEPENDANTS, _EVERYBODY = 0, 1, 2


class SearchView(NamedTuple):
    """The subgraph visible to the active searches after a step.

    ``trail`` ends with the pending state updates, and ``buckets`` is the value of ``buckets_needed`` for them. The
    trail's directories also contain stopped searches; ``going_on`` filters their rows out of a DataFrame.
    """

    links: DataFrame
    trail: Trail
    placement: DataFrame | None
    buckets: Sequence[int] | None
    going_on: Callable[[DataFrame], DataFrame]


class ExpandedView(NamedTuple):
    """The input of the next contraction.

    Attributes:
        links: The existing links, plus newly added links that are not in ``placed``.
        states: The existing states, plus those of any newly added vertices.
        placement: The materialized original vertices in view, ``(*keys, id, community_id, ...)``, if they cannot be
            derived from the trail.
        placed: New links that already carry the communities of their endpoints; see ``contract_graph``.
    """

    links: DataFrame | None
    states: DataFrame
    placement: DataFrame | None = None
    placed: DataFrame | None = None


class Frontier:
    """Adds all of a vertex's edges to the view when it is a centre or receives its first offer.

    The edges are looked up by vertex in the graph's table, so a step moves only the frontier and its edges.
    No separate table is written, because the trail records which vertices are in view.

    Attributes:
        buckets_needed: A SQL aggregate over states that returns the buckets of the entering vertices, or null if unknown.
        lists_pairs_once: Whether the expanded links have only one row per vertex pair.
    """

    lists_pairs_once = True

    def __init__(self, graph: Graph, keys: Sequence[str]):
        self._graph = graph
        self._keys = tuple(keys)
        self._arcs = graph.by_vertex
        has_entering_hub = f"max(outer_degree) > {graph.adjacency.hub_size}"
        self.buckets_needed = (
            f"if({has_entering_hub}, NULL, {self._arcs.touched_by('entering')})"
        )

    def open(self, trail: Trail) -> ExpandedView:
        """Build the initial view from the states of the centres and of the vertices that received their offers."""
        return ExpandedView(
            None,
            trail.moves[-1].states,
            placed=self._links_brought(trail, trail.entered()),
        )

    def widen(self, view: SearchView) -> ExpandedView:
        """Add the edges of the vertices entering in the latest update. If there are none, skip listing the trail's files."""
        trail, buckets = view.trail, view.buckets
        new_links = (
            None
            if buckets == []
            else self._links_brought(trail, view.going_on(trail.entered()), buckets)
        )
        return ExpandedView(view.links, trail.moves[-1].states, placed=new_links)

    def _links_brought(
        self, trail: Trail, visited: DataFrame, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the deduplicated pairs incident to the entering vertices, excluding pairs added in earlier steps.

        The other endpoint of such a pair is either also entering or out of view, so both communities are known here.
        """
        graph = self._graph
        keys = self._keys
        updates = trail.moves[-1]
        arc_table = self._arcs
        entering = updates.states.filter("entering").selectExpr(
            *keys, "id", TARGET_COMMUNITY
        )
        # The buckets are known only if no hub is entering.
        if buckets and updates.most_entering is not None:
            arc_table = arc_table.narrowed_to(entering, updates.most_entering)
        arcs = arc_table.at(entering, touched=buckets, hashed=True)
        visited_neighbors = visited.toDF(*keys, "nbr", "also_entering", "nbr_to")
        new_arcs = graph.hubs.join(
            arcs, visited_neighbors, [*keys, "nbr"], "id", "left"
        ).filter(
            "also_entering IS NULL OR (also_entering AND (id < nbr OR (id = nbr AND incoming > 0L)))"
        )
        return new_arcs.selectExpr(
            *keys,
            "least(id, nbr) AS src",
            "greatest(id, nbr) AS dst",
            "forward",
            "backward",
            "0L AS bundle",
            "nbr_degree AS outer_degree",
            "if(id <= nbr, to, nbr_to) AS src_to",
            "if(id <= nbr, nbr_to, to) AS dst_to",
        )


class SharedRegions:
    """Maintains one region per search: its communities and every vertex that they might attract.

    A vertex enters the region when one of its essential neighbours joins a community; the combined weight of its other
    neighbours is too low to attract it at ``min_threshold``. It adds only the pairs to its higher-degree neighbours, so
    every pair within the region appears exactly once. The cost of absorbing a hub therefore scales with the few
    vertices that depend on that hub, rather than with all of its edges.

    For each vertex, the placement table records its previous contracted vertex (``lay_in``), its target
    ``community_id``, whether it was ever in a community and so had its edges ``bundled``, its expansion level
    (``called``), and whether it is a hub whose out-of-view bundles have been reset to weight 1 (``cut``).

    Attributes:
        twins: Sets of equivalent vertices, of which only one representative enters a region. Available if the
            ``centers`` of all searches are given. Any number of leaves on a hub then cost one row per search.
    """

    buckets_needed = "NULL"
    lists_pairs_once = False

    def __init__(
        self,
        graph: Graph,
        keys: Sequence[str],
        min_threshold: float,
        centers: DataFrame | None = None,
    ):
        self._graph = graph
        self._keys = tuple(keys)
        arcs = mark_prefix_arcs(
            graph,
            "forward + backward",
            essential=f"taken / degree > {double_literal(min_threshold)}",
        )
        expansion_arcs = arcs.selectExpr(
            *graph.by,
            "id",
            "nbr",
            f"if(essential, {_DEPENDANTS}, {_EVERYBODY}) AS reach",
        )
        self._calls, self._upward = run_concurrently(
            graph.spark,
            lambda: materialize(expansion_arcs),
            lambda: materialize(graph.upward_pairs()),
        )
        self.twins = (
            None
            if centers is None
            else Twins.find(graph, self._upward, centers, min_threshold)
        )
        if self.twins:
            self._calls = materialize(self.twins.without_followers(self._calls, "nbr"))

    def open(self, trail: Trail) -> ExpandedView:
        """Build the initial regions from the states of the centres and of the vertices that received their offers."""
        states = trail.moves[-1].states
        if self.twins:
            states = self.twins.without_followers(states, ", ".join(self._keys))
        region_vertices = states.selectExpr(
            *self._keys,
            "id",
            "id AS lay_in",
            "community_id",
            "false AS was_bundled",
            "in_community AS bundled",
            f"{_NOBODY} AS had_called",
            f"{_DEPENDANTS} AS called",
            "true AS brings_links",
            "false AS was_cut",
            "false AS cut",
        )
        return self._admit(region_vertices, states)

    def widen(self, view: SearchView) -> ExpandedView:
        """Apply the latest state updates and add the vertices that become relevant as a result.

        When a former community becomes free, its bundles are reset to weight 1. This changes the degree of its
        neighbours, so its members add all their neighbours to the region. Only its largest hub is exempt: a vertex that
        no other member adds loses only its parallel edges to that hub, which makes it no easier to attract.
        """
        keys = self._keys
        states = view.trail.moves[-1].states
        hubs = view.trail.moves[-1].hubs
        previous_placement = view.placement.selectExpr(
            *keys,
            "id",
            "community_id AS lay_in",
            "bundled AS was_bundled",
            "called AS had_called",
            "cut AS was_cut",
        )
        updates = states.selectExpr(
            *keys, "id AS lay_in", "community_id", "in_community"
        )
        expansion_level = f"CASE WHEN in_community THEN {_DEPENDANTS} WHEN was_bundled AND NOT spared THEN {_EVERYBODY} END"
        region_vertices = self._with_spared(
            hubs.join(previous_placement, updates, [*keys, "lay_in"], "id")
        ).selectExpr(
            *previous_placement.columns,
            "community_id",
            "was_bundled OR in_community AS bundled",
            f"greatest(had_called, {expansion_level}) AS called",
            "false AS brings_links",
            "was_cut OR spared AS cut",
        )
        expanded_view = self._admit(region_vertices, states)
        sum_exprs = {name: f"sum({name})" for name in ("forward", "backward", "bundle")}
        merged_links = aggregate(
            view.links.unionByName(expanded_view.links),
            [*keys, *PAIR_COLUMNS],
            **sum_exprs,
            outer_degree="bigint(NULL)",
        )
        return expanded_view._replace(links=merged_links)

    def _with_spared(self, region_vertices: DataFrame) -> DataFrame:
        """Add a ``spared`` flag, set for the largest hub of each former community that has become free."""
        keys = self._keys
        hubs = self._graph.adjacency.tiles.shards
        if hubs is None:
            return region_vertices.selectExpr("*", "false AS spared")
        freed_hubs = region_vertices.filter("was_bundled AND NOT in_community").join(
            hubs, [*self._graph.by, "id"]
        )
        largest_hubs = aggregate(
            freed_hubs,
            [*keys, "lay_in"],
            id="max(struct(_shards, id)).id",
            spared="true",
        ).drop("lay_in")
        return region_vertices.join(largest_hubs, [*keys, "id"], "left").fillna(
            False, ["spared"]
        )

    @cached_property
    def _repeats(self) -> DataFrame:
        """``(*by, id, nbr, excess, copies)`` for the upward pairs that have parallel edges to a hub."""
        by = self._graph.by
        hubs = self._graph.adjacency.tiles.shards.withColumnRenamed("id", "nbr")
        pairs = self._upward.selectExpr(
            *by, "id", "nbr", "forward + backward - 1 AS excess"
        )
        parallel_pairs = pairs.filter("id <> nbr AND excess > 0").join(
            hubs, [*by, "nbr"], "left_semi"
        )
        return materialize(
            self.twins.with_copies(parallel_pairs, "nbr")
            if self.twins
            else parallel_pairs.selectExpr("*", "1L AS copies")
        )

    def _unseen_losses(self, placement: DataFrame) -> DataFrame:
        """Return correction state rows that only subtract from ``degree`` the weight lost by resetting out-of-view bundles.

        A hub's contracted vertex is adjusted immediately, by the hub's total excess minus the excess in view. A
        neighbour is adjusted when it enters the region.
        """
        graph = self._graph
        keys = self._keys
        parallel_pairs = self._repeats
        reset_hubs = placement.filter("cut").selectExpr(
            *keys, "id AS nbr", "lay_in AS home", "was_cut"
        )
        visible_pairs = graph.at_vertices(
            placement.select(*keys, "id", "newcomer"), parallel_pairs
        )
        affected_pairs = graph.hubs.join(
            visible_pairs, reset_hubs, [*keys, "nbr"], "id"
        ).filter("newcomer OR NOT was_cut")
        pair_deltas = affected_pairs.selectExpr(
            *keys,
            "if(was_cut, id, home)",
            "if(was_cut, -excess, excess * coalesce(copies, 1))",
        )
        excess_by_hub = aggregate(
            parallel_pairs, [*graph.by, "nbr"], excess="sum(excess)"
        )
        newly_reset_hubs = reset_hubs.filter("NOT was_cut").join(
            excess_by_hub, [*graph.by, "nbr"]
        )
        degree_deltas = newly_reset_hubs.selectExpr(
            *keys, "home AS id", "-excess AS degree"
        ).union(pair_deltas)
        default_columns = (
            "false AS in_community",
            "0L AS collapsed",
            "0L AS inside_edges",
        )
        return degree_deltas.selectExpr("*", "id AS community_id", *default_columns)

    def _admit(self, region_vertices: DataFrame, states: DataFrame) -> ExpandedView:
        graph, keys = self._graph, self._keys
        max_expansion_level = (
            f"coalesce(max(if(called > had_called, called, NULL)), {_NOBODY})"
        )
        stored = store(region_vertices, reach=max_expansion_level, cuts="count_if(cut)")
        region_vertices = stored.frame
        expansion_arcs = self._calls.filter(f"reach <= {stored.totals['reach']}")
        expanding_vertices = region_vertices.filter("called > had_called").selectExpr(
            *keys, "id AS nbr", "explode(sequence(had_called + 1, called)) AS reach"
        )
        candidates = graph.adjacency.tiles.join(
            expansion_arcs, expanding_vertices, [*graph.by, "reach", "nbr"], "id"
        )
        if stored.totals["cuts"]:
            # A hub has already added the pairs to its higher-degree neighbours, so those are reset within the view.
            upward_pairs = graph.at_vertices(
                region_vertices.filter("cut AND NOT was_cut").select(*keys, "id"),
                self._repeats,
            )
            candidates = union_by_name(
                candidates, upward_pairs.selectExpr(*keys, "nbr AS id")
            )
        placement = materialize(
            aggregate(
                union_by_name(region_vertices, candidates.select(*keys, "id")),
                [*keys, "id"],
                lay_in="coalesce(max(lay_in), id)",
                community_id="coalesce(max(community_id), id)",
                was_bundled="coalesce(max(was_bundled), false)",
                bundled="coalesce(max(bundled), false)",
                was_cut="coalesce(max(was_cut), false)",
                cut="coalesce(max(cut), false)",
                called=f"coalesce(max(called), {_NOBODY})",
                brings_links="coalesce(max(brings_links), true)",
                newcomer="max(lay_in) IS NULL",
            )
        )
        stored.release()
        run_keys = [key for key in keys if key not in graph.by]
        new_vertices = salted_join_across_runs(
            placement.filter("newcomer"), graph.vertices, [*graph.by, "id"], run_keys
        )
        new_states = new_vertices.selectExpr(
            *keys,
            "id",
            "community_id",
            "false AS in_community",
            "1L AS collapsed",
            "0L AS inside_edges",
            "degree",
        )
        states = union_by_name(states, new_states)
        if self.twins:
            states = self.twins.with_copies(states, ", ".join(keys))
        if stored.totals["cuts"]:
            states = union_by_name(states, self._unseen_losses(placement))
        return ExpandedView(
            self._links_brought(placement), materialize(states), placement
        )

    def _links_brought(self, placement: DataFrame) -> DataFrame:
        """Map each new pair's neighbour to its contracted vertex, emitting a bundle if that neighbour has been bundled."""
        graph, keys = self._graph, self._keys
        pairs = graph.at_vertices(
            placement.filter("brings_links").select(*keys, "id"), self._upward
        )
        bundled_neighbors = placement.filter("was_bundled").selectExpr(
            *keys, "id AS nbr", "lay_in AS home", "was_cut"
        )
        return graph.hubs.join(
            pairs, bundled_neighbors, [*keys, "nbr"], "id", "left"
        ).selectExpr(
            *keys,
            "least(id, coalesce(home, nbr)) AS src",
            "greatest(id, coalesce(home, nbr)) AS dst",
            "if(home IS NULL, forward, 0) AS forward",
            "if(home IS NULL, backward, 0) AS backward",
            "if(home IS NULL, 0, if(was_cut, 1, forward + backward)) AS bundle",
            "bigint(NULL) AS outer_degree",
        )
