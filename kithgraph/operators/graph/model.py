"""The materialized graph representation shared by the multi-pass operators."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kithgraph.functions.pairs import ENDPOINTS_NOT_NULL, ORDERED_PAIR, PAIR_COLUMNS
from kithgraph.operators.graph.adjacency import SIZE_TOTALS, Adjacency
from kithgraph.runtime.buckets import Bucketed
from kithgraph.runtime.frames import aggregate, explode_structs_sql
from kithgraph.runtime.scratch import StoredTable, store
from kithgraph.runtime.skew import (
    HotKeys,
    salted_join_across_runs,
    estimate_partitions,
    get_rows_per_task,
)
from kithgraph.runtime.tuning import prefer_hash_joins, prefer_sort_aggregation

_ARCS = explode_structs_sql(
    [
        {"id": "src", "nbr": "dst", "incoming": "backward"},
        {"id": "dst", "nbr": "src", "incoming": "forward"},
    ]
)
_REVERSED = {"id": "nbr", "nbr": "id", "incoming": "forward + backward - incoming"}
# Derive a pair's edge counts per direction from the incoming and outgoing counts of either of its arcs.
_DIRECTIONS = (
    "CASE WHEN id < nbr THEN outgoing WHEN id > nbr THEN incoming ELSE incoming + outgoing END AS forward",
    "CASE WHEN id < nbr THEN incoming WHEN id > nbr THEN outgoing ELSE 0L END AS backward",
)
# Map-side aggregation saves little unless a task has at least this many messages per vertex.
_MIN_MESSAGES_TO_COMBINE = 4


@dataclass(frozen=True)
class Graph:
    """An undirected multigraph, aggregated to one row per vertex pair however often an edge is duplicated.

    Attributes:
        pairs: ``(*by, src, dst, forward, backward, weight)`` with ``src <= dst``. ``forward`` and ``backward`` count
            the input edge rows in each direction; self-loops always count as forward.
        pair_count: The number of rows in ``pairs``.
        by: Grouping columns that identify independent graphs, so that one job can process many.
        folded: Whether ``weight`` is just the pair's edge row count.
    """

    pairs: DataFrame
    pair_count: int
    by: tuple[str, ...] = ()
    folded: bool = False

    @classmethod
    def from_edges(cls, edges: DataFrame, by: Sequence[str] = ()) -> "Graph":
        """Aggregate raw ``(src, dst)`` rows by pair, dropping null endpoints. ``weight`` is the pair's row count."""
        ordered_edges = edges.filter(ENDPOINTS_NOT_NULL).selectExpr(
            *by, *ORDERED_PAIR, "src <= dst AS ascending"
        )
        count_aggs = {
            "forward": "count_if(ascending)",
            "backward": "count_if(NOT ascending)",
        }
        pairs = store(aggregate(ordered_edges, [*by, *PAIR_COLUMNS], **count_aggs))
        return cls(
            pairs.frame.selectExpr("*", "forward + backward AS weight"),
            pairs.rows,
            tuple(by),
            folded=True,
        )

    @classmethod
    def from_links(cls, links: DataFrame, by: Sequence[str] = ()) -> "Graph":
        """Build a graph from deduplicated pairs with ``src <= dst``, keeping ``weight`` and any other columns."""
        stored = store(links)
        return cls.over_links(stored.frame, stored.rows, by)

    @classmethod
    def over_links(
        cls, links: DataFrame, link_count: int, by: Sequence[str] = ()
    ) -> "Graph":
        """Like :meth:`from_links`, for links that are already materialized. Each counts as one forward edge."""
        return cls(
            links.selectExpr("*", "1L AS forward", "0L AS backward"),
            link_count,
            tuple(by),
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session the graph belongs to."""
        return self.pairs.sparkSession

    @cached_property
    def arcs(self) -> DataFrame:
        """Each pair in both directions, including self-loops: ``(id, nbr, incoming, *by, weight, ...)``.

        ``incoming`` counts the input edge rows from ``nbr`` to ``id``.
        """
        return self.pairs.selectExpr(_ARCS, "* EXCEPT (src, dst)")

    @cached_property
    def adjacency(self) -> Adjacency:
        """The adjacency structure, excluding self-loops."""
        vertex_stats = aggregate(
            self.arcs,
            [*self.by, "id"],
            degree="sum(forward + backward)",
            neighbors="count_if(id <> nbr)",
            has_loop="bool_or(id = nbr)",
        )
        stored = store(
            vertex_stats,
            **SIZE_TOTALS,
            ends="coalesce(sum(degree), 0)",
            max_degree="coalesce(max(degree), 0)",
        )
        return Adjacency(self.arcs.filter("id <> nbr"), stored, self.by)

    @property
    def vertices(self) -> DataFrame:
        """``(*by, id, degree, neighbors, has_loop)``: endpoint count, distinct other neighbours and a self-loop flag."""
        return self.adjacency.sizes.frame

    @property
    def vertex_count(self) -> int:
        """The number of vertices."""
        return self.adjacency.sizes.rows

    @property
    def edge_count(self) -> int:
        """The number of edge rows, including duplicates."""
        return self.adjacency.sizes.totals["ends"] // 2

    @property
    def max_degree(self) -> int:
        """The maximum vertex degree."""
        return self.adjacency.sizes.totals["max_degree"]

    @property
    def hubs(self) -> HotKeys:
        """The hot keys: vertices with too many pairs for a single task."""
        return self.adjacency.hubs

    @cached_property
    def by_vertex(self) -> Bucketed:
        """The arcs with their neighbour's ``nbr_degree`` and ``nbr_neighbors``, bucketed by vertex for repeated joins.

        Derived counts are computed on read instead of being shuffled and written.
        """
        neighbor_stats = self.vertices.selectExpr(
            *self.by, "id", "degree AS nbr_degree", "neighbors AS nbr_neighbors"
        )
        narrow_arcs = self.arcs.selectExpr(
            "* EXCEPT (forward, backward)", "forward + backward - incoming AS outgoing"
        )
        arcs = self.from_neighbors(
            neighbor_stats, narrow_arcs.drop("weight") if self.folded else narrow_arcs
        )
        with prefer_hash_joins(self.spark):
            bucketed = Bucketed.of(
                arcs, [*self.by, "id"], 2 * self.pair_count, self.hubs, "nbr"
            )
        count_exprs = (
            (*_DIRECTIONS, "incoming + outgoing AS weight")
            if self.folded
            else _DIRECTIONS
        )
        return replace(
            bucketed,
            table=bucketed.table.selectExpr("* EXCEPT (outgoing)", *count_exprs),
        )

    def lay_out(self) -> Bucketed:
        """Materialize :attr:`by_vertex` now, so later joins of all arcs to a vertex table shuffle only that table."""
        return self.by_vertex

    @property
    def _laid_out(self) -> bool:
        return "by_vertex" in vars(self)

    @property
    def upward_lists(self) -> DataFrame:
        """``(*by, id, above)``: each vertex's higher-ranked neighbours; see :meth:`upward_pairs` for order and size bound.

        The lists are used to find triangles, so a vertex with a single neighbour may be omitted.
        """
        return self._upward_lists.frame

    @property
    def most_triangles(self) -> float:
        """An upper bound on the triangle count: the number of neighbour pairs (wedges) in :attr:`upward_lists`."""
        return self._upward_lists.totals["wedges"]

    @cached_property
    def _upward_lists(self) -> StoredTable:
        keys = [*self.by, "id"]

        def store_neighbor_lists(oriented_arcs: DataFrame) -> StoredTable:
            neighbor_lists = aggregate(
                oriented_arcs, ["id", *self.by], above="collect_list(nbr)"
            ).select(*keys, "above")
            return store(
                neighbor_lists,
                wedges="coalesce(sum(size(above) / 2 * (size(above) - 1)), 0)",
            )

        if not self._laid_out:
            return store_neighbor_lists(self.upward_pairs().filter("src <> dst"))
        candidate_vertices = self.vertices.filter("neighbors > 1").select(
            *keys, "neighbors"
        )
        arcs_with_counts = self.by_vertex.at(candidate_vertices, few=False, hashed=True)
        oriented_arcs = arcs_with_counts.filter(
            "neighbors < nbr_neighbors OR (neighbors = nbr_neighbors AND id < nbr)"
        )
        with prefer_sort_aggregation(self.spark):
            return store_neighbor_lists(oriented_arcs)

    def upward_pairs(self) -> DataFrame:
        """Orient each pair from ``id``, the endpoint with fewer neighbours (the smaller id on a tie), to ``nbr``.

        With m pairs, no vertex is the ``id`` of more than about sqrt(2m) of them, however many neighbours it has.
        """
        return self.with_ends(
            self.pairs, self.vertices.select(*self.by, "id", "neighbors")
        ).selectExpr(
            *self.pairs.columns,
            "if(src_neighbors <= dst_neighbors, src, dst) AS id",
            "if(src_neighbors <= dst_neighbors, dst, src) AS nbr",
        )

    def with_ends(
        self, edges: DataFrame, vertex_values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``vertex_values`` to both endpoints of ``edges``, adding each column ``x`` as ``src_x`` and ``dst_x``."""
        return self.hubs.join_ends(edges, vertex_values, self.by, how)

    def from_neighbors(
        self, vertex_values: DataFrame, arcs: DataFrame | None = None
    ) -> DataFrame:
        """Inner join ``vertex_values`` to the arcs on each arc's ``nbr``."""
        if arcs is None and self._laid_out:
            return self._join_stored_arcs(
                vertex_values.withColumnRenamed("id", "nbr"), "nbr"
            )
        arcs = self.arcs if arcs is None else arcs
        return self.hubs.join(
            arcs, vertex_values.withColumnRenamed("id", "nbr"), [*self.by, "nbr"], "id"
        )

    def at_vertices(
        self, vertex_values: DataFrame, arcs: DataFrame | None = None
    ) -> DataFrame:
        """Inner join ``vertex_values`` to the arcs on each arc's ``id``."""
        if arcs is None and self._laid_out:
            return self._join_stored_arcs(vertex_values, "id")
        return self.hubs.join(
            self.arcs if arcs is None else arcs, vertex_values, [*self.by, "id"], "nbr"
        )

    def delivered(self, messages: DataFrame, max_messages: float) -> DataFrame:
        """Prepare up to ``max_messages`` rows ``(*by, id, sender, ...)`` for aggregation by vertex, and drop ``sender``.

        In a large, sparse graph a task rarely sends two messages to the same vertex, so partial aggregation builds a
        huge hash table and saves nothing. In that case, repartition by vertex first to keep the hash tables small.
        """
        has_few_vertices = (
            _MIN_MESSAGES_TO_COMBINE * self.vertex_count
            <= get_rows_per_task(self.spark)
        )
        is_dense = max_messages > _MIN_MESSAGES_TO_COMBINE * 2 * self.pair_count
        if has_few_vertices or is_dense:
            return messages.drop("sender")
        return self.hubs.gather(
            messages,
            [*self.by, "id"],
            "sender",
            estimate_partitions(self.spark, 4 * self.pair_count),
        )

    def _join_stored_arcs(self, vertex_values: DataFrame, join_key: str) -> DataFrame:
        """Join to the bucketed arcs. Every arc is stored with its reverse, so swapping endpoints buckets by ``nbr``."""
        bucketed = self.by_vertex
        keys = (*self.by, join_key)
        table = bucketed.table.drop("nbr_degree", "nbr_neighbors")
        if join_key == "nbr":
            table = table.selectExpr(
                *(f"{_REVERSED.get(name, name)} AS {name}" for name in table.columns)
            )
        return replace(bucketed, table=table, keys=keys).at(
            vertex_values, few=False, hashed=True
        )


def filter_seed_vertices(
    graph: Graph, seeds: DataFrame, run_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``(*graph.by, *run_columns, id)`` of the seeds, dropping null ids and ids not in the graph."""
    distinct_seeds = (
        seeds.filter("id IS NOT NULL").select(*run_columns, "id").distinct()
    )
    return salted_join_across_runs(
        distinct_seeds, graph.vertices, ["id"], run_columns
    ).select(*graph.by, *run_columns, "id")


def mark_prefix_arcs(
    graph: Graph, amount: str, among: DataFrame | None = None, **conditions: str
) -> DataFrame:
    """Flag each vertex's prefix arcs, so that any large enough subset of its neighbours includes a flagged one.

    Returns ``(*by, id, nbr)`` plus one boolean column per entry in ``conditions``. A vertex's arcs are ordered by
    descending neighbour count of ``nbr`` and left unflagged until the running sum of ``amount``, exposed as ``taken``,
    would satisfy the SQL condition. The condition may also use the vertex's ``degree`` and ``neighbors``. Hubs sort
    first, so a search along flagged arcs rarely visits one. ``among`` may restrict the arcs to a subset of vertices.
    """
    keys = [*graph.by, "id"]
    among = graph.adjacency.arcs if among is None else among
    arcs = graph.from_neighbors(
        graph.vertices.selectExpr(*keys, "neighbors AS nbr_size"), among
    )
    amounts_by_size = aggregate(arcs, [*keys, "nbr_size"], amount=f"sum({amount})")
    running_sum_sql = f"sum(amount) OVER (PARTITION BY {', '.join(keys)} ORDER BY nbr_size DESC) AS taken"
    running_totals = amounts_by_size.selectExpr("*", running_sum_sql).join(
        graph.vertices, keys
    )
    cutoffs = aggregate(
        running_totals,
        keys,
        **{name: f"max(if({sql}, nbr_size, 0))" for name, sql in conditions.items()},
    )
    flag_exprs = (f"nbr_size <= {name} AS {name}" for name in conditions)
    return graph.at_vertices(cutoffs, arcs).selectExpr(*keys, "nbr", *flag_exprs)
