"""Edge list profiling, for checking the data before running a search."""

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import ENDPOINTS_NOT_NULL, PAIR_COLUMNS
from kithgraph.operators.graph.edges import compute_degrees
from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.ranking import SortedRows
from kithgraph.runtime.scratch import materialize
from kithgraph.settings import require_count


def profile_edge_list(edges: DataFrame) -> DataFrame:
    """Return one row counting the null, self-loop, duplicate and reciprocal edges that affect degrees and centrality.

    ``total_rows = null_rows + self_loops + repeated_rows + simple_edges + two_way_pairs`` always holds.
    """
    ordered_edges = edges.selectExpr(
        f"if({ENDPOINTS_NOT_NULL}, least(src, dst), NULL) AS src",
        f"if({ENDPOINTS_NOT_NULL}, greatest(src, dst), NULL) AS dst",
        "src < dst AS ascending",
    )
    pairs = aggregate(
        ordered_edges,
        PAIR_COLUMNS,
        listed="count(1)",
        directions="int(bool_or(ascending)) + int(bool_or(NOT ascending))",
    )
    return aggregate(
        union_by_name(pairs, compute_degrees(edges)),
        [],
        total_rows="coalesce(sum(listed), 0)",
        null_rows="coalesce(sum(listed) FILTER (WHERE src IS NULL), 0)",
        self_loops="coalesce(sum(listed) FILTER (WHERE src = dst), 0)",
        repeated_rows="coalesce(sum(listed - directions) FILTER (WHERE src < dst), 0)",
        simple_edges="count_if(src < dst)",
        two_way_pairs="count_if(directions = 2)",
        vertices="count(id)",
        max_degree="coalesce(max(degree), 0)",
    )


def profile_degrees(graph: Graph) -> DataFrame:
    """Build a histogram of vertices by neighbour count, in power-of-two bins, to show the cost of hubs.

    Returns ``(min_neighbors, max_neighbors, vertices, edge_ends, wedges)``. ``wedges`` counts the two-edge paths
    through the bin's vertices, which is the size of any result that lists two-hop pairs.
    """
    binned = graph.vertices.selectExpr(
        "*", "if(neighbors = 0, 0, length(bin(neighbors))) AS band"
    )
    return aggregate(
        binned,
        ["band"],
        min_neighbors="min(neighbors)",
        max_neighbors="max(neighbors)",
        vertices="count(1)",
        edge_ends="sum(degree)",
        wedges="sum(neighbors * (neighbors - 1) div 2)",
    ).drop("band")


def neighbor_lists(graph: Graph) -> DataFrame:
    """Return ``(id, neighbors)``: the other endpoint of each of the vertex's edges, ascending, including duplicates.

    Duplicates are run-length encoded for the shuffle. If the graph has hubs, the lists are range partitioned and sorted
    in parallel, and the final task only concatenates the slices. Each list is a single value and must fit in one row;
    use :func:`paginate_neighbors` for graphs whose hubs are too large for that.
    """
    runs_sql = (
        "sort_array(collect_list(struct(nbr, int(forward + backward) AS copies)))"
    )
    if graph.hubs.shards is None:
        encoded_lists = aggregate(graph.arcs, ["id"], runs=runs_sql)
    else:
        partitioned = materialize(
            graph.arcs.repartitionByRange("id", "nbr").selectExpr(
                "*", "spark_partition_id() AS part"
            )
        )
        slices = aggregate(partitioned, ["id", "part"], runs=runs_sql)
        encoded_lists = aggregate(
            slices,
            ["id"],
            runs="flatten(sort_array(collect_list(struct(part, runs))).runs)",
        )
    return encoded_lists.selectExpr(
        "id",
        "flatten(transform(runs, run -> array_repeat(run.nbr, run.copies))) AS neighbors",
    )


def paginate_neighbors(graph: Graph, page_size: int = 1000) -> DataFrame:
    """Return ``(id, page, neighbors)``: each vertex's distinct other neighbours, ascending, ``page_size`` per row.

    Pages are numbered from 0. No task ever holds a hub's whole list.
    """
    require_count("page_size", page_size)
    ranked = SortedRows(
        graph.adjacency.arcs.select("id", "nbr"), ["id"], ["nbr"]
    ).with_totals_before(place="1")
    paged = ranked.selectExpr("id", f"place div {page_size} AS page", "nbr")
    return aggregate(paged, ["id", "page"], neighbors="sort_array(collect_list(nbr))")
