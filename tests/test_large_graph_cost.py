"""Check that searches on large graphs shuffle narrow rows and late steps process only newly added vertices."""

import random
import re
from itertools import combinations

from kithgraph.functions.pairs import vertex_score_key_sql
from kithgraph.operators.community.growth import CommunityGrower
from kithgraph.operators.community.scoring import compute_vertex_scores
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.graph.triangles import triangle_counts
from kithgraph.runtime.buckets import Bucketed
from kithgraph.runtime.skew import ROWS_PER_TASK_SETTING
from kithgraph.runtime.tuning import push_down_in_filters
from tests import brute_force
from tests.building import (
    CLIQUE_AND_TRIANGLE,
    make_edges_df,
    make_graph,
    make_ids_df,
    random_edges,
    make_weighted_graph,
)
from tests.comparing import assert_rows
from tests.watching import (
    before_every_write,
    get_executed_plan,
    count_scanned_rows,
    get_shuffle_row_counts,
)


def test_late_step_scans_only_pages_of_new_vertices(shuffling):
    shuffling.conf.set(ROWS_PER_TASK_SETTING, "100000")
    pair_count = 50_000 * (shuffling.sparkContext.defaultParallelism + 1)
    disconnected_df = shuffling.range(pair_count).selectExpr(
        "100 + 2 * id", "101 + 2 * id"
    )
    grower = CommunityGrower(
        Graph.from_edges(
            make_edges_df(shuffling, CLIQUE_AND_TRIANGLE).union(disconnected_df)
        )
    )
    scan_counts = []
    first_step = grower.first_step(make_ids_df(shuffling, [1]))
    with before_every_write(lambda df: scan_counts.append(count_scanned_rows(df))):
        (second_step,) = grower.steps_after(first_step)
    assert sum(scan_counts) < 41_000
    assert {row.id for row in second_step.placement.collect()} == {1, 2, 3, 4, 5, 10}


def test_lookup_with_filter_pushdown_returns_all_matching_rows(shuffling):
    shuffling.conf.set(ROWS_PER_TASK_SETTING, "100000")
    row_count = 100_000 * (shuffling.sparkContext.defaultParallelism + 1)
    df = shuffling.range(row_count).selectExpr(
        "(id div 700 - 50) * 100000000 AS id", "id AS item"
    )
    table = Bucketed.of(df, ["id"], row_count)
    for lookup_keys in ([], [0], range(0, row_count // 700, 6)[:190]):
        keys_df = make_ids_df(
            shuffling,
            [None, -(2**63), *((key - 50) * 100_000_000 for key in lookup_keys)],
        )
        with push_down_in_filters(shuffling):
            matched_df = table.narrowed_to(keys_df, len(lookup_keys) + 2).at(
                keys_df, few=False
            )
            assert matched_df.count() == 700 * len(lookup_keys)


def test_step_with_few_states_skips_hub_detection(shuffling):
    shuffling.conf.set(ROWS_PER_TASK_SETTING, "25")
    path_edges = [edge for v in range(100, 160, 2) for edge in ((1, v), (v, v + 1))]
    grower = CommunityGrower(make_graph(shuffling, CLIQUE_AND_TRIANGLE + path_edges))
    written_dfs = []
    first_step = grower.first_step(make_ids_df(shuffling, [1]))
    with before_every_write(written_dfs.append):
        assert len(list(grower.steps_after(first_step))) == 1
    assert grower.graph.hubs.shards is not None and len(written_dfs) == 2


def test_stored_arcs_omit_derivable_columns(spark):
    multigraph = make_graph(spark, [(1, 2), (1, 2), (2, 1), (3, 1), (3, 3), (3, 3)])
    weighted_graph = make_weighted_graph(spark, {(1, 2): 0.5, (2, 2): 3})
    for graph, expected_columns in ((multigraph, set()), (weighted_graph, {"weight"})):
        stored_df = graph.lay_out().rows
        assert (
            set(spark.read.parquet(*stored_df.inputFiles()).columns)
            & {"forward", "backward", "weight"}
            == expected_columns
        )
        assert sorted(stored_df.select(*graph.arcs.columns).collect()) == sorted(
            graph.arcs.collect()
        )


def test_scores_are_shuffled_by_salted_vertex_before_aggregation(shuffling):
    shuffling.conf.set(ROWS_PER_TASK_SETTING, "25")
    edges = random_edges(random.Random(5), 60, 150)
    edges += [(1000, v) for v in {a for a, _ in edges}]
    graph = make_graph(shuffling, edges)
    graph.lay_out()
    scores_df = compute_vertex_scores(graph)
    first_shuffle = (
        get_executed_plan(scores_df)
        .partition("ShuffledHashJoin")[0]
        .rpartition("Exchange")[2]
    )
    assert (
        re.match(r" hashpartitioning\(id\S+ _shard", first_shuffle)
        and "Aggregate" not in first_shuffle
    )
    assert_rows(scores_df, list(brute_force.scores(edges).items()))


def test_dense_graph_triangles_are_aggregated_before_shuffle(shuffling):
    shuffling.conf.set(ROWS_PER_TASK_SETTING, "100")
    graph = make_graph(shuffling, combinations(range(40), 2))
    counts_df = triangle_counts(graph).select("id", "triangles")
    assert max(get_shuffle_row_counts(counts_df)) <= graph.pair_count
    assert_rows(counts_df, [(v, 39 * 38 // 2) for v in range(40)])


def test_score_key_matches_decimal_rounding_at_midpoints(spark):
    midpoint_exprs = "(id + 0.5D) / 1e9, id * 977.0000000005D, (id + 0.4899D) / 1e9, 9999 + (id + 0.5101D) / 1e9"
    other_exprs = (
        "id / 7, -id / 7e12, sqrt(id) * 1e5, double('NaN'), double('Infinity'), NULL"
    )
    scores_df = spark.range(20_000).selectExpr(
        f"explode(array({midpoint_exprs}, {other_exprs})) AS score"
    )
    assert scores_df.filter(
        f"NOT ({vertex_score_key_sql()} <=> round(score, 9))"
    ).isEmpty()
