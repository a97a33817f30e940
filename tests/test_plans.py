"""Test the physical plan properties that matter at scale."""

import re

import pytest

from kithgraph.operators.community.growth import CommunityGrower, grow_communities
from kithgraph.operators.links.two_hop import compute_link_scores
from kithgraph.queries.catalog import catalog
from kithgraph.runtime import files
from kithgraph.runtime.skew import ROWS_PER_TASK_SETTING
from tests import watching
from tests.building import (
    CLIQUE_AND_TRIANGLE,
    make_graph,
    make_ids_df,
    make_weighted_graph,
)


def get_query_plan(session, name, folder):
    return watching.get_executed_plan(catalog()[name].run(session, folder))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("link_table", 0),
        ("vertex_degrees", 1),
        ("canonical_edges", 1),
        ("snapshot_counts", 1),
        ("temporal_graph", 2),
    ],
)
def test_single_pass_queries_scan_once_and_partially_aggregate_before_shuffle(
    spark, sample_folder, name, shuffles
):
    plan = get_query_plan(spark, name, sample_folder)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not shuffles or "partial_" in plan.rpartition("Exchange")[2]


def test_contact_scan_prunes_columns_pushes_filters_and_parses_timestamps_once(
    spark, sample_folder
):
    plan = get_query_plan(spark, "temporal_graph", sample_folder)
    assert "delivered_on" not in plan
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert plan.count("RLIKE") == 1


def test_recommendations_apply_window_group_limit_before_shuffle(spark, sample_folder):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(spark, "top_new_links", sample_folder),
    )


def test_paths_through_hub_use_tiled_join(spark, larger_folder):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "10000")
    assert re.search(
        r"SortMergeJoin \[via\S+ _row\S+ _column",
        get_query_plan(session, "two_hop_paths", larger_folder),
    )


def test_growth_does_not_shuffle_arcs_and_retains_only_last_step_links(spark):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    grower = CommunityGrower(make_graph(session, CLIQUE_AND_TRIANGLE))
    with watching.before_every_write(
        lambda df: plans.append(watching.get_executed_plan(df))
    ):
        growth = grow_communities(grower, make_ids_df(session, [1]))
    arc_scan_plans = [
        plan for plan in plans if re.search(r"FileScan.*nbr_degree", plan)
    ]
    assert len(arc_scan_plans) == len(growth.steps) == 2
    for plan in arc_scan_plans:
        above_scan, scan = re.split(r"FileScan(?=.*nbr_degree)", plan)
        assert (
            "Exchange" not in above_scan.rpartition("Join")[2]
            and "Bucketed: true" in scan.splitlines()[0]
        )
    assert [
        files.exists(session, step.links.inputFiles()[0]) for step in growth.steps
    ] == [False, True]


def test_growth_step_writes_two_tables_in_at_most_seven_jobs(spark):
    grower = CommunityGrower(make_graph(spark, CLIQUE_AND_TRIANGLE))
    written_dfs = []
    first_step = grower.first_step(make_ids_df(spark, [1]))
    with watching.before_every_write(written_dfs.append), watching.spark_jobs(
        spark
    ) as jobs:
        assert len(list(grower.steps_after(first_step))) == 1
    assert len(written_dfs) == 2
    assert len(jobs) <= 7


def test_growth_step_reads_only_buckets_of_newly_added_vertices(spark):
    session, plans = spark.newSession(), []
    session.conf.set(ROWS_PER_TASK_SETTING, "25")
    disconnected_star = [
        (100, leaf)
        for leaf in range(101, 101 + 15 * spark.sparkContext.defaultParallelism)
    ]
    grower = CommunityGrower(
        make_graph(session, CLIQUE_AND_TRIANGLE + disconnected_star)
    )
    first_step = grower.first_step(make_ids_df(session, [1]))
    with watching.before_every_write(
        lambda df: plans.append(watching.get_executed_plan(df))
    ):
        (second_step,) = grower.steps_after(first_step)
    bucket_rows = (
        grower.graph.by_vertex.table.filter("id IN (5, 10)").select("_bucket").collect()
    )
    assert set(first_step.buckets) == {bucket for (bucket,) in bucket_rows}
    assert len(plans) == 2 and re.search(r"_bucket#\d+ (IN|=)", plans[0])
    assert {row.id for row in second_step.placement.collect()} == {1, 2, 3, 4, 5, 10}


def test_link_score_aggregation_sizes_partitions_by_path_count(shuffling):
    num_stars = 2 * (shuffling.sparkContext.defaultParallelism + 2)
    graph = make_weighted_graph(
        shuffling, {(-1 - v % num_stars, v): 1 for v in range(999 * num_stars)}
    )
    last_shuffle = re.search(
        r"Exchange hashpartitioning\((.*), (\d+)\)",
        watching.get_executed_plan(compute_link_scores(graph)),
    )
    assert (
        re.fullmatch(r"src\S+", last_shuffle[1])
        and int(last_shuffle[2]) == num_stars // 2
    )
