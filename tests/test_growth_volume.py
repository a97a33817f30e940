"""Check that concurrent community searches shuffle only changed rows, not their full state."""

import random

from pyspark.sql.functions import expr

from kithgraph.operators.community.growth import CommunityGrower, grow_communities
from kithgraph.runtime.skew import ROWS_PER_TASK_SETTING
from tests import brute_force
from tests.building import frame, make_graph, make_ids_df, random_edges
from tests.comparing import assert_rows
from tests.watching import before_every_write, get_shuffle_row_counts


def test_step_does_not_shuffle_links_of_inactive_communities(shuffling):
    shuffling.conf.set(ROWS_PER_TASK_SETTING, "200")
    component_edges = [
        (0, 1),
        (0, 2),
        (1, 2),
        *((1, v) for v in range(10, 20)),
        *((v, v + 1) for v in range(10, 20, 2)),
    ]
    edges = [
        (100 * component + a, 100 * component + b)
        for component in range(210)
        for a, b in component_edges
    ]
    grower = CommunityGrower(make_graph(shuffling, [*edges, (2, 99)]))
    shuffle_counts = []
    first_step = grower.first_step(make_ids_df(shuffling, range(0, 21_000, 100)))
    with before_every_write(
        lambda df: shuffle_counts.extend(get_shuffle_row_counts(df))
    ):
        (second_step,) = grower.steps_after(first_step)
    assert (
        second_step.links.count() == 2100 and second_step.rating["inside_weight"] == 211
    )
    assert max(shuffle_counts) <= second_step.trail.entered().count() == 631


def test_thresholds_sharing_first_contraction_match_brute_force(spark):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set(ROWS_PER_TASK_SETTING, "150")
    edges = [
        (200 * subgraph + a, 200 * subgraph + b)
        for subgraph in range(40)
        for a, b in random_edges(rng, 15, 30)
    ]
    center_sets = [{a for a, _ in rng.sample(edges, 90)} for _ in range(2)]
    percents = (30, 50, 80)
    runs = [(percent, start) for percent in percents for start in range(2)]
    centers_df = frame(
        session,
        "percent int, start int, id bigint",
        [(*run, v) for run in runs for v in center_sets[run[1]]],
    )
    variants = [{"percent": str(percent)} for percent in percents]
    threshold = expr("percent / 100")
    grower = CommunityGrower(
        make_graph(session, edges),
        runs=("percent", "start"),
        run_threshold=threshold,
        variants=variants,
    )
    growth = grow_communities(grower, centers_df)
    expected = {
        run: brute_force.grow(edges, center_sets[run[1]], run[0] / 100) for run in runs
    }
    assert_rows(
        growth.trace(), [(*run, *step) for run in runs for step in expected[run].trace]
    )
    assert_rows(
        growth.assignments(),
        [(*run, *pair) for run in runs for pair in expected[run].assignments.items()],
    )
