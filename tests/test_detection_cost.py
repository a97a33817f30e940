"""Check that the end-to-end community detection job sorts the arcs only when writing them."""

from kithgraph.plans.community_detection import detect_local_communities
from kithgraph.runtime.skew import ROWS_PER_TASK_SETTING
from tests.building import CLIQUE_AND_TRIANGLE
from tests.watching import (
    before_every_write,
    get_bucketed_join_types,
    get_executed_plan,
)


def test_hub_does_not_cause_arcs_to_be_sorted_in_every_iteration(shuffling, tmp_path):
    shuffling.conf.set(ROWS_PER_TASK_SETTING, "25")
    edges_path = tmp_path / "edges.csv"
    labels_path = tmp_path / "labels.csv"
    plans = []
    edges_path.write_text(
        "".join(
            f"{a},{b}\n"
            for a, b in [*CLIQUE_AND_TRIANGLE, *((100, v) for v in range(101, 131))]
        )
    )
    labels_path.write_text("1,1\n")
    with before_every_write(lambda df: plans.append(get_executed_plan(df))):
        job = detect_local_communities(
            shuffling, str(edges_path), str(labels_path), [5], str(tmp_path / "tables")
        )
    assert get_bucketed_join_types(plans) == {"ShuffledHashJoin"}
    assert {
        row.id for row in job.tables["lcd_node"].filter("category = 1").collect()
    } == {1, 2, 3, 4, 5, 10}
