"""End-to-end job tests covering file ingestion, table output, the CLI and recovery after interruption."""

from datetime import date, datetime, timezone

import pytest

from kithgraph import (
    JdbcSink,
    SearchSettings,
    detect_local_communities,
    predict_links,
    score_contacts,
    valid_contacts,
)
from kithgraph.cli import main
from kithgraph.operators.community.growth import CommunityGrower
from kithgraph.operators.graph.edges import vertices
from kithgraph.operators.result_tables import link_table, build_node_table
from kithgraph.operators.temporal.snapshots import ZeroWidthError
from kithgraph.plans.community_detection import build_seed_table
from kithgraph.plans.edge_maintenance import EdgeStore, TriangleStore
from kithgraph.plans.prediction_refresh import PredictionStore
from kithgraph.plans.publishing import publish_result_tables
from kithgraph.plans.resumable_search import (
    StateMismatchError,
    resume_community_detection,
)
from kithgraph.queries import jobs
from kithgraph.runtime import files
from kithgraph.runtime.scratch import new_scratch_path
from kithgraph.sources.feeds import RejectedLinesError
from kithgraph.sources.sinks import FolderSink, resolve_sink
from kithgraph.sources.tables import SCHEMAS, load_table
from tests.building import CLIQUE_AND_TRIANGLE, make_edges_df, frame, make_ids_df
from tests.comparing import assert_rows
from tests.watching import before_every_write


def make_edge_changes_df(spark, rows):
    timestamped_rows = [
        (*row[:4], datetime(2024, 7, row[4], tzinfo=timezone.utc)) for row in rows
    ]
    return frame(spark, SCHEMAS["edge_changes"], timestamped_rows)


def test_community_job_runs_from_cli(spark, tmp_path, capsys):
    (tmp_path / "edges.csv").write_text(
        "".join(f"{a},{b}\n" for a, b in CLIQUE_AND_TRIANGLE) + "11\n"
    )
    (tmp_path / "labels.csv").write_text("1,0\n9,1\n")
    (tmp_path / "seeds.csv").write_text("5,99\n")
    input_args = [
        str(tmp_path / "edges.csv"),
        str(tmp_path / "labels.csv"),
        "--seed-file",
        str(tmp_path / "seeds.csv"),
    ]
    main(
        [
            "detect-communities",
            *input_args,
            "--threshold",
            "0.4",
            "--max-steps",
            "2",
            "--destination",
            str(tmp_path / "out"),
        ]
    )

    sink = FolderSink(str(tmp_path / "out"))
    nodes = sink.read(spark, "lcd_node").collect()
    assert {node.id for node in nodes if node.type == 1} == {1, 2, 3, 4, 5, 6, 10}
    assert [node.id for node in nodes if node.symbolSize == pytest.approx(30)] == [2]
    for name in ("lcd_link", "lcd_link_test"):
        assert_rows(
            sink.read(spark, name),
            [(f"node{a}", f"node{b}", 1.0) for a, b in CLIQUE_AND_TRIANGLE],
        )
    assert_rows(
        sink.read(spark, "lcd_node_test"),
        [(1, "node1", 1, 0, 10.0, 0), (9, "node9", 9, 1, 10.0, 1)],
    )
    assert "set aside 1 edges lines" in capsys.readouterr().out


def test_link_job_with_custom_time_format(spark, tmp_path):
    (tmp_path / "contacts.csv").write_text(
        '"2","1","05/01/2024"\n2,3,01/01/2024\n,3,01/01/2024\n2,3,2024-01-01\n'
    )
    (tmp_path / "later.csv").write_text("3,1\n3,1\n")
    paths = [str(tmp_path / name) for name in ("contacts.csv", "later.csv", "out")]
    result = predict_links(
        spark, *paths, decay=0.5, windows=2, time_format="dd/MM/yyyy"
    )
    assert result.rejected == {"contacts": 2, "heldout": 0}
    assert result.quarantine.read(spark, "rejected_contacts").count() == 2
    assert_rows(
        result.tables["tlp_link"], [("node1", "node3", 0.25), ("node2", "node3", 0.25)]
    )
    assert_rows(result.tables["tlp_link_test"], [("node3", "node1", 1.0)] * 2)
    for name in ("tlp_node", "tlp_node_test"):
        assert_rows(
            result.tables[name], [(v, f"node{v}", v, 0, 10.0, 0) for v in (1, 2, 3)]
        )

    with pytest.raises(RejectedLinesError, match="4 of 4 contacts lines"):
        predict_links(spark, *paths, time_format="HH:mm")
    assert result.tables["tlp_link"].count() == 2


@pytest.mark.parametrize(
    "bad",
    [
        {"max_steps": 0},
        {"max_steps": 1.5},
        {"threshold": "high"},
        {"threshold": float("nan")},
        {"seeds": "1,two"},
    ],
)
def test_community_job_rejects_invalid_parameters_before_reading(spark, bad):
    with pytest.raises(ValueError, match="must be"):
        detect_local_communities(
            spark, "nowhere", "nowhere", destination="nowhere", **{"seeds": [1], **bad}
        )


@pytest.mark.parametrize("seeds", ["5, -9,", [5, -9]])
def test_seed_table_accepts_string_or_integer_list(spark, seeds):
    assert_rows(build_seed_table(spark, seeds), [(5,), (-9,)])


def test_cli_reports_invalid_parameters_and_lists_queries(spark, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "predict-links",
                "nowhere",
                "nowhere",
                "--windows",
                "0",
                "--destination",
                "nowhere",
            ]
        )
    main(["list"])
    captured = capsys.readouterr()
    assert "windows must be a whole number of at least 1" in captured.err
    assert "triangle_counts" in captured.out


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_publishing_replaces_all_tables_or_none(spark, tmp_path, kind):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    destination = (
        str(tmp_path / "out")
        if kind == "folder"
        else "jdbc:derby:memory:results;create=true"
    )

    def publish(edges):
        edges_df = make_edges_df(spark, edges)
        tables = {
            "links": link_table(edges_df),
            "nodes": build_node_table(vertices(edges_df)),
            "nothing": link_table(edges_df.limit(0)),
        }
        return publish_result_tables(tables, destination)

    publish([(7, 8), (8, 9), (9, 10), (10, 11)])
    assert_rows(
        publish([(1, 2), (1, 2), (2, 3)]),
        [("links", 3, 3, 3.0), ("nodes", 3, 3, 30.0), ("nothing", 0, 0, 0.0)],
    )

    edges_df = make_edges_df(spark, [(5, 6)])
    failing_df = link_table(edges_df, "double(raise_error('made-up failure'))")
    with pytest.raises(Exception, match="made-up failure"):
        publish_result_tables(
            {"nodes": build_node_table(vertices(edges_df)), "links": failing_df},
            destination,
        )
    published_dfs = [
        resolve_sink(destination).read(spark, name) for name in ("nodes", "links")
    ]
    assert [df.count() for df in published_dfs] == [3, 3]
    if kind == "database":
        assert [df.rdd.getNumPartitions() for df in published_dfs] == [10, 10]
    assert not list(tmp_path.glob("out/_staging*"))


def test_jdbc_sink_repr_hides_credentials():
    # The URL and password are dummy values.
    assert "sesame" not in repr(
        JdbcSink("jdbc:example://host/db?password=sesame", {"password": "sesame"})
    )


def test_interrupted_search_resumes_from_last_completed_step(
    spark, tmp_path, monkeypatch
):
    edges_df = make_edges_df(
        spark,
        [
            (1, 2),
            (1, 3),
            (2, 3),
            (4, 5),
            (4, 6),
            (5, 6),
            (2, 5),
            (3, 6),
            (5, 7),
            (8, 9),
        ],
    )
    job_args = edges_df, make_ids_df(spark, [1, 4]), str(tmp_path)
    expected = resume_community_detection(
        *job_args[:2], str(tmp_path / "uninterrupted")
    ).collect()

    assert resume_community_detection(*job_args, stop_after=0) is None
    for table in ("links", "states", "progress"):
        partial_output_dir = tmp_path / table / "0000000001-interrupted"
        partial_output_dir.mkdir()
        (partial_output_dir / "part-0.parquet").write_text(
            "made-up debris of a killed task"
        )
    monkeypatch.setattr(
        CommunityGrower,
        "first_step",
        lambda *_: pytest.fail("a finished step was repeated"),
    )
    assert_rows(resume_community_detection(*job_args), expected)
    assert len(list((tmp_path / "progress").iterdir())) > 2
    assert_rows(resume_community_detection(*job_args), expected)
    with pytest.raises(StateMismatchError):
        resume_community_detection(*job_args, SearchSettings(threshold=0.5))


def test_edge_changes_are_resolved_by_event_time_not_arrival_order(spark, tmp_path):
    store = EdgeStore(spark, str(tmp_path))
    store.initialize(make_edges_df(spark, [(1, 2), (2, 1), (2, 3)]))
    newer_changes_df = make_edge_changes_df(
        spark, [(5, 2, 1, "remove", 9), (6, 4, 4, "add", 9), (7, 1, 9, "ADD", 9)]
    )
    assert store.apply(newer_changes_df).count() == 2
    assert store.apply(
        make_edge_changes_df(spark, [(8, 1, 2, "add", 1), (2, 4, 4, "remove", 9)])
    ).isEmpty()
    assert store.apply(newer_changes_df).isEmpty()
    assert [row.change_id for row in store.quarantine.read().collect()] == [7]
    assert_rows(EdgeStore(spark, str(tmp_path)).edges(), [(2, 3, None), (4, 4, 6)])


def test_triangle_with_multiple_changed_edges_is_counted_once(spark, tmp_path):
    store = TriangleStore(spark, str(tmp_path))
    store.initialize(make_edges_df(spark, [(1, 2), (2, 3), (1, 3), (3, 7)]))
    additions = [
        (i, a, b, "add", 1) for i, (a, b) in enumerate([(4, 5), (5, 6), (4, 6), (2, 7)])
    ]
    changes_df = make_edge_changes_df(
        spark,
        [
            *additions,
            (8, 1, 2, "remove", 1),
            (9, 2, 3, "remove", 1),
            (10, 1, 7, "ADD", 1),
        ],
    )
    assert_rows(
        store.refresh(changes_df), [(v, int(v < 4), int(v >= 4)) for v in range(1, 7)]
    )
    assert (
        store.refresh(changes_df).isEmpty()
        and store.edge_store.quarantine.read().count() == 1
    )
    assert_rows(store.counts().filter("triangles > 0"), [(4, 1), (5, 1), (6, 1)])
    assert_rows(
        store.refresh(make_edge_changes_df(spark, [(11, 3, 2, "add", 2)])),
        [(2, 0, 1), (3, 0, 1), (7, 0, 1)],
    )


def test_batch_is_ingested_exactly_once_after_failure(spark, tmp_path, monkeypatch):
    def make_batch(delivery_day, contacts):
        rows = [
            (a, b, f"2024-01-{contact_day:02d} 00:00:00", date(2024, 1, delivery_day))
            for a, b, contact_day in contacts
        ]
        return frame(spark, SCHEMAS["contacts"], rows)

    def open_store():
        return PredictionStore(spark, str(tmp_path))

    with pytest.raises(ZeroWidthError):
        open_store().take_in(make_batch(1, [(8, 9, 1)]))
    assert (
        open_store()
        .take_in(make_batch(1, [(8, 9, 1)]), may_be_too_short=True)
        .isEmpty()
    )
    open_store().take_in(make_batch(9, [(1, 2, 9)] * 9))
    latest_batch_df = make_batch(11, [(1, 2, 11), (3, 4, 11), (3, 4, 77)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PredictionStore, "_fresh_scores", lambda *_: 1 / 0)
        open_store().take_in(latest_batch_df)

    decayed_score = 0.8**5
    expected = [
        (1, 2, 9.0, None, "delete"),
        (3, 4, None, 1.0, "insert"),
        (8, 9, decayed_score, decayed_score, "update"),
    ]
    assert_rows(open_store().take_in(latest_batch_df), expected)
    assert open_store().take_in(latest_batch_df).isEmpty()
    assert_rows(open_store().scores(), [(3, 4, 1.0), (8, 9, decayed_score)])
    assert [row.contact_time for row in open_store().rejected().collect()] == [
        "2024-01-77 00:00:00"
    ]


def test_day_split_across_batches_loses_no_rows_and_replays_are_idempotent(
    spark, sample_folder, tmp_path
):
    contacts_df = load_table(spark, sample_folder, "contacts")
    latest_day_filter = (
        f"delivered_on = '{contacts_df.selectExpr('max(delivered_on)').first()[0]}'"
    )
    second_batch_filter = f"{latest_day_filter} AND hash(src) % 2 = 0"
    written_columns = []
    store = PredictionStore(spark, str(tmp_path))
    store.take_in(contacts_df.filter(f"NOT ({second_batch_filter})"))
    with before_every_write(lambda df: written_columns.append(df.columns)):
        assert not store.take_in(contacts_df.filter(second_batch_filter)).isEmpty()
    assert (
        len(
            [
                columns
                for columns in written_columns
                if any("score" in name for name in columns)
            ]
        )
        == 1
    )
    for replay_filter in (second_batch_filter, latest_day_filter, "true"):
        assert store.take_in(contacts_df.filter(replay_filter)).isEmpty()
    assert_rows(store.scores(), score_contacts(valid_contacts(contacts_df)).collect())


@pytest.mark.parametrize(
    "job",
    [jobs.detect_local_communities, jobs.predict_links, jobs.refresh_link_predictions],
)
def test_job_cleans_up_intermediate_tables(spark, sample_folder, job):
    scratch_dir = new_scratch_path(spark).rpartition("/")[0]
    entries_before = files.list_child_names(spark, scratch_dir)
    assert job(spark, sample_folder).count() > 0
    assert files.list_child_names(spark, scratch_dir) == entries_before
