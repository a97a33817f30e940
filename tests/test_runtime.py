"""Test hot-key salting, distributed ranking, intermediate tables and versioned tables."""

import random
import re
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from kithgraph.runtime import files
from kithgraph.runtime.buckets import Bucketed
from kithgraph.runtime.components import find_component_roots
from kithgraph.runtime.ranking import SortedRows, top_n_per_group
from kithgraph.runtime.scratch import (
    materialize,
    scratch_scope,
    get_shared_folder,
    store,
)
from kithgraph.runtime.skew import HotKeys, repeat_rows, get_rows_per_task, tiled_join
from kithgraph.runtime.threads import run_concurrently
from kithgraph.sources.versioned import BUCKETS_SETTING, KeyedTable
from tests.building import frame
from tests.comparing import assert_rows
from tests.watching import get_executed_plan, count_scanned_rows


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda name, default: checkpoint_dir),
    )


def test_cluster_mode_requires_checkpoint_dir():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///checkpoints/"))
        == "hdfs:///checkpoints"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_stub_session(master, None))


def test_stored_table_persists_in_shared_folder_until_released(spark):
    retained, released = (store(spark.range(10), total="sum(id)") for _ in range(2))
    assert (retained.rows, retained.totals["total"]) == (10, 45)
    assert retained.path.startswith(get_shared_folder(spark))
    released.release()
    assert files.exists(spark, retained.path) and not files.exists(spark, released.path)


def test_scratch_scope_releases_only_its_own_tables_across_threads(spark):
    outer_table = store(spark.range(3))
    with scratch_scope(spark):
        scoped_tables = run_concurrently(
            spark, lambda: store(outer_table.frame), lambda: store(spark.range(1))
        )
    assert [
        files.exists(spark, table.path) for table in (outer_table, *scoped_tables)
    ] == [True, False, False]


def test_rows_from_failed_task_attempt_are_not_counted(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up task failure")

    stored = store(
        spark.range(0, 30_000, 1, 2).mapInArrow(fail_first_attempt, "id bigint"),
        total="sum(id)",
    )
    assert (stored.rows, stored.totals["total"], stored.frame.count()) == (
        30_000,
        sum(range(30_000)),
        30_000,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_spreads_hot_keys(cramped, how):
    skewed_df = cramped.range(900).selectExpr(
        "if(id < 600, id % 2, id % 100) AS key", "id AS item"
    )
    lookup_df = cramped.range(1, 60).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS tag"
    )
    hot_keys = HotKeys.counted(skewed_df, ["key"])
    assert_rows(
        hot_keys.join(skewed_df, lookup_df, ["key"], "item", how),
        skewed_df.join(lookup_df, "key", how).collect(),
    )
    shard_sizes = Counter(
        (row.key, row.shard)
        for row in hot_keys.scatter(skewed_df, ["key"], "item", "shard").collect()
    )
    assert max(shard_sizes.values()) <= 2 * get_rows_per_task(cramped)


def test_tiled_join_emits_each_match_once_across_many_tasks(cramped):
    left_df = materialize(cramped.range(200).selectExpr("7L AS via", "id AS src"))
    right_df = materialize(cramped.range(150).selectExpr("7L AS via", "id AS dst"))
    joined_df = tiled_join(
        left_df,
        right_df,
        ["via"],
        HotKeys.counted(left_df, ["via"]),
        HotKeys.counted(right_df, ["via"]),
        8e6,
    )
    matches = joined_df.selectExpr(
        "src", "dst", "spark_partition_id() AS task"
    ).collect()
    assert len(matches) == len({(row.src, row.dst) for row in matches}) == 200 * 150
    assert max(Counter(row.task for row in matches).values()) < len(matches) / 3


def test_repeat_rows_splits_large_repeat_count_across_tasks(cramped):
    df = frame(
        cramped, "name string, times bigint", [("none", 0), ("one", 1), ("many", 101)]
    )
    copies = (
        repeat_rows(df, "times")
        .selectExpr("name", "copy", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:2] for row in copies) == [
        *(("many", n) for n in range(1, 102)),
        ("one", 1),
    ]
    assert len({row.task for row in copies if row.name == "many"}) > 1


def test_running_totals_and_large_top_n_span_range_partitions(cramped):
    rows = [(n % 2, n, n % 7) for n in random.Random(0).sample(range(3000), 3000)]
    df = frame(cramped, "side int, n int, amount int", rows)
    expected = []
    for side in (0, 1):
        ordered = sorted(row for row in rows if row[0] == side)
        expected += [
            (*row, total - row[2])
            for row, total in zip(ordered, accumulate(row[2] for row in ordered))
        ]
    assert_rows(
        SortedRows(df, ["side"], ["n"]).with_totals_before(before="amount"), expected
    )
    top_df = top_n_per_group(df, ["side"], ["n"], 1200).select("n", "rank")
    assert_rows(top_df, [(n, n // 2 + 1) for n in range(2400)])


def test_keyed_table_matches_dict_semantics_across_compactions(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "key int, value int", ["key"], compact_every=2
        )

    rng, history = random.Random(1), [{}]
    assert open_table().read().isEmpty()
    for version in range(5):
        changes = {
            key: rng.choice([None, version, version]) for key in rng.sample(range(8), 5)
        }
        open_table().upsert(
            version,
            frame(spark, "key int, value int", changes.items()),
            deleted="value IS NULL",
        )
        history.append(
            {
                key: value
                for key, value in (history[-1] | changes).items()
                if value is not None
            }
        )
    open_table().upsert(4, frame(spark, "key int, value int", [(99, 99)]))
    with pytest.raises(ValueError, match="cannot follow"):
        open_table().upsert(-1, frame(spark, "key int, value int", []))
    assert dict(open_table().read(before=3).collect()) == history[3]
    assert dict(open_table().read().collect()) == history[-1]
    lookup_keys = open_table().probe(frame(spark, "key int", [(1,), (2,), (3,)]))
    assert dict(open_table().matching(lookup_keys).collect()) == {
        k: v for k, v in history[-1].items() if k in (1, 2, 3)
    }

    superseded = open_table().superseded_paths()
    active_files = (
        open_table().read().inputFiles() + open_table().read(before=4).inputFiles()
    )
    assert superseded and not [
        file for file in active_files for path in superseded if path in file
    ]


def test_keyed_table_keeps_initial_bucket_count(spark, tmp_path):
    writer_session = spark.newSession()
    writer_session.conf.set(BUCKETS_SETTING, "5")
    writer, reader = (
        KeyedTable(session, str(tmp_path), "id bigint", ["id"])
        for session in (writer_session, spark)
    )
    writer.upsert(0, writer_session.range(100))
    matched_df = reader.matching(reader.probe(spark.range(42, 43)))
    assert_rows(matched_df, [(42,)])
    assert len([file for file in matched_df.inputFiles() if "part=" in file]) == 1


def test_small_batch_scans_small_fraction_of_large_keyed_table(spark, tmp_path):
    session, num_rows = spark.newSession(), 3_000_000
    table = KeyedTable(
        session,
        str(tmp_path),
        "id bigint, nbr bigint, value int",
        ["id", "nbr"],
        ["id"],
    )
    table.upsert(
        0,
        session.range(num_rows).selectExpr(
            "id div 2 AS id", "id % 2 AS nbr", "0 AS value"
        ),
    )
    ids = random.Random(3).sample(range(num_rows // 2), 40)
    changes = table.probe(
        frame(session, "id bigint, nbr bigint, value int", [(v, 0, 1) for v in ids])
    )
    table.upsert(1, changes.frame)
    assert len(changes.totals["parts"]) == 8
    assert_rows(table.matching(changes), [(v, 0, 1) for v in ids])
    assert {tuple(row) for row in table.around(changes).collect()} >= {
        (v, n, 1 - n) for v in ids for n in (0, 1)
    }
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert 80 <= count_scanned_rows(table.matching(changes)) < num_rows // 25
    assert count_scanned_rows(table.around(changes)) < num_rows // 25


def test_lookup_does_not_list_batches_before_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "id bigint, value int", ["id"], compact_every=2
        )

    for version in range(6):
        open_table().upsert(
            version, frame(spark, "id bigint, value int", [(7, version)])
        )
    listed_batches = []
    list_parts = KeyedTable._list_parts
    monkeypatch.setattr(
        KeyedTable,
        "_list_parts",
        lambda self, batch: listed_batches.append(batch) or list_parts(self, batch),
    )
    assert_rows(open_table().matching(open_table().probe(spark.range(7, 8))), [(7, 5)])
    assert len(listed_batches) == 2


def test_bucketed_lookup_prunes_buckets_and_splits_hot_key(cramped):
    df = materialize(
        cramped.range(2000).selectExpr("if(id < 100, 0, id div 2) AS key", "id AS item")
    )
    table = Bucketed.of(df, ["key"], 2000, HotKeys.counted(df, ["key"]), "item")
    matched_df = table.at(frame(cramped, "key bigint", [(0,), (700,), (-1,)]))
    assert_rows(
        matched_df, [*((0, item) for item in range(100)), (700, 1400), (700, 1401)]
    )
    scanned_buckets = re.search(
        r"_bucket\S* IN \(([\d,]+)\)", get_executed_plan(matched_df)
    )[1].split(",")
    assert 4 <= len(scanned_buckets) <= 6 < table.buckets == 80
    assert not cramped.catalog.listTables()


def test_connected_components_converge_to_min_node_on_long_chains(cramped):
    nodes = random.Random(2).sample(range(300), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    links_df = frame(
        cramped,
        "src int, dst int",
        [link for chain in chains for link in zip(chain, chain[1:])],
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows(find_component_roots(links_df).frame, expected)
