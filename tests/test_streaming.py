"""Tests for streaming jobs with late data, empty batches and a crash between a batch's write and its commit."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from kithgraph.cli import main
from kithgraph.sources.tables import SCHEMAS
from kithgraph.streaming.deliveries import split_by_hash, split_by_arrival_order
from kithgraph.streaming.graph_updates import LiveDegrees, TriangleClosures
from kithgraph.streaming.ingest import ContactIngest
from kithgraph.streaming.pair_activity import (
    ContactBursts,
    DailyPairCounts,
    LinkRegister,
    WeeklyTemporalGraph,
)
from kithgraph.streaming.prediction_hits import PredictionHits
from tests.building import make_edges_df, frame, make_ids_df
from tests.comparing import assert_rows
from tests.watching import before_every_write, get_shuffle_row_counts

MONDAY = datetime(2024, 1, 1)
T0 = int(MONDAY.replace(tzinfo=timezone.utc).timestamp())
SECONDS_PER_WEEK = 7 * 86_400

EARLY_CONTACTS = [
    (2, 1, 100),
    (1, 2, 3700),
    (1, 2, 3700),
    (2, 3, SECONDS_PER_WEEK),
    (1, 3, 2 * SECONDS_PER_WEEK),
    (None, 1, 0),
]
LATE_CONTACTS = [(1, 2, 1900), (2, 1, 100), (3, 2, 50), (2, 3, 50), (1, 2, 5501)]
DAYS = [date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 15)]
EXPECTED = {
    ContactIngest: [
        (src, dst, T0 + offset, DAYS[offset // SECONDS_PER_WEEK])
        for src, dst, offset in {*EARLY_CONTACTS, *LATE_CONTACTS}
        if src
    ],
    DailyPairCounts: [
        (DAYS[0], 1, 2, 6),
        (DAYS[0], 2, 3, 2),
        (DAYS[1], 2, 3, 1),
        (DAYS[2], 1, 3, 1),
    ],
    WeeklyTemporalGraph: [(1, 2, 6 * 0.64), (2, 3, 2 * 0.64 - 0.8), (1, 3, 1.0)],
    LinkRegister: [
        (1, 2, T0 + 100, T0 + 5501, 2),
        (2, 3, T0 + 50, T0 + SECONDS_PER_WEEK, 2),
        (1, 3, T0 + 2 * SECONDS_PER_WEEK, T0 + 2 * SECONDS_PER_WEEK, 1),
    ],
    ContactBursts: [
        (1, 2, T0 + 100, T0 + 3700, 5),
        (1, 2, T0 + 5501, T0 + 5501, 1),
        (2, 3, T0 + 50, T0 + 50, 2),
        (2, 3, T0 + SECONDS_PER_WEEK, T0 + SECONDS_PER_WEEK, 1),
        (1, 3, T0 + 2 * SECONDS_PER_WEEK, T0 + 2 * SECONDS_PER_WEEK, 1),
    ],
    TriangleClosures: [
        (1, 2, 3, T0 + 2 * SECONDS_PER_WEEK, 2 * SECONDS_PER_WEEK - 100)
    ],
}


def make_contacts_df(spark, contacts):
    return frame(
        spark,
        SCHEMAS["contacts"],
        [
            (src, dst, str(MONDAY + timedelta(seconds=offset)), DAYS[2])
            for src, dst, offset in contacts
        ],
    )


def run_with_crash(job_factory, first_df, second_df):
    """Backfill from the start three times. The second run crashes after writing its batch, before Spark commits it."""
    job_factory().backfill([first_df])
    failing_job = job_factory()
    original_process = failing_job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    failing_job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_job.backfill([first_df, second_df])
    return job_factory().backfill([first_df, second_df, second_df.limit(0)])


@pytest.mark.parametrize("job_class", EXPECTED)
def test_contact_jobs_process_late_rows_exactly_once(spark, tmp_path, job_class):
    result_df = run_with_crash(
        lambda: job_class(spark, str(tmp_path)),
        make_contacts_df(spark, EARLY_CONTACTS),
        make_contacts_df(spark, LATE_CONTACTS),
    )
    assert_rows(result_df, EXPECTED[job_class])


def test_ingest_partitions_messages_by_day_and_quarantines_invalid_rows(
    spark, tmp_path
):
    job = ContactIngest(spark, str(tmp_path))
    job.backfill([make_contacts_df(spark, EARLY_CONTACTS)])
    assert sorted(path.name for path in (tmp_path / "messages").glob("day=*")) == [
        f"day={day}" for day in DAYS
    ]
    assert [row.src for row in job.quarantine.read().collect()] == [None]


@pytest.mark.parametrize(
    ("job_class", "table"), [(DailyPairCounts, "_counts"), (ContactBursts, "_bursts")]
)
def test_batch_with_very_late_row_reads_and_writes_only_affected_partitions(
    spark, tmp_path, job_class, table
):
    job = job_class(spark, str(tmp_path))
    input_files = set()
    midweek = SECONDS_PER_WEEK // 2
    getattr(job, table)._compact_every = 1

    def list_partitions(pattern):
        return {path.name for path in tmp_path.glob(f"*/{pattern}-*/part=*")}

    job.process(
        make_contacts_df(
            spark, [(1, 2, week * SECONDS_PER_WEEK + midweek) for week in range(12)]
        ),
        0,
    )
    for batch_id in (1, 2):
        with before_every_write(lambda df: input_files.update(df.inputFiles())):
            job.process(
                make_contacts_df(
                    spark,
                    [
                        (1, 2, 11 * SECONDS_PER_WEEK + midweek + batch_id),
                        (1, 2, midweek + batch_id),
                    ],
                ),
                batch_id,
            )
        changed_partitions = list_partitions(f"changes/{batch_id:010d}")
        assert (
            len(changed_partitions) == 2
            and list_partitions(f"snapshots/{batch_id:010d}") == changed_partitions
        )
        assert {
            file.split("/")[-2] for file in input_files if "part=" in file
        } == changed_partitions
    assert sorted(row.contacts for row in job.result().collect()) == [1] * 10 + [3, 3]


def test_late_row_merges_into_burst_spanning_multiple_weeks(spark, tmp_path):
    job = ContactBursts(spark, str(tmp_path))
    offsets = range(1000, 3 * SECONDS_PER_WEEK, 1500)
    job.process(make_contacts_df(spark, [(1, 2, offset) for offset in offsets]), 0)
    job.process(make_contacts_df(spark, [(2, 1, 0)]), 1)
    assert_rows(job.result(), [(1, 2, T0, T0 + offsets[-1], len(offsets) + 1)])


def test_degrees_reflect_latest_change_per_pair(spark, tmp_path):
    def make_changes_df(rows):
        timestamped_rows = [
            (*row[:4], datetime(2024, 7, row[4], tzinfo=timezone.utc)) for row in rows
        ]
        return frame(spark, SCHEMAS["edge_changes"], timestamped_rows)

    first_batch = [(1, 2, 1, "remove", 5), (2, 4, 4, "add", 5), (3, 5, 6, "remove", 5)]
    second_batch = [
        first_batch[1],
        (4, 1, 2, "add", 2),
        (5, 3, 4, "add", 6),
        (6, 7, 8, "touch", 6),
    ]
    edges_df = make_edges_df(spark, [(1, 2), (2, 1), (2, 3)])
    result_df = run_with_crash(
        lambda: LiveDegrees(spark, str(tmp_path)).initialize(edges_df),
        make_changes_df(first_batch),
        make_changes_df(second_batch),
    )
    assert_rows(result_df, [(1, 0), (2, 1), (3, 2), (4, 3), (5, 0), (6, 0)])


def test_link_matches_recommendations_in_both_directions(spark, tmp_path):
    recommendations_df = frame(
        spark, "id bigint, other_id bigint, rank int", [(1, 2, 1), (2, 1, 4), (1, 3, 2)]
    )
    first_df = make_edges_df(spark, [(1, 2), (1, None)])
    second_df = make_edges_df(spark, [(2, 1), (2, 1), (5, 6)])
    result_df = run_with_crash(
        lambda: PredictionHits(spark, str(tmp_path)).initialize(recommendations_df),
        first_df,
        second_df,
    )
    assert_rows(result_df, [(1, 2, 1, 3), (2, 1, 4, 3)])


def test_cli_processes_new_input_files_incrementally(spark, tmp_path):
    input_dir, state_dir, output_dir = (
        str(tmp_path / name) for name in ("inbox", "state", "out")
    )
    for contacts in (EARLY_CONTACTS, LATE_CONTACTS):
        make_contacts_df(spark, contacts).write.mode("append").parquet(input_dir)
        main(
            [
                "stream",
                "daily-counts",
                input_dir,
                state_dir,
                "--destination",
                output_dir,
            ]
        )
    assert_rows(
        spark.read.parquet(f"{output_dir}/daily_counts"), EXPECTED[DailyPairCounts]
    )


def test_split_batches_contain_every_row_exactly_once(spark):
    ids = [-(2**63), -1, 0, 0, 5, 2**63 - 1]
    for batches in (
        split_by_arrival_order(make_ids_df(spark, ids), "id", 3),
        split_by_hash(make_ids_df(spark, ids), 3),
    ):
        assert (
            sorted(row.id for batch_df in batches for row in batch_df.collect()) == ids
        )


def test_batch_does_not_shuffle_unmatched_recommendations(shuffling, tmp_path):
    recommendations_df = shuffling.range(20_000).selectExpr(
        "id", "id + 1 AS other_id", "1 AS rank"
    )
    job = PredictionHits(shuffling, str(tmp_path)).initialize(recommendations_df)
    matched_ids = range(0, 20_000, 20)
    shuffle_counts = []
    with before_every_write(
        lambda df: shuffle_counts.extend(get_shuffle_row_counts(df))
    ):
        job.process(
            make_edges_df(shuffling, [(None, 1), *((v + 1, v) for v in matched_ids)]), 0
        )
    assert_rows(job.result(), [(v, v + 1, 1, 1) for v in matched_ids])
    assert max(shuffle_counts) < 3 * len(matched_ids)
