"""Tests for parsing text feeds. The malformed lines are synthetic."""

import pytest
from pyspark.sql.functions import col

from kithgraph.functions.times import parse_epoch_seconds
from kithgraph.operators.result_tables import build_label_node_table
from kithgraph.sources import feeds
from kithgraph.sources.sinks import FolderSink
from kithgraph.sources.tables import SCHEMAS
from kithgraph.sources.text import read_lines, read_numbered_lines, write_numbered_lines
from tests.building import frame
from tests.comparing import assert_rows


def make_lines_df(spark, feed, lines):
    return frame(
        spark,
        SCHEMAS["csv_lines"],
        [(i, feed, "made-up.csv", line) for i, line in enumerate(lines)],
    )


def test_read_edges_parses_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "edges.csv").write_text(
        'src,dst\r\n1,2\r\n\n"+03","-4",note\n1,2\n5\n6, 7\n9223372036854775808,1'
    )
    quarantine = FolderSink(str(tmp_path / "quarantine"))
    parsed = feeds.read_edges(
        read_lines(spark, str(tmp_path / "edges.csv"), "edges"), quarantine
    )
    assert_rows(parsed.rows.drop("line_id"), [(1, 2, 1), (1, 2, 1), (3, -4, 1)])
    assert parsed.rejected == 4
    reasons = {
        "src,dst": "bad_id",
        "5": "too_few_fields",
        "6, 7": "bad_id",
        "9223372036854775808,1": "bad_id",
    }
    rejected_df = quarantine.read(spark, "rejected_edges").select(
        "file_name", "line", "reason"
    )
    assert_rows(rejected_df, [("edges.csv", *item) for item in reasons.items()])


@pytest.mark.parametrize(
    ("reader", "feed", "good", "bad", "reason"),
    [
        (feeds.read_edges, "edges", "1,2", "1,x", "bad_id"),
        (
            feeds.read_temporal_edges,
            "contacts",
            "1,2,2024-01-01 00:00:00",
            "1,2,2024-01-01",
            "bad_time",
        ),
        (feeds.read_node_labels, "labels", "1,2147483647", "1,2147483648", "bad_label"),
        (feeds.read_test_links, "heldout", "a, b", 'a,""', "bad_id"),
        (feeds.read_seed_lists, "starts", "1,01,,", ",", "bad_id"),
    ],
)
def test_strict_mode_fails_only_on_rejected_lines(
    spark, reader, feed, good, bad, reason
):
    assert reader(make_lines_df(spark, feed, [good, ""]), strict=True).rows.count() == 1
    with pytest.raises(feeds.RejectedLinesError, match=reason):
        reader(make_lines_df(spark, feed, [good, bad]), strict=True)


def test_label_node_name_preserves_raw_id(spark):
    labels_df = feeds.read_node_labels(
        make_lines_df(spark, "labels", ['"+007",3'])
    ).rows
    assert_rows(build_label_node_table(labels_df), [(7, "node+007", 7, 3, 10.0, 3)])


@pytest.mark.parametrize(
    ("time_format", "expected"),
    [
        (
            "yyyy-MM-dd HH:mm:ss",
            {
                "2024-03-10 02:30:00": 1710037800,
                "1969-12-31 23:59:59": -1,
                "2023-02-29 00:00:00": None,
                "2024-03-10": None,
            },
        ),
        (
            "dd/MM/yyyy HH:mm",
            {
                "10/03/2024 02:30": 1710037800,
                "10/03/2024 02:30:00": None,
                "31/04/2024 00:00": None,
            },
        ),
        (
            "yyyy-MM-dd'T'HH:mm:ssXXX",
            {"2024-03-10T10:30:00+08:00": 1710037800, "2024-03-10T02:30:00": None},
        ),
        ("yyyyMMdd'Z'", {"20240310Z": 1710028800, "": None}),
    ],
)
def test_timestamps_are_parsed_strictly_in_utc(spark, time_format, expected):
    text_df = frame(spark, "text string", [(text,) for text in expected])
    assert (
        dict(
            text_df.select(
                "text", parse_epoch_seconds(col("text"), time_format)
            ).collect()
        )
        == expected
    )


def test_numbered_lines_round_trip_through_text_files(spark, tmp_path):
    lines_df = make_lines_df(
        spark, "edges", ["", " ", "a\tb", "a\r\nb", "%0A", "100%25", "\\n", "é数"]
    )
    write_numbered_lines(lines_df, str(tmp_path / "text"))
    assert_rows(read_numbered_lines(spark, str(tmp_path / "text")), lines_df.collect())
