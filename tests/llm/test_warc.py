"""Tests for WARC round trips and parsing of handcrafted records. All pages and corrupt records are synthetic."""

import gzip
import random
import zlib
from datetime import datetime, timezone

import pytest

from kithgraph.llm.kernels import warc_records
from kithgraph.llm.warc import ArchiveLayout, read_warc, resolve_revisits, write_warc
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_TEXTS, random_text

CHUNKED_RESPONSE = (
    b"HTTP/1.1 404 Gone\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    b"5;note=1\r\nHello\r\nA\r\n, \r\nworld!\r\n0\r\nX: y\r\n\r\n"
)
PAYLOAD = b"Hello, \r\nworld!"


def make_pages_df(spark, rows):
    df = frame(spark, "page_id bigint, url string, html string", rows).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in [*CLASHING_COLUMNS, "payload", "content"]
        ),
    )


def make_warc_record(record_id, block, *headers, kind="response"):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"warc-record-id: {record_id}",
        "Content-Type: application/http",
        *headers,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def make_segmented_records(record_id, block, total=None):
    segments = [block[start : start + 8] for start in range(0, len(block), 8)]
    records = [make_warc_record(record_id, segments[0], "WARC-Segment-Number: 1")]
    for number, segment in enumerate(segments[1:], 2):
        headers = [
            f"WARC-Segment-Origin-ID: {record_id}",
            f"WARC-Segment-Number: {number}",
        ]
        headers += [f"WARC-Segment-Total-Length: {total or len(block)}"] * (
            number == len(segments)
        )
        records.append(
            make_warc_record(
                f"{record_id}/{number}", segment, *headers, kind="continuation"
            )
        )
    return records


@pytest.mark.parametrize(
    ("session", "layout"),
    [
        ("spark", ArchiveLayout()),
        ("cramped", ArchiveLayout(chunk_bytes=7, segment_bytes=900)),
    ],
)
def test_round_trip_preserves_pages(request, tmp_path, session, layout):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    delimiter_texts = [
        "\r\n\r\n" * 50,
        "\r\n\r\r\n\r\n\r" * 30_000,
        make_warc_record("inner", CHUNKED_RESPONSE).decode() * 3,
        "0\r\n\r\n",
    ]
    duplicate_texts = ["é" * 500, "x" * 999] * 2 + [random_text(rng, 4000)] * 60
    rows = [
        (n, f"http://example.org/{n}", html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, *delimiter_texts, *duplicate_texts])
    ]
    rows += [
        rows[-1],
        rows[-2],
        rows[0],
        (None, None, "é" * 500),
        (-(2**63), "", random_text(rng, 200_000)),
    ]
    write_warc(make_pages_df(spark, rows), str(tmp_path), layout)

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        original_id = max(
            n
            for n, _, other_html in rows
            if n is not None and (other_html or "") == (html or "")
        )
        is_revisit = len(payload) >= 1000 and page_id != original_id
        return (
            page_id,
            url,
            payload,
            "revisit" if is_revisit else "response",
            original_id if is_revisit else None,
            None,
        )

    records_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    actual = records_df.select(
        "page_id",
        "url",
        "payload",
        "record_type",
        "original_page",
        "problem",
        "segments",
    ).collect()
    assert_rows(
        [row[:-1] for row in actual], [build_expected_row(*row) for row in rows]
    )
    assert max(row.segments for row in actual) > 10


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(1, "http://example.org/a b\r\nX: é", "<p>Hello</p>")]
    )
    write_warc(
        pages_df,
        str(tmp_path),
        ArchiveLayout(segment_bytes=60),
        datetime(2024, 5, 6, tzinfo=timezone.utc),
    )
    data = b"".join(file.read_bytes() for file in tmp_path.glob("[!.]*.warc.gz"))
    members = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    assert [member.split(b"\r\n")[:2] for member in members] == [
        [b"WARC/1.1", b"WARC-Type: response"],
        [b"WARC/1.1", b"WARC-Type: continuation"],
    ]
    assert b"WARC-Date: 2024-05-06T00:00:00Z\r\n" in members[0]
    assert b"WARC-Target-URI: http://example.org/a%20b%0D%0AX:%20%C3%A9" in members[0]
    assert members[1].endswith(b"chunked\r\n\r\nc\r\n<p>Hello</p>\r\n0\r\n\r\n\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    segments = {
        name: make_segmented_records(name, CHUNKED_RESPONSE)
        for name in ("sound", "gap", "no head", "no tail", "conflict")
    }
    records = [
        *segments["sound"],
        segments["sound"][3],
        *segments["gap"][:4] + segments["gap"][5:],
        *segments["no head"][1:],
        *segments["no tail"][:-1],
        *segments["conflict"],
        make_segmented_records("conflict", CHUNKED_RESPONSE[::-1])[2],
        *make_segmented_records("length", CHUNKED_RESPONSE, total=5),
        *make_segmented_records("huge", CHUNKED_RESPONSE * 3),
        make_warc_record(
            "whole",
            CHUNKED_RESPONSE,
            f"WARC-Payload-Digest: {warc_records.payload_digest(PAYLOAD)}",
        ),
        make_warc_record("plain", b"HTTP/1.0 200 OK\r\n\r\n\xff\r\n\r\n"),
        make_warc_record(
            "digest",
            CHUNKED_RESPONSE,
            f"WARC-Payload-Digest: {warc_records.payload_digest(b'other')}",
        ),
        make_warc_record("chunks", CHUNKED_RESPONSE.replace(b"A\r\n", b"B\r\n")),
        make_warc_record("orphan", b"", "WARC-Refers-To: gap", kind="revisit"),
        make_warc_record("again", b"", "WARC-Refers-To: sound", kind="revisit"),
    ]
    random.Random(2).shuffle(records)
    (tmp_path / "later").mkdir()
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[0::3])))
    (tmp_path / "later" / "b.warc.gz").write_bytes(
        gzip.compress(b"".join([b"debris\r\n\r\nmore", *records[1::3]]))
    )
    (tmp_path / "c.warc").write_bytes(
        b"".join([*records[2::3], make_warc_record("cut", CHUNKED_RESPONSE)[:-20]])
    )
    actual_df = resolve_revisits(read_warc(spark, str(tmp_path), max_record_bytes=200))
    problems = dict.fromkeys(("gap", "no head", "no tail"), "missing_segment") | {
        "conflict": "conflicting_segments",
        "length": "wrong_length",
        "huge": "too_large",
        "digest": "wrong_digest",
        "chunks": "bad_chunks",
        "orphan": "missing_original",
        "cut": "truncated",
        None: "malformed",
    }
    valid_rows = [
        *((name, PAYLOAD, None) for name in ("sound", "whole", "again")),
        ("plain", b"\xff\r\n\r\n", None),
    ]
    assert_rows(
        actual_df.select("record_id", "payload", "problem"),
        valid_rows + [(n, None, p) for n, p in problems.items()],
    )


def test_reads_uncompressed_files_in_multiple_splits(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.files.maxPartitionBytes", "3001")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    bodies = [
        b"",
        b"\r\n" * 2000,
        b"\n\r\r\n\n" * 900,
        make_warc_record("inner", CHUNKED_RESPONSE) * 20,
        rng.randbytes(7000),
        b"x" * 7000,
    ]
    expected = []
    for stem in ("a", "b"):
        body_by_id = {
            f"{stem}{n}": body for n, body in enumerate(rng.sample(bodies, len(bodies)))
        }
        records = [
            make_warc_record(record_id, b"HTTP/1.0 200 OK\r\n\r\n" + body)
            for record_id, body in body_by_id.items()
        ]
        (tmp_path / f"{stem}.warc").write_bytes(
            b"".join(records + make_segmented_records(stem, CHUNKED_RESPONSE))
        )
        expected += [
            (record_id, body, None)
            for record_id, body in (body_by_id | {stem: PAYLOAD}).items()
        ]
    assert_rows(
        read_warc(session, str(tmp_path)).select("record_id", "payload", "problem"),
        expected,
    )


def test_parsing_is_independent_of_chunk_boundaries():
    blocks = [CHUNKED_RESPONSE, b"", make_warc_record("inner", b"\r\n\r\n")]
    data = b"".join(make_warc_record(str(n), block) for n, block in enumerate(blocks))
    for size in range(1, 60):
        chunks = (data[start : start + size] for start in range(0, len(data), size))
        assert [record.block for record in warc_records.parse_records(chunks)] == blocks


def test_corrupt_content_length_does_not_buffer_entire_archive():
    corrupt_record = make_warc_record("damaged", b"four").replace(
        b": 4\r\n", b": 4000000000000\r\n"
    )
    chunks = iter(
        [corrupt_record, *(make_warc_record(str(n), PAYLOAD) for n in range(100))]
    )
    records = warc_records.parse_records(chunks)
    assert next(records).problem == "too_large"
    assert next(records).block == PAYLOAD
    assert len(list(chunks)) == 99


def test_gzip_output_ends_in_zero_byte_for_record_over_16_mb():
    members = warc_records.gzip_members([bytes(1 << 24)], level=1)
    assert members[-1] == 0 and len(gzip.decompress(members)) == 1 << 24


def test_round_trip_of_empty_table(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path))
    assert resolve_revisits(read_warc(spark, str(tmp_path))).isEmpty()
