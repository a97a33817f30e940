"""Write pages to WARC files, and read WARC files with their segmented records reassembled.

All I/O goes through Spark's built-in file sources, so any storage system works and failed tasks leave no partial output.
Unsegmented records are decoded in the task that reads them. Only segments are shuffled: they are partitioned by origin
id and sorted by segment number, regardless of their source file.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import groupby, repeat
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from kithgraph.llm.kernels import warc_records
from kithgraph.llm.kernels.warc_records import (
    HEADER_TERMINATOR,
    MAX_RECORD_BYTES,
    Record,
    record_id,
)
from kithgraph.llm.runtime.keys import fingerprint
from kithgraph.llm.runtime.tasks import map_slices, map_stream
from kithgraph.runtime import files
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import materialize, store
from kithgraph.runtime.skew import look_up

# WARC 1.1 profile for a revisit whose payload is identical to that of an earlier record.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_SCHEMA = """record_id string, record_type string, page_id bigint, url string, refers_to string, segments int,
    http_status int, payload binary, problem string"""
_SEGMENT_SCHEMA = "origin string, number bigint, fields map<string, string>, block binary, problem string"


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for serializing pages as WARC records.

    Attributes:
        revisit_bytes: Minimum size at which identical payloads are deduplicated.
        chunk_bytes: Chunk size for the chunked transfer encoding of a response payload.
        segment_bytes: Maximum response bytes per record; the rest goes into continuation records.
        compression: The gzip compression level.
    """

    revisit_bytes: int = 1000
    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    compression: int = 3

    def __post_init__(self):
        if min(self.chunk_bytes, self.segment_bytes) < 1:
            raise ValueError("chunks and segments must hold at least one byte")


def write_warc(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write each ``(page_id, url, html)`` row as a record to ``.warc.gz`` files in the empty directory ``path``.

    Identical payloads of at least ``layout.revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is
    written as a response and the others as revisits. Null ids sort lowest, a hash of the URL breaks ties, and duplicate
    rows produce duplicate records. Null HTML becomes an empty payload, and HTML is never truncated. A null id or URL
    omits its header field, and invalid URL characters are percent-encoded. Other columns are ignored, and empty input
    produces no records.
    """
    spark = pages.sparkSession
    if any(not name.startswith("_") for name in files.list_child_names(spark, path)):
        raise FileExistsError(f"{path} is not empty")
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(url) AS url",
        "binary(nvl(html, '')) AS payload",
    )
    captures = payloads.selectExpr(
        "*", "unhex(sha2(payload, 256)) AS content"
    ).selectExpr(
        "*", f"{fingerprint('to_json(struct(page_id, url, content))')} AS capture"
    )
    dedup_candidates = captures.filter(
        f"octet_length(payload) >= {layout.revisit_bytes}"
    )
    payload_groups = aggregate(
        dedup_candidates,
        ["content"],
        original="max(struct(page_id, capture)).capture",
        pages="count(1)",
    )
    originals = store(payload_groups.filter("pages > 1").drop("pages"))
    with_originals = look_up(captures, originals, ["content"], "capture", "left")
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = map_slices(
        with_originals.drop("content"),
        partial(_to_gzip_members, layout=layout, date=date),
        "value binary",
    )
    with files.staging_folder(spark, path) as staging:
        members.selectExpr("string(value)").write.text(
            f"{staging}/parts", compression="none", lineSep="\0"
        )
        for name in files.list_child_names(spark, f"{staging}/parts"):
            if name.endswith(".txt"):
                files.move(
                    spark,
                    f"{staging}/parts/{name}",
                    f"{path}/{name.removesuffix('.txt')}.warc.gz",
                )
    originals.release()


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per record in the ``.warc.gz`` and ``.warc`` files under ``path``, with segments reassembled.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (a record id), ``segments``,
    ``http_status``, ``payload`` and ``problem``. Missing fields and revisit payloads are null. Duplicate records produce
    duplicate rows, but duplicate continuation records are ignored. The result is empty if there are no files.

    A corrupt record is returned with a null payload and one of these ``problem`` values: ``malformed``, ``truncated``,
    ``missing_segment``, ``conflicting_segments``, ``wrong_length``, ``too_large`` (a block, or all segments combined,
    exceeds ``max_record_bytes``), ``bad_chunks`` or ``wrong_digest``. Corrupt gzip data fails the job.

    Files of any size are streamed one record at a time. They are scanned twice to avoid shuffling the unsegmented
    records of compressed files.
    """
    chunks = _read_file_chunks(spark, path)
    segments = map_stream(
        chunks, partial(_iter_segment_rows, max_bytes=max_record_bytes), _SEGMENT_SCHEMA
    ).repartition("origin")
    sorted_segments = segments.sortWithinPartitions("origin", "number", "problem")
    reassembled = map_stream(
        sorted_segments,
        partial(_iter_reassembled_rows, max_bytes=max_record_bytes),
        _RECORD_SCHEMA,
    )
    return map_stream(
        chunks,
        partial(_iter_unsegmented_rows, max_bytes=max_record_bytes),
        _RECORD_SCHEMA,
    ).union(reassembled)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the record it refers to, and add that record's page id as ``original_page``.

    Where possible, derive smaller columns from the payloads first and resolve those instead. A revisit whose original
    is missing or corrupt gets nulls and the problem ``missing_original``.
    """
    stored = materialize(records)
    revisits = stored.filter("record_type = 'revisit'")
    non_revisits = stored.filter("record_type IS DISTINCT FROM 'revisit'")
    referenced = non_revisits.filter("problem IS NULL").join(
        revisits.selectExpr("refers_to AS record_id").distinct(), "record_id"
    )
    deduplicated = aggregate(
        referenced,
        ["record_id"],
        original=f"min(struct(page_id AS original_page, {', '.join(columns)}))",
    )
    originals = store(
        deduplicated.toDF("refers_to", "_original"),
        bytes="sum(octet_length(string(_original)))",
    )
    joined = look_up(
        revisits.drop(*columns), originals, ["refers_to"], "record_id", "left"
    )
    problem_expr = (
        "coalesce(problem, if(_original IS NULL, 'missing_original', NULL)) AS problem"
    )
    resolved = joined.selectExpr(
        "* EXCEPT (problem, _original)", problem_expr, "_original.*"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _to_gzip_members(
    batch: pa.RecordBatch, layout: ArchiveLayout, date: str
) -> list[list[bytes]]:
    """Gzip each page's records, omitting the final zero byte, which the text writer adds as its line separator."""
    members = []
    for page in batch.to_pylist():
        is_revisit = page["original"] not in (None, page["capture"])
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": record_id(page["capture"]),
            "WARC-Date": date,
            "WARC-Target-URI": (
                None
                if page["url"] is None
                else quote(page["url"], safe=string.punctuation)
            ),
            "WARC-Payload-Digest": warc_records.payload_digest(page["payload"]),
            "Page-ID": page["page_id"],
        }
        if is_revisit:
            fields |= {
                "WARC-Profile": _SAME_PAYLOAD_PROFILE,
                "WARC-Refers-To": record_id(page["original"]),
            }
        else:
            fields["Content-Type"] = "application/http; msgtype=response"
        block = (
            b""
            if is_revisit
            else warc_records.build_http_response(page["payload"], layout.chunk_bytes)
        )
        records = warc_records.serialize_record(fields, block, layout.segment_bytes)
        members.append(warc_records.gzip_members(records, layout.compression)[:-1])
    return [members]


def _read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, piece)`` rows, with all chunks of a file in order in a single partition.

    Spark never splits gzip files, but it does split uncompressed ones. A payload can look like a record, so record
    boundaries can only be found by following content lengths from the start of the file. The lines of uncompressed
    files are therefore repartitioned by file and sorted back into their original order.
    """

    def read_delimited(
        separator: bytes, pattern: str, *position_exprs: str
    ) -> DataFrame:
        lines = spark.read.text(
            path,
            lineSep=separator.decode(),
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
        )
        chunk_expr = f"concat(binary(value), X'{separator.hex()}') AS piece"
        return lines.selectExpr(
            "xxhash64(_metadata.file_path) AS file", chunk_expr, *position_exprs
        )

    uncompressed = read_delimited(
        b"\n",
        "*.warc",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
    )
    sorted_lines = (
        uncompressed.repartition("file")
        .sortWithinPartitions("file", "split", "line")
        .select("file", "piece")
    )
    return read_delimited(HEADER_TERMINATOR, "*.warc.gz").union(sorted_lines)


def _iter_records(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[Record]:
    def iter_file_chunks() -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            runs, start = pc.run_end_encode(batch["file"]), 0
            for file_id, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield file_id, b"".join(batch["piece"][start:end].to_pylist())
                start = end

    for _, file_chunks in groupby(iter_file_chunks(), itemgetter(0)):
        yield from warc_records.parse_records(
            (data for _, data in file_chunks), max_bytes
        )


def _get_origin_id(record: Record) -> str | None:
    """Return the id of the record that a segment belongs to, or None for an unsegmented record."""
    if "warc-segment-number" in record.fields:
        return record.fields.get("warc-segment-origin-id") or record.fields.get(
            "warc-record-id"
        )
    return None


def _iter_unsegmented_rows(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterable[tuple]:
    return (
        _record_to_row(record, 1)
        for record in _iter_records(batches, max_bytes)
        if not _get_origin_id(record)
    )


def _iter_segment_rows(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple]:
    for record in _iter_records(batches, max_bytes):
        if origin_id := _get_origin_id(record):
            yield origin_id, record.number("warc-segment-number"), *record


def _iter_reassembled_rows(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple]:
    """Yield each reassembled record once per valid copy of its first segment, and at least once."""
    for _, segment_rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("origin")
    ):
        record, num_segments, num_copies = warc_records.reassemble_segments(
            (
                Record(dict(row["fields"]), row["block"], row["problem"])
                for row in segment_rows
            ),
            max_bytes,
        )
        yield from repeat(_record_to_row(record, num_segments), max(num_copies, 1))


def _record_to_row(record: Record, num_segments: int) -> tuple:
    get_field = record.fields.get
    metadata = (
        get_field("warc-type"),
        record.number("page-id"),
        get_field("warc-target-uri"),
        get_field("warc-refers-to"),
    )
    return (
        _get_origin_id(record) or get_field("warc-record-id"),
        *metadata,
        num_segments,
        *warc_records.decode_record(record),
    )
