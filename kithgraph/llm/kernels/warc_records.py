"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import gzip
import re
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha1
from itertools import chain
from typing import NamedTuple

HEADER_TERMINATOR = b"\r\n\r\n"
MAX_RECORD_BYTES = 1 << 30

_VERSION_PREFIX = b"WARC/1."
_MAX_HEADER_BYTES = 64 << 20
_FIELD_PATTERN = re.compile(r"\r\n([^:\r\n]+):([^\r]*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_STATUS_PATTERN = re.compile(rb"HTTP/\S+ (\d{3})")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_NUMBER_PATTERN = re.compile(r"-?[0-9]{1,19}")


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, the content block, and an optional error code."""

    fields: dict[str, str]
    block: bytes | None
    problem: str | None = None

    def number(self, field: str) -> int | None:
        """Parse a header field as a signed 64-bit integer. Return None if it is missing or invalid."""
        text = self.fields.get(field)
        return (
            int(text)
            if text
            and _NUMBER_PATTERN.fullmatch(text)
            and -(2**63) <= int(text) < 2**63
            else None
        )


def record_id(uuid_bytes: bytes) -> str:
    """Format 16 bytes as a WARC record ID (a UUID URN)."""
    return f"<{uuid.UUID(bytes=uuid_bytes).urn}>"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in the conventional ``sha1:<base32>`` format."""
    return "sha1:" + b32encode(sha1(payload).digest()).decode()


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap an HTML payload in an HTTP response with chunked transfer encoding."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            header,
            HEADER_TERMINATOR,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0",
            HEADER_TERMINATOR,
        ]
    )


def serialize_record(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a serialized record, followed by continuation records if its block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield _format_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield _format_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(
                sha1(f"{origin_id}{segment_number}".encode()).digest()[:16]
            ),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _format_record(continuation_fields, block[start : start + segment_bytes])


def gzip_members(records: Iterable[bytes], level: int) -> bytes:
    """Compress each record as a separate gzip member, ensuring that the output ends in a zero byte.

    If the last record is 16 MB or larger, this requires appending an empty member.
    """
    members = b"".join(gzip.compress(record, level, mtime=0) for record in records)
    return members + gzip.compress(b"", mtime=0) if members[-1] else members


def parse_records(
    chunks: Iterable[bytes], max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Parse records from one archive streamed in chunks, buffering only the incomplete record.

    A run of unparseable bytes yields one ``malformed`` record, and parsing resumes at the next version line. A record
    cut off by the end of the archive is ``truncated``. One that declares more than ``max_bytes`` is ``too_large`` and
    is not buffered, since a corrupt length would load the rest of the archive into memory.
    """
    buffer = []
    buffered_bytes = 0
    required_bytes = 1
    resyncing = False
    for chunk in chain(chunks, [None]):
        if chunk is not None:
            buffer.append(chunk)
            if (buffered_bytes := buffered_bytes + len(chunk)) < required_bytes:
                continue
        data, start = b"".join(buffer), 0
        while start < len(data):
            record, end = _read_next_record(data, start, max_bytes)
            if end > len(data) and chunk is not None:
                break
            if record.problem:
                end = (
                    next_start
                    if (next_start := data.find(_VERSION_PREFIX, start + 1)) >= 0
                    else len(data)
                )
            if record.fields or (not resyncing and data[start:end].strip()):
                yield record
                resyncing = bool(record.problem)
            start = end
        buffer = [data[start:]]
        buffered_bytes = len(data) - start
        required_bytes = end - start if buffered_bytes else 1


def reassemble_segments(
    segments: Iterable[Record], max_bytes: int
) -> tuple[Record, int, int]:
    """Reassemble a record from its segments, which must be sorted by segment number with valid copies first.

    Returns the record, the number of distinct segments, and the number of valid copies of the first segment.
    """
    first = None
    last = None
    blocks = []
    size = 0
    num_segments = 0
    num_copies = 0
    error = None
    for segment in segments:
        segment_number = segment.number("warc-segment-number")
        num_copies += segment_number == 1 and not segment.problem
        if last is not None and segment_number == last.number("warc-segment-number"):
            if not segment.problem and segment.block != last.block:
                error = error or "conflicting_segments"
            continue
        first = first or segment
        last = segment
        num_segments = num_segments + 1
        size = size + len(segment.block or b"")
        error = (
            error
            or segment.problem
            or ("missing_segment" if segment_number != num_segments else None)
        )
        error = error or ("too_large" if size > max_bytes else None)
        if not error:
            blocks.append(segment.block)
    if (
        not error
        and (declared_size := last.number("warc-segment-total-length")) != size
    ):
        error = "missing_segment" if declared_size is None else "wrong_length"
    return (
        Record(first.fields, None if error else b"".join(blocks), error),
        num_segments,
        num_copies,
    )


def decode_record(record: Record) -> tuple[int | None, bytes | None, str | None]:
    """Return a complete record's HTTP status, its payload with transfer encoding removed, and its error code."""
    if record.problem or record.fields.get("warc-type") == "revisit":
        return None, None, record.problem
    status, body = None, record.block
    payload = body
    if record.fields.get("content-type", "").lower().startswith("application/http"):
        header, _, body = record.block.partition(HEADER_TERMINATOR)
        status = (
            int(status_match[1])
            if (status_match := _STATUS_PATTERN.match(header))
            else None
        )
        is_chunked = (
            _parse_header_fields(header)
            .get("transfer-encoding", "")
            .lower()
            .endswith("chunked")
        )
        if (payload := _decode_chunked(body) if is_chunked else body) is None:
            return status, None, "bad_chunks"
    # Crawlers differ in whether they hash the body before or after decoding, and in digest encoding (base32 or hex).
    expected = record.fields.get("warc-payload-digest", "").lower()
    if expected.startswith("sha1:") and not any(
        _matches_digest(content, expected) for content in (payload, body)
    ):
        return status, None, "wrong_digest"
    return status, payload, None


def _matches_digest(payload: bytes, expected: str) -> bool:
    return (
        expected == payload_digest(payload).lower()
        or expected == f"sha1:{sha1(payload).hexdigest()}"
    )


def _format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def _read_next_record(data: bytes, start: int, max_bytes: int) -> tuple[Record, int]:
    """Return the record at ``start`` and its end offset, which exceeds ``len(data)`` if more input is needed."""
    if not _VERSION_PREFIX.startswith(data[start : start + len(_VERSION_PREFIX)]):
        return Record({}, None, "malformed"), start
    header_end = data.find(HEADER_TERMINATOR, start)
    if header_end < 0:
        return Record({}, None, "truncated"), len(data) + (
            len(data) - start < _MAX_HEADER_BYTES
        )
    header = Record(_parse_header_fields(data[start:header_end]), None, "malformed")
    if (length := header.number("content-length")) is None or length < 0:
        return header, header_end
    if length > max_bytes:
        return header._replace(problem="too_large"), header_end
    block_start = header_end + len(HEADER_TERMINATOR)
    end = block_start + length + len(HEADER_TERMINATOR)
    if end > len(data):
        return header._replace(problem="truncated"), end
    is_terminated = data.startswith(HEADER_TERMINATOR, block_start + length)
    return (
        Record(header.fields, data[block_start : block_start + length])
        if is_terminated
        else header
    ), end


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = _LINE_FOLD_PATTERN.sub(" ", header.decode(errors="replace"))
    return {
        name.lower(): value.strip() for name, value in _FIELD_PATTERN.findall(unfolded)
    }


def _decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, discarding chunk extensions and trailers. Return None if it is malformed."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        position = end + 2
    return None
