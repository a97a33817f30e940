"""Readers for the five headerless, comma-separated feeds.

Lines are split on every comma, and one leading and one trailing double quote are stripped from each field; nothing
else is trimmed. Extra fields are ignored and empty lines are skipped. Any other line that fails validation is rejected
with a reason, so a single malformed line never fails a job unless ``strict`` is set.

Each reader takes a DataFrame of lines as returned by :mod:`kithgraph.sources.text`.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, transform, when

from kithgraph.functions.fields import strip_quotes, parse_integer
from kithgraph.functions.times import DEFAULT_TIME_FORMAT, parse_epoch_seconds
from kithgraph.runtime.frames import with_columns_no_pushdown
from kithgraph.runtime.scratch import store
from kithgraph.sources.sinks import Sink

logger = logging.getLogger(__name__)

QUARANTINE_COLUMNS = ("line_id", "feed", "file_name", "line", "reason")

# A job fails above this fraction of rejected lines, so that a wrong file or format cannot overwrite good results.
DEFAULT_MAX_REJECTED = 0.5

# Rejection reasons and their SQL conditions, per feed. The first matching reason is reported.
_REJECTION_RULES = {
    "edges": {
        "too_few_fields": "field_2 IS NULL",
        "bad_id": "id_1 IS NULL OR id_2 IS NULL",
    },
    "contacts": {
        "too_few_fields": "field_3 IS NULL",
        "bad_id": "id_1 IS NULL OR id_2 IS NULL",
        "bad_time": "ts IS NULL",
    },
    "labels": {
        "too_few_fields": "field_2 IS NULL",
        "bad_id": "id_1 IS NULL",
        "bad_label": "label IS NULL",
    },
    "heldout": {
        "too_few_fields": "field_2 IS NULL",
        "bad_id": "field_1 = '' OR field_2 = ''",
    },
    "starts": {"bad_id": "size(array_compact(ids)) < size(ids)"},
}


class RejectedLinesError(ValueError):
    """Raised when more lines are rejected than the caller allows."""


class Parsed(NamedTuple):
    """Typed rows from a feed's valid lines, each with its ``line_id``, plus the rejected and total line counts."""

    rows: DataFrame
    feed: str
    rejected: int
    lines: int

    def within(self, max_rejected: float) -> "Parsed":
        """Return this result, or raise :class:`RejectedLinesError` if the rejection rate exceeds ``max_rejected``."""
        if self.rejected > max_rejected * self.lines:
            raise RejectedLinesError(
                f"{self.rejected} of {self.lines} {self.feed} lines were rejected; the limit is {max_rejected:.0%}"
            )
        return self


def read_edges(
    lines: DataFrame, quarantine: Sink | None = None, strict: bool = False
) -> Parsed:
    """Parse ``src,dst`` into ``(src, dst, weight)`` with weight 1, preserving direction, duplicates and self-loops."""
    return _read(
        lines,
        "edges",
        ["id_1 AS src", "id_2 AS dst", "1L AS weight"],
        quarantine,
        strict,
    )


def read_temporal_edges(
    lines: DataFrame,
    quarantine: Sink | None = None,
    strict: bool = False,
    time_format: str = DEFAULT_TIME_FORMAT,
) -> Parsed:
    """Parse ``src,dst,time`` into ``(src, dst, ts)``, with the smaller id first and the time in epoch seconds."""
    select_exprs = ["least(id_1, id_2) AS src", "greatest(id_1, id_2) AS dst", "ts"]
    return _read(lines, "contacts", select_exprs, quarantine, strict, time_format)


def read_node_labels(
    lines: DataFrame, quarantine: Sink | None = None, strict: bool = False
) -> Parsed:
    """Parse ``id,label`` into ``(id, written_id, label)``; ``written_id`` preserves any sign and leading zeros."""
    return _read(
        lines,
        "labels",
        ["id_1 AS id", "field_1 AS written_id", "label"],
        quarantine,
        strict,
    )


def read_test_links(
    lines: DataFrame, quarantine: Sink | None = None, strict: bool = False
) -> Parsed:
    """Parse held-out ``src,dst`` into two string columns, without normalizing the ids. Only empty ids are invalid."""
    return _read(
        lines, "heldout", ["field_1 AS src", "field_2 AS dst"], quarantine, strict
    )


def read_seed_lists(
    lines: DataFrame, quarantine: Sink | None = None, strict: bool = False
) -> Parsed:
    """Parse id lists into one row per distinct ``id`` in each line. Any invalid field rejects the whole line."""
    parsed = _read(lines, "starts", ["ids"], quarantine, strict)
    return parsed._replace(
        rows=parsed.rows.selectExpr("line_id", "explode(array_distinct(ids)) AS id")
    )


def find_rejected_lines(
    lines: DataFrame, time_format: str = DEFAULT_TIME_FORMAT
) -> DataFrame:
    """Validate all feeds in one pass and return ``(line_id, feed, file_name, line, reason)`` for rejected lines."""
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN {_rejection_reason_sql(feed)}" for feed in _REJECTION_RULES
    )
    validated_df = _with_parsed_fields(
        lines, list(_REJECTION_RULES), time_format
    ).selectExpr("*", f"CASE feed {when_clauses} ELSE 'unknown_feed' END AS reason")
    return validated_df.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def _read(
    lines: DataFrame,
    feed: str,
    select_exprs: Sequence[str],
    quarantine: Sink | None,
    strict: bool,
    time_format: str = DEFAULT_TIME_FORMAT,
) -> Parsed:
    """Parse a feed once. Only rejected lines keep their raw text; they replace ``rejected_<feed>`` in ``quarantine``."""
    validated_df = _with_parsed_fields(
        lines.filter(f"feed = '{feed}'"), [feed], time_format
    ).selectExpr("*", f"{_rejection_reason_sql(feed)} AS reason")
    quarantine_exprs = (
        f"if(reason IS NULL, NULL, {name}) AS {name}"
        for name in ("feed", "file_name", "line")
    )
    projected_df = validated_df.selectExpr(
        "line_id", *quarantine_exprs, "reason", *select_exprs
    )
    stored = store(projected_df, rejected="count(reason)")
    rejected_count = stored.totals["rejected"]
    rejected_df = stored.frame.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)
    if quarantine is not None:
        quarantine.replace({f"rejected_{feed}": rejected_df})
    if strict and rejected_count:
        example = rejected_df.first()
        raise RejectedLinesError(
            f"{rejected_count} {feed} lines were rejected, such as {example.line!r} in {example.file_name} ({example.reason})"
        )
    logger.log(
        logging.WARNING if rejected_count else logging.INFO,
        "%s: rejected %d of %d lines",
        feed,
        rejected_count,
        stored.rows,
    )
    valid_df = stored.frame.filter("reason IS NULL").drop(
        "feed", "file_name", "line", "reason"
    )
    return Parsed(valid_df, feed, rejected_count, stored.rows)


def _with_parsed_fields(
    lines: DataFrame, feeds: Sequence[str], time_format: str
) -> DataFrame:
    """Add the string fields (null if missing) and the typed columns that ``feeds`` need (null if invalid)."""
    num_fields = 3 if "contacts" in feeds else 2
    # Generator expressions get no subexpression elimination, so split the line in a separate projection.
    split_df = lines.filter("line <> ''").selectExpr(
        "*", f"split(line, ',', {num_fields + 1}) AS parts"
    )
    fields_df = with_columns_no_pushdown(
        split_df,
        **{f"field_{i + 1}": strip_quotes(get("parts", i)) for i in range(num_fields)},
    )
    typed_columns = {f"id_{i}": parse_integer(col(f"field_{i}")) for i in (1, 2)}
    if "labels" in feeds:
        typed_columns["label"] = when(
            expr("feed = 'labels'"), parse_integer(col("field_2"), "int")
        )
    if "contacts" in feeds:
        typed_columns["ts"] = when(
            expr("feed = 'contacts'"), parse_epoch_seconds(col("field_3"), time_format)
        )
    if "starts" in feeds:
        raw_ids = expr(
            "if(feed = 'starts', split(trim(TRAILING ',' FROM line), ','), NULL)"
        )
        typed_columns["ids"] = transform(
            raw_ids, lambda field: parse_integer(strip_quotes(field))
        )
    return with_columns_no_pushdown(fields_df, **typed_columns)


def _rejection_reason_sql(feed: str) -> str:
    return f"CASE {' '.join(f'WHEN {condition} THEN {reason!r}' for reason, condition in _REJECTION_RULES[feed].items())} END"
