"""Repair conversations so that each has an optional system turn followed by alternating user and assistant turns.

Spark sorts the rows, flags faults and applies the edits. Only a string with one symbol per row is sent to the parser in
:mod:`kithgraph.llm.kernels.role_grammar`. The texts are shuffled once and stay in the JVM.

A conversation too large for one task is split into segments. Each segment is summarized by its minimum-cost transitions
between parser states (stack tops), a tree reduction over the summaries resolves the state at every boundary, and each
segment is then repaired independently. The result is the same as parsing the whole conversation in one pass.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from kithgraph.llm.kernels import role_grammar
from kithgraph.llm.kernels.role_grammar import (
    ACCEPT,
    END,
    START,
    UNUSABLE,
    EditCosts,
    Transition,
)
from kithgraph.llm.kernels.words import WHITESPACE
from kithgraph.llm.runtime.keys import fingerprint
from kithgraph.llm.runtime.tasks import map_stream, make_deduplicated_udf
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.ranking import SortedRows
from kithgraph.runtime.scratch import materialize, store
from kithgraph.runtime.skew import look_up, repeat_rows

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

# Estimated row size. The fixed per-row overhead also caps the number of rows in a segment.
_ROW_SIZE_BYTES = (
    "256L + coalesce(octet_length(text), 0) + coalesce(octet_length(role), 0)"
)
_FULL_PARSE_STATES = f"{START} AS entry", f"{ACCEPT} AS exit"
_LAST_CHAR = (
    f"coalesce(right(trim(TRAILING string(X'{WHITESPACE.hex()}') FROM r.text), 1), '')"
)
# Map the sorted ``rows`` to each row's turn number, role initial and fault. Only the first matching fault is recorded.
_TURN_FLAGS = f"""transform(
    transform(rows, r -> struct(r.turn, r.seen, left(r.role, 1) AS initial, {_LAST_CHAR} AS ending)),
    r -> struct(r.turn, if(r.initial IN ('s', 'u', 'a'), r.initial, 'o') AS initial,
                CASE WHEN r.ending = '' THEN 'blank' WHEN r.seen THEN 'duplicate'
                     WHEN r.ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault)) AS marks"""
_SYMBOLS = f"""array_join(transform(marks, m -> CASE WHEN m.fault IS NULL THEN m.initial
    WHEN m.fault = 'truncated' THEN translate(m.initial, 'suao', 'SUAO') ELSE '{UNUSABLE}' END), '')"""
_TRANSITIONS_SCHEMA = "array<struct<entry: int, exit: int, cost: bigint, rank: int>>"
_BOUNDARY_STATES_SCHEMA = "array<struct<entry: int, exit: int>>"
_REPAIR_SCHEMA = "struct<cost: bigint, audit: string, script: array<struct<source: int, role: string>>>"


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_bytes: int = 1 << 20,
    fan_in: int = 256,
) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows, and return one row per segment of about ``segment_bytes``.

    Each conversation is ordered by turn (nulls first), then role and text. A row is *blank* if its text is null or
    whitespace, otherwise a *duplicate* if an earlier row has the same role and text (including exact duplicate rows),
    otherwise *truncated* if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows are always deleted.
    Roles are matched on their first letter, and a null or unknown role cannot be kept. Ties between minimum-cost
    repairs are broken by the smallest audit string in ASCII order.

    Rows with a null ``conv_id`` form one conversation. Texts are never truncated, extra columns are ignored, and empty
    input produces empty output.

    Returns:
        ``conv_id``; ``segment``, an increasing index; ``whole``, true if it is the conversation's only segment;
        ``turns``, the repaired ``(turn, role, text)`` structs, where inserted turns have a null number and empty text;
        ``audit``, the edit sequence as the initials of Keep, Rerole, Delete and Insert; and counts that can be summed
        per conversation: ``gaps`` in the turn numbers (null on 64-bit overflow), the three fault types, ``illegal``
        pairs of adjacent roles, and ``cost``.
    """
    if (
        min(costs.delete, costs.insert, costs.rerole) < 1
        or costs.truncated < 0
        or segment_bytes < 1
        or fan_in < 2
    ):
        raise ValueError(
            "every edit must cost something, segment_bytes must be positive and fan_in at least 2"
        )
    rows = turns.selectExpr(
        "struct(conv_id) AS conversation", "bigint(turn) AS turn", "role", "text"
    )
    sizes = aggregate(
        rows,
        ["conversation"],
        last_segment=f"(sum({_ROW_SIZE_BYTES}) - 1) div {segment_bytes}",
    )
    oversized = store(sizes.filter("last_segment > 0"), most="max(last_segment)")
    if not oversized.rows:
        return _repair_segments(_collect_single_segment(rows), costs)
    large_df, small_df = (
        look_up(rows, oversized, ["conversation"], "turn, text", how)
        for how in ("left_semi", "left_anti")
    )
    end_markers = oversized.frame.selectExpr(
        "conversation", "last_segment + 1 AS segment", f"'{END}' AS symbols"
    )
    segments = _with_boundary_states(
        union_by_name(_split_into_segments(large_df, segment_bytes), end_markers),
        costs,
        oversized.totals["most"] + 1,
        fan_in,
    )
    return _repair_segments(_collect_single_segment(small_df), costs).union(
        _repair_segments(segments, costs)
    )


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode repaired segments into ``(conv_id, segment, position, turn, role, text)`` rows.

    The first three columns define the turn order.
    """
    return segments.selectExpr(
        "conv_id", "segment", "posexplode(turns) AS (position, kept)"
    ).select("conv_id", "segment", "position", "kept.*")


def build_repair_reports(segments: DataFrame) -> DataFrame:
    """Return ``conv_id``, the count columns, ``audit`` and ``repaired_sha256`` for each conversation.

    The hash covers the repaired ``role:text`` lines. It cannot be merged from partial results, so the segments of a
    split conversation are streamed in order through a single task, which buffers only the audit string.
    """
    lines_sql = "array_join(transform(turns, t -> concat(t.role, ':', t.text)), '\\n')"
    unsplit_reports = segments.filter("whole").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", f"sha2({lines_sql}, 256) AS repaired_sha256"
    )
    split_segments = segments.filter("NOT whole").selectExpr(
        "conv_id", "segment", *COUNT_COLUMNS, "audit", f"binary({lines_sql}) AS lines"
    )
    sorted_segments = split_segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return unsplit_reports.union(
        map_stream(
            sorted_segments,
            _build_reports_from_segments,
            unsplit_reports.schema.toNullable(),
        )
    )


def _build_reports_from_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, segments in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    ):
        yield conv_id, *_aggregate_segments(segments)


def _aggregate_segments(segments: Iterator[dict]) -> tuple:
    totals = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for segment in segments:
        totals.update(
            {
                name: 2**63 if segment[name] is None else segment[name]
                for name in COUNT_COLUMNS
            }
        )
        audits.append(segment["audit"])
        if segment["lines"]:
            digest.update(separator + segment["lines"])
            separator = b"\n"
    return (
        *(totals[name] if totals[name] < 2**63 else None for name in COUNT_COLUMNS),
        "".join(audits),
        digest.hexdigest(),
    )


def _collect_single_segment(rows: DataFrame) -> DataFrame:
    """Collect each small conversation into one segment. Sorting by role and text makes duplicates adjacent."""
    is_duplicate = (
        "i > 0 AND r.role <=> alike[i - 1].role AND r.text <=> alike[i - 1].text"
    )
    sorted_rows_sql = f"sort_array(transform(alike, (r, i) -> struct(r.turn, r.role, r.text, {is_duplicate} AS seen))) AS rows"
    grouped = aggregate(
        rows,
        ["conversation"],
        alike="sort_array(collect_list(struct(role, text, turn)))",
    )
    segment_columns = (
        "0L AS segment",
        "true AS whole",
        f"{_SYMBOLS} || '{END}' AS symbols",
        "slice(marks, 1, 0) AS before",
    )
    return (
        grouped.selectExpr("conversation", sorted_rows_sql)
        .selectExpr("*", _TURN_FLAGS)
        .selectExpr("*", *segment_columns, *_FULL_PARSE_STATES)
    )


def _split_into_segments(rows: DataFrame, segment_bytes: int) -> DataFrame:
    """Split conversations of any size by cumulative row size. Duplicate rows are collapsed to counts until the sort."""
    row_counts = aggregate(rows, rows.columns, copies="count(1)")
    content_key_sql = (
        f"struct({fingerprint('role')} AS role, {fingerprint('text')} AS text) AS said"
    )
    distinct_rows = store(
        row_counts.selectExpr("*", content_key_sql), most="max(copies)"
    )
    first_turns = aggregate(
        distinct_rows.frame,
        ["conversation", "said"],
        first="min(struct(turn))",
        turns="count(1)",
    )
    with_first_turn = look_up(
        distinct_rows.frame,
        store(first_turns.filter("turns > 1")),
        ["conversation", "said"],
        "turn",
        "left",
    )
    is_duplicate = "copy > 1 OR coalesce(struct(turn) > first, false) AS seen"
    expanded = repeat_rows(
        with_first_turn, "copies", distinct_rows.totals["most"]
    ).selectExpr(*rows.columns, "copy", is_duplicate)
    with_offsets = SortedRows(
        expanded, ["conversation"], ["turn", "role", "text", "copy"]
    ).with_totals_before(ahead=_ROW_SIZE_BYTES)
    distinct_rows.release()
    with_segment = with_offsets.selectExpr("*", f"ahead div {segment_bytes} AS segment")
    sorted_rows_sql = "sort_array(collect_list(struct(turn, role, text, seen)))"
    segments = aggregate(
        with_segment, ["conversation", "segment"], rows=sorted_rows_sql
    ).selectExpr("*", _TURN_FLAGS)
    return materialize(segments.selectExpr("*", f"{_SYMBOLS} AS symbols"))


def _with_boundary_states(
    segments: DataFrame, costs: EditCosts, last_segment: int, fan_in: int
) -> DataFrame:
    """Add the ``entry`` and ``exit`` parser states, and the previous segment's last turn flags as ``before``.

    These columns are computed from one small summary row per segment.
    """
    transitions_udf = make_deduplicated_udf(
        segments.sparkSession,
        partial(role_grammar.passages, costs=costs),
        _TRANSITIONS_SCHEMA,
    )
    last_flags = expr("slice(marks, -1, 1) AS last")
    summaries = materialize(
        segments.select(
            "conversation",
            "segment",
            last_flags,
            transitions_udf("symbols").alias("passages"),
        )
    )
    previous_flags_sql = "coalesce(lag(last) OVER (PARTITION BY conversation ORDER BY segment), array()) AS before"
    keys = ["conversation", "segment"]
    boundaries = summaries.selectExpr(*keys, previous_flags_sql).join(
        _resolve_boundary_states(summaries, last_segment, fan_in), keys
    )
    non_null_arrays = {
        name: expr(f"coalesce({name}, array())") for name in ("rows", "marks")
    }
    return segments.join(boundaries, keys).withColumns(
        non_null_arrays | {"whole": lit(False)}
    )


def _resolve_boundary_states(
    summaries: DataFrame, last_segment: int, fan_in: int
) -> DataFrame:
    """Tree-reduce the summaries in blocks of ``fan_in``, then propagate the boundary states back down the tree."""
    spark = summaries.sparkSession
    keys = ["conversation", "segment"]
    block_members = summaries.selectExpr(
        "conversation", f"segment div {fan_in}", "struct(segment, passages)"
    )
    blocks = aggregate(
        block_members.toDF(*keys, "part"), keys, parts="sort_array(collect_list(part))"
    )
    if last_segment < fan_in:
        blocks_with_states = blocks.selectExpr("*", *_FULL_PARSE_STATES)
    else:
        block_transitions = make_deduplicated_udf(
            spark, _compose_summaries, _TRANSITIONS_SCHEMA
        )("parts.passages").alias("passages")
        parent_states = _resolve_boundary_states(
            materialize(blocks.select(*keys, block_transitions)),
            last_segment // fan_in,
            fan_in,
        )
        blocks_with_states = blocks.join(parent_states, keys)
    boundary_states = make_deduplicated_udf(
        spark, _get_boundary_pairs, _BOUNDARY_STATES_SCHEMA
    )("parts.passages", "entry", "exit")
    return blocks_with_states.withColumn("tops", boundary_states).selectExpr(
        "conversation",
        "inline(zip_with(parts, tops, (part, top) -> struct(part.segment, top.entry, top.exit)))",
    )


def _compose_summaries(stretches: list[list[dict]]) -> list[Transition]:
    return role_grammar.compose_transitions(_to_transitions(stretches))


def _get_boundary_pairs(
    stretches: list[list[dict]], entry: int, exit: int
) -> list[tuple[int, int]]:
    return list(
        pairwise(
            role_grammar.find_boundary_states(_to_transitions(stretches), entry, exit)
        )
    )


def _to_transitions(stretches: list[list[dict]]) -> list[list[Transition]]:
    return [[Transition(**fields) for fields in summary] for summary in stretches]


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Parse each segment from its entry state to its exit state, and apply the edits."""
    repair_udf = make_deduplicated_udf(
        segments.sparkSession, partial(role_grammar.repair, costs=costs), _REPAIR_SCHEMA
    )
    parsed = segments.withColumn(
        "repair", repair_udf("symbols", "entry", "exit")
    ).selectExpr(
        "*",
        "concat(before, marks).initial AS initials",
        "array_compact(concat(before, marks).turn) AS numbers",
    )
    source_row = "get(rows, edit.source)"
    repaired_turn = f"struct({source_row}.turn, nvl(edit.role, {source_row}.role) AS role, nvl({source_row}.text, '') AS text)"
    gap_count = "try_subtract(array_max(numbers) - (size(array_distinct(numbers)) - 1), array_min(numbers))"
    is_illegal_pair = "i > 0 AND initials[i - 1] || initial NOT IN ('su', 'ua', 'au')"
    return parsed.selectExpr(
        "conversation.conv_id",
        "segment",
        "whole",
        f"transform(repair.script, edit -> {repaired_turn}) AS turns",
        "repair.audit",
        f"if(size(numbers) = 0, 0L, {gap_count}) AS gaps",
        *(
            f"bigint(size(filter(marks, m -> m.fault = '{fault}'))) AS {fault}"
            for fault in FAULT_TYPES
        ),
        f"bigint(size(filter(initials, (initial, i) -> {is_illegal_pair}))) AS illegal",
        "repair.cost",
    )
