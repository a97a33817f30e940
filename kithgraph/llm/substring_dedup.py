"""Hash-based substring deduplication.

Documents have the columns ``doc_id`` and ``text``. Each text is divided into units, which are normalized (A-Z
lowercased, split into words on ASCII whitespace) and hashed to 96 bits. Units are grouped by digest across the corpus.
The first occurrence, by ID and then by offset, is kept and all others are removed. There are four kinds of unit:

- A non-blank *line*.
- A *paragraph*: the lines between two blank lines. It matches any paragraph or line with the same words, regardless of
  line breaks.
- A *whole text*, so that a duplicate document is removed even if its paragraphs are short.
- A *shingle* of ``stretch_words`` words, to catch passages pasted into the middle of a line. Shingles are selected by
  winnowing, so the same words yield the same shingles at any position. Matching shingles become seeds: a second pass
  hashes every shingle that extends past their ends, which extends the match word by word against all earlier
  occurrences. Every duplicate passage of ``passage_words`` words is removed in full, as is any shorter one with a seed.

A unit with fewer than ``line_words`` words can recur by chance, so it only counts as a duplicate if it occurs at least
``short_occurrences`` times in the corpus. Lines, paragraphs and texts with no letter or digit, such as a closing brace,
are not treated as units.

Units are shuffled once per pass. To limit skew, duplicates within a batch are resolved locally and shuffled under a
salted key, so a frequent unit sends only its first occurrence in each batch to the unsalted key.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithgraph.llm.kernels import ragged
from kithgraph.llm.kernels.words import Words, mix64, hash_shingles
from kithgraph.llm.runtime.repeats import ensure_deterministic_batches
from kithgraph.llm.runtime.tasks import map_slices
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.scratch import StoredTable, shuffles_released, store
from kithgraph.runtime.skew import look_up

# ``rank`` orders documents by ID with nulls last. ``tag`` is a text hash that distinguishes texts sharing an ID.
_RANK_COLUMNS = (
    f"coalesce(bigint(doc_id), {2**63 - 1}) AS rank",
    "xxhash64(text) AS tag",
)
# ``word`` is the index of the unit's first word in its text, or -1 if the unit is not exactly one shingle long.
# ``copies`` is the number of occurrences of the unit in its batch.
_UNITS_SCHEMA = """place bigint, salt bigint, rank bigint, tag bigint, proof int, start int, end int, short boolean, word int,
    copies int"""
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_ANCHOR_WORDS = 3
_ALPHANUMERIC = re.compile(r"[^\W_]")
_ASCII_ALPHANUMERIC = bytes(bytes([code]).isalnum() for code in range(256))


@dataclass(frozen=True)
class UnitSizes:
    """Sizes of the deduplication units, in words. Set ``passage_words`` to None to disable shingle matching."""

    line_words: int = 4
    stretch_words: int = 30
    passage_words: int | None = 50
    short_occurrences: int = 10

    def __post_init__(self):
        if self.line_words < 1 or self.stretch_words < _ANCHOR_WORDS:
            raise ValueError(
                f"line_words must be at least 1, and stretch_words at least {_ANCHOR_WORDS}"
            )
        if (
            self.passage_words is not None
            and not self.stretch_words <= self.passage_words < 2 * self.stretch_words
        ):
            raise ValueError(
                "passage_words must be at least stretch_words, and less than twice that"
            )


def remove_duplicate_substrings(
    documents: DataFrame, units: UnitSizes = UnitSizes()
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, text, n_removed_chars, removed)`` for each row.

    ``removed`` lists the removed spans as half-open ``(start, end)`` ranges of 0-based code point offsets into the
    original text. A line or paragraph is removed with its trailing line break. Null texts stay null, and null IDs sort
    last. Rows with the same ID and text count as one document and get the same result. There is no limit on text
    length, other columns are ignored, and empty input produces empty output.
    """
    ranked_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", *_RANK_COLUMNS, "make_valid_utf8(text) AS text"
    )
    texts_df = ensure_deterministic_batches(ranked_df)
    with shuffles_released(documents.sparkSession):
        match_tables = [
            store(
                _find_duplicate_units(
                    map_slices(
                        texts_df, partial(_hash_units, units=units), _UNITS_SCHEMA
                    ),
                    units,
                )
            )
        ]
        if units.passage_words:
            match_tables.append(
                _extend_matches(
                    _find_texts_to_extend(texts_df, match_tables[0], units), units
                )
            )
        spans_df = union_by_name(*(table.frame for table in match_tables)).filter(
            "later"
        )
        cuts_df = aggregate(
            spans_df,
            ["rank", "tag"],
            cuts="sort_array(collect_list(struct(start, end)))",
        )
        merged_df = map_slices(
            cuts_df, _merge_cuts, f"rank bigint, tag bigint, cuts {_SPANS_SCHEMA}"
        )
        cuts_table = store(merged_df, bytes="sum(32 * size(cuts))")
    for table in match_tables:
        table.release()
    joined_df = look_up(
        ranked_df, cuts_table, ["rank", "tag"], "doc_id", "left"
    ).select("doc_id", "text", "cuts")
    return map_slices(
        joined_df,
        _apply_cuts,
        f"doc_id bigint, text string, n_removed_chars bigint, removed {_SPANS_SCHEMA}",
    )


def _find_duplicate_units(hashed_df: DataFrame, units: UnitSizes) -> DataFrame:
    """Return the units that occur more than once, with ``later`` set on the occurrences to remove."""
    window_spec = "PARTITION BY place, proof ORDER BY rank, tag, start, end"
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    numbered_df = hashed_df.selectExpr(
        "*", f"dense_rank() OVER ({window_spec}) AS number"
    )
    first_occurrence_exprs = (
        f"first({name}) {full_window} AS kept_{name}" for name in ("rank", "tag", "end")
    )
    counted_df = numbered_df.selectExpr(
        "*",
        f"max(greatest(number, copies)) {full_window} AS at_least",
        *first_occurrence_exprs,
    )
    is_after_first = "rank != kept_rank OR tag != kept_tag OR start >= kept_end"
    should_remove_expr = f"salt != 0 OR (({is_after_first}) AND NOT (short AND at_least < {units.short_occurrences})) AS later"
    return counted_df.filter("at_least > 1").selectExpr(
        "place ^ salt AS key",
        "proof",
        "rank",
        "tag",
        "start",
        "end",
        "word",
        should_remove_expr,
    )


def _find_texts_to_extend(
    texts_df: DataFrame, duplicates_table: StoredTable, units: UnitSizes
) -> StoredTable:
    """Return the texts to rescan, with ``sides``: the start ranges of shingles that extend past a chain of seeds.

    Chains are built from the seeds marked ``later``. Winnowing leaves at most ``margin`` words of a duplicate passage
    outside its outermost seeds, so only seeds closer than that to an end of their chain can extend a match. The
    shingles past that end are hashed at every occurrence of such a seed.
    """
    margin = units.passage_words - units.stretch_words
    text_window = "OVER (PARTITION BY rank, tag ORDER BY word)"
    chain_window = "OVER (PARTITION BY rank, tag, chain)"
    seeds_df = duplicates_table.frame.filter("later AND word >= 0").selectExpr(
        "*", f"word - lag(word) {text_window} AS step"
    )
    chains_df = seeds_df.selectExpr(
        "*", f"count_if(step > {units.stretch_words}) {text_window} AS chain"
    )
    distances_df = chains_df.selectExpr(
        "*",
        f"word - min(word) {chain_window} AS before",
        f"max(word) {chain_window} - word AS after",
    )
    boundary_seeds_df = distances_df.filter(f"least(before, after) < {margin}")
    boundary_seeds_table = store(
        aggregate(
            boundary_seeds_df,
            ["key", "proof"],
            before="min(before)",
            after="min(after)",
        )
    )

    occurrences_df = look_up(
        duplicates_table.frame.filter("word >= 0"),
        boundary_seeds_table,
        ["proof", "key"],
        "rank, tag, start",
    )
    left_margin = f"struct(word - {margin} AS start, word - before AS end)"
    right_margin = f"struct(word + after + 1 AS start, word + {margin + 1} AS end)"
    margins_df = occurrences_df.selectExpr(
        "rank", "tag", f"inline(array({left_margin}, {right_margin}))"
    ).filter("start < end")
    doc_margins_df = aggregate(
        margins_df, ["rank", "tag"], sides="collect_set(struct(start, end))"
    )
    margins_table = store(doc_margins_df, bytes="sum(32 * size(sides))")
    # Materialize so that a retried task sees the same batches.
    candidates_table = store(
        look_up(texts_df, margins_table, ["rank", "tag"], "doc_id")
    )
    boundary_seeds_table.release()
    margins_table.release()
    return candidates_table


def _extend_matches(candidates_table: StoredTable, units: UnitSizes) -> StoredTable:
    """Return the shingles to remove among those starting in each text's ``sides``, and release the input table."""
    matches_df = _find_duplicate_units(
        map_slices(
            candidates_table.frame, partial(_hash_margins, units=units), _UNITS_SCHEMA
        ),
        units,
    )
    extensions_table = store(
        matches_df.filter("later").select("rank", "tag", "start", "end", "later")
    )
    candidates_table.release()
    return extensions_table


def _deduplicate_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate and sort documents by ``(rank, tag)``, so that byte order in the batch matches corpus order."""
    row_by_key = {
        doc_key: row
        for row, doc_key in enumerate(
            zip(batch["rank"].to_pylist(), batch["tag"].to_pylist())
        )
    }
    return batch.take([row_by_key[doc_key] for doc_key in sorted(row_by_key)])


def _hash_units(batch: pa.RecordBatch, units: UnitSizes) -> tuple:
    batch = _deduplicate_documents(batch)
    words = Words.split(batch["text"], lower=True)
    hashes = words.hashes()
    hashed_units = [_hash_lines_and_paragraphs(words, hashes)]
    if units.passage_words:
        hashed_units.append(
            _hash_word_spans(words, hashes, _winnow(words, hashes, units), units)
        )
    return _build_salted_rows(batch, words, hashed_units, units)


def _hash_margins(batch: pa.RecordBatch, units: UnitSizes) -> tuple:
    """Hash each shingle that starts within a text's ``sides`` (ranges of word indices) exactly once."""
    batch = _deduplicate_documents(batch)
    words = Words.split(batch["text"], lower=True)
    margins = batch["sides"].flatten()
    doc_indices = ragged.parent_indices(batch["sides"].value_lengths().to_numpy())
    shingle_counts = words.counts[doc_indices] - units.stretch_words + 1
    starts, ends = (
        np.clip(margins.field(name).to_numpy(), 0, shingle_counts)
        for name in ("start", "end")
    )
    first_words = np.unique(
        ragged.concat_ranges(words.bounds[doc_indices] + starts, ends - starts)
    )
    return _build_salted_rows(
        batch,
        words,
        [_hash_word_spans(words, words.hashes(), first_words, units)],
        units,
    )


def _build_salted_rows(
    batch: pa.RecordBatch, words: Words, hashed_units: list[tuple], units: UnitSizes
) -> tuple:
    digests, starts, ends, first_words, lengths = (
        np.concatenate(parts) for parts in zip(*hashed_units)
    )
    keys = digests[:, 0].view(np.int64)
    secondary_hashes = (digests[:, 1] >> 32).astype(np.int32)
    is_short = lengths < units.line_words
    counts, is_after_first = _find_batch_duplicates(
        keys, secondary_hashes, starts, ends
    )
    salts = np.where(
        is_after_first & ~(is_short & (counts < units.short_occurrences)),
        keys.sum() | 1,
        0,
    )
    doc_indices = ragged.parent_indices_at(words.origins, starts)
    doc_keys = (batch[name].to_numpy()[doc_indices] for name in ("rank", "tag"))
    offsets = (starts - words.origins[doc_indices], ends - words.origins[doc_indices])
    word_indices = np.where(
        lengths == units.stretch_words, first_words - words.bounds[doc_indices], -1
    )
    return (
        keys ^ salts,
        salts,
        *doc_keys,
        secondary_hashes,
        *offsets,
        is_short,
        word_indices,
        counts,
    )


def _find_batch_duplicates(
    keys: np.ndarray, secondary_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Count each unit's occurrences in the batch and flag those that start after the first occurrence ends."""
    order = np.lexsort((ends, starts, secondary_hashes, keys))
    is_group_start = ragged.mark_run_starts(keys[order]) | ragged.mark_run_starts(
        secondary_hashes[order]
    )
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return (
        np.bincount(group_ids)[group_ids],
        starts >= ends[order[is_group_start]][group_ids],
    )


def _position_multipliers(positions: np.ndarray) -> np.ndarray:
    """Return two odd multipliers per word position, used to weight the word hashes summed into a unit's two digests."""
    return mix64((2 * positions[:, None] + [1, 2]).view(np.uint64)) | 1


def _hash_lines_and_paragraphs(words: Words, hashes: np.ndarray) -> tuple:
    """Return the digests, start byte, end byte, first word and word count of each line, paragraph and whole text."""
    line_breaks = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")) + 1
    line_ends = np.sort(np.concatenate([line_breaks, words.origins[1:] - 1]))
    bounds = np.concatenate([[0], np.searchsorted(words.starts, line_ends)])
    lines = np.flatnonzero(np.diff(bounds))
    is_after_blank = ragged.mark_run_starts(lines - np.arange(len(lines)))
    is_text_start = ragged.mark_run_starts(
        ragged.parent_indices_at(words.bounds, bounds[lines])
    )
    is_para_start = is_after_blank | is_text_start
    is_para_end = np.roll(is_para_start, -1)
    is_text_end = np.roll(is_text_start, -1)
    # Emit single-line paragraphs and single-paragraph texts only once.
    is_multi_para = (
        np.cumsum(is_para_start)[is_text_start] < np.cumsum(is_para_start)[is_text_end]
    )
    first_lines = np.concatenate(
        [
            lines,
            lines[is_para_start & ~is_para_end],
            lines[is_text_start][is_multi_para],
        ]
    )
    last_lines = np.concatenate(
        [lines, lines[is_para_end & ~is_para_start], lines[is_text_end][is_multi_para]]
    )

    first_words = bounds[first_lines]
    lengths = bounds[last_lines + 1] - bounds[first_lines]
    multipliers = _position_multipliers(np.arange(lengths.max(initial=0)))
    terms = (
        hashes[ragged.concat_ranges(first_words, lengths), None]
        * multipliers[ragged.concat_ranges(0, lengths)]
    )
    starts = np.maximum(
        np.insert(line_ends, 0, 0)[first_lines],
        words.origins[ragged.parent_indices_at(words.bounds, first_words)],
    )
    has_alnum = _contains_alphanumeric(words.data, starts, line_ends[last_lines])
    columns = (
        ragged.segment_sums(terms, ragged.lengths_to_bounds(lengths)),
        starts,
        line_ends[last_lines],
        first_words,
        lengths,
    )
    return tuple(values[has_alnum] for values in columns)


def _contains_alphanumeric(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Flag the spans that contain a letter or digit. Most start with an ASCII one, so only the rest are decoded."""
    has_alnum = np.frombuffer(_ASCII_ALPHANUMERIC, bool)[
        np.frombuffer(data, np.uint8)[starts]
    ]
    for span in np.flatnonzero(~has_alnum):
        has_alnum[span] = bool(
            _ALPHANUMERIC.search(data[starts[span] : ends[span]].decode())
        )
    return has_alnum


def _winnow(words: Words, hashes: np.ndarray, units: UnitSizes) -> np.ndarray:
    """Return the start indices of the shingles whose leading words have the minimum hash in a passage-sized window."""
    shingles_per_window = units.passage_words - units.stretch_words + 1
    anchor_hashes = hash_shingles(hashes, _ANCHOR_WORDS)
    window_mins = anchor_hashes >> 32 << 32 | np.arange(
        len(anchor_hashes), dtype=np.uint64
    )
    width = 1
    while width < shingles_per_window:
        step = min(width, shingles_per_window - width)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        width = width + step
    window_starts = ragged.concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - units.passage_words + 1, 0)
    )
    selected = (window_mins[window_starts] & 0xFFFFFFFF).view(np.int64)
    return selected[ragged.mark_run_starts(selected)]


def _hash_word_spans(
    words: Words, hashes: np.ndarray, first_words: np.ndarray, units: UnitSizes
) -> tuple:
    """Hash the shingles starting at ``first_words``, in the output format of :func:`_hash_lines_and_paragraphs`."""
    digests = np.zeros((2, len(first_words)), np.uint64)
    for position, multipliers in enumerate(
        _position_multipliers(np.arange(units.stretch_words))
    ):
        digests += multipliers[:, None] * hashes[first_words + position]
    lengths = np.full(len(first_words), units.stretch_words)
    return (
        digests.T,
        words.starts[first_words],
        words.ends[first_words + lengths - 1],
        first_words,
        lengths,
    )


def _merge_cuts(batch: pa.RecordBatch) -> tuple:
    """Merge adjacent and overlapping byte ranges within each document. The ranges must be sorted."""
    cuts = batch["cuts"].flatten()
    doc_indices = ragged.parent_indices(batch["cuts"].value_lengths().to_numpy())
    starts, ends = (
        doc_indices << 32 | cuts.field(name).to_numpy() for name in ("start", "end")
    )
    max_ends = np.maximum.accumulate(ends)
    is_new_range = np.concatenate([[True], starts[1:] > max_ends[:-1]])
    offsets = [
        starts[is_new_range] & 0xFFFFFFFF,
        max_ends[np.roll(is_new_range, -1)] & 0xFFFFFFFF,
    ]
    bounds = np.searchsorted(doc_indices[is_new_range], np.arange(len(batch) + 1))
    return (
        batch["rank"],
        batch["tag"],
        ragged.to_list_array(
            pa.StructArray.from_arrays(offsets, ["start", "end"]), bounds
        ),
    )


def _apply_cuts(batch: pa.RecordBatch) -> tuple:
    texts = batch["text"].to_pylist()
    removed = [[] for _ in range(len(batch))]
    for row, cuts in enumerate(batch["cuts"].to_pylist()):
        if cuts:
            data, byte_offsets = texts[row].encode(), [
                0,
                *(offset for cut in cuts for offset in cut.values()),
                None,
            ]
            segments = [
                data[start:end].decode()
                for start, end in zip(byte_offsets, byte_offsets[1:])
            ]
            char_offsets = np.cumsum([len(segment) for segment in segments]).tolist()
            texts[row], removed[row] = "".join(segments[::2]), list(
                zip(char_offsets[::2], char_offsets[1::2])
            )
    return (
        batch["doc_id"],
        texts,
        [sum(end - start for start, end in spans) for spans in removed],
        removed,
    )
