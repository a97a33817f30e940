"""Benchmark decontamination using a prefix-filtered set join.

Documents have the columns ``doc_id`` and ``text``; benchmark items have ``item_id`` and ``text``. Words are runs of
ASCII letters, digits and non-ASCII characters, with A-Z lowercased; a null text has no words. A *window* is a span of
``window_words`` consecutive words of an item, or the whole item if it is shorter but not empty.

A document that contains a window contains all of its shingles, so a one-shingle prefix is sufficient as the join key.
The prefix is the window's rarest shingle, based on exact counts over all documents. Each match gives a candidate start
position for the window. If the window fits in the document at that position, it is verified word by word.

Both sides stay distributed, so the benchmark can be any size. Only a size-capped Bloom filter is broadcast, to prune
shingles that cannot match before the join.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithgraph.llm.kernels import ragged
from kithgraph.llm.kernels.words import NON_ALPHANUMERIC, Words, hash_shingles
from kithgraph.llm.runtime.keys import TEXT_FINGERPRINT
from kithgraph.llm.runtime.tasks import map_slices
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import StoredTable, materialize, store
from kithgraph.runtime.skew import look_up

_SCAN_SCHEMA = """doc_id bigint, node binary, n_words bigint,
    probes array<struct<shingle: bigint, position: int, lead: int, context: array<binary>>>"""
_MAX_FILTER_WORDS = 1 << 22
# Each shift selects six bits of a hash, which index one bit in that hash's 64-bit Bloom filter word.
_FILTER_SHIFTS = (34, 40, 46, 52)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, occurrences)`` for every document row.

    ``occurrences`` lists the matched windows as zero-based ``(start, length)`` word spans, and ``n_hit`` counts the
    words they cover. ``item_ids`` lists the distinct matched items; an item with a null id matches but is not listed.
    Null and empty texts have no words, and long texts are not truncated. Duplicate documents each get a row, duplicate
    items count once, and extra columns are ignored. Empty ``documents`` produces no rows, and an empty ``benchmark``
    produces no matches.
    """
    scanned, contaminated = _search(documents, benchmark, window_words, shingle_words)
    return look_up(
        scanned.drop("probes"), contaminated, ["node"], "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(occurrences, array()) AS occurrences",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    _, contaminated = _search(documents, benchmark, window_words, shingle_words)
    keyed_docs = documents.selectExpr(
        "struct(*) AS document", "doc_id", TEXT_FINGERPRINT
    )
    return look_up(keyed_docs, contaminated, ["node"], "doc_id", "left_anti").select(
        "document.*"
    )


def _search(
    documents: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> tuple[DataFrame, StoredTable]:
    """Return the scanned documents and the matches for each contaminated text, keyed by its fingerprint ``node``."""
    if min(window_words, shingle_words) < 1:
        raise ValueError("window_words and shingle_words must be at least 1")
    items = benchmark.select("item_id", "text")
    schema = f"item_id {items.dtypes[0][1]}, words array<binary>, width int, shingles array<bigint>"
    raw_windows = map_slices(
        items,
        partial(
            _extract_windows, window_words=window_words, shingle_words=shingle_words
        ),
        schema,
        1 << 17,
    )
    windows = store(raw_windows.distinct(), widths="collect_set(width)")
    # Context words needed on each side, by shingle width. A shingle shorter than ``shingle_words`` is an entire item,
    # so it needs no context.
    reach = {
        width: max(window_words - width, 0) * (width == shingle_words)
        for width in windows.totals["widths"]
    }
    prefixes = _select_rarest_shingles(documents, windows, list(reach))

    probe_fn = partial(
        _build_probes,
        may_hold=_build_bloom_filter(prefixes.frame, prefixes.rows),
        reach=reach,
    )
    keyed_docs = documents.selectExpr(
        "bigint(doc_id) AS doc_id", TEXT_FINGERPRINT, "text"
    )
    scanned = materialize(map_slices(keyed_docs, probe_fn, _SCAN_SCHEMA))

    probes = scanned.selectExpr("doc_id", "node", "n_words", "inline(probes)")
    candidates = look_up(probes, prefixes, ["shingle"], "doc_id, position").selectExpr(
        "*", "position - pos AS start"
    )
    in_bounds = candidates.filter(
        "size(words) <= n_words AND start BETWEEN 0 AND n_words - size(words)"
    )
    exact_matches = in_bounds.filter(
        "pos <= lead AND slice(context, greatest(lead - pos, 0) + 1, size(words)) = words"
    )
    contaminated = aggregate(
        exact_matches,
        ["node"],
        item_ids="sort_array(collect_set(item_id))",
        occurrences="sort_array(collect_set(struct(start, size(words) AS length)))",
    )
    hit_positions_sql = "array_distinct(flatten(transform(occurrences, at -> sequence(at.start, at.start + at.length - 1))))"
    size_bytes_sql = "sum(24 * (size(item_ids) + size(occurrences)))"
    return scanned, store(
        contaminated.selectExpr("*", f"bigint(size({hit_positions_sql})) AS n_hit"),
        bytes=size_bytes_sql,
    )


def _select_rarest_shingles(
    documents: DataFrame, windows: StoredTable, widths: list[int]
) -> StoredTable:
    """Materialize ``(item_id, words, shingle, pos)``: each window with its rarest shingle and that shingle's offset."""
    shingles = store(
        windows.frame.selectExpr(
            "item_id", "words", "posexplode(shingles) AS (pos, shingle)"
        )
    )
    count_fn = partial(
        _count_shingles,
        may_hold=_build_bloom_filter(shingles.frame, shingles.rows),
        widths=widths,
    )
    partial_counts = map_slices(
        documents.select("text"), count_fn, "shingle bigint, seen bigint"
    )
    counts = store(aggregate(partial_counts, ["shingle"], seen="sum(seen)"))
    with_counts = look_up(shingles.frame, counts, ["shingle"], "item_id, words", "left")
    rarest = aggregate(
        with_counts,
        ["item_id", "words"],
        rarest="min(struct(coalesce(seen, 0) AS seen, shingle, pos))",
    )
    size_bytes_sql = (
        "sum(aggregate(words, 64, (total, word) -> total + 16 + length(word)))"
    )
    return store(
        rarest.select("item_id", "words", "rarest.shingle", "rarest.pos"),
        bytes=size_bytes_sql,
    )


def _build_bloom_filter(
    shingles: DataFrame, expected_items: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter over the ``shingle`` column and return its lookup function.

    The function returns the indices of the hashes that might be present, with no false negatives.
    """
    num_slots = min(1 << (16 * expected_items).bit_length(), _MAX_FILTER_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    slots = shingles.selectExpr(
        f"shingle & {num_slots - 1} AS slot", f"{mask_sql} AS mask"
    )
    slot_bits = aggregate(slots, ["slot"], bits="bit_or(mask)").toArrow()
    bitset = np.zeros(num_slots, np.int64)
    bitset[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    broadcast_bitset = shingles.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bits = broadcast_bitset.value[hashes & num_slots - 1]
        positions = np.flatnonzero(bits)
        for shift in _FILTER_SHIFTS:
            positions = positions[
                bits[positions] >> (hashes[positions] >> shift & 63) & 1 == 1
            ]
        return positions

    return might_contain


def _extract_windows(
    batch: pa.RecordBatch, window_words: int, shingle_words: int
) -> tuple:
    words = Words.split(batch["text"], NON_ALPHANUMERIC, lower=True)
    sizes = np.minimum(words.counts, window_words)
    windows_per_item = (words.counts - sizes + 1) * (sizes > 0)
    item_indices = ragged.parent_indices(windows_per_item)
    starts = ragged.concat_ranges(words.bounds[:-1], windows_per_item)
    sizes, widths = sizes[item_indices], np.minimum(sizes[item_indices], shingle_words)
    shingles_per_window = sizes - widths + 1
    positions = ragged.concat_ranges(starts, shingles_per_window)
    position_widths = np.repeat(widths, shingles_per_window)
    shingles = np.zeros(len(positions), np.uint64)
    word_hashes = words.hashes()
    for width in np.unique(widths):
        shingles[position_widths == width] = hash_shingles(word_hashes, width)[
            positions[position_widths == width]
        ]
    shingle_lists = ragged.to_list_array(
        shingles.view(np.int64), ragged.lengths_to_bounds(shingles_per_window)
    )
    return (
        batch["item_id"].take(item_indices),
        _extract_word_spans(words, starts, sizes),
        widths,
        shingle_lists,
    )


def _extract_word_spans(
    words: Words, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return ragged.to_list_array(
        words.column().take(ragged.concat_ranges(starts, sizes)),
        ragged.lengths_to_bounds(sizes),
    )


def _filter_shingles(
    words: Words, may_hold: Callable, widths: list[int]
) -> Iterator[np.ndarray]:
    """Yield the hash, word position, text index and width arrays of shingles that pass the filter, in text order."""
    word_hashes = words.hashes()
    candidates = [np.zeros((4, 0), np.int64)]
    for width in widths:
        hashes = hash_shingles(word_hashes, width).view(np.int64)
        positions = may_hold(hashes)
        text_indices = ragged.parent_indices_at(words.bounds, positions)
        columns = np.stack(
            [hashes[positions], positions, text_indices, np.full(len(positions), width)]
        )
        candidates.append(
            columns[:, positions + width <= words.bounds[text_indices + 1]]
        )
    merged = np.concatenate(candidates, axis=1)
    yield from (column[np.argsort(merged[1], kind="stable")] for column in merged)


def _count_shingles(
    batch: pa.RecordBatch, may_hold: Callable, widths: list[int]
) -> tuple:
    shingles = next(
        _filter_shingles(
            Words.split(batch["text"], NON_ALPHANUMERIC, lower=True), may_hold, widths
        )
    )
    return np.unique(shingles, return_counts=True)


def _build_probes(
    batch: pa.RecordBatch, may_hold: Callable, reach: dict[int, int]
) -> tuple:
    """Return each text's candidate prefix shingles, with the context words that a matching window could cover."""
    words = Words.split(batch["text"], NON_ALPHANUMERIC, lower=True)
    shingles, positions, text_indices, widths = _filter_shingles(
        words, may_hold, list(reach)
    )
    context_sizes = np.array(
        [reach.get(width, 0) for width in range(max(reach, default=0) + 1)]
    )[widths]
    starts = np.maximum(positions - context_sizes, words.bounds[text_indices])
    ends = np.minimum(
        positions + widths + context_sizes, words.bounds[text_indices + 1]
    )
    fields = [
        shingles,
        positions - words.bounds[text_indices],
        positions - starts,
        _extract_word_spans(words, starts, ends - starts),
    ]
    probes = pa.StructArray.from_arrays(
        fields, ["shingle", "position", "lead", "context"]
    )
    probes_per_text = ragged.to_list_array(
        probes, np.searchsorted(positions, words.bounds)
    )
    return batch["doc_id"], batch["node"], words.counts, probes_per_text
