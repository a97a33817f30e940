"""Detect and collapse periodic runs (consecutively repeated word sequences), typical of looping generators and spam.

Runs never span documents, so no shuffle is needed: each task scans its own documents batch by batch, using the
minimizer-based search in :mod:`kithgraph.llm.kernels.periods`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kithgraph.llm.kernels import ragged
from kithgraph.llm.kernels.periods import find_periodic_runs
from kithgraph.llm.kernels.words import Words
from kithgraph.llm.runtime.tasks import map_slices

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text binary"

# SQL for the run with the most repeats, compared as exact fractions. Ties go to the first run; null if there are none.
MOST_REPEATED_RUN = "reduce(runs, get(runs, 0), (a, b) -> if(b.length * a.period > a.length * b.period, b, a))"


def collapse_periodic_runs(
    documents: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Collapse the periodic runs in each ``(doc_id, text)`` row and return ``(doc_id, n_words, runs, text)``.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal word span that repeats
    with a minimal ``period`` and is at least ``min_words`` words and ``min_repeats`` periods long. ``runs`` lists every
    run as ``(start, length, period)``, including nested and overlapping ones, sorted by start and period. The output
    ``text`` drops every word after the first period of any run, along with the whitespace before that word.

    Null and empty texts have no words and are returned unchanged. There is no limit on text or period length. Rows are
    processed independently, so null IDs and duplicate rows are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    collapsed_df = map_slices(
        texts_df,
        partial(_collapse_batch, min_words=min_words, min_repeats=min_repeats),
        _RESULT_SCHEMA,
    )
    return collapsed_df.selectExpr("doc_id", "n_words", "runs", "string(text) AS text")


def _collapse_batch(batch: pa.RecordBatch, min_words: int, min_repeats: int) -> tuple:
    words = Words.split(batch["text"])
    runs = find_periodic_runs(
        words.column().dictionary_encode().indices.to_numpy(),
        words.bounds,
        min_words,
        min_repeats,
    )
    bounds = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1))
    has_runs = np.diff(bounds) > 0
    collapsed = [
        _remove_repetitions(words, row, runs[bounds[row] : bounds[row + 1]])
        for row in np.flatnonzero(has_runs)
    ]
    texts = pc.replace_with_mask(
        batch["text"], has_runs, pa.array(collapsed, batch["text"].type)
    )
    run_lists = ragged.to_list_array(
        pa.StructArray.from_arrays(list(runs.T[1:].copy()), _RUN_FIELDS), bounds
    )
    return batch["doc_id"], words.counts, run_lists, texts


def _remove_repetitions(words: Words, text_index: int, runs: np.ndarray) -> bytes:
    _, starts, lengths, periods = runs.T
    prev_words = words.bounds[text_index] + starts - 1
    segments, position = [], words.origins[text_index]
    for cut_start, cut_end in sorted(
        zip(
            words.ends[prev_words + periods].tolist(),
            words.ends[prev_words + lengths].tolist(),
        )
    ):
        segments.append(words.data[position:cut_start])
        position = max(position, cut_end)
    return b"".join(
        [*segments, words.data[position : words.origins[text_index + 1] - 1]]
    )
