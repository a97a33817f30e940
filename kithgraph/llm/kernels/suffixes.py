"""Suffix array kernels for finding repeated substrings in concatenated token streams."""

import numpy as np

from kithgraph.llm.kernels import ragged


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by their first ``depth`` tokens using prefix doubling. ``depth`` must be at least 2.

    Returns the suffix array and the rank of each position. Two suffixes have the same rank if their first ``depth``
    tokens match. Each pass sorts only the suffixes that are still tied.
    """
    ranks = np.concatenate([tokens.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    base = max(len(tokens), ranks.max()) + 1
    suffix_array = np.arange(len(tokens))
    tied = np.arange(len(tokens))
    sorted_depth = 1
    while sorted_depth < depth and len(tied):
        step = min(sorted_depth, depth - sorted_depth)
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * base + ranks[suffixes + step]
        key_order = np.argsort(keys)
        is_run_start = ragged.mark_run_starts(keys[key_order])
        suffix_array[tied] = suffixes = suffixes[key_order]
        ranks[suffixes] = 1 + np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        sorted_depth = sorted_depth + step
    return suffix_array, ranks[: len(tokens)]


def count_containing_streams(
    tokens: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    """For each position, count the streams that contain the substring of ``length`` tokens starting there.

    Stream ``s`` is ``tokens[bounds[s]:bounds[s + 1]]``. Tokens must be non-negative. The count is 1 where fewer than
    ``length`` tokens remain in the stream.
    """
    num_streams = len(bounds) - 1
    terminated = np.insert(
        tokens.astype(np.int64) + num_streams, bounds[1:], np.arange(num_streams)
    )
    suffix_array, ranks = build_suffix_array(terminated, length)
    is_run_start = ragged.mark_run_starts(ranks[suffix_array])
    repeats = suffix_array[~(is_run_start & np.roll(is_run_start, -1))]
    keys = np.sort(
        ranks[repeats] * num_streams
        + ragged.parent_indices_at(bounds + np.arange(num_streams + 1), repeats)
    )
    streams_by_rank = np.bincount(keys[ragged.mark_run_starts(keys)] // num_streams)
    stream_counts = np.ones(len(terminated), np.int64)
    stream_counts[repeats] = streams_by_rank[ranks[repeats]]
    return stream_counts[terminated >= num_streams]


def max_covering_counts(counts: np.ndarray, length: int) -> np.ndarray:
    """For each token, return the maximum count among the substrings of ``length`` tokens that cover it."""
    max_counts = counts.copy()
    for offset in range(1, length):
        np.maximum(max_counts[offset:], counts[:-offset], out=max_counts[offset:])
    return max_counts
