"""Find all maximal periodic runs in token streams, using minimizers at multiple scales.

Each scale covers the periods greater than the previous scale's width and up to its own. It hashes the n-grams of its
width and selects the minimizers, the n-grams with the smallest hash in some window. Within a run of three periods, a
window and its minimizer recur one period later. An n-gram spans a full period and so cannot occur in between, which
makes each minimizer's next occurrence the only candidate to check. Such a pair is a seed, and direct token comparison
extends it to the full run.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np

from kithgraph.llm.kernels import ragged
from kithgraph.llm.kernels.words import mix64, hash_shingles

# Periods up to this value are too short for a minimizer window, so the stream is compared with itself at each lag.
_LONGEST_LAG = 8


def find_periodic_runs(
    tokens: np.ndarray, bounds: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return one row ``(stream, start, length, period)`` per run, sorted by stream, start and period.

    Stream ``s`` is ``tokens[bounds[s]:bounds[s + 1]]``, and tokens are non-negative 32-bit integers. Each run is
    reported with its smallest period and spans at least ``min_length`` tokens and ``min_repeats`` periods.
    ``min_repeats`` must be at least 3.
    """
    sentinel_positions = bounds + np.arange(len(bounds))
    delimited_tokens = np.insert(
        tokens.astype(np.int32), bounds, -1 - np.arange(len(bounds))
    )
    candidates = [
        _find_runs_at_lag(delimited_tokens, lag, max(min_length, min_repeats * lag))
        for lag in range(1, _LONGEST_LAG + 1)
    ]
    for positions, periods in _seeds(
        delimited_tokens, np.append(np.diff(sentinel_positions), 1), min_repeats
    ):
        candidates.append(
            np.array(
                [*_extend_seeds(delimited_tokens, positions, periods)], np.int64
            ).reshape(-1, 3)
        )
    runs = np.concatenate(candidates)
    runs = runs[runs[:, 1] >= np.maximum(min_length, min_repeats * runs[:, 2])]
    # Deduplicate by start and length, since multiples of a run's period match the same span.
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[ragged.mark_run_starts(runs[:, 0]) | ragged.mark_run_starts(runs[:, 1])]
    starts, lengths, periods = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    stream_idx = ragged.parent_indices_at(sentinel_positions, starts)
    return np.column_stack(
        [stream_idx, starts - sentinel_positions[stream_idx] - 1, lengths, periods]
    )


def _find_runs_at_lag(tokens: np.ndarray, lag: int, min_length: int) -> np.ndarray:
    """Return ``(start, length, lag)`` for each maximal run with period ``lag`` and at least ``min_length`` tokens."""
    edges = np.flatnonzero(
        np.diff(tokens[lag:] == tokens[:-lag], prepend=False, append=False)
    )
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2] + lag
    return np.column_stack([starts, lengths, np.full(len(starts), lag)])[
        lengths >= min_length
    ]


def _seeds(
    tokens: np.ndarray, stream_sizes: np.ndarray, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(positions, periods)`` per scale for the minimizers whose next occurrence is within its period range.

    A longer period would also repeat a minimizer at every smaller scale, so a stream with no repeated minimizer is
    excluded from later scales.
    """
    stream_idx = ragged.parent_indices(stream_sizes)
    positions = np.arange(len(tokens))
    width = _LONGEST_LAG
    keyed_tokens = (stream_idx << 32 | tokens.view(np.uint32)).view(np.uint64)
    hashes = hash_shingles(mix64(np.pad(keyed_tokens, (0, width - 1))), width)
    for next_width in (
        multiplier * _LONGEST_LAG // 2 << shift
        for shift in count()
        for multiplier in (3, 4)
    ):
        hashes = mix64(mix64(hashes) + np.roll(hashes, width - next_width))
        minimizers = _find_minimizers(hashes, window=2 * (width + 1) - next_width + 1)
        minimizers = minimizers[np.argsort(hashes[minimizers], kind="stable")]
        is_repeated = hashes[minimizers[:-1]] == hashes[minimizers[1:]]
        pair_starts = minimizers[:-1][is_repeated]
        distances = np.diff(minimizers)[is_repeated]
        in_scale = (distances > width) & (distances <= next_width)
        yield positions[pair_starts[in_scale]], distances[in_scale]
        is_active = (
            np.bincount(stream_idx[pair_starts], minlength=len(stream_sizes)) > 0
        ) & (stream_sizes > min_repeats * next_width)
        if not is_active.any():
            return
        keep_mask = is_active[stream_idx]
        stream_idx = stream_idx[keep_mask]
        positions = positions[keep_mask]
        hashes = hashes[keep_mask]
        width = next_width


def _find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions that hold the minimum hash of some window, including all ties."""
    extrema = hashes
    for combine, direction in ((np.minimum, -1), (np.maximum, 1)):
        span = 1
        while span < window:
            step = min(span, window - span)
            extrema = combine(extrema, np.roll(extrema, direction * step))
            span = span + step
    return np.flatnonzero(extrema == hashes)


def _extend_seeds(
    tokens: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Extend seeds in both directions to ``(start, length, period)``, skipping further seeds of the same run."""
    num_tokens = len(tokens)
    reversed_tokens = tokens[::-1]
    seeds = np.sort(periods * num_tokens + positions)
    index = 0
    while index < len(seeds):
        period, position = divmod(int(seeds[index]), num_tokens)
        forward_len = _agreement(tokens, position, period)
        backward_len = _agreement(
            reversed_tokens, num_tokens - position - period, period
        )
        yield position - backward_len, backward_len + period + forward_len, period
        index = np.searchsorted(seeds, seeds[index] + forward_len, side="right")


def _agreement(tokens: np.ndarray, start: int, lag: int) -> int:
    """Return the common prefix length of the tokens at ``start`` and ``start + lag``. Sentinels ensure termination."""
    position, chunk_size = start, 4 * lag
    while True:
        shifted = tokens[position + lag : position + lag + chunk_size]
        mismatches = np.flatnonzero(
            tokens[position : position + len(shifted)] != shifted
        )
        if len(mismatches):
            return position + int(mismatches[0]) - start
        position = position + chunk_size
        chunk_size = 2 * chunk_size
