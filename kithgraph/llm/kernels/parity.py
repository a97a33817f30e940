"""Shingle sets and their parity sketches.

Each shingle flips one bit of a sketch, indexed by the shingle's 64-bit hash. A shingle shared by two sets flips the
same bit in both, so the Hamming distance of two sketches never exceeds the size of the sets' symmetric difference. The
sketch is far too sparse to materialize, so it is used in two XOR-compressed forms:

- *blocks*: consecutive bit ranges, each reduced to a 64-bit key. Sketches within distance d differ in at most d
  blocks, so at least one of any d + 1 blocks is equal.
- *folded*: XOR-folded down to a few 64-bit words. Folding never increases the Hamming distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kithgraph.llm.kernels import ragged
from kithgraph.llm.kernels.words import Words, mix64, hash_shingles

_BAND_GROWTH_PERCENT = 160
_BLOCKS_PER_DIFFERENCE = 1.25
_SKETCH_WORD_LIMITS = (8, 256)


@dataclass(frozen=True)
class SimilarityThreshold:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard index of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set. A text shorter than a shingle yields one shingle; an empty text yields none."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def band_limits(self, max_size: int) -> np.ndarray:
        """Return the maximum set size of each size band. Matching sets fall in the same band or in adjacent ones."""
        limits = [16]
        while limits[-1] < max_size:
            limits.append(
                max(
                    limits[-1] * _BAND_GROWTH_PERCENT // 100,
                    -(-limits[-1] * 100 // self.percent),
                )
            )
        return np.array(limits)

    def most_differences(self, size: np.ndarray) -> np.ndarray:
        """Return an upper bound on the symmetric difference between a set of this size and any matching set."""
        return size * (100 - self.percent) // self.percent


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text in a batch, which are the indices of its sketch's set bits."""

    hashes: np.ndarray
    bounds: np.ndarray
    similarity: SimilarityThreshold

    @classmethod
    def of(cls, texts: pa.Array, similarity: SimilarityThreshold) -> "ShingleSets":
        """Build the shingle sets for a batch of texts."""
        words = Words.split(texts, lower=True)
        width = similarity.shingle_words
        word_hashes = words.hashes()
        shingle_hashes = hash_shingles(word_hashes, width)
        hash_sets = []
        for start, num_words in zip(words.bounds.tolist(), words.counts.tolist()):
            if num_words < width:
                hash_sets.append(
                    hash_shingles(
                        word_hashes[start : start + num_words], max(num_words, 1)
                    )
                )
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : start + num_words - width + 1]
                )
                hash_sets.append(sorted_hashes[ragged.mark_run_starts(sorted_hashes)])
        return cls(
            np.concatenate(hash_sets),
            ragged.lengths_to_bounds([len(hashes) for hashes in hash_sets]),
            similarity,
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split each sketch into blocks for its own size band, and for the band below if a match could fall there.

        Returns ``(key, text index, band, slack)`` per block. ``slack`` is the number of the text's blocks in that band
        that can be skipped without missing a match, provided all texts skip blocks in the same global order. Empty
        blocks are the least selective, so they come first in that order and are already pruned here, up to the slack.
        """
        sizes, similarity = self.sizes, self.similarity
        limits = similarity.band_limits(sizes.max())
        own_band = np.searchsorted(limits, sizes)
        min_band = np.searchsorted(limits, -(-sizes * similarity.percent // 100))
        nonempty_idx = np.flatnonzero(sizes)
        cross_band_idx = np.flatnonzero(min_band < own_band)
        text_idx = np.concatenate([nonempty_idx, cross_band_idx])
        bands = np.concatenate([own_band[nonempty_idx], min_band[cross_band_idx]])
        block_counts = np.ceil(
            _BLOCKS_PER_DIFFERENCE * (similarity.most_differences(limits[bands]) + 1)
        ).astype(np.int64)
        slack = (
            block_counts
            - 1
            - similarity.most_differences(np.minimum(sizes[text_idx], limits[bands]))
        )

        hashes = self.hashes[
            ragged.concat_ranges(self.bounds[text_idx], sizes[text_idx])
        ]
        bounds = ragged.lengths_to_bounds(block_counts)
        sketch_idx = ragged.parent_indices(block_counts)
        block_idx = (hashes >> 32).view(np.int64) * np.repeat(
            block_counts, sizes[text_idx]
        ) >> 32
        block_idx += np.repeat(bounds[:-1], sizes[text_idx])
        block_starts = np.flatnonzero(ragged.mark_run_starts(block_idx))
        block_hashes = np.zeros(bounds[-1], np.uint64)
        block_hashes[block_idx[block_starts]] = np.bitwise_xor.reduceat(
            mix64(hashes), block_starts
        )

        is_empty = block_hashes == 0
        empty_cumsum = ragged.lengths_to_bounds(is_empty)
        keep_mask = ~is_empty | (
            empty_cumsum[:-1] - empty_cumsum[bounds[sketch_idx]] >= slack[sketch_idx]
        )
        slack = np.maximum(slack - np.diff(empty_cumsum[bounds]), 0)
        keys = block_hashes ^ mix64(
            (bands[sketch_idx] << 32 | ragged.concat_ranges(1, block_counts)).view(
                np.uint64
            )
        )
        sketch_idx = sketch_idx[keep_mask]
        return (
            keys[keep_mask].view(np.int64),
            text_idx[sketch_idx],
            bands[sketch_idx],
            slack[sketch_idx],
        )

    def folded(self) -> list[bytes]:
        """XOR-fold each sketch to a power-of-two number of 64-bit words, about one per difference a match allows."""
        target_words = np.clip(
            self.similarity.most_differences(self.sizes), *_SKETCH_WORD_LIMITS
        )
        widths = 64 << np.log2(target_words).round().astype(np.int64)
        hash_sets = np.split(self.hashes.view(np.int64), self.bounds[1:-1])
        return [
            np.packbits(np.bincount(hashes & width - 1, minlength=width) & 1).tobytes()
            for hashes, width in zip(hash_sets, widths)
        ]


class SketchTile:
    """The sketches of a few hundred texts, folded to a common width for comparison."""

    def __init__(
        self, sketches: list[bytes], sizes: list[int], similarity: SimilarityThreshold
    ):
        num_words = min(map(len, sketches)) // 8
        reshaped = (
            np.frombuffer(sketch, np.uint64).reshape(-1, num_words)
            for sketch in sketches
        )
        self._sketches = np.array(
            [np.bitwise_xor.reduce(chunks) for chunks in reshaped]
        )
        self._sizes = np.array(sizes)
        self._percent = similarity.percent

    def excess(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return each pair's distance lower bound minus the allowed distance. A positive value rules out a match."""
        hamming = np.bitwise_count(
            self._sketches[other_indices] ^ self._sketches[index]
        ).sum(axis=1, dtype=np.int64)
        size = self._sizes[index]
        other_sizes = self._sizes[other_indices]
        return np.maximum(hamming, abs(other_sizes - size)) - (other_sizes + size) * (
            100 - self._percent
        ) // (100 + self._percent)

    def nearest_forest(self) -> Iterator[tuple[int, int]]:
        """Yield the edges of a minimum spanning forest over the candidate pairs, using Prim's algorithm."""
        unvisited = np.arange(1, len(self._sizes))
        min_excess = np.full(len(unvisited), np.inf)
        nearest = np.zeros_like(unvisited)
        current = 0
        while len(unvisited):
            excess = self.excess(current, unvisited)
            nearest[excess < min_excess], min_excess = current, np.minimum(
                excess, min_excess
            )
            best_idx = min_excess.argmin()
            current = unvisited[best_idx]
            if min_excess[best_idx] <= 0:
                yield nearest[best_idx], current
            keep_mask = unvisited != current
            unvisited = unvisited[keep_mask]
            min_excess = min_excess[keep_mask]
            nearest = nearest[keep_mask]
