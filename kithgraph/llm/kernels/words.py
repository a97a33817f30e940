"""Vectorized word splitting, hashing and caching for batches of texts, without a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithgraph.llm.kernels import ragged

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_ENTRY_MASK = np.uint64((1 << 26) - 1)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of ``data`` to 64 bits, consistently across processes. ``data`` must end with eight padding bytes."""
    blocks = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * ragged.concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += ragged.segment_sums(
        mix64(tail_blocks ^ mix64(offsets.view(np.uint64))),
        ragged.lengths_to_bounds(tail_counts),
    )
    return hashes


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of ``width`` consecutive words, including shingles that cross text boundaries."""
    num_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_shingles]
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts, stored space-separated in the ``data`` buffer.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` starts at byte ``origins[t]`` and contains the words
    ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    separators: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> "Words":
        """Split texts on ASCII ``separators``, which must include the space character.

        ``lower`` lowercases A-Z only. A null text has no words.
        """
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = b" ".join([b"", *encoded, b" " * 8])
        in_word = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        offsets = ragged.lengths_to_bounds([len(text) + 1 for text in encoded]) + 1
        return cls(
            data.lower() if lower else data,
            separators,
            starts,
            ends,
            offsets,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def chopped(self, max_bytes: int) -> "Words":
        """Split every word longer than ``max_bytes`` into consecutive chunks of at most that length."""
        chunk_counts = -(-(self.ends - self.starts) // max_bytes)
        if chunk_counts.max(initial=1) == 1:
            return self
        starts = np.repeat(
            self.starts, chunk_counts
        ) + max_bytes * ragged.concat_ranges(0, chunk_counts)
        ends = np.minimum(starts + max_bytes, np.repeat(self.ends, chunk_counts))
        return replace(
            self,
            starts=starts,
            ends=ends,
            bounds=ragged.lengths_to_bounds(chunk_counts)[self.bounds],
        )

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def column(self) -> pa.Array:
        """Return all words as one binary Arrow column."""
        offsets = ragged.lengths_to_bounds(self.ends - self.starts)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.data.translate(None, self.separators)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)


class WordCache:
    """Caches the results of an expensive per-word function in approximately ``capacity`` bytes.

    Words are looked up by hash and then checked for equality. Frequent words tend to appear early, so a full cache
    evicts its newer half.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)
        self._index = np.zeros(0, np.uint64)

    def look_up(self, words: Words) -> tuple[pa.Array, np.ndarray]:
        """Return the values for the distinct words, and each input word's index into those values."""
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes + self._index.nbytes
            > self._capacity
        ):
            num_retained = len(self._words) // 2
            self._words, self._values = (
                self._words[:num_retained],
                self._values[:num_retained],
            )
            self._index = self._index[self._index & _ENTRY_MASK < num_retained]
        encoded = words.column().dictionary_encode()
        entry_ids = self._entries(encoded.dictionary.cast(pa.binary()))
        pa.default_memory_pool().release_unused()
        return self._values.take(entry_ids), encoded.indices.to_numpy()

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's entry ID, inserting words that are not cached yet.

        Each key in the sorted index packs the high bits of a word's hash with its entry ID in the low bits.
        """
        lengths = pc.binary_length(distinct_words).to_numpy().astype(np.int64)
        data = distinct_words.buffers()[2].to_pybytes() + bytes(8)
        hashes = (
            hash_spans(data, ragged.lengths_to_bounds(lengths)[:-1], lengths)
            & ~_ENTRY_MASK
        )
        entry_ids = np.zeros(len(distinct_words), np.uint64)
        is_new = np.ones(len(distinct_words), bool)
        if len(self._index):
            order = np.argsort(hashes)
            entry_ids[order] = (
                self._index.take(
                    np.searchsorted(self._index, hashes[order]), mode="clip"
                )
                & _ENTRY_MASK
            )
            is_new = pc.not_equal(self._words.take(entry_ids), distinct_words).to_numpy(
                zero_copy_only=False
            )
        new_words = distinct_words.filter(is_new)
        entry_ids[is_new] = len(self._words) + np.arange(len(new_words))
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        keys = np.sort(hashes[is_new] | entry_ids[is_new])
        self._index = np.insert(self._index, np.searchsorted(self._index, keys), keys)
        return entry_ids
