"""A byte-pair encoding (BPE) tokenizer compiled into a deterministic finite-state transducer that counts tokens.

A state is the *pending* text: the characters read since the last final token boundary, meaning one that no later input
can change. A transition consumes one character and outputs the number of tokens that this character finalizes. Pending
texts are short, so the state space is finite, but it is too large to enumerate up front. Transitions are compiled
lazily from the merge rules and cached in a fixed-size hash table.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from kithgraph.llm.kernels import ragged

START = 0
END_OF_TEXT = 0

_SPACE_MARK = "▁"
# Symbols 1 to 4 represent an out-of-vocabulary character that falls back to that many byte tokens.
_FIRST_LETTER = 5
_UTF8_LIMITS = (0x80, 0x800, 0x10000, 0x110000)
_TABLE_BITS = 22
_MAX_STATES = 500_000
_SPREAD = np.int64(0x2545F4914F6CDD1D)
_FEW_LANES = 16


class Transducer:
    """Transducer for a ``{piece: score}`` vocabulary. The highest-scoring pair merges first, leftmost on ties."""

    def __init__(self, scores: dict[str, float], table_bits: int = _TABLE_BITS):
        self._scores = scores
        self._table_bits = table_bits
        self._prefixes = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._letters = [""] * _FIRST_LETTER + sorted(
            piece for piece in scores if len(piece) == 1
        )
        self._symbols = np.repeat(
            np.arange(1, _FIRST_LETTER, dtype=np.uint16), np.diff((0, *_UTF8_LIMITS))
        )
        self._symbols[list(map(ord, self._letters[_FIRST_LETTER:]))] = range(
            _FIRST_LETTER, len(self._letters)
        )
        self._symbols[ord(" ")] = self._symbols[ord(_SPACE_MARK)]
        bigrams = {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
        self._joinable = np.sort(self._as_symbols("".join(bigrams)).view(np.uint32))
        self._boundaries = lru_cache(1 << 16)(self._merge)
        self._forget()

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as one symbol stream, each with a leading space and an end symbol; also return their sizes."""
        if len(self._pending) > _MAX_STATES:
            self._forget()
        padded = [f" {text} " if text else " " for text in texts]
        sizes = np.array([len(text) for text in padded])
        symbols = self._as_symbols("".join(padded))
        symbols[np.cumsum(sizes) - 1] = END_OF_TEXT
        return symbols, sizes

    def resets(self, prev_symbols: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Flag adjacent symbol pairs that no piece spans. The state after such a pair is independent of prior state."""
        bigrams = np.stack([prev_symbols, symbols], axis=1).view(np.uint32)[:, 0]
        return (
            np.append(self._joinable, 1)[np.searchsorted(self._joinable, bigrams)]
            != bigrams
        )

    def run(
        self,
        symbols: np.ndarray,
        states: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple:
        """Run lane ``i`` from ``states[i]`` over ``symbols[starts[i]:ends[i]]``; return end states and token counts."""
        order = np.argsort(starts - ends, kind="stable")
        states, starts, lengths = states[order], starts[order], (ends - starts)[order]
        counts = np.zeros(len(order), np.int64)
        vector_steps = lengths[_FEW_LANES] if len(order) > _FEW_LANES else 0
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(vector_steps)).tolist()
        ):
            transitions = self._step(
                states[:num_active] << 16 | symbols[starts[:num_active] + step]
            )
            states[:num_active] = transitions >> 16
            counts[:num_active] += transitions & 0xFFFF
        for lane in np.flatnonzero(lengths > vector_steps):
            state, count = int(states[lane]), 0
            for symbol in memoryview(
                symbols[starts[lane] + vector_steps : starts[lane] + lengths[lane]]
            ):
                transition = self._recent(state << 16 | symbol)
                state = transition >> 16
                count = count + (transition & 0xFFFF)
            states[lane], counts[lane] = state, counts[lane] + count
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def _as_symbols(self, text: str) -> np.ndarray:
        return self._symbols[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def _forget(self) -> None:
        self._pending, self._states = [""], {"": START}
        self._keys, self._moves = np.full(1 << self._table_bits, -1), np.zeros(
            1 << self._table_bits, np.int64
        )
        self._filled, self._recent = 0, lru_cache(1 << 12)(self._compile)

    def _step(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions keyed by ``state << 16 | symbol`` with linear probing, compiling any cache misses."""
        if len(keys) > len(self._keys) // 4:
            return np.concatenate(
                [self._step(half) for half in np.array_split(keys, 2)]
            )
        if self._filled > len(self._keys) // 2:
            self._keys[:], self._filled = -1, 0
        mask = len(self._keys) - 1
        slots = keys * _SPREAD >> 64 - self._table_bits & mask
        unresolved = np.flatnonzero(self._keys[slots] != keys)
        while len(unresolved):
            misses = unresolved[self._keys[slots[unresolved]] < 0]
            new_keys_by_slot = dict(zip(slots[misses].tolist(), keys[misses].tolist()))
            self._keys[list(new_keys_by_slot)] = list(new_keys_by_slot.values())
            self._moves[list(new_keys_by_slot)] = list(
                map(self._compile, new_keys_by_slot.values())
            )
            self._filled += len(new_keys_by_slot)
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = slots[unresolved] + 1 & mask
        return self._moves[slots]

    def _compile(self, key: int) -> int:
        """Compute a transition, packed as ``next state << 16 | tokens emitted``.

        Merges never cross a final boundary, so the tokens before one match those of the text truncated there. A token
        that extends past the input read so far must start where the remaining text is a prefix of some piece. A
        boundary is final if it appears for every such start position and for the current text as a whole.
        """
        pending = self._pending[key >> 16]
        symbol = key & 0xFFFF
        if symbol < _FIRST_LETTER:
            return START << 16 | self._boundaries(pending).bit_count() - 1 + symbol
        text = pending + self._letters[symbol]
        final_boundaries = -1
        for start in range(len(text) + 1):
            if final_boundaries != 1 and (
                start == len(text) or text[start:] in self._prefixes
            ):
                final_boundaries &= self._boundaries(text[:start])
        next_pending = text[final_boundaries.bit_length() - 1 :]
        if (state := self._states.setdefault(next_pending, len(self._pending))) == len(
            self._pending
        ):
            self._pending.append(next_pending)
        return state << 16 | final_boundaries.bit_count() - 1

    def _merge(self, text: str) -> int:
        """Apply the BPE merges to a pending text and return its token boundaries, including both ends, as a bitset."""
        tokens = list(text)
        get_score = self._scores.get
        neg_inf = -np.inf
        scores = [
            get_score(left + right, neg_inf) for left, right in zip(tokens, tokens[1:])
        ]
        while scores and (best_score := max(scores)) > neg_inf:
            index = scores.index(best_score)
            tokens[index] += tokens.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(
                    tokens[index - 1] + tokens[index], neg_inf
                )
            if index < len(scores):
                scores[index] = get_score(tokens[index] + tokens[index + 1], neg_inf)
        boundaries = 1
        for token in reversed(tokens):
            boundaries = boundaries << len(token) | 1
        return boundaries


class StateMaps(NamedTuple):
    """Per-chunk transition functions, mapping any entry state to an exit state and a token count.

    Up to its first reset, a chunk's output depends on the entry state, so this *head* is stored as the symbol range
    ``head_starts:head_ends``. The remainder is independent of the entry state: it emits ``counts`` more tokens and ends
    in state ``exits``. If a chunk has no reset, its head covers the whole chunk and its exit state is -1.
    """

    head_starts: np.ndarray
    head_ends: np.ndarray
    counts: np.ndarray
    exits: np.ndarray

    def at(self, chunks: slice) -> "StateMaps":
        """Return the state maps for a slice of the chunks."""
        return StateMaps(*(field[chunks] for field in self))


def count_tokens(
    transducer: Transducer, texts: list[str | None], chunk_chars: int
) -> np.ndarray:
    """Count each text's tokens by building all chunks' state maps at once and composing them with a prefix scan."""
    symbols, sizes = transducer.read(texts)
    bounds = ragged.lengths_to_bounds(sizes)
    chunk_counts = -(-sizes // chunk_chars)
    starts = np.repeat(bounds[:-1], chunk_counts) + chunk_chars * ragged.concat_ranges(
        0, chunk_counts
    )
    maps = _map_chunks(transducer, symbols, starts, np.append(starts[1:], len(symbols)))
    seeded_maps = StateMaps(
        *(
            np.insert(field, 0, initial)
            for field, initial in zip(maps, (0, 0, 0, START))
        )
    )
    return np.diff(
        _scan(transducer, symbols, seeded_maps).counts[
            ragged.lengths_to_bounds(chunk_counts)
        ]
    )


def _map_chunks(
    transducer: Transducer, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> StateMaps:
    reset_positions = starts.copy()
    active = np.arange(len(starts))
    while len(active):
        active = active[
            ~transducer.resets(
                symbols[reset_positions[active] - 1], symbols[reset_positions[active]]
            )
        ]
        reset_positions[active] += 1
        active = active[reset_positions[active] < ends[active]]
    head_ends = np.minimum(reset_positions + 1, ends)
    reset_states, _ = transducer.run(
        symbols, np.full(len(starts), START), reset_positions, head_ends
    )
    exit_states, counts = transducer.run(symbols, reset_states, head_ends, ends)
    return StateMaps(
        starts, head_ends, counts, np.where(reset_positions < ends, exit_states, -1)
    )


def _compose(
    transducer: Transducer, symbols: np.ndarray, first: StateMaps, second: StateMaps
) -> StateMaps:
    """Compose the state maps of each pair of adjacent chunks. The operation is associative."""
    first_has_reset = first.exits >= 0
    head_ends = np.where(first_has_reset, second.head_ends, second.head_starts)
    head_states, head_counts = transducer.run(
        symbols, first.exits, second.head_starts, head_ends
    )
    return StateMaps(
        first.head_starts,
        np.where(first_has_reset, first.head_ends, second.head_ends),
        first.counts + head_counts + second.counts,
        np.where(second.exits >= 0, second.exits, head_states),
    )


def _scan(transducer: Transducer, symbols: np.ndarray, maps: StateMaps) -> StateMaps:
    """Compute the inclusive prefix scan of the state maps in linear work and logarithmic depth."""
    num_chunks = len(maps.exits)
    if num_chunks < 2:
        return maps
    pairs = _compose(
        transducer,
        symbols,
        maps.at(slice(0, num_chunks - 1, 2)),
        maps.at(slice(1, num_chunks, 2)),
    )
    odd = _scan(transducer, symbols, pairs)
    even = _compose(
        transducer,
        symbols,
        odd.at(slice((num_chunks - 1) // 2)),
        maps.at(slice(2, num_chunks, 2)),
    )
    scanned = StateMaps(*(field.copy() for field in maps))
    for field, odd_values, even_values in zip(scanned, odd, even):
        field[1::2], field[2::2] = odd_values, even_values
    return scanned
