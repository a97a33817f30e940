"""Subword segmentation lattices and the forward-backward algorithm over them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from kithgraph.llm.kernels import ragged

WINDOW_BYTES = 1024
LATTICE_BYTES = 1 << 17


class Vocabulary:
    """A byte trie of a SentencePiece model's pieces, with the word-start marker replaced by a space.

    Every single byte is also a piece, so any word can be segmented.
    """

    def __init__(self, model: bytes):
        encoded = (
            piece.replace("▁", " ").encode() for piece in load_normal_pieces(model)
        )
        self.pieces = sorted(
            {text for text in encoded if b" " not in text[1:]}
            | {bytes([code]) for code in range(256)}
        )
        prefixes = {
            piece[:length] for piece in self.pieces for length in range(len(piece))
        }
        nodes = {
            text: node
            for node, text in enumerate(
                [*self.pieces, *sorted(prefixes.difference(self.pieces))]
            )
        }
        edges = sorted(
            (nodes[text[:-1]] << 8 | text[-1], node)
            for text, node in nodes.items()
            if text
        )
        self._root, self._reach = nodes[b""], max(map(len, self.pieces))
        self._edges, self._children = np.array([*edges, (2**62, 0)]).T.copy()

    def lattice(self, words: pa.Array) -> "Lattice":
        """Build the lattice of all piece matches in the given words."""
        return self._lattice(
            [b" " + word for word in words.to_pylist()], np.zeros(len(words), bool)
        )

    def log_likelihoods(
        self, words: pa.Array, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Compute each word's log-likelihood under each row of piece log probabilities, in bounded memory.

        Long words are split into windows that overlap by the maximum piece length, with forward sums carried between them.
        """
        prefixed_words = [b" " + word for word in words.to_pylist()]
        overlap = self._reach
        window_counts = np.array(
            [-(-len(word) // WINDOW_BYTES) for word in prefixed_words], np.int64
        )
        starts = WINDOW_BYTES * ragged.concat_ranges(0, window_counts)
        word_offsets = zip(
            ragged.parent_indices(window_counts).tolist(), starts.tolist()
        )
        windows = [
            prefixed_words[word][max(start - overlap, 0) : start + WINDOW_BYTES]
            for word, start in word_offsets
        ]
        chunk_starts = np.flatnonzero(
            ragged.mark_run_starts(np.cumsum([*map(len, windows)]) // LATTICE_BYTES)
        ).tolist()
        scores = np.zeros((len(windows), len(log_probabilities)))
        tails = np.zeros((len(log_probabilities), overlap + 1))
        for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
            lattice = self._lattice(windows[chunk], starts[chunk] > 0)
            for model, row in enumerate(log_probabilities):
                scores[chunk, model], tails[model] = lattice.continued(
                    row, tails[model]
                )
        return ragged.segment_sums(scores, ragged.lengths_to_bounds(window_counts))

    def _lattice(self, windows: list[bytes], has_overlap: np.ndarray) -> "Lattice":
        """Traverse the trie from all positions at once. Pieces that end inside an overlap belong to the previous window."""
        data = np.frombuffer(b"".join([*windows, b" "]), np.uint8)
        sizes = np.array([len(window) for window in windows], np.int64)
        bounds = ragged.lengths_to_bounds(sizes)
        byte_to_word = ragged.parent_indices(sizes)
        starts = np.arange(bounds[-1])
        nodes = self._root
        arcs = []
        while len(starts):
            edge_keys = nodes << 8 | data[starts + len(arcs)].astype(np.int64)
            edges = np.searchsorted(self._edges, edge_keys)
            matched = self._edges[edges] == edge_keys
            starts = starts[matched]
            nodes = self._children[edges[matched]]
            is_piece = nodes < len(self.pieces)
            arcs.append(
                (
                    starts[is_piece],
                    np.full(is_piece.sum(), len(arcs) + 1),
                    nodes[is_piece],
                )
            )
        starts, lengths, pieces = (np.concatenate(parts) for parts in zip(*arcs))
        end_offsets = starts + lengths - bounds[byte_to_word[starts]]
        order = np.argsort(
            end_offsets.astype(np.min_scalar_type(sizes.max())), kind="stable"
        )
        order = order[
            (end_offsets > self._reach * has_overlap[byte_to_word[starts]])[order]
        ]
        starts, lengths, word_ids = (
            starts[order],
            lengths[order],
            byte_to_word[starts[order]],
        )
        wave_starts = np.flatnonzero(
            ragged.mark_run_starts(end_offsets[order]) | ragged.mark_run_starts(lengths)
        ).tolist()
        waves = [
            slice(first, end)
            for first, end in zip(wave_starts, [*wave_starts[1:], None])
        ]
        points = bounds + np.arange(len(bounds))
        overlaps = points[:-1][has_overlap, None] + np.arange(self._reach + 1)
        return Lattice(
            starts + word_ids,
            starts + lengths + word_ids,
            pieces[order],
            word_ids,
            waves,
            points,
            overlaps,
        )


def load_normal_pieces(model: bytes) -> dict[str, float]:
    """Map the pieces of a SentencePiece model to their scores, excluding control, unknown, byte and unused pieces."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = (
        piece
        for piece in range(processor.get_piece_size())
        if not any(check(piece) for check in special_checks)
    )
    return {processor.id_to_piece(piece): processor.get_score(piece) for piece in ids}


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice with arcs between the split points of words. Word ``w`` spans ``points[w]:points[w + 1]``.

    Arcs are grouped into topologically ordered ``waves``. No two arcs in a wave share a source or a target, and a wave
    depends only on earlier ones, so each is a single vectorized operation over all words. For a window that continues a
    longer word, a row of ``overlaps`` lists its first points, which correspond to the last points of the previous window.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    words: np.ndarray
    waves: list[slice]
    points: np.ndarray
    overlaps: np.ndarray

    def continued(
        self, log_probabilities: np.ndarray, tail: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's contribution to its word's marginal log probability, and the trailing forward sums.

        ``tail`` holds the trailing forward sums of the previous lattice. The forward pass runs on all windows at once,
        then repeats from each predecessor's sums until they converge. The effect of a window's initial values decays
        quickly, so two passes are usually enough.
        """
        weights = log_probabilities[self.pieces]
        carried = np.zeros(self.overlaps.shape)
        while True:
            sums = np.concatenate([tail, self._forward(weights, carried)])
            previous = carried
            carried = sums[self.overlaps] - sums[self.overlaps[:, -1:]]
            if np.allclose(previous, carried, rtol=0, atol=1e-9):
                return sums[len(tail) + self.points[1:] - 1], sums[-len(tail) :]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece, weighting each word's segmentations by their posterior probability."""
        weights = log_probabilities[self.pieces]
        forward = self._forward(weights)
        backward_init = self._starting_at(self.points[1:] - 1)
        backward = self._sweep(
            weights, backward_init, self.targets, self.sources, self.waves[::-1]
        )
        log_marginals = forward[self.points[1:] - 1]
        posteriors = np.exp(
            forward[self.sources]
            + weights
            + backward[self.targets]
            - log_marginals[self.words]
        )
        return np.bincount(
            self.pieces, posteriors * word_counts[self.words], len(log_probabilities)
        )

    def _forward(
        self, weights: np.ndarray, carried: np.ndarray | float = 0.0
    ) -> np.ndarray:
        sums = self._starting_at(self.points[:-1])
        sums[self.overlaps] = carried
        return self._sweep(weights, sums, self.sources, self.targets, self.waves)

    def _starting_at(self, start_points: np.ndarray) -> np.ndarray:
        sums = np.full(self.points[-1], -np.inf)
        sums[start_points] = 0
        return sums

    def _sweep(
        self,
        weights: np.ndarray,
        sums: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        waves: list[slice],
    ) -> np.ndarray:
        for wave in waves:
            sums[targets[wave]] = np.logaddexp(
                sums[targets[wave]], sums[sources[wave]] + weights[wave]
            )
        return sums
