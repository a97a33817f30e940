"""MaxScore top-k search over integer vectors. Each dimension is a term, and its nonzero rows are its postings."""

import numpy as np

from kithgraph.llm.kernels import ragged

_FIRST_WINDOW, _LARGEST_WINDOW = 128, 2048
_QUERY_BATCH_SIZE = 128
_MAX_EXACT_FLOAT_INT = 2**53
# A term that occurs in more than 1/N of the rows is read as a dense column instead of a posting list.
_DENSE_THRESHOLD_DIVISOR = 8

_as_integers = np.frompyfunc(
    lambda value: value if value == -np.inf else int(value), 1, 1
)


class TopKAccumulator:
    """Tracks the top ``k`` vectors per query among those added so far, breaking ties by smaller id.

    Scores are exact: floats are used while every sum is exactly representable, and Python integers from then on.
    ``postings_read`` counts the multiplications of a query weight by a posting.
    """

    def __init__(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int, skip_own: bool
    ):
        self._queries = queries.astype(np.float64)
        self._query_ids = query_ids
        self._k = k
        self._skip_own = skip_own
        self._reach = queries.shape[1] * int(abs(queries).max(initial=0))
        self._scores = np.zeros((len(queries), 0))
        self._ids = np.zeros((len(queries), 0), np.int64)
        self._window = _FIRST_WINDOW
        self.postings_read = 0

    def add(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Search a batch of vectors, in windows that grow as the score thresholds stabilize."""
        if (
            self._queries.dtype != object
            and self._reach * int(abs(vectors).max(initial=0)) >= _MAX_EXACT_FLOAT_INT
        ):
            self._queries, self._scores = _as_integers(self._queries), _as_integers(
                self._scores
            )
        pad_width = ((0, 0), (0, min(self._k - self._ids.shape[1], len(ids))))
        self._scores, self._ids = np.pad(
            self._scores, pad_width, constant_values=-np.inf
        ), np.pad(self._ids, pad_width)
        remaining = np.argsort(ids, kind="stable")
        while len(remaining):
            rows = remaining[: self._window]
            remaining = remaining[self._window :]
            window = Window(
                _as_integers(vectors[rows])
                if self._queries.dtype == object
                else vectors[rows] * 1.0
            )
            for start in range(0, len(self._queries), _QUERY_BATCH_SIZE):
                self._search(slice(start, start + _QUERY_BATCH_SIZE), window, ids[rows])
            self.postings_read += window.postings_read
            self._window = min(2 * self._window, _LARGEST_WINDOW)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(query index, id, inner product)`` arrays, in descending score order within each query."""
        query_idx, ranks = np.nonzero(self._scores > -np.inf)
        return query_idx, self._ids[query_idx, ranks], self._scores[query_idx, ranks]

    def _search(self, batch: slice, window: "Window", ids: np.ndarray) -> None:
        """Update the top k of a query batch. A vector must exceed the k-th score, or tie it with a smaller id."""
        kth_scores = self._scores[batch, -1]
        kth_ids = self._ids[batch, -1]
        query_idx, rows, scores = window.competitive(
            self._queries[batch], kth_scores - (ids[0] < kth_ids)
        )
        qualifies = (scores > kth_scores[query_idx]) | (ids[rows] < kth_ids[query_idx])
        if self._skip_own:
            qualifies &= self._query_ids[batch][query_idx] != ids[rows]
        num_queries, k = self._scores[batch].shape
        query_idx = np.concatenate(
            [np.repeat(np.arange(num_queries), k), query_idx[qualifies]]
        )
        scores = np.concatenate([self._scores[batch].ravel(), scores[qualifies]])
        candidate_ids = np.concatenate([self._ids[batch].ravel(), ids[rows[qualifies]]])
        order = np.argsort(candidate_ids)
        for key in (-scores, query_idx):
            order = order[np.argsort(key[order], kind="stable")]
        top_k = order[
            np.searchsorted(query_idx[order], np.arange(num_queries))[:, None]
            + np.arange(k)
        ]
        self._scores[batch], self._ids[batch] = scores[top_k], candidate_ids[top_k]


class Window:
    """An inverted index over a window of vectors, with the minimum and maximum weight of each term."""

    def __init__(self, vectors: np.ndarray):
        self._columns = columns = np.ascontiguousarray(vectors.T)
        self._highest = columns.max(axis=1)
        self._lowest = columns.min(axis=1)
        lengths = np.count_nonzero(columns, axis=1)
        self._dense = lengths > len(vectors) // _DENSE_THRESHOLD_DIVISOR
        self._rows = np.nonzero(columns[~self._dense])[1]
        self._bounds = ragged.lengths_to_bounds(lengths * ~self._dense)
        self.postings_read = 0

    def competitive(self, queries: np.ndarray, thresholds: np.ndarray) -> tuple:
        """Return ``(query index, row, score)`` for all rows that score above the query's threshold.

        A query's terms are sorted by their score upper bound. The longest prefix whose summed bounds cannot exceed the
        threshold is non-essential. Essential postings are traversed in full. Non-essential terms are probed in
        descending order of bound, and only for the rows that can still exceed the threshold.
        """
        upper_bounds = np.maximum(
            np.maximum(queries * self._highest, queries * self._lowest), 0
        )
        term_order = np.argsort(np.where(queries != 0, upper_bounds, -1), axis=1)
        cumulative_bounds = np.cumsum(
            np.insert(
                np.take_along_axis(upper_bounds, term_order, axis=1), 0, 0, axis=1
            ),
            axis=1,
        )
        num_zero_terms = (queries == 0).sum(axis=1)
        num_unprobed = np.maximum(
            (cumulative_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1),
            num_zero_terms,
        )
        cutoffs = thresholds[:, None] - cumulative_bounds
        all_queries = np.arange(len(queries))

        partial_scores = self._traversed(
            np.where(
                np.argsort(term_order, axis=1) >= num_unprobed[:, None], queries, 0
            )
        )
        query_idx, rows = np.nonzero(
            partial_scores > cutoffs[all_queries, num_unprobed][:, None]
        )
        scores = partial_scores[query_idx, rows]
        finished = []
        while (needs_probe := (num_unprobed > num_zero_terms)[query_idx]).any():
            if not needs_probe.all():
                finished.append(
                    (query_idx[~needs_probe], rows[~needs_probe], scores[~needs_probe])
                )
                query_idx = query_idx[needs_probe]
                rows = rows[needs_probe]
                scores = scores[needs_probe]
            num_unprobed = np.maximum(num_unprobed - 1, 0)
            terms = term_order[all_queries, num_unprobed]
            scores = (
                scores
                + queries[all_queries, terms][query_idx]
                * self._columns.ravel()[
                    (terms * partial_scores.shape[1])[query_idx] + rows
                ]
            )
            self.postings_read += len(rows)
            candidates = np.flatnonzero(
                scores > cutoffs[all_queries, num_unprobed][query_idx]
            )
            query_idx = query_idx[candidates]
            rows = rows[candidates]
            scores = scores[candidates]
        return tuple(map(np.concatenate, zip(*finished, (query_idx, rows, scores))))

    def _traversed(self, weights: np.ndarray) -> np.ndarray:
        """Return partial scores over the terms with nonzero weight. Dense terms use a single matrix multiplication."""
        has_weight = weights != 0
        dense_mask = self._dense & has_weight.any(axis=0)
        partial_scores = weights[:, dense_mask] @ self._columns[dense_mask]
        query_idx, terms = np.nonzero(has_weight & ~self._dense)
        lengths = np.diff(self._bounds)[terms]
        rows = self._rows[ragged.concat_ranges(self._bounds[terms], lengths)]
        query_idx = np.repeat(query_idx, lengths)
        terms = np.repeat(terms, lengths)
        np.add.at(
            partial_scores.ravel(),
            query_idx * partial_scores.shape[1] + rows,
            weights[query_idx, terms] * self._columns[terms, rows],
        )
        self.postings_read += partial_scores.size * dense_mask.sum() + len(rows)
        return partial_scores
