"""NumPy helpers for processing a block of rows within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.functions.numbers import COMPARISON_SCALE

VECTORS_PER_BATCH = 128

# A dense multiply-add is about this many times cheaper than a sparse scatter-add.
_DENSE_SPEEDUP = 400
_DENSE_COLUMNS = 1024
_SCATTERED_PRODUCTS = 100_000


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column, returning the row index and value of each element."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    return (
        np.repeat(np.arange(len(lengths)), lengths),
        pc.list_flatten(column).to_numpy(),
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    values = pc.list_flatten(column).to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(column), len(values) // len(column))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_slices(length: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` that cover ``length`` items."""
    size = max(1, size)
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Search an ascending array, returning the indices of the matches in ``targets`` and in ``sorted_values``."""
    positions = np.searchsorted(sorted_values, targets)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched = in_bounds[sorted_values[positions[in_bounds]] == targets[in_bounds]]
    return matched, positions[matched]


def dictionary_encode_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending distinct values and each input's index into them. Only the distinct values are sorted."""
    encoded = pa.array(values).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse.take(encoded.indices.to_numpy())


def expand_spans(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, count) spans, returning the span number and index of each element they cover."""
    span_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        span_ids,
        np.arange(len(span_ids)) + (starts - np.cumsum(counts) + counts)[span_ids],
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow; zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0.0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1.0)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1.0)


def tie_lower_bound(scores: np.ndarray) -> np.ndarray:
    """For each score, return a strict lower bound on the values that equal or exceed it after quantization."""
    return np.nextafter(scores - 1 / COMPARISON_SCALE, -np.inf)


def top_k_entries(
    scores: np.ndarray, k: int, above: float = -np.inf
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and rank of each row's top ``k`` scores over ``above``; ties go to the lower column."""
    thresholds = np.full(len(scores), above)
    if scores.shape[1] > k:
        kth_scores = np.partition(scores, -k, axis=1)[:, -k]
        thresholds = np.maximum(thresholds, tie_lower_bound(kth_scores))
    rows, columns = np.divmod(
        np.flatnonzero(scores > thresholds[:, None]), max(1, scores.shape[1])
    )
    columns = columns[
        np.lexsort((-np.rint(scores[rows, columns] * COMPARISON_SCALE), rows))
    ]
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    is_top_k = ranks <= k
    return rows[is_top_k], columns[is_top_k], ranks[is_top_k].astype(np.int32)


class TopKAccumulator:
    """Track the running top ``k`` scores for each row; ties go to the lower id.

    Only scores above their row's threshold in ``floors`` can enter the top ``k``, so callers can skip the rest.
    """

    def __init__(self, floors: np.ndarray, k: int):
        self.floors, self.k = floors, k
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._unranked = 0
        self._last_scores = np.full(len(floors), np.nan)
        self._last_ids = np.zeros(len(floors), np.int64)

    def is_crowded(self, candidate_mask: np.ndarray) -> bool:
        """Return whether a chunk has enough candidates to justify raising the thresholds with :meth:`lift` first."""
        return np.count_nonzero(candidate_mask) > 4 * self.k * len(candidate_mask)

    def lift(self, rows: slice | np.ndarray, kth_scores: np.ndarray) -> None:
        """Raise the thresholds of rows known to have ``k`` scores of at least ``kth_scores``."""
        self.floors[rows] = np.fmax(self.floors[rows], tie_lower_bound(kth_scores))

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add (row, id, score) entries, dropping those that cannot enter the top ``k``."""
        loses_tie = (np.rint(scores * COMPARISON_SCALE) == self._last_scores[rows]) & (
            ids > self._last_ids[rows]
        )
        candidates = np.flatnonzero((scores > self.floors[rows]) & ~loses_tie)
        self._found.append((rows[candidates], ids[candidates], scores[candidates]))
        self._unranked += len(candidates)
        if self._unranked > 2 * self.k * len(self.floors):
            self.ranked()

    def ranked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, id, score and rank of each row's top ``k`` entries, and discard the rest."""
        rows, ids, scores = map(np.concatenate, zip(*self._found))
        quantized = np.rint(scores * COMPARISON_SCALE)
        order = _top_k_candidates(rows, quantized, self.k)
        order = _break_ties(order, rows[order], quantized[order], ids[order])
        counts = np.bincount(rows[order])
        ranks = np.arange(1, len(order) + 1) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        top_k = order[ranks <= self.k]
        kth = order[ranks == self.k]
        self.lift(rows[kth], scores[kth])
        self._last_scores[rows[kth]], self._last_ids[rows[kth]] = (
            quantized[kth],
            ids[kth],
        )
        self._found, self._unranked = [(rows[top_k], ids[top_k], scores[top_k])], 0
        return *self._found[0], ranks[ranks <= self.k].astype(np.int32)


def _approximate_sort_keys(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Pack each entry into an integer key that sorts by row, then by descending score at float32 precision."""
    with np.errstate(over="ignore"):
        bits = (0.0 - scores).astype(np.float32).view(np.int32)
    return (rows << 32) + (bits ^ ((bits >> 31) & 0x7FFFFFFF))


def _top_k_candidates(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` entries by approximate sort key, including ties, in key order."""
    keys = _approximate_sort_keys(rows, scores)
    counts = np.bincount(rows)
    kth_keys = np.sort(keys)[np.cumsum(counts) - counts + np.minimum(counts, k) - 1]
    candidates = np.flatnonzero(keys <= kth_keys[rows])
    return candidates[np.argsort(keys[candidates])]


def _break_ties(
    order: np.ndarray, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Re-sort entries with equal approximate keys by exact score and id; sorting all entries that way is slow."""
    keys = _approximate_sort_keys(rows, scores)
    tied = np.zeros(len(order), bool)
    tied[1:] = keys[1:] == keys[:-1]
    tied[:-1] |= tied[1:]
    order[tied] = order[tied][np.lexsort((ids[tied], -scores[tied], rows[tied]))]
    return order


class SparseEntries(NamedTuple):
    """Entries of selected sparse vectors. ``columns`` index into ``features``, their sorted distinct features."""

    owners: np.ndarray
    places: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    features: np.ndarray


class SparseRows(NamedTuple):
    """Sparse vectors in compressed sparse row (CSR) layout, for lookup by id. ``codes`` index into ``features``."""

    ids: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> SparseRows:
        """Build from a table with ``id``, ``features`` and ``weights`` columns."""
        vectors = vectors.sort_by("id")
        rows, flat_features = flatten_list_column(vectors["features"])
        features, codes = np.unique(flat_features, return_inverse=True)
        starts = np.searchsorted(rows, np.arange(vectors.num_rows + 1))
        return cls(
            vectors["id"].to_numpy(),
            starts,
            codes,
            pc.list_flatten(vectors["weights"]).to_numpy(),
            features,
        )

    def entries_of(self, ids: np.ndarray) -> SparseEntries:
        """Return all entries of the given vectors, skipping unknown ids. ``owners`` index into the ``ids`` argument."""
        matched, rows = find_in_sorted(self.ids, ids)
        span_ids, entry_idx = expand_spans(
            self.starts[rows], self.starts[rows + 1] - self.starts[rows]
        )
        codes = self.codes[entry_idx]
        feature_mask = np.zeros(len(self.features), bool)
        feature_mask[codes] = True
        columns = (np.cumsum(feature_mask) - 1)[codes]
        return SparseEntries(
            matched[span_ids],
            entry_idx,
            columns,
            self.weights[entry_idx],
            self.features[feature_mask],
        )


class SparseBlock(NamedTuple):
    """Sparse vectors in coordinate (COO) layout, with rows ordered by id and entries sorted by feature."""

    ids: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table | pa.RecordBatch) -> SparseBlock:
        """Build from a table or batch with ``id``, ``features`` and ``weights`` columns."""
        vectors = vectors.sort_by("id")
        rows, features = flatten_list_column(vectors["features"])
        order = np.argsort(features)
        weights = pc.list_flatten(vectors["weights"]).to_numpy()
        return cls(
            vectors["id"].to_numpy(), rows[order], features[order], weights[order]
        )

    def lengths(self) -> np.ndarray:
        """Return the L2 norm of each vector."""
        return np.sqrt(np.bincount(self.rows, self.weights**2, len(self.ids)))

    def dot(self, other: SparseBlock) -> np.ndarray:
        """Compute pairwise dot products with another block.

        Features shared by many vectors, such as popular movies, use dense matrix multiplication, whose
        cost is fixed by the block sizes. Only rare features are matched entry by entry.
        """
        shared = np.intersect1d(
            self._distinct_features(), other._distinct_features(), assume_unique=True
        )
        pair_counts = self._spans(shared)[1] * other._spans(shared)[1]
        dots = np.zeros((len(self.ids), len(other.ids)))
        is_common = pair_counts * _DENSE_SPEEDUP > dots.size
        common = shared[is_common]
        rare = shared[~is_common]
        for chunk in iter_slices(len(common), _DENSE_COLUMNS):
            dots += self._dense(common[chunk]).T @ other._dense(common[chunk])
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(pair_counts[~is_common]) // _SCATTERED_PRODUCTS)
            )
            + 1
        )
        for features in np.split(rare, split_points):
            left_entries = self._entries(features)[1]
            left_idx, right_entries = other._entries(self.features[left_entries])
            flat_idx = (self.rows[left_entries] * len(other.ids))[
                left_idx
            ] + other.rows[right_entries]
            np.add.at(
                dots.ravel(),
                flat_idx,
                self.weights[left_entries][left_idx] * other.weights[right_entries],
            )
        return dots

    def _distinct_features(self) -> np.ndarray:
        return np.append(
            self.features[:1],
            self.features[1:][self.features[1:] != self.features[:-1]],
        )

    def _spans(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self.features, features)
        return starts, np.searchsorted(self.features, features, side="right") - starts

    def _entries(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry of the given features, return its feature's index in the argument and its own index."""
        return expand_spans(*self._spans(features))

    def _dense(self, features: np.ndarray) -> np.ndarray:
        feature_idx, entry_idx = self._entries(features)
        dense = np.zeros((len(features), len(self.ids)))
        dense[feature_idx, self.rows[entry_idx]] = self.weights[entry_idx]
        return dense
