"""Cheap upper bounds on cosine similarity, used within a task to prune most user pairs before exact scoring.

Both sides are given as *magnitudes*: the absolute values of a user's weights divided by the vector's L2 norm. Every
step rounds up, so a bound is never below the true similarity and no match is lost. Looser bounds affect only speed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tastegrid.operators.blocks import iter_slices

# Prefiltering may round to single precision, so thresholds are relaxed by a relative tolerance of 1e-6.
THRESHOLD_SAFETY_FACTOR = 1 - 1e-6

# The sum of a run of quantized table entries must fit in a uint8.
_MAX_RUN_LENGTH = 8
_MAX_QUANTIZED_VALUE = 255 // _MAX_RUN_LENGTH
_MIN_RUNS = 5
_MAX_NARROW_RUNS = 32

_MAX_POOL_SIZE = 8
_BYTES_AT_ONCE = 2**19
_USER_SAMPLE_SLICE = slice(None, None, 32)

# Per-pair cost of exact scoring, relative to computing one bound: individually, and in bulk across two user blocks.
_SINGLE_COST = 30
_BULK_COST = 2.5


class UserProbes(NamedTuple):
    """Probe-side users, with movies sorted by magnitude and split into runs that each need only one multiplication.

    ``codes`` is indexed by (position in run, user, run) and padded with -1. ``weights`` holds each run's largest
    magnitude times ``scale``, which is small enough that no sum overflows.
    """

    codes: np.ndarray
    weights: np.ndarray
    scale: float

    @classmethod
    def of(cls, codes: np.ndarray, magnitudes: np.ndarray) -> UserProbes:
        """Build probes from matrices of movie codes and magnitudes with one row per user."""
        num_users, width = codes.shape
        run_length = max(1, min(_MAX_RUN_LENGTH, width // _MIN_RUNS))
        order = np.argsort(-magnitudes, axis=1) + width * np.arange(num_users)[:, None]
        codes = np.pad(
            np.where(magnitudes > 0, codes, -1).take(order),
            ((0, 0), (0, -width % run_length)),
            constant_values=-1,
        )
        run_maxima = magnitudes.take(order[:, ::run_length])
        dtype = np.uint16 if run_maxima.shape[1] <= _MAX_NARROW_RUNS else np.uint32
        scale = (np.iinfo(dtype).max // 255 - run_maxima.shape[1]) / max(
            1.0, run_maxima.sum(axis=1).max()
        )
        codes_by_position = np.ascontiguousarray(
            codes.reshape(num_users, -1, run_length).transpose(2, 0, 1)
        )
        return cls(codes_by_position, np.ceil(run_maxima * scale).astype(dtype), scale)

    def sample(self) -> UserProbes:
        """Return a sample of the users for estimating the cost of a pool size."""
        return UserProbes(
            self.codes[:, _USER_SAMPLE_SLICE],
            self.weights[_USER_SAMPLE_SLICE],
            self.scale,
        )

    def ceilings(self, code_to_row: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Return upper bounds on ``scale`` times each user's dot products with the table's columns."""
        rows = code_to_row.take(self.codes)
        run_counts = np.maximum.accumulate(np.count_nonzero(self.weights, axis=1))
        upper_bounds = np.empty((len(run_counts), table.shape[1]), self.weights.dtype)
        for batch in iter_slices(
            len(run_counts), _BYTES_AT_ONCE // (rows[:, 0].size * table.shape[1])
        ):
            active_runs = slice(max(1, run_counts[batch.stop - 1]))
            entries = table.take(rows[:, batch, active_runs], axis=0)
            run_sums = (
                np.add.reduce(entries, axis=0, dtype=np.uint8)
                if len(entries) > 1
                else entries[0]
            )
            np.einsum(
                "ur,urv->uv",
                self.weights[batch, active_runs],
                run_sums.astype(upper_bounds.dtype),
                out=upper_bounds[batch],
            )
        return upper_bounds


class UserPools:
    """A block of users quantized into a uint8 table with one row per movie, reused across batches of probes.

    Users with similar score thresholds are max-pooled into one column, which holds their largest magnitude for each
    movie. The pool size grows while few pairs pass the filter, and shrinks when many do.
    """

    def __init__(
        self,
        code_to_row: np.ndarray,
        codes: np.ndarray,
        magnitudes: np.ndarray,
        thresholds: np.ndarray,
    ):
        self._row_of = code_to_row
        self._order = np.argsort(thresholds, kind="stable")
        magnitudes = magnitudes[self._order]
        nonzero_indices = np.flatnonzero(magnitudes > 0)
        self._scale = (
            _MAX_QUANTIZED_VALUE * THRESHOLD_SAFETY_FACTOR / (magnitudes.max() or 1.0)
        )
        self._entries = np.ceil(magnitudes.take(nonzero_indices) * self._scale).astype(
            np.uint8
        )
        self._rows = code_to_row.take(codes[self._order].take(nonzero_indices))
        self._places = nonzero_indices // magnitudes.shape[1]
        self._tables: dict[int, np.ndarray] = {}
        self._size, self._cost = 1, np.inf

    def hopeful(
        self, probes: UserProbes, probe_thresholds: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...] | None:
        """Return the probe and user indices of candidate pairs that may exceed either side's threshold.

        Return None if scoring all pairs in bulk is cheaper.
        """

        def estimate_cost(pool_size: int) -> float:
            return _cost_per_pair(
                self._passing(
                    probes.sample(),
                    probe_thresholds[_USER_SAMPLE_SLICE],
                    thresholds,
                    pool_size,
                ),
                pool_size,
            )

        if self._cost > _BULK_COST:
            self._size, self._cost = 1, estimate_cost(1)
            if self._cost > _BULK_COST:
                return None
        if self._size > 1 and self._cost * self._size > _BULK_COST:
            self._size //= 2
        elif (
            self._size < _MAX_POOL_SIZE
            and estimate_cost(2 * self._size) < 0.9 * self._cost
        ):
            self._size *= 2
        candidate_mask = self._passing(probes, probe_thresholds, thresholds, self._size)
        self._cost = _cost_per_pair(candidate_mask, self._size)
        if self._cost > 1 + _BULK_COST:
            return None
        probe_indices, pool_indices = np.divmod(
            np.flatnonzero(candidate_mask), candidate_mask.shape[1]
        )
        user_positions = (
            pool_indices[:, None] * self._size + np.arange(self._size)
        ).ravel()
        in_range = user_positions < len(thresholds)
        return (
            np.repeat(probe_indices, self._size)[in_range],
            self._order[user_positions[in_range]],
        )

    def _passing(
        self,
        probes: UserProbes,
        probe_thresholds: np.ndarray,
        thresholds: np.ndarray,
        pool_size: int,
    ) -> np.ndarray:
        upper_bounds = probes.ceilings(self._row_of, self._table(pool_size))
        scale = probes.scale * self._scale * THRESHOLD_SAFETY_FACTOR

        def quantize(values: np.ndarray) -> np.ndarray:
            return np.minimum(values * scale, np.iinfo(upper_bounds.dtype).max).astype(
                upper_bounds.dtype
            )

        candidate_mask = upper_bounds > quantize(
            np.minimum.reduceat(
                thresholds[self._order], np.arange(0, len(thresholds), pool_size)
            )
        )
        probe_cutoffs = quantize(probe_thresholds)
        active_probes = np.flatnonzero(upper_bounds.max(axis=1) > probe_cutoffs)
        candidate_mask[active_probes] |= (
            upper_bounds[active_probes] > probe_cutoffs[active_probes, None]
        )
        return candidate_mask

    def _table(self, pool_size: int) -> np.ndarray:
        if pool_size not in self._tables:
            table = np.zeros(
                (self._row_of.max() + 1, -(-len(self._order) // pool_size)), np.uint8
            )
            np.maximum.at(
                table.ravel(),
                self._rows * table.shape[1] + self._places // pool_size,
                self._entries,
            )
            self._tables[pool_size] = table
        return self._tables[pool_size]


def _cost_per_pair(candidate_mask: np.ndarray, pool_size: int) -> float:
    return (
        1 / pool_size
        + _SINGLE_COST * np.count_nonzero(candidate_mask) / candidate_mask.size
    )
