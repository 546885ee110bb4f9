"""Task-local top-k cosine similarity between two blocks of users.

A block has the columns ``id``, ``features``, ``weights`` and ``reached`` (the k-th best similarity so far, or 0).
It is split into panels of users with similar rating counts. To compare two panels, the more active one is converted
to a dense movie-by-user matrix, and each user of the other takes a weighted sum of the rows for their rated movies.
The cost of a pair is therefore linear in the less active user's rating count, regardless of catalogue size. Once good
matches are known, candidates are pruned with the cheaper upper bounds from ``user_pools``. Only pairs that can still
reach the top k are scored exactly and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.operators.blocks import (
    TopKAccumulator,
    tie_lower_bound,
    expand_spans,
    iter_slices,
)
from tastegrid.operators.user_pools import (
    THRESHOLD_SAFETY_FACTOR,
    UserPools,
    UserProbes,
)

# Use wide panels when the catalogue keeps the dense matrix small. Upper-bound pruning does not pay off for tiny panels.
_NARROW_PANEL_SIZE = 256
_WIDE_PANEL_SIZE = 1024
_MIN_USERS_TO_POOL = 64
_TABLE_BYTES = 2**25
_PANEL_BYTES = 2**18
_PRODUCT_BATCH_SIZE = 2**18
_LOOKUP_BATCH_SIZE = 2**15


def tile_matches(
    left: pa.Table, right: pa.Table, k: int, max_panel_size: int, both_ways: bool
) -> pa.Table:
    """Return each left user's top ``k`` right neighbours that tie with or exceed its ``reached`` similarity.

    Passing the same object twice performs a self-join, which only needs to be computed in one direction.
    """
    rated_ids = [
        pc.unique(pc.list_flatten(side["features"])).cast(pa.int64())
        for side in (left, right)
    ]
    movie_ids = pc.unique(pa.concat_arrays(rated_ids))
    left_block = _Block.of(left, movie_ids, k, max_panel_size, asks=True)
    if right is left:
        for i, panel in enumerate(left_block.panels):
            _compare_panels(left_block, left_block.panels[: i + 1], left_block, panel)
        return left_block.matches()
    right_block = _Block.of(right, movie_ids, k, max_panel_size, asks=both_ways)
    schedule = [
        (panel, block) for block in (left_block, right_block) for panel in block.panels
    ]
    schedule.sort(key=lambda entry: entry[0].codes.shape[1])
    for i, (panel, block) in enumerate(schedule):
        other = right_block if block is left_block else left_block
        _compare_panels(
            other,
            [probe_panel for probe_panel, owner in schedule[:i] if owner is other],
            block,
            panel,
        )
    return pa.concat_tables(
        [left_block.matches(), right_block.matches()]
    ).combine_chunks()


class _Panel(NamedTuple):
    """A batch of ``users``, each with a zero-padded row of movie ``codes`` and doubled ``weights``.

    Doubling preserves cosine similarity and turns half-star ratings into integers that fit in one byte.
    """

    users: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    probes: UserProbes

    @classmethod
    def of(
        cls, users: np.ndarray, sizes: np.ndarray, codes: np.ndarray, values: np.ndarray
    ) -> _Panel:
        mask = np.arange(max(1, sizes.max())) < sizes[:, None]
        padded_codes = np.zeros(mask.shape, np.int32)
        weights = np.zeros(mask.shape)
        padded_codes[mask], weights[mask] = codes, 2 * values.astype(np.float64)
        norms = np.sqrt(np.square(weights).sum(axis=1))
        probes = UserProbes.of(padded_codes, _normalize_abs_weights(weights, norms))
        return cls(
            users, padded_codes, weights.astype(_weight_dtype(values)), norms, probes
        )

    def by_movie(self, num_movies: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a movie-to-row index and the dense movie-by-user matrix. Code -1 and unrated movies map to row 0."""
        nonzero = np.flatnonzero(self.weights != 0)
        codes = self.codes.take(nonzero)
        row_index = np.zeros(num_movies + 1, np.intp)
        row_index[codes] = 1
        rated_codes = np.flatnonzero(row_index)
        row_index[rated_codes] += np.arange(len(rated_codes))
        matrix = np.zeros((len(rated_codes) + 1, len(self.users)), self.weights.dtype)
        matrix[row_index[codes], nonzero // self.codes.shape[1]] = self.weights.take(
            nonzero
        )
        return row_index, matrix

    def multiply(
        self, row_index: np.ndarray, matrix: np.ndarray, out: np.ndarray
    ) -> None:
        """Write the dot product of every user with every matrix column to ``out``."""
        rows = row_index.take(self.codes)
        weights = self.weights.astype(out.dtype)
        batch_size = max(1, _PRODUCT_BATCH_SIZE // (rows.shape[1] * matrix.shape[1]))
        for start in range(0, len(rows), batch_size):
            chunk = slice(start, start + batch_size)
            values = matrix.take(rows[chunk], axis=0).astype(out.dtype, copy=False)
            np.einsum("um,umv->uv", weights[chunk], values, out=out[chunk])

    def multiply_pairs(
        self,
        row_index: np.ndarray,
        matrix: np.ndarray,
        users: np.ndarray,
        columns: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Write the dot product of each (user, column) pair to ``out``. ``users`` are row indices in this panel."""
        starts = row_index.take(self.codes) * matrix.shape[1]
        weights = self.weights.astype(out.dtype)
        for chunk in iter_slices(len(users), _LOOKUP_BATCH_SIZE // starts.shape[1]):
            values = matrix.take(
                starts.take(users[chunk], axis=0) + columns[chunk, None]
            ).astype(out.dtype, copy=False)
            np.einsum(
                "pm,pm->p", weights.take(users[chunk], axis=0), values, out=out[chunk]
            )


class _Block(NamedTuple):
    """One side of a tile; collects matches if ``asks`` is set. ``panels`` and ``leaders`` use indices into ``ids``."""

    ids: np.ndarray
    movies: int
    panels: list[_Panel]
    leaders: TopKAccumulator
    asks: bool

    @classmethod
    def of(
        cls,
        vectors: pa.Table,
        movie_ids: pa.Array,
        k: int,
        max_panel_size: int,
        asks: bool,
    ) -> _Block:
        sizes = (
            pc.fill_null(pc.list_value_length(vectors["features"]), 0)
            .to_numpy()
            .astype(np.int64)
        )
        codes = pc.index_in(
            pc.list_flatten(vectors["features"]).cast(pa.int64()), movie_ids
        ).to_numpy()
        values = pc.list_flatten(vectors["weights"]).to_numpy()
        starts = np.cumsum(sizes) - sizes
        panels = []
        itemsize = _weight_dtype(values).itemsize
        panel_size = min(
            max(_NARROW_PANEL_SIZE, _TABLE_BYTES // itemsize // max(1, len(movie_ids))),
            _WIDE_PANEL_SIZE,
            max_panel_size,
        )
        for users in _batch_users_by_activity(
            sizes, panel_size, _PANEL_BYTES // itemsize
        ):
            entries = expand_spans(starts[users], sizes[users])[1]
            panels.append(
                _Panel.of(users, sizes[users], codes[entries], values[entries])
            )
        thresholds = np.maximum(tie_lower_bound(vectors["reached"].to_numpy()), 0.0)
        return cls(
            vectors["id"].to_numpy(),
            len(movie_ids),
            panels,
            TopKAccumulator(thresholds, k),
            asks,
        )

    def floors(self, panel: _Panel) -> np.ndarray:
        """Return the similarity threshold a candidate must exceed for each user in one of this block's panels."""
        return (
            self.leaders.floors[panel.users]
            if self.asks
            else np.full(len(panel.users), np.inf)
        )

    def matches(self) -> pa.Table:
        rows, neighbors, similarities, _ = self.leaders.ranked()
        return pa.table(
            {"id": self.ids[rows], "neighbor_id": neighbors, "similarity": similarities}
        )


def _batch_users_by_activity(
    sizes: np.ndarray, max_users: int, max_cells: int
) -> Iterator[np.ndarray]:
    """Yield batches of user indices by ascending rating count, capped by user count and padded cell count."""
    remaining = np.argsort(sizes, kind="stable")
    while len(remaining):
        widths = sizes[remaining[:max_users]]
        batch_size = max(
            1, np.count_nonzero(widths * np.arange(1, len(widths) + 1) <= max_cells)
        )
        yield remaining[:batch_size]
        remaining = remaining[batch_size:]


def _weight_dtype(values: np.ndarray) -> np.dtype:
    """Return uint8 if it represents the doubled values exactly, otherwise float64."""
    in_range = values.min(initial=0) >= 0 and values.max(initial=0) < 128
    return np.dtype(
        np.uint8
        if in_range and np.array_equal(np.rint(2 * values), 2 * values)
        else np.float64
    )


def _accumulator_dtype(left: _Panel, right: _Panel) -> np.dtype:
    """Return the narrowest dtype for exact dot products, which are bounded by the product of the vector norms."""
    if left.weights.dtype != np.uint8 or right.weights.dtype != np.uint8:
        return np.dtype(np.float64)
    return np.min_scalar_type(int(left.lengths.max() * right.lengths.max()) + 1)


def _compare_panels(
    probe_block: _Block, probe_panels: list[_Panel], build_block: _Block, build: _Panel
) -> None:
    """Score the less active ``probe_panels`` against the ``build`` panel and update the top-k matches.

    Panels closest in activity are processed first because they raise the pruning thresholds the most.
    """
    (row_index, matrix), pools = build.by_movie(build_block.movies), None
    if len(build.users) >= _MIN_USERS_TO_POOL:
        pools = UserPools(
            row_index,
            build.codes,
            _normalize_abs_weights(build.weights, build.lengths),
            build_block.floors(build),
        )

    def compute_candidate_dots(probe: _Panel) -> tuple[np.ndarray, ...]:
        if pools and probe is not build:
            if pairs := pools.hopeful(
                probe.probes, probe_block.floors(probe), build_block.floors(build)
            ):
                dots = np.empty(len(pairs[0]), _accumulator_dtype(probe, build))
                probe.multiply_pairs(row_index, matrix, *pairs, dots)
                return *pairs, dots
        dots = np.empty(
            (len(probe.users), len(build.users)), _accumulator_dtype(probe, build)
        )
        probe.multiply(row_index, matrix, dots)
        dots = np.triu(dots, 1) if probe is build else dots
        approx_cosines = dots.astype(np.result_type(dots, np.float32))
        approx_cosines *= _safe_reciprocal(build.lengths).astype(approx_cosines.dtype)
        approx_cosines *= _safe_reciprocal(probe.lengths).astype(approx_cosines.dtype)[
            :, None
        ]
        is_candidate = (
            _screened(approx_cosines, probe_block, probe.users)
            | _screened(approx_cosines.T, build_block, build.users).T
        )
        pairs = np.divmod(np.flatnonzero(is_candidate), len(build.users))
        return *pairs, dots[pairs]

    for probe in reversed(probe_panels):
        rows, columns, dots = compute_candidate_dots(probe)
        cosines = np.divide(
            dots,
            probe.lengths[rows] * build.lengths[columns],
            out=np.zeros(len(dots)),
            where=dots > 0,
        )
        candidates = np.flatnonzero(
            cosines
            > np.minimum(
                probe_block.floors(probe)[rows], build_block.floors(build)[columns]
            )
        )
        probe_users = probe.users[rows[candidates]]
        build_users = build.users[columns[candidates]]
        cosines = cosines[candidates]
        if probe_block.asks:
            probe_block.leaders.add(probe_users, build_block.ids[build_users], cosines)
        if build_block.asks:
            build_block.leaders.add(build_users, probe_block.ids[probe_users], cosines)


def _normalize_abs_weights(weights: np.ndarray, norms: np.ndarray) -> np.ndarray:
    has_valid_norm = (np.isfinite(norms) & (norms > 0))[:, None]
    return np.divide(
        np.abs(weights),
        norms[:, None],
        out=np.zeros(weights.shape),
        where=has_valid_norm,
    )


def _safe_reciprocal(norms: np.ndarray) -> np.ndarray:
    return 1 / np.where(norms > 0, norms, 1.0)


def _screened(
    approx_cosines: np.ndarray, block: _Block, users: np.ndarray
) -> np.ndarray:
    """Return a mask of the approximate cosines (one row per user) that could be in that user's top k."""
    top_k = block.leaders
    if not block.asks:
        return np.zeros_like(approx_cosines, bool)

    def exceeds_thresholds() -> np.ndarray:
        return (
            approx_cosines
            > (top_k.floors[users] * THRESHOLD_SAFETY_FACTOR).astype(
                approx_cosines.dtype
            )[:, None]
        )

    is_candidate = exceeds_thresholds()
    if top_k.is_crowded(is_candidate):
        top_k.lift(
            users,
            np.partition(approx_cosines, -top_k.k, axis=1)[:, -top_k.k].astype(
                np.float64
            )
            * THRESHOLD_SAFETY_FACTOR,
        )
        is_candidate = exceeds_thresholds()
    return is_candidate
