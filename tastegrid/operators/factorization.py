"""Alternating least squares (ALS) matrix factorization for many users and a bounded catalogue.

In one pass over the profiles, each task solves its user factors with the movie factors fixed and adds
them to the normal equations of the rated movies. For each movie it emits either partial sums or raw
examples, whichever is smaller, so sparse data can use as many tasks as dense data. MLlib's ALS would
instead collect all raters of a popular movie in one task, and supports at most 2^31 users.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, zip_with

from tastegrid.functions.vectors import dot, random_vector
from tastegrid.operators.blocks import (
    expand_spans,
    from_matrix,
    flatten_list_column,
    iter_slices,
    to_matrix,
)
from tastegrid.operators.partitioning import (
    LookupTable,
    BatchProcessor,
    group_blocks_round_robin,
    fits_broadcast,
    gram_matrix,
)
from tastegrid.operators.split import SEED
from tastegrid.session import materialize, materialize_with_count

log = logging.getLogger(__name__)

_USERS_AT_ONCE = 512
_CELLS_PER_BLOCK = 250_000
_MOVIES_PER_STRIPE = 5000
_SUMS_PER_BATCH = 512
_EXAMPLES_AT_ONCE = 16_000
_EXAMPLES_PER_SUM = 250_000
_VECTOR_SCHEMA = "id bigint, factors array<double>"
_SUMS_SCHEMA = "id bigint, sums array<double>, summed boolean"


class Factors(NamedTuple):
    """Latent ``factors`` per ``user_id`` and per ``movie_id``."""

    users: DataFrame
    movies: DataFrame


@dataclass(frozen=True)
class Objective:
    """Squared error on the observed targets, with L2 ``regularization`` scaled by each vector's example count.

    If ``bias_prior_weight`` is set, each vector's last element is a bias term. It is added to the dot product
    of the other elements and shrunk towards 0 with that pseudo-count. If ``unseen_weight`` is nonzero,
    unobserved pairs are included with that weight and a target of 0 (Hu, Koren and Volinsky, 2008).

    A user's or movie's *moments* are the outer products of ``[fixed-side factors, target, 1]`` summed over its
    examples and stored as a packed lower triangle. They contain its normal equations and example count.
    """

    size: int
    regularization: float
    bias_prior_weight: float | None = None
    unseen_weight: float = 0.0

    def examples(self, fixed_factors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Build ``[fixed-side factors, target, 1]`` rows, subtracting any fixed-side bias from the target."""
        examples = np.column_stack([fixed_factors, targets, np.ones(len(targets))])
        if self.bias_prior_weight is not None:
            examples[:, self.size] -= fixed_factors[:, -1]
            examples[:, self.size - 1] = 1.0
        return examples

    def moments(self, example_groups: Iterable[np.ndarray]) -> np.ndarray:
        """Compute one row of packed moments for each group of examples."""
        tril_indices = np.flatnonzero(np.tri(self.size + 2))
        return np.array(
            [(group.T @ group).take(tril_indices) for group in example_groups]
        ).reshape(-1, len(tril_indices))

    def solve(self, moments: np.ndarray, fixed_gram: np.ndarray) -> np.ndarray:
        """Solve the normal equations for each row of moments, given the Gram matrix of all fixed-side factors."""
        size = self.size
        packed_index = np.zeros((size + 2, size + 2), int)
        packed_index[np.tril_indices(size + 2)] = np.arange(moments.shape[1])
        normal_matrices = moments.take(
            np.maximum(packed_index, packed_index.T)[:size, :size], axis=1
        )
        if self.unseen_weight:
            normal_matrices += self.unseen_weight * (fixed_gram - normal_matrices)
        penalty = np.outer(moments[:, -1], np.full(size, self.regularization))
        if self.bias_prior_weight is not None:
            penalty[:, -1] = self.bias_prior_weight
        normal_matrices[:, *np.diag_indices(size)] += penalty
        return np.linalg.solve(
            normal_matrices, moments[:, packed_index[size, :size], None]
        )[:, :, 0]


def factorize(
    examples: DataFrame,
    objective: Objective,
    epochs: int,
    tolerance: float | None = None,
) -> Factors:
    """Fit latent factors from one row per user, with ``id``, movie ids as ``features`` and targets as ``weights``.

    If ``tolerance`` is set, stop early once the relative change in the movie factors is at most that value,
    and log a warning if training has not converged after ``epochs`` passes.
    """
    movie_ids, num_movies = materialize_with_count(
        examples.select(explode("features").alias("id")).distinct()
    )
    movies = movie_ids.select(
        "id", random_vector("id", objective.size, SEED).alias("factors")
    )
    if not num_movies:
        return Factors(
            movies.toDF("user_id", "factors"), movies.toDF("movie_id", "factors")
        )

    num_blocks = max(
        examples.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_movies / _MOVIES_PER_STRIPE),
    )

    def run_pass(fixed: DataFrame, processor: BatchProcessor, schema: str) -> DataFrame:
        return _build_movie_side_table(fixed, num_movies, objective).apply(
            processor, schema, examples, ["id"], "features"
        )

    for _ in range(epochs):
        previous_movies = movies
        movies = materialize(
            _solve_movies(
                run_pass(previous_movies, _movie_moments, _SUMS_SCHEMA),
                objective,
                num_blocks,
            )
        )
        if tolerance is not None and _has_converged(previous_movies, movies, tolerance):
            break
    else:
        if tolerance is not None:
            log.warning(
                "the movie vectors still move by more than %g after %d epochs",
                tolerance,
                epochs,
            )
    users = run_pass(movies, _user_vectors, _VECTOR_SCHEMA)
    return Factors(users.toDF("user_id", "factors"), movies.toDF("movie_id", "factors"))


def _has_converged(before: DataFrame, after: DataFrame, tolerance: float) -> bool:
    joined = after.join(before.withColumnRenamed("factors", "before"), "id")
    deltas = joined.withColumn(
        "step", zip_with("factors", "before", lambda new, old: new - old)
    )
    delta_norm_sq, factor_norm_sq = deltas.agg(
        F.sum(dot("step", "step")), F.sum(dot("factors", "factors"))
    ).first()
    return delta_norm_sq <= tolerance**2 * factor_norm_sq


class _FixedMovieFactors(NamedTuple):
    """Inputs for solving user factors: movie vectors sorted by id, and the Gram matrix of all movie vectors."""

    objective: Objective
    ids: np.ndarray
    vectors: np.ndarray
    gram: np.ndarray


def _build_movie_side_table(
    movies: DataFrame, num_movies: int, objective: Objective
) -> LookupTable:
    size_in_bytes = 8 * num_movies * (objective.size + 1)
    global_gram = None
    if objective.unseen_weight and not fits_broadcast(movies, size_in_bytes):
        global_gram = gram_matrix(movies, objective.size)

    def build_fixed_factors(table: pa.Table) -> _FixedMovieFactors:
        table = table.sort_by("id")
        vectors = to_matrix(table["factors"])
        gram = vectors.T @ vectors if global_gram is None else global_gram
        return _FixedMovieFactors(objective, table["id"].to_numpy(), vectors, gram)

    return LookupTable(movies, build_fixed_factors, _CELLS_PER_BLOCK, size_in_bytes)


class _SolvedUsers(NamedTuple):
    """A chunk of user ``ids`` and updated ``vectors``, with each example's user index, movie index and target."""

    ids: pa.Array
    vectors: np.ndarray
    users: np.ndarray
    movies: np.ndarray
    targets: np.ndarray


def _user_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole users, bounded by user and example count because each example expands to a vector."""
    for users in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch.num_rows, _USERS_AT_ONCE)
    ):
        chunk_ids = (
            np.cumsum(users["features"].value_lengths().to_numpy()) // _EXAMPLES_AT_ONCE
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, users.num_rows]
        ):
            yield users[start:stop]


def _solve_users(
    batches: Iterable[pa.RecordBatch], fixed: _FixedMovieFactors
) -> Iterator[_SolvedUsers]:
    for chunk in _user_chunks(batches):
        user_indices, movie_ids = flatten_list_column(chunk["features"])
        movie_indices = np.searchsorted(fixed.ids, movie_ids)
        targets = flatten_list_column(chunk["weights"])[1]
        examples = fixed.objective.examples(fixed.vectors[movie_indices], targets)
        moments = fixed.objective.moments(
            np.split(examples, np.flatnonzero(np.diff(user_indices)) + 1)
        )
        vectors = fixed.objective.solve(moments, fixed.gram)
        yield _SolvedUsers(chunk["id"], vectors, user_indices, movie_indices, targets)


def _user_vectors(
    batches: Iterable[pa.RecordBatch], fixed: _FixedMovieFactors
) -> Iterator[pa.Table]:
    for solved in _solve_users(batches, fixed):
        yield pa.table({"id": solved.ids, "factors": from_matrix(solved.vectors)})


def _movie_moments(
    batches: Iterable[pa.RecordBatch], fixed: _FixedMovieFactors
) -> Iterator[pa.Table]:
    """Yield this task's partial movie moments, then its partial user Gram matrix as a row with a null id."""
    gram, pending_chunks, totals = np.zeros((fixed.objective.size,) * 2), [], {}
    for solved in _solve_users(batches, fixed):
        gram += solved.vectors.T @ solved.vectors
        pending_chunks.append(solved)
        if sum(len(chunk.targets) for chunk in pending_chunks) >= _EXAMPLES_PER_SUM:
            yield from _partial_movie_moments(pending_chunks, fixed, totals)
            pending_chunks = []
    if pending_chunks:
        yield from _partial_movie_moments(pending_chunks, fixed, totals)
    yield from _flush_totals(totals)
    yield _partial_sums_table(
        pa.nulls(1, pa.int64()), from_matrix(gram.reshape(1, -1)), summed=True
    )


def _partial_movie_moments(
    solved: list[_SolvedUsers], fixed: _FixedMovieFactors, totals: dict[int, np.ndarray]
) -> Iterator[pa.Table]:
    """Aggregate examples into per-movie moments in bounded chunks, emitting raw examples where those are smaller.

    Moments accumulate in the task's running ``totals``, which are flushed once they hold too many movies.
    """
    _, vectors, user_indices, movie_indices, targets = zip(*solved)
    user_indices = [
        indices + offset
        for indices, offset in zip(user_indices, np.cumsum([0, *map(len, vectors)]))
    ]
    vectors, user_indices, movie_indices, targets = map(
        np.concatenate, (vectors, user_indices, movie_indices, targets)
    )
    sort_order = np.argsort(movie_indices, kind="stable")
    for chunk in (
        sort_order[row_slice]
        for row_slice in iter_slices(len(sort_order), _EXAMPLES_AT_ONCE)
    ):
        examples = fixed.objective.examples(
            vectors[user_indices[chunk]], targets[chunk]
        )
        ids, starts, counts = np.unique(
            fixed.ids[movie_indices[chunk]], return_index=True, return_counts=True
        )
        should_sum = (2 * counts > examples.shape[1]) | [
            movie_id in totals for movie_id in ids.tolist()
        ]
        example_groups = (
            examples[start : start + count]
            for start, count in zip(starts[should_sum], counts[should_sum])
        )
        for movie_id, moments in zip(
            ids[should_sum].tolist(), fixed.objective.moments(example_groups)
        ):
            totals[movie_id] = totals.get(movie_id, 0.0) + moments
        if len(totals) >= _MOVIES_PER_STRIPE:
            yield from _flush_totals(totals)
        raw_examples = examples[
            expand_spans(starts[~should_sum], counts[~should_sum])[1]
        ]
        offsets = (
            np.cumsum([0, *counts[~should_sum]], dtype=np.int32) * examples.shape[1]
        )
        yield _partial_sums_table(
            ids[~should_sum],
            pa.ListArray.from_arrays(offsets, raw_examples.ravel()),
            summed=False,
        )


def _flush_totals(totals: dict[int, np.ndarray]) -> Iterator[pa.Table]:
    for ids in batched(list(totals), _SUMS_PER_BATCH):
        yield _partial_sums_table(
            np.array(ids),
            from_matrix(np.array([totals.pop(movie_id) for movie_id in ids])),
            summed=True,
        )


def _partial_sums_table(
    ids: np.ndarray | pa.Array, sums: pa.Array, summed: bool
) -> pa.Table:
    return pa.table({"id": ids, "sums": sums, "summed": np.full(len(ids), summed)})


def _solve_movies(partial: DataFrame, objective: Objective, stripes: int) -> DataFrame:
    """Merge partial moments incrementally and solve each block of movies. Gram rows are replicated to all blocks."""

    def solve_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int | None, np.ndarray] = {}
        for batch in batches:
            contributions, summed = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("sums", "summed")
            )
            example_moments = iter(
                objective.moments(
                    raw.reshape(-1, objective.size + 2)
                    for raw in contributions[~summed]
                )
            )
            for movie_id, contribution, is_summed in zip(
                batch["id"].to_pylist(), contributions, summed
            ):
                totals[movie_id] = totals.get(movie_id, 0.0) + (
                    contribution if is_summed else next(example_moments)
                )
        gram = totals.pop(None).reshape(objective.size, objective.size)
        if totals:
            vectors = objective.solve(np.array(list(totals.values())), gram)
            yield pa.record_batch({"id": list(totals), "factors": from_matrix(vectors)})

    target_blocks = expr(
        f"if(id IS NULL, sequence(0L, {stripes - 1}), array(pmod(xxhash64(id), {stripes})))"
    )
    return group_blocks_round_robin(
        partial, explode(target_blocks), stripes
    ).applyInArrow(solve_block, _VECTOR_SCHEMA)
