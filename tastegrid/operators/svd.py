"""Truncated singular value decomposition of the user-centred rating matrix X.

Uses block Lanczos on X'X (Musco and Musco, 2015), with the same initialization, block size and stopping criterion
for every catalogue. Catalogue size determines only where the movie-side basis is stored; see ``movie_columns``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from tastegrid.functions.vectors import random_vector
from tastegrid.operators.matrix import with_user_mean
from tastegrid.operators.movie_columns import DistributedColumns, MovieColumns
from tastegrid.operators.partitioning import fits_broadcast
from tastegrid.operators.split import SEED
from tastegrid.session import materialize_with_count, run_concurrently

COMPONENTS = 100

# Lanczos converges when every residual is within TOLERANCE relative to its eigenvalue, and fails after MAX_PASSES.
TOLERANCE = 0.03
MAX_PASSES = 200

_OVERSAMPLING = 12
_BLOCKS_BEFORE_RESTART = 12
_RANK_TOLERANCE = 1e-13


class Decomposition(NamedTuple):
    """Result of a truncated SVD.

    ``users`` holds the left singular vectors, with each user's mean rating as ``bias``. ``movies`` holds the
    right singular vectors scaled by the singular values.
    """

    singular_values: list[float]
    users: DataFrame
    movies: DataFrame


def truncated_svd(
    profiles: DataFrame, components: int = COMPONENTS, tolerance: float = TOLERANCE
) -> Decomposition:
    """Compute the leading ``min(components, users - 1, movies - 1)`` components of materialized profiles, largest first."""
    num_users, (movie_ids, num_movies) = run_concurrently(
        profiles.sparkSession,
        profiles.count,
        lambda: materialize_with_count(
            profiles.select(explode("movie_ids").alias("id")).distinct()
        ),
    )
    k = min(components, num_users - 1, num_movies - 1)
    if k < 1:
        empty_factors = "cast(array() AS array<double>) AS factors"
        user_means = with_user_mean(profiles).selectExpr(
            "user_id", "user_mean AS bias", empty_factors
        )
        return Decomposition(
            [], user_means, movie_ids.selectExpr("id AS movie_id", empty_factors)
        )

    block_size = min(k + _OVERSAMPLING, num_movies)
    initial_factors = movie_ids.withColumn(
        "factors", random_vector("id", block_size, SEED)
    )
    start = DistributedColumns(
        profiles.select("user_id", "movie_ids", "cells"),
        initial_factors,
        num_movies,
        block_size,
    )
    # Appending columns temporarily holds two copies of the basis and its image under X'X.
    if fits_broadcast(
        initial_factors, 2 * (_BLOCKS_BEFORE_RESTART + 1) * num_movies * block_size * 8
    ):
        start = start.in_memory()
    eigenvalues, right_vectors = _block_lanczos(start, k, tolerance)
    singular_values, reciprocals = _singular_values(eigenvalues)
    movie_factors, projection = (
        right_vectors.mixed(0, np.diag(scale)).table()
        for scale in (singular_values, reciprocals)
    )
    return Decomposition(
        singular_values.tolist(),
        projection.user_side(),
        movie_factors.rows.toDF("movie_id", "factors"),
    )


def _block_lanczos(
    start: MovieColumns, k: int, tolerance: float
) -> tuple[np.ndarray, MovieColumns]:
    """Compute the ``k`` leading eigenpairs of X'X."""
    basis = _orthonormalize(
        start, 0, _whitening_matrix(start.inner_products(start.width), 0.0)
    )
    projected = np.zeros((0, 0))
    for _ in range(MAX_PASSES):
        basis_size = basis.width
        block_size = basis.width - len(projected)
        extended = basis.with_image(block_size)
        coupling = extended.inner_products(block_size)[:basis_size]
        projected = np.pad(projected, (0, block_size))
        projected[-block_size:] = coupling.T
        eigenvalues, eigenvectors = _leading_eigenpairs(projected)

        # The component of the image orthogonal to the basis gives both the residuals and the next block.
        extended = extended.mixed(
            basis_size, np.vstack([-coupling, np.eye(block_size)])
        )
        residual_gram = extended.inner_products(block_size)[basis_size:]
        last_rows = eigenvectors[-block_size:, :k]
        residuals = np.sqrt(
            np.abs((last_rows * (residual_gram @ last_rows)).sum(axis=0))
        )
        noise_floor = _RANK_TOLERANCE * max(eigenvalues[0], 0.0)
        whitening = _whitening_matrix(residual_gram, noise_floor**2)
        if (
            np.all(residuals <= tolerance * np.abs(eigenvalues[:k]) + noise_floor)
            or not whitening.size
        ):
            break
        if basis_size + block_size > _BLOCKS_BEFORE_RESTART * start.width:
            basis = basis.mixed(0, eigenvectors[:, : start.width])
            projected = np.zeros((0, 0))
        elif (
            basis := _orthonormalize(extended, basis_size, whitening)
        ).width == basis_size:
            break
    else:
        raise ArithmeticError(
            f"the decomposition did not converge in {MAX_PASSES} passes"
        )
    return eigenvalues[:k], basis.mixed(0, eigenvectors[:, :k])


def _orthonormalize(
    columns: MovieColumns, num_fixed: int, whitening: np.ndarray
) -> MovieColumns:
    """Whiten the columns after the first ``num_fixed``, then reorthonormalize them to reduce rounding error."""
    columns = columns.mixed(num_fixed, np.pad(whitening, ((num_fixed, 0), (0, 0))))
    overlap, gram = np.split(columns.inner_products(whitening.shape[1]), [num_fixed])
    return columns.mixed(
        num_fixed,
        np.vstack([-overlap, np.eye(len(gram))])
        @ _whitening_matrix(gram - overlap.T @ overlap, 1e-4),
    )


def _leading_eigenpairs(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return eigenvalues[::-1], np.ascontiguousarray(eigenvectors[:, ::-1])


def _whitening_matrix(gram: np.ndarray, min_eigenvalue: float) -> np.ndarray:
    """Return the matrix that orthonormalizes columns with the given Gram matrix, dropping null directions."""
    eigenvalues, eigenvectors = _leading_eigenpairs(gram)
    is_significant = eigenvalues > max(
        min_eigenvalue, _RANK_TOLERANCE * eigenvalues.max(initial=0.0)
    )
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _singular_values(eigenvalues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values and their reciprocals. Both are 0 for components beyond the matrix's rank."""
    is_significant = eigenvalues > _RANK_TOLERANCE * max(eigenvalues[0], 0.0)
    values = np.sqrt(np.where(is_significant, eigenvalues, 0.0))
    return values, np.divide(
        1.0, values, out=np.zeros_like(values), where=is_significant
    )
