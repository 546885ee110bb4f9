"""Approximate nearest neighbor search for users. The returned similarities are exact."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode, transform, xxhash64

from tastegrid.operators.blocks import SparseBlock, from_matrix, flatten_list_column
from tastegrid.operators.matrix import user_vectors
from tastegrid.operators.neighbors import (
    MATCH_SCHEMA,
    NEIGHBORS,
    block_top_k_cosine,
    nearest_users_of,
    rank_neighbors,
)
from tastegrid.operators.partitioning import group_blocks_round_robin
from tastegrid.operators.relational import hash_sample
from tastegrid.operators.sequence import with_row_number
from tastegrid.operators.split import SEED
from tastegrid.session import materialize, run_concurrently

AUDITED_USERS = 256
MAX_PASSES = 64

_MAX_BLOCK_SIZE = 4096
_ORDERINGS_PER_PASS = 4
_SIGNATURE_LENGTH = 3


def close_users(
    profiles: DataFrame,
    k: int = NEIGHBORS,
    quality: float = 0.93,
    block_size: int = 512,
    seed: int = SEED,
) -> DataFrame:
    """Find each user's approximate ``k`` nearest neighbors. Each pass is linear in the number of users.

    A pass sorts users by several MinHash signatures of their movies and compares only users within
    the same block. Passes repeat until the total neighbor similarity of a validation sample reaches
    ``quality`` times that of its exact neighbors. The block size doubles with each pass, up to a
    limit that fits in one task.
    """
    vectors = user_vectors(profiles)
    num_users = max(1, profiles.count())
    validation_users = materialize(
        hash_sample(profiles.select("user_id"), ["user_id"], AUDITED_USERS, seed)
    )

    def run_pass(
        pass_index: int, previous_neighbors: DataFrame | None = None
    ) -> DataFrame:
        pass_block_size = min(
            block_size * 2**pass_index, max(block_size, _MAX_BLOCK_SIZE)
        )
        matches = _matches_within_blocks(
            vectors,
            num_users,
            pass_index * _ORDERINGS_PER_PASS,
            k,
            pass_block_size,
            seed,
        )
        if previous_neighbors is not None:
            matches = matches.union(
                previous_neighbors.select("user_id", "neighbor_id", "similarity")
            )
        deduplicated = matches.groupBy("id", "neighbor_id").agg(
            F.max("similarity").alias("similarity")
        )
        return materialize(rank_neighbors(deduplicated, "user_id", k))

    exact_sum, neighbors = run_concurrently(
        profiles.sparkSession,
        lambda: _similarity_sum(nearest_users_of(validation_users, profiles, k)),
        lambda: run_pass(0),
    )
    for pass_index in range(1, MAX_PASSES + 1):
        if _similarity_sum(
            neighbors.join(validation_users, "user_id", "left_semi")
        ) >= quality * exact_sum * (1 - 1e-12):
            return neighbors
        neighbors = run_pass(pass_index, neighbors)
    raise ArithmeticError(
        f"{MAX_PASSES} passes did not reach a quality of {quality}; ask for less"
    )


def _matches_within_blocks(
    vectors: DataFrame,
    num_users: int,
    first_ordering: int,
    k: int,
    block_size: int,
    seed: int,
) -> DataFrame:
    orderings = range(first_ordering, first_ordering + _ORDERINGS_PER_PASS)

    @arrow_udf("array<array<bigint>>")
    def compute_signatures(features: pa.Array, weights: pa.Array) -> pa.Array:
        hashes = _min_hashes(
            features,
            weights,
            [(seed, i, j) for i in orderings for j in range(_SIGNATURE_LENGTH)],
        )
        offsets = np.arange(len(hashes) + 1, dtype=np.int32) * len(orderings)
        return pa.ListArray.from_arrays(
            offsets, from_matrix(hashes.reshape(-1, _SIGNATURE_LENGTH))
        )

    hashed_features = transform("features", lambda movie_id: xxhash64(movie_id))
    signatures = vectors.select(
        "id",
        posexplode(compute_signatures(hashed_features, "weights")).alias(
            "ordering", "signature"
        ),
    )
    numbered = with_row_number(
        materialize(signatures), ["ordering", "signature", "id"], "place", start=0
    )
    num_blocks = -(-num_users // block_size)
    balanced_size = -(-num_users // num_blocks)
    assignments = numbered.selectExpr(
        "id",
        f"place div {num_users} * {num_blocks} + place % {num_users} div {balanced_size} AS block",
    )

    def find_block_neighbors(block: pa.Table) -> pa.Table:
        sparse_block = SparseBlock.of(block)
        return block_top_k_cosine(sparse_block, sparse_block, k)

    grouped = group_blocks_round_robin(
        vectors.join(assignments, "id"), col("block"), _ORDERINGS_PER_PASS * num_blocks
    )
    return grouped.applyInArrow(find_block_neighbors, MATCH_SCHEMA)


def _min_hashes(
    features: pa.Array, weights: pa.Array, seeds: Sequence[tuple[int, ...]]
) -> np.ndarray:
    """Compute a weighted MinHash for each vector and seed, so that similar vectors tend to collide.

    Each hashed feature gets an exponential draw fixed by feature and seed; the lowest draw / weight**2 is selected.
    """
    rows, hashes = flatten_list_column(features)
    starts = np.searchsorted(rows, np.arange(len(features)))
    rates = flatten_list_column(weights)[1] ** 2
    min_hashes = []
    for seed in seeds:
        multiplier = np.random.default_rng(seed).integers(2**63, dtype=np.uint64) | 1
        draws = -np.log((hashes.view(np.uint64) * multiplier | 1) / 2.0**64) / rates
        is_min = draws == np.minimum.reduceat(draws, starts)[rows]
        min_hashes.append(
            np.maximum.reduceat(
                np.where(is_min, hashes, np.iinfo(np.int64).min), starts
            )
        )
    return np.column_stack(min_hashes)


def _similarity_sum(neighbors: DataFrame) -> float:
    return neighbors.agg(F.sum("similarity")).first()[0] or 0.0
