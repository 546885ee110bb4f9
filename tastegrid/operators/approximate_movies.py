"""Approximate nearest neighbor search for movies. The returned similarities are exact."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, count, expr, least, lit

from tastegrid.operators.blocks import (
    VECTORS_PER_BATCH,
    SparseRows,
    find_in_sorted,
    flatten_list_column,
    iter_slices,
)
from tastegrid.operators.matrix import profile_cells, user_vectors
from tastegrid.operators.neighbors import (
    CELLS_PER_TASK,
    DOT_SCHEMA,
    NEIGHBORS,
    dots_to_cosines,
    symmetric_cosines,
    nearest_movies,
    rank_neighbors,
)
from tastegrid.operators.partitioning import LookupTable
from tastegrid.operators.relational import (
    hash_fraction,
    hash_sample,
    force_shuffle_join,
)
from tastegrid.operators.skew import skew_aware_join
from tastegrid.operators.split import SEED
from tastegrid.session import materialize

RATERS_SAMPLED_PER_MOVIE = 16
AUDITED_MOVIES = 128


def approximate_nearest_movies(
    profiles: DataFrame,
    k: int = NEIGHBORS,
    recall: float = 0.88,
    raters_per_movie: int = RATERS_SAMPLED_PER_MOVIE,
    seed: int = SEED,
) -> DataFrame:
    """Find each movie's approximate ``k`` nearest neighbors, comparing all pairs only on a sample of users.

    The sample has about ``raters_per_movie`` raters of each movie, so it stays bounded as the user base grows.
    Its top ``2k`` candidates per movie are rescored exactly in one pass over all profiles. The sample is
    enlarged until the candidates reach ``recall`` against the exact neighbors of a validation set of movies.
    """
    cells = profile_cells(profiles)
    movie_stats = materialize(
        cells.groupBy("movie_id").agg(
            count("*").alias("raters"), expr("sqrt(sum(cell * cell)) AS length")
        )
    )
    by_user = skew_aware_join(cells, movie_stats, ["movie_id"], ["user_id"]).groupBy(
        "user_id"
    )
    user_stats = materialize(by_user.agg(F.min("raters").alias("rarest")))
    exact_pairs = materialize(
        _to_candidate_pairs(
            _exact_neighbors_for_sample(profiles, movie_stats, k, seed), movie_stats
        )
    )
    required_hits = recall * exact_pairs.count()
    full_sample_threshold = user_stats.agg(F.max("rarest")).first()[0] or 0
    while True:
        sampling_probs = user_stats.withColumn(
            "chance", least(lit(1.0), raters_per_movie / col("rarest"))
        )
        candidates = materialize(
            _to_candidate_pairs(
                nearest_movies(
                    _sample_user_cells(profiles, sampling_probs, seed), 2 * k
                ),
                movie_stats,
            ).distinct()
        )
        if (
            raters_per_movie >= full_sample_threshold
            or exact_pairs.join(candidates, candidates.columns, "left_semi").count()
            >= required_hits
        ):
            return _rank_by_cosine(
                _compute_partial_dots(candidates, profiles), movie_stats, k
            )
        raters_per_movie *= 4


def _sample_user_cells(
    profiles: DataFrame, sampling_probs: DataFrame, seed: int
) -> DataFrame:
    """Sample users and rescale their cells by sampling probability so that dot products stay unbiased."""
    sampled = sampling_probs.where(
        hash_fraction(lit(seed), "user_id") < col("chance")
    ).select("user_id", "chance")
    return profile_cells(materialize(profiles.join(sampled, "user_id"))).withColumn(
        "cell", expr("cell / sqrt(chance)")
    )


def _to_candidate_pairs(neighbors: DataFrame, movie_stats: DataFrame) -> DataFrame:
    """Make the movie with fewer raters each pair's ``id``, to avoid fan-out on popular movies during scoring."""
    movie_structs = "struct(raters, movie_id AS id), struct(neighbor_raters AS raters, neighbor_id AS id)"
    return (
        neighbors.join(movie_stats, "movie_id")
        .join(
            movie_stats.selectExpr(
                "movie_id AS neighbor_id", "raters AS neighbor_raters"
            ),
            "neighbor_id",
        )
        .selectExpr(
            f"least({movie_structs}).id AS id",
            f"greatest({movie_structs}).id AS neighbor_id",
        )
    )


def _exact_neighbors_for_sample(
    profiles: DataFrame, movie_stats: DataFrame, k: int, seed: int
) -> DataFrame:
    """Compute the exact ``k`` nearest neighbors for a small sample of movies."""
    sample = broadcast(
        hash_sample(movie_stats.select("movie_id"), ["movie_id"], AUDITED_MOVIES, seed)
    )
    cells = profile_cells(profiles)
    neighbor_cells = force_shuffle_join(
        cells.selectExpr("user_id", "movie_id AS neighbor_id", "cell AS other_cell")
    )
    co_ratings = (
        cells.join(sample, "movie_id")
        .join(neighbor_cells, "user_id")
        .where("movie_id != neighbor_id")
    )
    dots = co_ratings.groupBy(col("movie_id").alias("id"), "neighbor_id").agg(
        expr("sum(cell * other_cell) AS dot")
    )
    return rank_neighbors(
        dots_to_cosines(dots, movie_stats.withColumnRenamed("movie_id", "id")),
        "movie_id",
        k,
    )


def _compute_partial_dots(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute partial dot products for the given pairs over all users."""
    adjacency_lists = pairs.groupBy("id").agg(
        collect_list("neighbor_id").alias("features"),
        collect_list(lit(1.0)).alias("weights"),
    )
    lookup = LookupTable(
        adjacency_lists, SparseRows.of, CELLS_PER_TASK, size_in_bytes=32 * pairs.count()
    )
    return lookup.apply(
        _pair_dot_products, DOT_SCHEMA, user_vectors(profiles), ["id"], "features"
    )


def _rank_by_cosine(dots: DataFrame, movie_stats: DataFrame, k: int) -> DataFrame:
    return rank_neighbors(
        symmetric_cosines(dots, movie_stats.withColumnRenamed("movie_id", "id")),
        "movie_id",
        k,
    )


def _pair_dot_products(
    batches: Iterable[pa.RecordBatch], pairs: SparseRows
) -> Iterator[pa.Table]:
    """Yield each candidate pair's partial dot product over the users in ``batches``, if positive."""
    dots = np.zeros(len(pairs.codes))
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch.num_rows, VECTORS_PER_BATCH)
    ):
        user_rows, movie_ids = flatten_list_column(chunk["features"])
        cells = flatten_list_column(chunk["weights"])[1]
        entries = pairs.entries_of(movie_ids)
        matched, columns = find_in_sorted(entries.features, movie_ids)
        ratings = np.zeros((chunk.num_rows, len(entries.features)))
        ratings[user_rows[matched], columns] = cells[matched]
        np.add.at(
            dots,
            entries.places,
            cells[entries.owners] * ratings[user_rows[entries.owners], entries.columns],
        )
    ids = np.repeat(pairs.ids, np.diff(pairs.starts))
    yield pa.table(
        {"id": ids, "neighbor_id": pairs.features[pairs.codes], "dot": dots}
    ).filter(dots > 0)
