"""User-based and item-based collaborative filtering using cosine nearest neighbors."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from tastegrid.functions.lists import collect_by_rank
from tastegrid.functions.numbers import quantize_score, round_half_up
from tastegrid.functions.ratings import FALLBACK_RATING
from tastegrid.models.base import Audience, RatingHistory, Recommender
from tastegrid.operators.approximate_movies import approximate_nearest_movies
from tastegrid.operators.approximate_users import close_users
from tastegrid.operators.blocks import SparseRows
from tastegrid.operators.matrix import profile_cells, user_vectors
from tastegrid.operators.neighbors import (
    NEIGHBORS,
    nearest_movies,
    nearest_users,
    nearest_users_of,
)
from tastegrid.operators.packed_vectors import PackedVectorLookup, pack_vectors
from tastegrid.operators.partitioning import LookupTable
from tastegrid.operators.relational import force_shuffle_join, repartition_by_keys
from tastegrid.operators.skew import skew_aware_join
from tastegrid.operators.voting import (
    top_n_by_weighted_vote,
    weighted_neighbor_means,
    weighted_voter_means,
    resolve_voter_labels,
)
from tastegrid.session import materialize

# Maximum seed movies per item-based list, maximum seeds named in an explanation, and explanation templates.
MAX_SEED_MOVIES = 30
MAX_EXPLANATION_SEEDS = 3
USER_EXPLANATION = "Liked by %d users with similar taste (predicted rating: %.2f/5)"
ITEM_EXPLANATION = "Because you enjoyed: "

_PROFILES_PER_BLOCK = 100_000
_SEEDS_PER_BLOCK = 200_000
_PAIR_KEYS = ("user_id", "movie_id")


def top_rated_movies(limit: int = MAX_SEED_MOVIES) -> Column:
    """Return a profile's top-rated movies as structs with ``movie_id`` and ``cell``, breaking ties by lowest ID."""
    entries = zip_with(
        "cells",
        "movie_ids",
        lambda rating, movie_id: struct(
            (-quantize_score(rating)).alias("order"),
            movie_id.alias("movie_id"),
            rating.alias("cell"),
        ),
    )
    return F.slice(sort_array(entries), 1, limit)


def _select_user_votes(
    users: DataFrame, audience: Audience, ids_col: str, weights_col: str
) -> DataFrame:
    vote_cols = col(ids_col).alias("voter_ids"), col(weights_col).alias("voter_weights")
    return users.select(*audience.keys, *vote_cols, audience.skip)


def _requested_movies_by_user(pairs: DataFrame) -> DataFrame:
    distinct_pairs = repartition_by_keys(pairs.dropna().distinct(), "user_id")
    return distinct_pairs.groupBy("user_id").agg(
        collect_list("movie_id").alias("wanted")
    )


@dataclass(frozen=True)
class _Neighborhood(Recommender):
    """Base class for nearest-neighbor models.

    ``neighbors`` has the ID column named by ``side``, plus ``rank``, ``neighbor_id`` and ``similarity``.
    """

    side: ClassVar[str]

    neighbors: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict each pair as the similarity-weighted mean of its neighbors' rating matrix entries."""
        estimates = materialize(self._estimates(pairs.select(*_PAIR_KEYS)))
        prediction = coalesce("_mean", lit(FALLBACK_RATING)).alias("prediction")
        return skew_aware_join(
            pairs, estimates, _PAIR_KEYS, pairs.columns, "left"
        ).select(*pairs.columns, prediction)

    @abstractmethod
    def _estimates(self, pairs: DataFrame) -> DataFrame:
        """Return the weighted ``_mean`` for each distinct pair with at least one neighbor rating."""


@dataclass(frozen=True)
class UserCF(_Neighborhood):
    """Recommends movies rated highly by similar users."""

    name: ClassVar[str] = "user_cf"
    side: ClassVar[str] = "user_id"

    @classmethod
    def fit(
        cls,
        history: RatingHistory,
        n_neighbors: int = NEIGHBORS,
        approximate: bool = False,
        only_for: DataFrame | None = None,
    ) -> Self:
        """Find each user's nearest neighbors.

        To avoid an all-pairs comparison, either set ``approximate`` for an approximate search over all users,
        or pass ``only_for`` to compute exact neighbors for just the users that will be scored.
        """
        if only_for is not None:
            return cls(
                history.profiles,
                nearest_users_of(only_for, history.profiles, n_neighbors),
            )
        find_neighbors = close_users if approximate else nearest_users
        return cls(history.profiles, find_neighbors(history.profiles, n_neighbors))

    def rank(self, audience: Audience = Audience()) -> DataFrame:
        """Rank the movies rated by each user's neighbors by similarity-weighted mean rating."""
        users = audience.select(self._neighbor_lists().join(self.profiles, "user_id"))
        user_votes = materialize(
            _select_user_votes(users, audience, "near.neighbor_id", "near.similarity")
        )
        top_movies = top_n_by_weighted_vote(
            user_votes,
            self._voters(),
            audience.keys,
            audience.n,
            divide_by_weights=True,
        )
        return top_movies.withColumnRenamed("feature", "movie_id")

    def _neighbor_lists(self) -> DataFrame:
        neighbor_list = collect_by_rank(struct("neighbor_id", "similarity")).alias(
            "near"
        )
        return self.neighbors.groupBy("user_id").agg(neighbor_list)

    def _voters(self) -> LookupTable:
        return LookupTable(
            force_shuffle_join(pack_vectors(user_vectors(self.profiles))),
            PackedVectorLookup.of,
            _PROFILES_PER_BLOCK,
        )

    def _estimates(self, pairs: DataFrame) -> DataFrame:
        """Estimate ratings per user. A user's pairs share the same neighbors, which avoids a row per pair and neighbor."""
        requests = _requested_movies_by_user(pairs).join(
            self._neighbor_lists(), "user_id"
        )
        vote_exprs = "near.neighbor_id AS voter_ids", "near.similarity AS voter_weights"
        return weighted_voter_means(
            materialize(requests.selectExpr("user_id", "wanted", *vote_exprs)),
            self._voters(),
        )

    def _explain(self, recs: DataFrame, movies: DataFrame) -> DataFrame:
        explanation = format_string(
            USER_EXPLANATION, size("voters"), round_half_up("score", 2)
        )
        return recs.withColumn("explanation", explanation)


@dataclass(frozen=True)
class ItemCF(_Neighborhood):
    """Recommends movies similar to the user's top-rated (seed) movies.

    Seeds are drawn from the excluded movies, so the list is empty when ``exclude_seen`` is false.
    """

    name: ClassVar[str] = "item_cf"
    side: ClassVar[str] = "movie_id"

    @classmethod
    def fit(
        cls,
        history: RatingHistory,
        n_neighbors: int = NEIGHBORS,
        approximate: bool = False,
    ) -> Self:
        """Find each movie's nearest neighbors. With ``approximate``, the search uses a subset of users."""
        if approximate:
            return cls(
                history.profiles,
                approximate_nearest_movies(history.profiles, n_neighbors),
            )
        return cls(
            history.profiles,
            nearest_movies(profile_cells(history.profiles), n_neighbors),
        )

    def rank(self, audience: Audience = Audience()) -> DataFrame:
        """Rank the seed movies' neighbors by the unweighted mean of similarity times seed rating."""
        users = (
            audience.select(self.profiles)
            .where(audience.hides_seen)
            .withColumn("seeds", top_rated_movies())
        )
        user_votes = _select_user_votes(users, audience, "seeds.movie_id", "seeds.cell")
        top_movies = top_n_by_weighted_vote(
            user_votes,
            self._neighbor_lists(),
            audience.keys,
            audience.n,
            divide_by_weights=False,
        )
        return top_movies.withColumnRenamed("feature", "movie_id")

    def _neighbor_lists(self) -> LookupTable:
        neighbor_list = collect_list(struct("neighbor_id", "similarity")).alias("near")
        vectors = (
            self.neighbors.groupBy("movie_id")
            .agg(neighbor_list)
            .selectExpr(
                "movie_id AS id",
                "near.neighbor_id AS features",
                "near.similarity AS weights",
            )
        )
        return LookupTable(
            vectors,
            SparseRows.of,
            _SEEDS_PER_BLOCK,
            size_in_bytes=32 * self.neighbors.count(),
        )

    def _estimates(self, pairs: DataFrame) -> DataFrame:
        """Estimate ratings per user. One profile holds all the required ratings, which avoids a row per neighbor."""
        requests = _requested_movies_by_user(pairs).join(
            self.profiles.drop("copies"), "user_id"
        )
        return weighted_neighbor_means(requests, self._neighbor_lists())

    def _explain(self, recs: DataFrame, movies: DataFrame) -> DataFrame:
        labels = movies.selectExpr(
            "movie_id AS id", "coalesce(title, string(movie_id)) AS label"
        ).dropna()
        labeled_recs = resolve_voter_labels(
            recs, labels, _PAIR_KEYS, MAX_EXPLANATION_SEEDS
        )
        explanation = concat(lit(ITEM_EXPLANATION), array_join("named", ", "))
        return labeled_recs.withColumn("explanation", explanation).drop("named")
