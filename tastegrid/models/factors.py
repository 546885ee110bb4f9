"""Latent factor models that score a user-movie pair from a user vector and a movie vector."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    format_string,
    lit,
    posexplode,
    transform,
    zip_with,
)

from tastegrid.functions.numbers import round_half_up
from tastegrid.functions.ratings import (
    FALLBACK_RATING,
    MAX_RATING,
    MIN_RATING,
    RATING_SPAN,
    clip_to_scale,
    stars_to_unit,
    unit_to_stars,
)
from tastegrid.functions.vectors import dot, literal_array, norm, scale_vector
from tastegrid.models.base import Audience, RatingHistory, Recommender
from tastegrid.operators.factorization import Objective, factorize
from tastegrid.operators.matrix import user_vectors
from tastegrid.operators.relational import single_row_df, repartition_by_keys, union_all
from tastegrid.operators.retrieval import ScoringConfig, retrieve_top_n
from tastegrid.operators.skew import skew_aware_join
from tastegrid.operators.svd import COMPONENTS, truncated_svd

# Embedding dimension, number of training epochs, and an epsilon to avoid dividing by a zero norm.
EMBEDDING_SIZE = 32
EPOCHS = 5
COSINE_EPSILON = 1e-8

CLIPPED_SCORES = ScoringConfig(clip=(MIN_RATING, MAX_RATING))


@dataclass(frozen=True)
class FactorModel(Recommender):
    """Base class for latent factor models.

    ``users`` has ``user_id``, ``bias`` and ``factors``; ``movies`` has ``movie_id`` and ``factors``.
    """

    explanation: ClassVar[str]
    scoring: ClassVar[ScoringConfig] = ScoringConfig()

    users: DataFrame
    movies: DataFrame

    def rank(
        self, audience: Audience = Audience(), scoring: ScoringConfig | None = None
    ) -> DataFrame:
        """Return the top-N movies for each user in the audience who has a factor vector."""
        scoring = scoring or self.scoring
        matches = retrieve_top_n(
            self.queries(audience), self.corpus(), audience.keys, audience.n, scoring
        )
        return matches.withColumnRenamed("match_id", "movie_id")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``known`` (both user and movie have a vector). Cold-start pairs get the fallback rating."""
        users = self.users.selectExpr("user_id", "bias AS _bias", "factors AS _user")
        movies = self.movies.selectExpr("movie_id", "factors AS _movie")
        joined = skew_aware_join(pairs, users, ["user_id"], pairs.columns, "left")
        joined = skew_aware_join(joined, movies, ["movie_id"], pairs.columns, "left")
        predictions = self._with_estimate(
            joined.select(*pairs.columns, "_bias", "_user", "_movie")
        ).withColumns(
            {
                "known": expr("_user IS NOT NULL AND _movie IS NOT NULL"),
                "prediction": coalesce(
                    clip_to_scale(col("_estimate")), lit(FALLBACK_RATING)
                ),
            }
        )
        return predictions.drop("_bias", "_user", "_movie", "_estimate")

    def queries(self, audience: Audience = Audience()) -> DataFrame:
        """Return the audience's vectors and seen movies in the retrieval query schema."""
        users = audience.select(self.users).join(
            self.profiles.select("user_id", "movie_ids"), "user_id", "left"
        )
        queries = users.select(
            *audience.keys,
            expr("factors AS vector"),
            expr("bias AS offset"),
            audience.skip,
        )
        return repartition_by_keys(queries, *audience.keys)

    def corpus(self) -> DataFrame:
        """Return the movie vectors in the retrieval corpus schema."""
        return self.movies.selectExpr("movie_id AS id", "factors AS vector")

    def vectors(self) -> DataFrame:
        """Return the union of user and movie vectors, with columns ``kind``, ``id``, ``bias`` and ``factors``."""
        users = self.users.selectExpr(
            "'user' AS kind", "user_id AS id", "bias", "factors"
        )
        return users.union(
            self.movies.selectExpr("'movie'", "movie_id", "double(null)", "factors")
        )

    def _with_estimate(self, joined: DataFrame) -> DataFrame:
        return joined.withColumn("_estimate", col("_bias") + dot("_user", "_movie"))

    def _explain(self, recs: DataFrame, movies: DataFrame) -> DataFrame:
        explanation = format_string(self.explanation, round_half_up("score", 2))
        return recs.withColumns(
            {"explanation": explanation, "score": clip_to_scale(col("score"))}
        )


@dataclass(frozen=True)
class SVD(FactorModel):
    """Predicts the user's mean rating plus a low-rank approximation of the mean-centered ratings.

    ``spectrum`` has the ``singular_value`` of each ``component``.
    """

    name: ClassVar[str] = "svd"
    explanation: ClassVar[str] = (
        "Predicted %.2f/5 based on your latent preference profile (SVD)"
    )

    spectrum: DataFrame

    @classmethod
    def fit(cls, history: RatingHistory, components: int = COMPONENTS) -> Self:
        """Fit a truncated SVD of the rating matrix."""
        singular_values, users, movies = truncated_svd(history.profiles, components)
        return cls.from_vectors(history, users, movies, singular_values)

    @classmethod
    def from_vectors(
        cls,
        history: RatingHistory,
        users: DataFrame,
        movies: DataFrame,
        singular_values: Sequence[float] = (),
    ) -> Self:
        """Build a model from pretrained vectors. Movie vectors are already scaled, so singular values are only metadata."""
        values = single_row_df(users.sparkSession).select(
            posexplode(literal_array(singular_values, "double"))
        )
        spectrum = values.selectExpr("pos + 1 AS component", "col AS singular_value")
        return cls(history.profiles, users, movies, spectrum)

    def rank(
        self, audience: Audience = Audience(), scoring: ScoringConfig | None = None
    ) -> DataFrame:
        """Rank movies, using clipped predictions for users with online ``updates`` unless ``scoring`` is given."""
        if scoring or "updates" not in self.users.columns:
            return super().rank(audience, scoring)
        configs = {"updates = 0": self.scoring, "updates > 0": CLIPPED_SCORES}
        return union_all(
            replace(self, users=self.users.where(predicate)).rank(
                audience, configs[predicate]
            )
            for predicate in configs
        )


@dataclass(frozen=True)
class ExplicitFactorModel(FactorModel):
    """Biased matrix factorization minimizing squared error on ratings scaled to [0, 1]. Registered as ``ncf``."""

    name: ClassVar[str] = "ncf"
    explanation: ClassVar[str] = "Learned rating model predicted %.2f/5"

    @classmethod
    def fit(
        cls,
        history: RatingHistory,
        size: int = EMBEDDING_SIZE,
        epochs: int = EPOCHS,
        regularization: float = 0.03,
        bias_prior_weight: float = 5.0,
        tolerance: float | None = None,
    ) -> Self:
        """Fit each user-movie pair's mean rating, centered on the global mean, and rescale the model to star ratings.

        The movie bias remains the last element of the movie vector, paired with a constant 1 in the user vector.
        """
        ratings = zip_with(
            "cells", "copies", lambda rating_sum, count: rating_sum / count
        )
        global_mean = (
            history.profiles.select(explode(ratings))
            .agg(avg(stars_to_unit(col("col"))))
            .first()[0]
            or 0.0
        )
        examples = user_vectors(
            history.profiles,
            transform(ratings, lambda rating: stars_to_unit(rating) - global_mean),
        )
        users, movies = factorize(
            examples,
            Objective(size, regularization, bias_prior_weight),
            epochs,
            tolerance,
        )
        bias = unit_to_stars(element_at("factors", -1) + global_mean).alias("bias")
        users = users.select(
            "user_id",
            bias,
            array_append(F.slice("factors", 1, size - 1), 1.0).alias("factors"),
        )
        return cls(
            history.profiles,
            users,
            movies.withColumn("factors", scale_vector("factors", RATING_SPAN)),
        )


@dataclass(frozen=True)
class TwoTower(FactorModel):
    """Implicit-feedback embedding model that treats any rating as positive and retrieves by cosine similarity."""

    name: ClassVar[str] = "two_tower"
    explanation: ClassVar[str] = (
        "Two-Tower retrieval — cosine similarity %.3f in embedding space"
    )
    scoring: ClassVar[ScoringConfig] = ScoringConfig(cosine=True)

    @classmethod
    def fit(
        cls,
        history: RatingHistory,
        size: int = EMBEDDING_SIZE,
        epochs: int = EPOCHS,
        regularization: float = 0.08,
        unseen_weight: float = 0.15,
        tolerance: float | None = None,
    ) -> Self:
        """Fit embeddings with rated movies as positives and all other movies as down-weighted negatives."""
        examples = user_vectors(
            history.profiles, expr("array_repeat(1D, size(movie_ids))")
        )
        objective = Objective(size, regularization, unseen_weight=unseen_weight)
        return cls.from_vectors(
            history, *factorize(examples, objective, epochs, tolerance)
        )

    @classmethod
    def from_vectors(
        cls, history: RatingHistory, users: DataFrame, movies: DataFrame
    ) -> Self:
        """Build a model from pretrained embeddings, ignoring any user bias."""
        return cls(
            history.profiles,
            users.selectExpr("user_id", "0D AS bias", "factors"),
            movies,
        )

    def _with_estimate(self, joined: DataFrame) -> DataFrame:
        similarity = dot("_user", "_movie") / (
            norm("_user") * norm("_movie") + COSINE_EPSILON
        )
        return joined.withColumn("similarity", similarity).withColumn(
            "_estimate", unit_to_stars(col("similarity"))
        )

    def _explain(self, recs: DataFrame, movies: DataFrame) -> DataFrame:
        return recs.withColumn(
            "explanation", format_string(self.explanation, round_half_up("score", 3))
        )
