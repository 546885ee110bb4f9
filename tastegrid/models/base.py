"""Training data, audience selection and the base interface shared by all recommenders."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, fields, replace
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, posexplode, when

from tastegrid.functions.numbers import round_half_up
from tastegrid.functions.vectors import array_sum
from tastegrid.operators.matrix import user_profiles
from tastegrid.operators.requests import TOP_N
from tastegrid.operators.skew import skew_aware_join
from tastegrid.session import map_concurrently, materialize

UNKNOWN_TITLE = "Unknown"


class RatingHistory(NamedTuple):
    """Training ratings and the user profiles derived from them."""

    ratings: DataFrame
    profiles: DataFrame

    @classmethod
    def seen_only(cls, ratings: DataFrame) -> RatingHistory:
        """Build lazy profiles with only ``movie_ids``, saving a shuffle. Sufficient for popularity and pretrained vectors."""
        return cls(
            ratings,
            ratings.groupBy("user_id").agg(collect_set("movie_id").alias("movie_ids")),
        )

    @classmethod
    def stored(cls, ratings: DataFrame) -> RatingHistory:
        """Build and materialize full profiles for reuse across passes or models."""
        return cls(ratings, materialize(user_profiles(ratings)))

    def narrowed_to(self, filtered_ratings: DataFrame) -> RatingHistory:
        """Like :meth:`stored` for a subset of a materialized history. Only rebuilds profiles of users with dropped rows."""
        counts = materialize(filtered_ratings.groupBy("user_id").count())
        unchanged = materialize(
            self.profiles.join(counts, "user_id").where(
                array_sum("copies") == col("count")
            )
        )
        changed = materialize(counts.join(unchanged, "user_id", "left_anti"))
        rebuilt = RatingHistory.stored(
            skew_aware_join(
                filtered_ratings, changed, ["user_id"], ["movie_id"], "left_semi"
            )
        )
        return RatingHistory(
            filtered_ratings, unchanged.drop("count").unionByName(rebuilt.profiles)
        )

    def with_profiles_of(self, users: DataFrame) -> RatingHistory:
        """Keep all ratings but filter profiles to ``users``. Sufficient for models that only read profiles when ranking."""
        user_ids = materialize(users.select("user_id").distinct())
        return self._replace(
            profiles=materialize(self.profiles.join(user_ids, "user_id", "left_semi"))
        )


@dataclass(frozen=True)
class Audience:
    """The users to generate recommendations for, and the maximum list length.

    ``users`` has one row per requested list; None selects all users known to the model. Its columns
    identify a list and are passed through to the results. Besides ``user_id`` they may include
    ``exclude_seen``, which overrides the field of the same name.
    """

    users: DataFrame | None = None
    n: int = TOP_N
    exclude_seen: bool = True

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a recommendation list."""
        return ["user_id"] if self.users is None else self.users.columns

    @property
    def hides_seen(self) -> Column:
        """Whether to exclude movies the user has already rated."""
        return (
            col("exclude_seen")
            if "exclude_seen" in self.keys
            else lit(self.exclude_seen)
        )

    @property
    def skip(self) -> Column:
        """The ``skip`` column: the profile's movie IDs if seen movies are excluded, otherwise null."""
        return when(self.hides_seen, col("movie_ids")).alias("skip")

    def select(self, per_user_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the audience to a model's per-user rows, or return them unchanged if ``users`` is None."""
        if self.users is None:
            return per_user_df
        return self.users.join(
            per_user_df,
            [name for name in self.keys if name in per_user_df.columns],
            how,
        )


@dataclass(frozen=True)
class Recommender(ABC):
    """Base class for fitted models. Every field is a DataFrame, and there is no other state to persist."""

    name: ClassVar[str]
    extra_columns: ClassVar[tuple[str, ...]] = ()

    profiles: DataFrame

    @classmethod
    @abstractmethod
    def fit(cls, history: RatingHistory) -> Self:
        """Fit the model to a rating history. Its DataFrames may still be lazy; see :meth:`stored`."""

    @abstractmethod
    def rank(self, audience: Audience = Audience()) -> DataFrame:
        """Return the audience's keys with ``rank``, ``movie_id``, the raw ``score`` and any explanation inputs."""

    @abstractmethod
    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a star-rating ``prediction`` to rows with ``user_id`` and ``movie_id``."""

    @abstractmethod
    def _explain(self, recs: DataFrame, movies: DataFrame) -> DataFrame:
        """Add ``explanation`` to the result of :meth:`rank` and map ``score`` to its display range."""

    def recommend(
        self, movies: DataFrame, audience: Audience = Audience()
    ) -> DataFrame:
        """Return :meth:`rank` results formatted for display, with ``title``, a rounded ``score`` and an ``explanation``."""
        recs = self._explain(self.rank(audience), movies).join(
            movies.select("movie_id", "title"), "movie_id", "left"
        )
        title = coalesce("title", lit(UNKNOWN_TITLE)).alias("title")
        score = round_half_up("score", 4).alias("score")
        return recs.select(
            *audience.keys,
            "rank",
            "movie_id",
            *self.extra_columns,
            title,
            score,
            "explanation",
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the model's DataFrames keyed by field name."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def stored(self) -> Self:
        """Return a copy of the model with its fitted tables materialized for reuse."""
        fitted_tables = {
            name: table for name, table in self.tables().items() if name != "profiles"
        }
        materialized = map_concurrently(
            self.profiles.sparkSession, materialize, fitted_tables.values()
        )
        return replace(self, **dict(zip(fitted_tables, materialized)))

    def coverage(self) -> DataFrame:
        """Return a single row with the number of ``users`` and ``movies`` the model was trained on."""
        entries = self.profiles.select(posexplode("movie_ids"))
        return entries.selectExpr(
            "count_if(pos = 0) AS users", "count(DISTINCT col) AS movies"
        )
