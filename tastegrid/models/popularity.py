"""Popularity baseline: a single global ranking by Bayesian average rating."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from tastegrid.functions.numbers import ranking_order, round_half_up
from tastegrid.models.base import Audience, RatingHistory, Recommender
from tastegrid.operators.describe import movie_statistics
from tastegrid.operators.sequence import with_row_number

# Number of pseudo-ratings at the global mean added to each movie, and the explanation template.
PRIOR_WEIGHT = 50
EXPLANATION = "Top %.1f%% most popular — rated by %,d users with avg %.2f/5"


@dataclass(frozen=True)
class Popularity(Recommender):
    """Popularity model. ``ranking`` holds each movie's ``global_rank``, ``score``, ``explanation`` and rating stats."""

    name: ClassVar[str] = "popularity"
    extra_columns: ClassVar[tuple[str, ...]] = ("global_rank",)

    ranking: DataFrame

    @classmethod
    def fit(cls, history: RatingHistory, prior_weight: float = PRIOR_WEIGHT) -> Self:
        """Rank every rated movie by Bayesian average rating."""
        scores = movie_statistics(history.ratings, prior_weight).withColumnRenamed(
            "bayes_avg", "score"
        )
        ranked = with_row_number(
            scores.drop("rating_std"), ranking_order("score", "movie_id"), "global_rank"
        )
        percentile = 100 * (
            1 - col("global_rank") / scores.selectExpr("count(*)").scalar()
        )
        explanation = format_string(
            EXPLANATION,
            round_half_up(percentile, 1),
            "rating_count",
            round_half_up("avg_rating", 2),
        )
        ranking = ranked.withColumns(
            {"explanation": explanation, "global_rank": col("global_rank").cast("int")}
        )
        return cls(history.profiles, ranking)

    def rank(self, audience: Audience = Audience()) -> DataFrame:
        """Return each user's top ``n`` movies, optionally excluding seen ones. Unknown users also get results.

        For a user who has seen ``s`` movies, the results lie within the first ``n + s`` ranks, so
        the ranks are selected first and only those are joined to the ranking.
        """
        rated = self.profiles.select("user_id", explode("movie_ids").alias("movie_id"))
        seen = (
            rated.join(self.ranking, "movie_id")
            .groupBy("user_id")
            .agg(collect_list("global_rank").alias("seen"))
        )
        excluded = coalesce(when(audience.hides_seen, col("seen")), array())
        ranks = F.slice(
            array_except(sequence(lit(1), size(excluded) + audience.n), excluded),
            1,
            audience.n,
        )
        top_n = audience.select(seen, "left").select(
            *audience.keys, posexplode(ranks).alias("rank", "global_rank")
        )
        return top_n.withColumn("rank", col("rank") + 1).join(
            self.ranking, "global_rank"
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict the movie's score for any user, falling back to the mean score for unrated movies."""
        scored = pairs.join(
            self.ranking.selectExpr("movie_id", "score AS _score"), "movie_id", "left"
        )
        prediction = coalesce("_score", self.ranking.agg(avg("score")).scalar())
        return scored.select(*pairs.columns, prediction.alias("prediction"))

    def _explain(self, recommendations: DataFrame, movies: DataFrame) -> DataFrame:
        return recommendations
