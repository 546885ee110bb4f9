"""Prediction error and ranking quality metrics."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    expr,
    least,
    lit,
    log2,
    sort_array,
    split,
    sqrt,
    when,
)

from tastegrid.functions.numbers import round_half_up, coalesce_to_zero
from tastegrid.functions.ratings import LIKED_RATING
from tastegrid.operators.relational import force_shuffle_join, global_top_k
from tastegrid.operators.requests import TOP_N
from tastegrid.operators.split import SEED, pair_digest

# Sample sizes for the quick evaluation, and the metric targets that a model should meet.
SAMPLED_RATINGS = 5000
SAMPLED_USERS = 500
TARGETS = {"rmse": 0.9, "precision_at_10": 0.35, "recall_at_10": 0.3}


def ranking_metric_names(k: int = TOP_N) -> list[str]:
    """Return the column names for precision, recall and NDCG at ``k``."""
    return [f"{metric}_at_{k}" for metric in ("precision", "recall", "ndcg")]


METRICS = ["rmse", *ranking_metric_names()]


def relevant_movies(
    test_ratings: DataFrame, threshold: float = LIKED_RATING
) -> DataFrame:
    """Return the distinct user-movie pairs rated at least ``threshold``, with their count of ``relevant_rows``."""
    relevant_ratings = test_ratings.where(col("rating") >= threshold)
    return relevant_ratings.groupBy("user_id", "movie_id").agg(
        count("*").alias("relevant_rows")
    )


def top_users_by_relevant_count(
    relevant: DataFrame, num_users: int = SAMPLED_USERS
) -> DataFrame:
    """Return the top ``num_users`` users by relevant row count, with their ``rank`` and ``relevant_movies``."""
    users = relevant.groupBy("user_id").agg(
        F.sum("relevant_rows").alias("relevant_rows"),
        sort_array(collect_list("movie_id")).alias("relevant_movies"),
    )
    return global_top_k(users, [desc("relevant_rows"), "user_id"], num_users).select(
        "rank", *users.columns
    )


def sample_ratings(
    test_ratings: DataFrame, sample_size: int = SAMPLED_RATINGS, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of at most ``sample_size`` ratings, numbered by ``position``."""
    columns = ["user_id", "movie_id", "rating"]
    hashed = test_ratings.select(*columns, pair_digest(seed).alias("digest"))
    return global_top_k(hashed, ["digest", *columns], sample_size, "position").select(
        "position", *columns
    )


def score_lists(
    recommendations: DataFrame, relevant: DataFrame, k: int = TOP_N
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` per user with relevant movies (0 without recommendations)."""
    top_k = force_shuffle_join(
        recommendations.where(col("rank") <= k).select("user_id", "movie_id", "rank")
    )
    per_user = (
        relevant.join(top_k, ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("relevant"),
            count("rank").alias("hits"),
            F.sum(_discounted_gain()).alias("gain"),
        )
    )
    return (
        per_user.select("user_id", "relevant", "hits", *coalesce_to_zero("gain"))
        .withColumns(_ranking_metrics(k))
        .drop("gain")
    )


def summarize_metrics(
    predictions: DataFrame, list_scores: DataFrame, k: int = TOP_N
) -> DataFrame:
    """Return one row of ``test_rows``, ``users`` and the four metrics (rounded to 4 decimals, null without data)."""
    errors = predictions.selectExpr(
        "true AS is_rating", "pow(rating - prediction, 2) AS squared_error"
    )
    return errors.unionByName(list_scores, allowMissingColumns=True).agg(
        count("is_rating").alias("test_rows"),
        count("user_id").alias("users"),
        round_half_up(sqrt(avg("squared_error")), 4).alias("rmse"),
        *(round_half_up(avg(name), 4).alias(name) for name in ranking_metric_names(k)),
    )


def score_impressions(
    impressions: DataFrame, clicks: DataFrame, k: int = TOP_N
) -> DataFrame:
    """Compute mean ranking metrics per model over the impressions of users who have a click with ``reward >= 1``.

    All three metrics are linear in a list's hits, so impressions are pre-aggregated per model and user before
    joining to clicks. This avoids join skew from shared accounts with many impressions.
    """
    relevant = (
        clicks.where("reward >= 1")
        .selectExpr("user_id", "string(movie_id) AS entry")
        .distinct()
    )
    hits = (
        impressions.withColumn("entries", F.slice(split("movie_ids", ","), 1, k))
        .withColumn("entry", explode(array_distinct("entries")))
        .withColumn("rank", expr("array_position(entries, entry)"))
        .groupBy("model", "user_id", "entry")
        .agg(count("*").alias("hits"), F.sum(_discounted_gain()).alias("gain"))
        .join(relevant, ["user_id", "entry"], "left_semi")
        .selectExpr("model", "user_id", "0L AS lists", "hits", "gain")
    )
    impression_counts = (
        impressions.groupBy("model", "user_id").count().selectExpr("*", "0L", "0D")
    )
    relevant_counts = relevant.groupBy("user_id").agg(count("*").alias("relevant"))
    means = (
        (F.sum(metric) / F.sum("lists")).alias(name)
        for name, metric in _ranking_metrics(k).items()
    )
    return (
        hits.union(impression_counts)
        .join(relevant_counts, "user_id")
        .groupBy("model")
        .agg(F.sum("lists").alias("impressions"), *means)
    )


def compare_to_targets(metrics: DataFrame) -> DataFrame:
    """Return one row per model and metric, with a display ``label`` and whether the score meets its target."""
    scores = metrics.unpivot("model", METRICS, "metric", "score")
    target = coalesce(
        *(when(col("metric") == name, value) for name, value in TARGETS.items())
    )
    return scores.withColumn("target", target).selectExpr(
        "model",
        "metric",
        "initcap(replace(model, '_', ' ')) AS label",
        "score",
        "target",
        "if(metric = 'rmse', score < target, score > target) AS meets_target",
    )


def _discounted_gain() -> Column:
    return 1 / log2(col("rank") + 1)


def _ranking_metrics(k: int) -> dict[str, Column]:
    """Build the ranking metric expressions from the ``hits``, ``gain`` and ``relevant`` columns."""
    ideal_dcgs = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    ideal_dcg = element_at(lit(ideal_dcgs), least("relevant", lit(k)).cast("int"))
    values = (col("hits") / k, col("hits") / col("relevant"), col("gain") / ideal_dcg)
    return dict(zip(ranking_metric_names(k), values))
