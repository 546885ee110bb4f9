"""Negative sampling for retrieval training: rated movies are positives, random unseen movies are negatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tastegrid.operators.matrix import dense_index
from tastegrid.operators.relational import hash_bucket, repartition_by_keys
from tastegrid.operators.split import SEED

NEGATIVES_PER_POSITIVE = 4
POSITIVES_PER_PART = 20_000


def sample_negatives(
    ratings: DataFrame,
    num_negatives: int = NEGATIVES_PER_POSITIVE,
    seed: int = SEED,
    positives_per_part: int = POSITIVES_PER_PART,
) -> DataFrame:
    """For every rating, return the positive in slot 0 and ``num_negatives`` movies the user has not rated.

    Each sample draws an index into the user's unseen movies and resolves it directly. This avoids rejection
    sampling, so samples are uniform and cost the same even for users who have rated nearly every movie.
    Users who have rated every movie get only positives.
    """
    movies = dense_index(ratings, "movie_id", "movie_idx")
    num_movies = movies.count()
    positives = _positives_with_history(ratings, movies, positives_per_part)
    num_unseen = num_movies - size("unseen_below")
    slots = positives.withColumn(
        "slot",
        explode(sequence(lit(0), when(num_unseen > 0, num_negatives).otherwise(0))),
    )
    unseen_index = hash_bucket(
        greatest(num_unseen, lit(1)),
        lit(seed),
        "user_id",
        "positive_id",
        "copy",
        "slot",
    )
    samples = _with_seen_before(
        slots.withColumn("place", unseen_index), num_movies
    ).selectExpr(
        "user_id",
        "positive_id",
        "slot",
        "if(slot = 0, positive_idx, place + seen_before) AS movie_idx",
    )
    return samples.join(movies, "movie_idx", "left").selectExpr(
        "user_id", "positive_id", "slot", "movie_id", "int(slot = 0) AS label"
    )


def _positives_with_history(
    ratings: DataFrame, movies: DataFrame, positives_per_part: int
) -> DataFrame:
    """Return one row per rating with ``unseen_below``, the number of unseen movies preceding each seen movie.

    To limit skew, very active users are salted into n parts, each taking every n-th copy of their ratings.
    """
    pairs = (
        ratings.groupBy("user_id", "movie_id")
        .agg(count("*").alias("copies"))
        .join(movies, "movie_id")
    )
    users = pairs.groupBy("user_id").agg(
        sort_array(collect_list(struct("movie_idx", "movie_id", "copies"))).alias(
            "rated"
        ),
        ceil(F.sum("copies") / positives_per_part).alias("parts"),
    )
    return (
        repartition_by_keys(
            users.withColumn("part", expr("explode(sequence(0, parts - 1))")),
            "user_id",
            "part",
        )
        .withColumn(
            "unseen_below",
            expr("transform(rated.movie_idx, (movie_idx, seen) -> movie_idx - seen)"),
        )
        .selectExpr(
            "* EXCEPT (rated)", "inline(rated) AS (positive_idx, positive_id, copies)"
        )
        .withColumn("first_copy", expr("(part + positive_idx) % parts"))
        .where("first_copy < copies")
        .withColumn("copy", expr("explode(sequence(first_copy, copies - 1, parts))"))
    )


def _with_seen_before(samples: DataFrame, num_movies: int) -> DataFrame:
    """Add the count of seen movies before the unseen movie at ``place``, using a binary search unrolled for codegen."""

    def advance_search(step: int) -> Column:
        return expr(
            f"seen_before + if(get(unseen_below, seen_before + {step - 1}) <= place, {step}, 0)"
        )

    samples = samples.withColumn("seen_before", lit(0))
    for bit in reversed(range(num_movies.bit_length())):
        samples = samples.withColumn("seen_before", advance_search(1 << bit))
    return samples
