"""Brute-force reference SQL for scoring and online updates with the deployed vectors."""

from tastegrid.plans.inputs_sql import (
    APPLIED_FEEDBACK_CTE,
    VALID_RATINGS_CTE,
    round_half_up_sql,
    sgd_updates_cte,
    rank_sql,
    format_decimal_sql,
)

PREDICTED_RATING = "u.bias + list_dot_product(u.factors, m.factors)"

_NORM_PRODUCT = "sqrt(list_dot_product(u.factors, u.factors)) * sqrt(list_dot_product(m.factors, m.factors))"
_COSINE = (
    f"coalesce(list_dot_product(u.factors, m.factors) / nullif({_NORM_PRODUCT}, 0), 0)"
)
_FEEDBACK_PAIRS = """feedback f LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
WHERE f.user_id IS NOT NULL AND f.movie_id IS NOT NULL"""


def clip_rating_sql(value: str) -> str:
    """Build an expression that clips ``value`` to the rating scale and replaces null with the fallback rating."""
    return f"greatest(0.5, least(5, coalesce({value}, 3.5)))"


def vector_lists_sql(
    score: str = PREDICTED_RATING,
    users: str = "user_factors",
    n: int = 10,
    exclude_seen: bool = True,
) -> str:
    """Build a query for each user's top ``n`` movies by ``score``."""
    return f"""SELECT *, {rank_sql("user_id")} AS rank
FROM (SELECT user_id, movie_id, {score} AS score FROM {users} u, movie_factors m)
{"ANTI JOIN rated USING (user_id, movie_id)" if exclude_seen else ""} QUALIFY rank <= {n}"""


FACTOR_LISTS = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, rank, movie_id, coalesce(title, 'Unknown') AS title, {round_half_up_sql(clip_rating_sql("l.score"), 4)} AS score,
       'Predicted ' || {format_decimal_sql("l.score", 2)} || '/5 based on your latent preference profile (SVD)' AS explanation
FROM ({vector_lists_sql()}) l LEFT JOIN movies USING (movie_id)"""

FACTOR_PREDICTIONS = f"""SELECT feedback_id, u.factors IS NOT NULL AND m.factors IS NOT NULL AS known,
       {clip_rating_sql(PREDICTED_RATING)} AS prediction FROM {_FEEDBACK_PAIRS}"""

COSINE_LISTS = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, rank, movie_id, coalesce(title, 'Unknown') AS title, {round_half_up_sql("l.score", 4)} AS score,
       'Two-Tower retrieval — cosine similarity ' || {format_decimal_sql("l.score", 3)} || ' in embedding space' AS explanation
FROM ({vector_lists_sql(_COSINE)}) l LEFT JOIN movies USING (movie_id)"""

COSINE_RATINGS = f"""SELECT feedback_id, list_dot_product(u.factors, m.factors) / ({_NORM_PRODUCT} + 1e-8) AS similarity,
       {clip_rating_sql("similarity * 4.5 + 0.5")} AS prediction FROM {_FEEDBACK_PAIRS}"""

NEAREST_VECTORS = f"""WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS factors FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT vec_id, {rank_sql("vec_id", "similarity", "neighbor_id")} AS rank, neighbor_id, similarity FROM (
    SELECT u.vec_id, m.vec_id AS neighbor_id, {_COSINE} AS similarity
    FROM usable u JOIN usable m ON len(u.factors) = len(m.factors) AND u.vec_id != m.vec_id) QUALIFY rank <= 10"""

UPDATED_VECTORS = f"WITH RECURSIVE {APPLIED_FEEDBACK_CTE}, {sgd_updates_cte()} SELECT user_id, updates, bias, factors FROM learned"

LEARNER_REPORT = f"""WITH RECURSIVE {APPLIED_FEEDBACK_CTE}, {sgd_updates_cte()},
outcomes AS (
    SELECT coalesce(f.user_id IS NOT NULL AND f.movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5, false) AS valid,
           u.factors IS NOT NULL AS known_user, m.factors IS NOT NULL AS known_movie, rating - ({PREDICTED_RATING}) AS error
    FROM feedback f LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id))
SELECT count(*) FILTER (NOT valid) AS refused, count(*) FILTER (valid AND NOT known_user) AS unknown_user,
       count(*) FILTER (valid AND known_user AND NOT known_movie) AS unknown_movie,
       count(*) FILTER (valid AND known_user AND known_movie) AS total_updates,
       (SELECT sqrt(avg(error * error)) FROM steps) AS rmse_online,
       sqrt(avg(error * error) FILTER (valid)) AS rmse_frozen FROM outcomes"""

ERRORS_BY_LEARNING_RATE = " UNION ALL ".join(
    f"""(WITH RECURSIVE {APPLIED_FEEDBACK_CTE}, {sgd_updates_cte(rate)}
SELECT {rate}::DOUBLE AS learning_rate, count(error) AS updates, sqrt(avg(error * error)) AS rmse FROM steps)"""
    for rate in (0.003, 0.01, 0.03)
)

REFRESHED_LISTS = f"""WITH RECURSIVE {VALID_RATINGS_CTE}, {APPLIED_FEEDBACK_CTE}, {sgd_updates_cte()},
touched AS (SELECT * FROM learned WHERE updates > 0)
SELECT user_id, rank, movie_id, {round_half_up_sql("score", 4)} AS score FROM ({vector_lists_sql(clip_rating_sql(PREDICTED_RATING), "touched")})"""
