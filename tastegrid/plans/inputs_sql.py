"""Common table expressions (CTEs) and SQL fragments shared by multiple analyses."""

VALID_RATINGS_CTE = "rated AS (SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5)"

PAIR_DIGEST = "md5(user_id || '-' || movie_id || '-42')"

ACCEPTED_FEEDBACK_CTE = """accepted AS (
    SELECT * REPLACE (coalesce(model, 'svd') AS model),
           (CASE WHEN rating >= 4 THEN 1 WHEN rating >= 3 THEN 0.5 ELSE 0 END)::DOUBLE AS reward
    FROM feedback WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5)"""

APPLIED_FEEDBACK_CTE = """applied AS (
    SELECT *, feedback_id AS event_id FROM feedback WHERE rating BETWEEN 0.5 AND 5
    AND user_id IN (SELECT user_id FROM user_factors) AND movie_id IN (SELECT movie_id FROM movie_factors))"""

BANDIT_CHOICE = """(
    SELECT model FROM model_arms ORDER BY pulls > 0,
    CASE WHEN pulls > 0 THEN total_reward / pulls + sqrt(2 * ln(sum(pulls) OVER ()) / pulls) END DESC, arm_order
    LIMIT 1)"""


def round_half_up_sql(expr: str, decimals: int) -> str:
    """Build an expression that rounds ``expr`` half up using decimal arithmetic."""
    return f"round(({expr})::DECIMAL(30, 12), {decimals})::DOUBLE"


def format_decimal_sql(expr: str, decimals: int) -> str:
    """Build an expression that formats ``expr`` as a string with a fixed number of decimal places."""
    return f"printf('%.{decimals}f', {round_half_up_sql(expr, decimals)})"


def min_support_cte(min_user_ratings: int = 5, min_movie_ratings: int = 2) -> str:
    """Build the ``supported`` CTE by recursively filtering ``rated`` to the minimum-support thresholds."""
    return f"""peeled AS (
    SELECT *, 0 AS step, -1::BIGINT AS size_before FROM rated
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at, step + 1, size FROM (
        SELECT *, count(*) OVER () AS size, count(*) OVER (PARTITION BY user_id) AS of_user,
               count(*) OVER (PARTITION BY movie_id) AS of_movie FROM peeled)
    WHERE size != size_before AND of_user >= {min_user_ratings} AND of_movie >= {min_movie_ratings}),
supported AS MATERIALIZED (
    SELECT user_id, movie_id, rating, rated_at FROM peeled QUALIFY count(*) OVER (PARTITION BY step) = size_before)"""


def split(source_table: str) -> str:
    """Build the ``train`` and ``test`` CTEs, split by a hash of the user-movie pair."""
    return f"""train AS (SELECT * FROM {source_table} WHERE {PAIR_DIGEST} >= '33333333'),
test AS (SELECT user_id, movie_id, rating FROM {source_table} WHERE {PAIR_DIGEST} < '33333333')"""


def matrix_cells_cte(source_table: str) -> str:
    """Build the ``cells`` CTE: the sum of ratings for each user-movie pair."""
    return f"cells AS MATERIALIZED (SELECT user_id, movie_id, sum(rating) AS cell FROM {source_table} GROUP BY ALL)"


def rank_sql(
    partition_by: str, score: str = "score", tie_break: str = "movie_id"
) -> str:
    """Build a window expression that ranks rows by descending score within each partition."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 9) DESC, {tie_break})::INT"


def ranking_metrics_sql(hit_count: str, dcg: str, relevant_count: str) -> str:
    """Build the precision@10, recall@10 and NDCG@10 expressions for one recommendation list."""
    return f"""{hit_count} / 10 AS precision_at_10, {hit_count} / {relevant_count} AS recall_at_10,
    coalesce({dcg}, 0) / list_sum([1 / log2(r + 2) FOR r IN range(least({relevant_count}, 10))]) AS ndcg_at_10"""


def sgd_updates_cte(learning_rate: float = 0.01) -> str:
    """Build the ``steps`` (SGD updates for the events in ``applied``) and ``learned`` (final state per user) CTEs."""
    return f"""queued AS MATERIALIZED (
    SELECT user_id, event_id, rating, factors AS v, row_number() OVER (PARTITION BY user_id ORDER BY event_id) AS step
    FROM applied JOIN movie_factors USING (movie_id)),
steps AS (
    SELECT user_id, 0::BIGINT AS updates, NULL::BIGINT AS event_id, NULL::DOUBLE AS error, bias, factors
    FROM user_factors
    UNION ALL
    SELECT user_id, step, event_id, error, bias,
           [x[1] + {2 * learning_rate} * error * x[2] FOR x IN list_zip(factors, v)]
    FROM (SELECT q.*, s.bias, s.factors, rating - bias - list_dot_product(factors, v) AS error
          FROM steps s JOIN queued q ON q.user_id = s.user_id AND q.step = s.updates + 1)),
learned AS (SELECT * FROM steps QUALIFY updates = max(updates) OVER (PARTITION BY user_id))"""
