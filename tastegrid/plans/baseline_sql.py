"""Reference SQL for the popularity baseline model."""

from tastegrid.plans.inputs_sql import (
    VALID_RATINGS_CTE,
    round_half_up_sql,
    format_decimal_sql,
    split,
)


def ranking(source: str) -> str:
    """Build the ``ranking`` CTE, which ranks all movies in ``source`` by smoothed mean rating."""
    return f"""ranking AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, movie_id)::INT AS global_rank,
           count(*) OVER () AS ranked
    FROM (SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
                 (sum(rating) + 50 * (SELECT avg(rating) FROM {source})) / (count(*) + 50) AS score
          FROM {source} GROUP BY movie_id))"""


def popularity_lists_sql(source: str, users: str, n: int = 10) -> str:
    """Build a query for the top ``n`` movies in ``ranking`` that each of ``users`` has not rated in ``source``."""
    return f"""
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY global_rank)::INT AS rank
FROM (SELECT user_id, unnest(range(1, {n} + 1 + count(movie_id))) AS depth
      FROM (SELECT DISTINCT user_id FROM {users}) LEFT JOIN {source} USING (user_id) GROUP BY user_id)
JOIN ranking ON global_rank = depth ANTI JOIN {source} USING (user_id, movie_id) QUALIFY rank <= {n}"""


def popularity_predictions_sql(pairs: str) -> str:
    """Build a query that adds the predicted rating from ``ranking`` to each row of ``pairs``."""
    return f"""SELECT p.*, coalesce(score, (SELECT avg(score) FROM ranking)) AS prediction
FROM {pairs} p LEFT JOIN ranking USING (movie_id)"""


POPULARITY_RANKING = f"""WITH {VALID_RATINGS_CTE}, {ranking("rated")}
SELECT movie_id, global_rank AS rank, title, rating_count, avg_rating, score
FROM ranking LEFT JOIN movies USING (movie_id)"""

POPULARITY_LISTS = f"""WITH {VALID_RATINGS_CTE}, {ranking("rated")},
visitors AS (SELECT user_id FROM ratings UNION SELECT user_id FROM rec_requests)
SELECT user_id, rank, movie_id, global_rank, coalesce(title, 'Unknown') AS title, {round_half_up_sql("score", 4)} AS score,
       format('Top {{}}% most popular — rated by {{:,}} users with avg {{}}/5',
              {format_decimal_sql("100 * (1 - global_rank / ranked)", 1)}, rating_count, {format_decimal_sql("avg_rating", 2)}) AS explanation
FROM ({popularity_lists_sql("rated", "visitors")}) LEFT JOIN movies USING (movie_id)"""

POPULARITY_PREDICTIONS = f"WITH {VALID_RATINGS_CTE}, {split('rated')}, {ranking('train')} {popularity_predictions_sql('test')}"
