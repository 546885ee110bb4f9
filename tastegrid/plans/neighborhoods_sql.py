"""SQL for brute-force nearest neighbours and user- and item-based collaborative filtering."""

from tastegrid.plans.inputs_sql import (
    VALID_RATINGS_CTE,
    matrix_cells_cte,
    round_half_up_sql,
    rank_sql,
    format_decimal_sql,
    split,
    min_support_cte,
)

_OTHER_SIDE = {"user": "movie", "movie": "user"}

SEEDS_CTE = f"seeds AS (SELECT user_id, {rank_sql('user_id', 'cell')} AS rank, movie_id, cell FROM cells QUALIFY rank <= 30)"


def neighbors(entity: str) -> str:
    """Build the ``user_neighbors`` or ``movie_neighbors`` CTE from ``cells``: the top 20 by cosine similarity."""
    return f"""{entity}_lengths AS (SELECT {entity}_id AS id, sqrt(sum(cell * cell)) AS length FROM cells GROUP BY ALL),
{entity}_neighbors AS MATERIALIZED (
    SELECT {entity}_id, {rank_sql(f"{entity}_id", "dot / (a.length * b.length)", "neighbor_id")} AS rank, neighbor_id,
           dot / (a.length * b.length) AS similarity
    FROM (SELECT a.{entity}_id, b.{entity}_id AS neighbor_id, sum(a.cell * b.cell) AS dot
          FROM cells a JOIN cells b USING ({_OTHER_SIDE[entity]}_id) WHERE a.{entity}_id != b.{entity}_id GROUP BY ALL)
    JOIN {entity}_lengths a ON a.id = {entity}_id JOIN {entity}_lengths b ON b.id = neighbor_id QUALIFY rank <= 20)"""


def neighbor_predictions_sql(entity: str, pairs_table: str) -> str:
    """Build a query that predicts a rating for each row of ``pairs_table`` from user or movie neighbours."""
    other_entity = _OTHER_SIDE[entity]
    return f"""SELECT p.*, coalesce(estimate, 3.5) AS prediction FROM {pairs_table} p LEFT JOIN (
    SELECT q.user_id, q.movie_id, sum(similarity * cell) / sum(similarity) AS estimate
    FROM (SELECT DISTINCT user_id, movie_id FROM {pairs_table}) q JOIN {entity}_neighbors n USING ({entity}_id)
    JOIN cells c ON c.{entity}_id = n.neighbor_id AND c.{other_entity}_id = q.{other_entity}_id GROUP BY ALL)
USING (user_id, movie_id)"""


def user_based_lists_sql(n: int = 10, exclude_seen: bool = True) -> str:
    """Build a query for each user's top ``n`` recommendations from ``user_neighbors``."""
    return f"""SELECT *, {rank_sql("user_id")} AS rank FROM (
    SELECT n.user_id, c.movie_id, sum(similarity * cell) / sum(similarity) AS score, count(*) AS voters
    FROM user_neighbors n JOIN cells c ON c.user_id = n.neighbor_id GROUP BY ALL)
{"ANTI JOIN cells USING (user_id, movie_id)" if exclude_seen else ""} QUALIFY rank <= {n}"""


def item_based_lists_sql(n: int = 10) -> str:
    """Build a query for each user's top ``n`` recommendations from ``seeds`` and ``movie_neighbors``."""
    return f"""SELECT *, {rank_sql("user_id")} AS rank FROM (
    SELECT user_id, neighbor_id AS movie_id, avg(similarity * cell) AS score
    FROM seeds JOIN movie_neighbors USING (movie_id) GROUP BY user_id, neighbor_id)
ANTI JOIN cells USING (user_id, movie_id) QUALIFY rank <= {n}"""


_ALL_CELLS = f"WITH {VALID_RATINGS_CTE}, {matrix_cells_cte('rated')}"
_SUPPORTED = f"WITH RECURSIVE {VALID_RATINGS_CTE}, {min_support_cte()}"

MOVIE_NEIGHBORS = f"{_ALL_CELLS}, {neighbors('movie')} SELECT * FROM movie_neighbors"

SEED_MOVIES = f"{_ALL_CELLS}, {SEEDS_CTE} SELECT * FROM seeds"

ITEM_BASED_LISTS = f"""{_ALL_CELLS}, {neighbors("movie")}, {SEEDS_CTE}, lists AS ({item_based_lists_sql()}),
sources AS (
    SELECT l.user_id, l.movie_id, coalesce(m.title, s.movie_id::VARCHAR) AS source, min(s.rank) AS first_seed
    FROM seeds s JOIN movie_neighbors n USING (movie_id)
    JOIN lists l ON l.user_id = s.user_id AND l.movie_id = n.neighbor_id
    LEFT JOIN movies m ON m.movie_id = s.movie_id GROUP BY ALL),
named AS (SELECT user_id, movie_id, list(source ORDER BY first_seed)[:3] AS titles FROM sources GROUP BY ALL)
SELECT user_id, rank, movie_id, coalesce(title, 'Unknown') AS title, {round_half_up_sql("score", 4)} AS score,
       'Because you enjoyed: ' || array_to_string(titles, ', ') AS explanation
FROM lists JOIN named USING (user_id, movie_id) LEFT JOIN movies USING (movie_id)"""

ITEM_BASED_PREDICTIONS = f"""WITH {VALID_RATINGS_CTE}, {split("rated")}, {matrix_cells_cte("train")}, {neighbors("movie")}
{neighbor_predictions_sql("movie", "test")}"""

USER_NEIGHBORS = f"{_SUPPORTED}, {matrix_cells_cte('supported')}, {neighbors('user')} SELECT * FROM user_neighbors"

USER_BASED_LISTS = f"""{_SUPPORTED}, {matrix_cells_cte("supported")}, {neighbors("user")}
SELECT user_id, rank, movie_id, coalesce(title, 'Unknown') AS title, {round_half_up_sql("l.score", 4)} AS score,
       format('Liked by {{}} users with similar taste (predicted rating: {{}}/5)', voters, {format_decimal_sql("l.score", 2)})
       AS explanation
FROM ({user_based_lists_sql()}) l LEFT JOIN movies USING (movie_id)"""

USER_BASED_PREDICTIONS = f"""{_SUPPORTED}, {split("supported")}, {matrix_cells_cte("train")}, {neighbors("user")}
{neighbor_predictions_sql("user", "test")}"""
