"""SQL for the data preparation steps."""

from tastegrid.plans.inputs_sql import (
    ACCEPTED_FEEDBACK_CTE,
    PAIR_DIGEST,
    VALID_RATINGS_CTE,
    matrix_cells_cte,
    split,
    min_support_cte,
)


def _index_maps_cte(source_table: str) -> str:
    return ", ".join(
        f"""{entity}_index AS (
    SELECT {entity}_id, row_number() OVER (ORDER BY {entity}_id) - 1 AS {entity}_idx FROM {source_table} GROUP BY {entity}_id)"""
        for entity in ("user", "movie")
    )


_INDEX_JOINS = "JOIN user_index USING (user_id) JOIN movie_index USING (movie_id)"

PARSED_RATING_LINES = """WITH trimmed AS (
    SELECT line_id, file_name, if(ends_with(line_text, chr(13)), line_text[:-2], line_text) AS line FROM rating_lines),
fields AS (
    SELECT *, [if(len(x) >= 2 AND x[1] = '"' AND x[-1] = '"', x[2:-2], x) FOR x IN string_split(line, ',')] AS f
    FROM trimmed WHERE line NOT IN ('', 'userId,movieId,rating,timestamp')),
checked AS (
    SELECT *, CASE WHEN len(f) != 4 THEN 'bad_shape'
        WHEN NOT (regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')) THEN 'bad_id'
        WHEN NOT regexp_full_match(f[3], '[0-9]+([.][0-9]+)?') THEN 'bad_rating'
        WHEN NOT coalesce(try_cast(f[3] AS DOUBLE) BETWEEN 0.5 AND 5, false) THEN 'bad_rating'
        WHEN NOT regexp_full_match(f[4], '[0-9]{0,18}') THEN 'bad_time' ELSE 'ok' END AS status FROM fields)
SELECT line_id, file_name, status, if(status = 'ok', f[1], NULL)::BIGINT AS user_id,
       if(status = 'ok', f[2], NULL)::BIGINT AS movie_id, if(status = 'ok', f[3], NULL)::DOUBLE AS rating,
       if(status = 'ok', nullif(f[4], ''), NULL)::BIGINT AS rated_at FROM checked"""

CURRENT_RATINGS = f"""WITH {VALID_RATINGS_CTE}, {ACCEPTED_FEEDBACK_CTE},
newer AS (
    SELECT user_id, movie_id, rating, floor(epoch(ts))::BIGINT AS rated_at, 'feedback' AS source FROM accepted
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, feedback_id DESC) = 1)
SELECT * FROM newer UNION ALL
SELECT *, 'history' FROM rated ANTI JOIN newer USING (user_id, movie_id)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

SUPPORTED_RATINGS = (
    f"WITH RECURSIVE {VALID_RATINGS_CTE}, {min_support_cte()} SELECT * FROM supported"
)

SUPPORT_SWEEP = " UNION ALL ".join(
    f"""(WITH RECURSIVE {VALID_RATINGS_CTE}, {min_support_cte(min_user_ratings, min_movie_ratings)}
SELECT {min_user_ratings} AS min_user, {min_movie_ratings} AS min_movie, count(*) AS ratings, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS movies FROM supported)"""
    for min_user_ratings, min_movie_ratings in ((5, 2), (10, 5), (28, 18))
)

TRAINING_DATA = f"""WITH RECURSIVE {VALID_RATINGS_CTE}, {min_support_cte()}
SELECT *, if({PAIR_DIGEST} < '33333333', 'test', 'train') AS split FROM supported"""

INDEX_MAPS = f"""WITH {VALID_RATINGS_CTE}, {_index_maps_cte("rated")}
SELECT 'user' AS kind, user_id AS id, user_idx AS idx FROM user_index UNION ALL SELECT 'movie', * FROM movie_index"""

MATRIX_CELLS = f"""WITH {VALID_RATINGS_CTE}, {_index_maps_cte("rated")}
SELECT user_idx, movie_idx, sum(rating) AS cell FROM rated {_INDEX_JOINS} GROUP BY ALL"""

HELD_OUT_CELLS = f"""WITH {VALID_RATINGS_CTE}, {split("rated")}, {_index_maps_cte("train")}
SELECT user_idx, movie_idx, sum(rating) AS cell FROM test {_INDEX_JOINS} GROUP BY ALL"""

MATRIX_SHAPE = f"""WITH {VALID_RATINGS_CTE}, {matrix_cells_cte("rated")}
SELECT count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, count(*) AS cells,
       count(*) / nullif(users * movies, 0) AS density FROM cells"""

CENTERED_CELLS = f"""WITH {VALID_RATINGS_CTE}, {matrix_cells_cte("rated")}
SELECT *, avg(cell) OVER (PARTITION BY user_id) AS user_mean, cell - user_mean AS centered FROM cells"""

SCALED_EXAMPLES = f"""WITH {VALID_RATINGS_CTE}, {_index_maps_cte("rated")}
SELECT user_idx, movie_idx, rating, (rating - 0.5) / 4.5 AS target FROM rated {_INDEX_JOINS}"""
