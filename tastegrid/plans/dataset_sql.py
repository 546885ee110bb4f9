"""Reference SQL for the dataset analyses."""

from tastegrid.plans.inputs_sql import (
    VALID_RATINGS_CTE,
    round_half_up_sql,
    min_support_cte,
)

_EXPLODED_GENRES_CTE = """pieces AS (
    SELECT * FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(no genres listed)'))"""


def _activity_bins_cte(source: str) -> str:
    return f"""activity AS (
    SELECT count(*) AS given, min(count(*)) OVER () AS lo, max(count(*)) OVER () AS hi FROM {source} GROUP BY user_id),
bins AS (
    SELECT bin::INT AS bin, count(given) AS users FROM range(50) b(bin)
    LEFT JOIN activity ON bin = if(hi = lo, 0, least(49, 50 * (given - lo) // (hi - lo))) GROUP BY bin)"""


LOAD_REPORT = f"""WITH {VALID_RATINGS_CTE}
SELECT (SELECT count(*) FROM ratings) AS input_rows, count(*) AS ratings, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS movies, {round_half_up_sql("avg(rating)", 2)} AS avg_rating FROM rated"""

RATING_COUNTS = f"""WITH {VALID_RATINGS_CTE}
SELECT rating, row_number() OVER (ORDER BY rating)::INT AS position, count(*) AS ratings FROM rated GROUP BY rating"""

ACTIVITY_HISTOGRAM = f"""WITH {VALID_RATINGS_CTE}, {_activity_bins_cte("rated")}
SELECT bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end, users
FROM bins, (SELECT DISTINCT lo, hi FROM activity)"""

MOVIE_FEATURES = f"""WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating, coalesce(stddev_samp(rating), 0) AS rating_std,
       (sum(rating) + 10 * (SELECT avg(rating) FROM rated)) / (count(*) + 10) AS bayes_avg, title, genres
FROM rated LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title, genres"""

SEEN_MOVIES = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS seen, count(*) AS ratings, avg(rating) AS mean_rating
FROM rated GROUP BY user_id"""

WATCH_HISTORY = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INT AS position,
       movie_id, title, rating FROM rated LEFT JOIN movies USING (movie_id)"""

TOP_GENRES = f"""WITH {_EXPLODED_GENRES_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank, genre, count(*) AS occurrences
FROM pieces GROUP BY genre QUALIFY rank <= 20"""

GENRE_FLAGS = f"""WITH {_EXPLODED_GENRES_CTE},
vocabulary AS (SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INT AS position FROM pieces GROUP BY genre)
SELECT movie_id, genre, position, coalesce(contains(genres, genre)::INT, 0) AS flag,
       coalesce(list_contains(string_split(genres, '|'), genre)::INT, 0) AS listed FROM movies, vocabulary"""

DASHBOARD_FIGURES = f"""WITH RECURSIVE {VALID_RATINGS_CTE}, {min_support_cte()}, {_activity_bins_cte("supported")}
SELECT 'kpi' AS section, unnest([1, 2, 3, 4]) AS position,
       unnest(['ratings', 'users', 'movies', 'avg_rating']) AS label,
       NULL::DOUBLE AS x, unnest([count(*), count(DISTINCT user_id), count(DISTINCT movie_id), avg(rating)]) AS y
FROM supported
UNION ALL SELECT 'rating', row_number() OVER (ORDER BY rating)::INT, NULL, rating, count(*)
          FROM supported GROUP BY rating
UNION ALL SELECT 'activity', bin + 1, NULL, NULL, users FROM bins
UNION ALL SELECT 'genre', rank, genre, NULL, occurrences FROM ({TOP_GENRES})"""
