"""SQL for recommendation serving and caching."""

from tastegrid.plans.baseline_sql import POPULARITY_LISTS, popularity_lists_sql, ranking
from tastegrid.plans.deployed_sql import FACTOR_LISTS, vector_lists_sql
from tastegrid.plans.inputs_sql import (
    APPLIED_FEEDBACK_CTE,
    BANDIT_CHOICE,
    VALID_RATINGS_CTE,
    matrix_cells_cte,
    round_half_up_sql,
    min_support_cte,
)
from tastegrid.plans.neighborhoods_sql import (
    ITEM_BASED_LISTS,
    SEEDS_CTE,
    USER_BASED_LISTS,
    item_based_lists_sql,
    neighbors,
    user_based_lists_sql,
)

_REQUESTS_CTE = f"""requests AS (
    SELECT * REPLACE (coalesce(nullif(model, ''), {BANDIT_CHOICE}) AS model, coalesce(n, 10) AS n,
                      coalesce(exclude_seen, true) AS exclude_seen), model AS asked FROM rec_requests)"""


def _collect_lists_sql(model: str, exclude_seen: bool, lists_sql: str) -> str:
    return f"""SELECT '{model}' AS model, {exclude_seen} AS exclude_seen, user_id, list(movie_id ORDER BY rank) AS ids
FROM ({lists_sql}) GROUP BY user_id"""


_TOP_RANKED_MOVIES = """SELECT user_id, movie_id, global_rank AS rank
FROM (SELECT DISTINCT user_id FROM requests), ranking WHERE global_rank <= 50"""

_POPULARITY_ARRAYS = f"""{_collect_lists_sql("popularity", True, popularity_lists_sql("rated", "requests", 50))}
UNION ALL {_collect_lists_sql("popularity", False, _TOP_RANKED_MOVIES)}"""

_ALL_LISTS = f"""WITH RECURSIVE {VALID_RATINGS_CTE}, {min_support_cte()}, {_REQUESTS_CTE}, {ranking("rated")},
user_based AS (
    WITH {matrix_cells_cte("supported")}, {neighbors("user")} SELECT * FROM (
    {_collect_lists_sql("user_cf", True, user_based_lists_sql(50))}
    UNION ALL {_collect_lists_sql("user_cf", False, user_based_lists_sql(50, exclude_seen=False))})),
item_based AS (
    WITH {matrix_cells_cte("rated")}, {neighbors("movie")}, {SEEDS_CTE} {_collect_lists_sql("item_cf", True, item_based_lists_sql(50))}),
lists AS MATERIALIZED (SELECT * FROM (
    {_POPULARITY_ARRAYS} UNION ALL SELECT * FROM user_based UNION ALL SELECT * FROM item_based
    UNION ALL {_collect_lists_sql("svd", True, vector_lists_sql(n=50))}
    UNION ALL {_collect_lists_sql("svd", False, vector_lists_sql(n=50, exclude_seen=False))}))"""

RESPONSES = f"""{_ALL_LISTS}
SELECT request_id, user_id, model,
       CASE WHEN n NOT BETWEEN 1 AND 50 THEN 'bad_n'
            WHEN NOT coalesce(model IN ('popularity', 'user_cf', 'item_cf', 'svd'), false) THEN 'unknown_model'
            WHEN ids IS NULL THEN 'no_recommendations' ELSE 'ok' END AS status,
       if(status = 'ok', array_to_string(ids[:n], ','), NULL) AS movie_ids
FROM requests LEFT JOIN lists USING (model, user_id, exclude_seen) WHERE NOT shadow"""

SHADOW_COMPARISONS = f"""{_ALL_LISTS}
SELECT request_id, shadow_model, r.user_id, coalesce(p.ids[:least(n, 3)], []) AS primary_top3,
       coalesce(s.ids[:least(n, 3)], []) AS shadow_top3,
       coalesce(len(list_intersect(primary_top3, shadow_top3)) / nullif(len(primary_top3), 0), 0) AS overlap
FROM (SELECT *, unnest(['popularity', 'user_cf', 'item_cf']) AS shadow_model
      FROM requests WHERE shadow AND n BETWEEN 1 AND 50) r
LEFT JOIN lists p ON p.model = 'svd' AND p.user_id = r.user_id AND p.exclude_seen = r.exclude_seen
LEFT JOIN lists s ON s.model = shadow_model AND s.user_id = r.user_id AND s.exclude_seen = r.exclude_seen"""

EXTENDED_IMPRESSION_LOG = f"""WITH {VALID_RATINGS_CTE}, {_REQUESTS_CTE}, {ranking("rated")}
SELECT * FROM impressions UNION ALL
SELECT (SELECT coalesce(max(impression_id), 0) FROM impressions) + row_number() OVER (ORDER BY request_id),
       user_id, model, array_to_string(ids[:n], ','), ts
FROM requests JOIN ({_POPULARITY_ARRAYS}) USING (model, user_id, exclude_seen)
WHERE asked = 'popularity' AND NOT shadow AND n BETWEEN 1 AND 50"""

PUBLISHED_ENTRIES = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, user_id, rank, movie_id, title, score, explanation,
       floor(least(score / 5, 1) * 100)::INT AS bar_pct FROM ({lists_sql})"""
    for model, lists_sql in {
        "popularity": POPULARITY_LISTS,
        "user_cf": USER_BASED_LISTS,
        "item_cf": ITEM_BASED_LISTS,
        "svd": FACTOR_LISTS,
    }.items()
)

CACHE_ENTRIES = """
SELECT concat_ws(':', 'rec', user_id, model, len(string_split(movie_ids, ','))) AS cache_key, user_id,
       movie_ids, ts + INTERVAL 1 HOUR AS expires_at, (SELECT max(ts) FROM impressions) <= expires_at AS live
FROM impressions QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY ts DESC, impression_id DESC) = 1"""


def _cache_replay_cte(ttl_seconds: int = 3600) -> str:
    return f"""WITH RECURSIVE {_REQUESTS_CTE}, {APPLIED_FEEDBACK_CTE},
lookups AS MATERIALIZED (
    SELECT request_id, r.user_id, r.model, r.ts, a.ts AS deleted_at,
           concat_ws(':', 'rec', r.user_id, r.model, n) AS cache_key,
           row_number() OVER (PARTITION BY cache_key ORDER BY r.ts, request_id) AS step
    FROM requests r ASOF LEFT JOIN applied a ON r.user_id = a.user_id AND r.ts >= a.ts
    WHERE NOT shadow AND use_cache IS NOT false AND n BETWEEN 1 AND 50 AND r.model IN (SELECT model FROM model_arms)),
replayed AS (
    SELECT *, request_id AS filled_by, ts AS filled_at FROM lookups WHERE step = 1
    UNION ALL
    SELECT * EXCLUDE (hit) REPLACE (if(hit, filled_by, request_id) AS filled_by, if(hit, filled_at, ts) AS filled_at)
    FROM (SELECT l.*, filled_by, filled_at,
                 l.ts <= filled_at + to_seconds({ttl_seconds}) AND coalesce(l.deleted_at <= filled_at, true) AS hit
          FROM replayed p JOIN lookups l ON l.cache_key = p.cache_key AND l.step = p.step + 1))"""


CACHE_LOOKUP_OUTCOMES = f"{_cache_replay_cte()} SELECT request_id, cache_key, filled_by != request_id AS hit, filled_by FROM replayed"

_CACHE_HIT_METRICS = f"""count(*) FILTER (filled_by != request_id) AS hits, count(*) FILTER (filled_by = request_id) AS misses,
       {round_half_up_sql("coalesce(hits / nullif(hits + misses, 0), 0)", 4)} AS hit_rate"""

HIT_RATES_BY_TTL = " UNION ALL ".join(
    f"({_cache_replay_cte(ttl_seconds)} SELECT {ttl_seconds} AS ttl_seconds, {_CACHE_HIT_METRICS} FROM replayed)"
    for ttl_seconds in (300, 3600, 86_400)
)

CACHE_REPORT = f"""{_cache_replay_cte()}
SELECT model, {_CACHE_HIT_METRICS},
       count(DISTINCT cache_key) FILTER (coalesce(last_deleted <= filled_at, true)) AS entries
FROM model_arms LEFT JOIN replayed USING (model)
LEFT JOIN (SELECT user_id, max(ts) AS last_deleted FROM applied GROUP BY user_id) USING (user_id) GROUP BY model"""
