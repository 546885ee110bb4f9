"""SQL for the final state of the streaming jobs after all input has been processed."""

from tastegrid.plans.experiments_sql import CTR, COUNTS_BY_SERVED_MODEL, scored_arms_cte
from tastegrid.plans.inputs_sql import (
    ACCEPTED_FEEDBACK_CTE,
    APPLIED_FEEDBACK_CTE,
    sgd_updates_cte,
)
from tastegrid.plans.serving_sql import CACHE_ENTRIES


def _json_field_sql(field_name: str, data_type: str) -> str:
    json_types = (
        "'BIGINT', 'UBIGINT'"
        if data_type == "BIGINT"
        else "'BIGINT', 'UBIGINT', 'DOUBLE'"
    )
    return f"if(json_type(doc, '$.{field_name}') IN ({json_types}), try_cast(doc ->> '$.{field_name}' AS {data_type}), NULL)"


_MESSAGES_CTE = f"""decoded AS (
    SELECT message_id, received_at, {_json_field_sql("user_id", "BIGINT")} AS u, {_json_field_sql("movie_id", "BIGINT")} AS m,
           {_json_field_sql("rating", "DOUBLE")} AS r, {_json_field_sql("timestamp", "DOUBLE")} AS t,
           coalesce(u IS NOT NULL AND m IS NOT NULL AND isfinite(r), false) AS readable
    FROM (SELECT DISTINCT message_id, received_at, if(json_valid(payload), payload, NULL) AS doc FROM rating_messages)),
messages AS (
    SELECT message_id, CASE WHEN NOT readable THEN 'unreadable' WHEN r BETWEEN 0.5 AND 5 THEN 'ok'
                            ELSE 'bad_rating' END AS status,
           if(readable, u, NULL) AS user_id, if(readable, m, NULL) AS movie_id, if(readable, r, NULL) AS rating,
           if(readable, floor(if(t BETWEEN 0 AND 4e9, t, epoch(received_at))), NULL)::BIGINT AS rated_at
    FROM decoded)"""

CLICK_THROUGH_COUNTERS = f"SELECT *, {CTR} AS ctr FROM ({COUNTS_BY_SERVED_MODEL})"

DAILY_VOLUME = f"""WITH {ACCEPTED_FEEDBACK_CTE}
SELECT ts::DATE AS day, count(*) AS ratings, avg(rating) AS avg_rating FROM accepted GROUP BY day"""

REWARDED_ARMS = f"""WITH {ACCEPTED_FEEDBACK_CTE}, {scored_arms_cte("accepted", True)}
SELECT model, pulls, total_reward, ucb, chosen FROM arms"""

INGESTED_MESSAGES = f"WITH {_MESSAGES_CTE} SELECT * FROM messages"

TOPIC_COUNTERS = f"""WITH {_MESSAGES_CTE}
SELECT (SELECT count(*) FROM rating_messages) AS delivered, count(*) AS produced, count(rating) AS consumed,
       count(*) - count(rating) AS unreadable, 0::BIGINT AS backlog FROM messages"""

STREAM_UPDATED_VECTORS = f"""WITH RECURSIVE {_MESSAGES_CTE},
applied AS (
    SELECT message_id AS event_id, user_id, movie_id, greatest(0.5, least(5, rating)) AS rating
    FROM messages WHERE status != 'unreadable'),
{sgd_updates_cte()}
SELECT user_id, updates, event_id AS last_message_id, factors FROM learned WHERE updates > 0"""

FEEDBACK_LOOP_REPORT = f"""WITH {ACCEPTED_FEEDBACK_CTE}, {APPLIED_FEEDBACK_CTE},
counted AS (
    SELECT model, count(*) AS clicks, count(event_id) AS updates, sum(reward) AS earned
    FROM accepted LEFT JOIN (SELECT event_id FROM applied) ON event_id = feedback_id GROUP BY model)
SELECT model, coalesce(clicks, 0) AS clicks_logged, coalesce(updates, 0) AS vector_updates,
       pulls + clicks_logged AS pulls, total_reward + coalesce(earned, 0) AS total_reward
FROM counted FULL JOIN model_arms USING (model)"""

CACHE_ENTRIES_AFTER_INVALIDATION = f"""WITH {APPLIED_FEEDBACK_CTE}
SELECT cache_key, user_id, movie_ids FROM ({CACHE_ENTRIES}) ANTI JOIN applied USING (user_id)"""
