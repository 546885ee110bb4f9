"""SQL for click-through rates, the UCB bandit and shadow model comparisons."""

from tastegrid.plans.inputs_sql import round_half_up_sql

_OVERLAP = """coalesce(len(list_intersect(list_distinct(primary_top3), shadow_top3))
    / nullif(len(list_distinct(primary_top3)), 0), 0)"""

CTR = round_half_up_sql("coalesce(clicks / nullif(impressions, 0), 0)", 4)

COUNTS_BY_SERVED_MODEL = """SELECT model, count(*) AS impressions,
       (SELECT count(*) FROM click_log c WHERE c.model = i.model) AS clicks FROM impressions i GROUP BY model"""


def scored_arms_cte(log_table: str, from_saved_state: bool) -> str:
    """Build the ``arms`` CTE: each arm's statistics and UCB score after applying the pulls in ``log_table``."""
    state_weight = int(from_saved_state)
    return f"""pulled AS (
    SELECT model, arm_order, {state_weight} * any_value(a.pulls) + count(reward) AS pulls,
           {state_weight} * any_value(a.total_reward) + coalesce(sum(reward), 0) AS total_reward
    FROM model_arms a LEFT JOIN {log_table} USING (model) GROUP BY model, arm_order),
bounded AS (
    SELECT *, sum(pulls) OVER ()::BIGINT AS total_pulls, if(pulls > 0, total_reward / pulls, 0) AS avg_reward,
           if(pulls > 0, avg_reward + sqrt(2 * ln(total_pulls) / pulls), NULL) AS ucb FROM pulled),
arms AS (SELECT *, row_number() OVER (ORDER BY round(ucb, 9) DESC NULLS FIRST, arm_order) = 1 AS chosen FROM bounded)"""


CLICK_THROUGH_REPORT = f"""SELECT *, {CTR} AS ctr FROM (
    SELECT 'model' AS scope, * FROM ({COUNTS_BY_SERVED_MODEL})
    UNION ALL SELECT 'overall', 'all', (SELECT count(*) FROM impressions), (SELECT count(*) FROM click_log))"""

CLICK_THROUGH_BY_NAME = f"""SELECT *, {CTR} AS ctr FROM (
    SELECT model, (SELECT count(*) FROM impressions i WHERE i.model = n.model) AS impressions,
           (SELECT count(*) FROM click_log c WHERE c.model = n.model) AS clicks
    FROM (SELECT model FROM model_arms UNION SELECT model FROM impressions UNION SELECT model FROM click_log) n)"""

SHADOW_AGREEMENT = (
    f"SELECT entry_id, user_id, shadow_model, {_OVERLAP} AS overlap FROM shadow_log"
)

SHADOW_COMPARISON = f"""SELECT shadow_model, count(*) AS comparisons,
       (SELECT count(*) FROM shadow_log) AS total_comparisons, {round_half_up_sql(f"avg({_OVERLAP})", 3)} AS avg_overlap,
       {round_half_up_sql("avg(shadow_latency)", 1)} AS avg_latency_ms, {round_half_up_sql("avg(primary_latency)", 1)} AS primary_latency_ms
FROM shadow_log GROUP BY shadow_model"""

EXPERIMENT_OVERVIEW = f"""WITH {scored_arms_cte("click_log", True)},
counted AS (
    SELECT *, (SELECT count(*) FROM impressions i WHERE i.model = a.model) AS impressions,
           (SELECT count(*) FROM click_log c WHERE c.model = a.model) AS clicks FROM arms a)
SELECT model, impressions, clicks, {CTR} AS ctr, pulls, {round_half_up_sql("avg_reward", 4)} AS avg_reward,
       coalesce(comparisons, 0) AS comparisons, avg_overlap
FROM counted LEFT JOIN ({SHADOW_COMPARISON}) ON model = shadow_model"""

ARM_REPORT = f"""WITH {scored_arms_cte("click_log", False)}
SELECT model, pulls, total_pulls, {round_half_up_sql("total_reward", 2)} AS total_reward,
       {round_half_up_sql("avg_reward", 4)} AS avg_reward,
       total_pulls > 0 AND row_number() OVER (ORDER BY arms.avg_reward DESC, arm_order) = 1 AS is_best FROM arms"""

UPPER_CONFIDENCE_BOUNDS = f"WITH {scored_arms_cte('click_log', False)} SELECT model, pulls, ucb, chosen FROM arms"

RESUMED_ARMS = f"""WITH {scored_arms_cte("click_log", True)}
SELECT model, arm_order, pulls, total_reward, avg_reward, total_pulls FROM arms"""


def _bandit_replay_sql(from_saved_state: bool) -> str:
    state_weight = int(from_saved_state)
    return f"""WITH arms AS (
    SELECT model, arm_order, {state_weight} * pulls AS old_pulls, {state_weight} * total_reward AS old_reward FROM model_arms),
log AS (SELECT * FROM click_log SEMI JOIN arms USING (model)),
states AS (
    SELECT click_id, a.model, arm_order, old_pulls + count(*) FILTER (log.model = a.model) OVER so_far AS n,
           old_reward + coalesce(sum(reward) FILTER (log.model = a.model) OVER so_far, 0) AS earned
    FROM log, arms a
    WINDOW so_far AS (PARTITION BY a.model ORDER BY click_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
picks AS (
    SELECT click_id, model AS would_pick FROM (SELECT *, sum(n) OVER (PARTITION BY click_id) AS earlier FROM states)
    QUALIFY row_number() OVER (
        PARTITION BY click_id
        ORDER BY if(n > 0, round(earned / n + sqrt(2 * ln(earlier) / n), 9), NULL) DESC NULLS FIRST, arm_order) = 1)
SELECT click_id, model, old_pulls + count(*) OVER own AS pulls,
       (old_reward + sum(reward) OVER own) / (old_pulls + count(*) OVER own) AS avg_reward, would_pick
FROM log JOIN arms USING (model) JOIN picks USING (click_id) WINDOW own AS (PARTITION BY model ORDER BY click_id)"""


REPLAYED_CHOICES = _bandit_replay_sql(from_saved_state=False)

RESUMED_CHOICES = _bandit_replay_sql(from_saved_state=True)

FEEDBACK_OUTCOMES = """WITH checked AS (
    SELECT * REPLACE (coalesce(model, 'svd') AS model),
           CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
                WHEN rating BETWEEN 0.5 AND 5 THEN 'accepted' ELSE 'bad_rating' END AS status, status = 'accepted' AS ok
    FROM feedback)
SELECT feedback_id, status, model,
       (CASE WHEN NOT ok THEN NULL WHEN rating >= 4 THEN 1 WHEN rating >= 3 THEN 0.5 ELSE 0 END)::DOUBLE AS reward,
       if(ok, (SELECT coalesce(max(click_id), 0) FROM click_log)
              + row_number() OVER (PARTITION BY ok ORDER BY feedback_id), NULL) AS click_id,
       ok AND model IN (SELECT model FROM model_arms) AS arm_updated FROM checked"""
