"""Reference SQL for model evaluation."""

from tastegrid.plans.baseline_sql import (
    popularity_lists_sql,
    popularity_predictions_sql,
    ranking,
)
from tastegrid.plans.deployed_sql import (
    PREDICTED_RATING,
    clip_rating_sql,
    vector_lists_sql,
)
from tastegrid.plans.inputs_sql import (
    ACCEPTED_FEEDBACK_CTE,
    PAIR_DIGEST,
    VALID_RATINGS_CTE,
    matrix_cells_cte,
    round_half_up_sql,
    ranking_metrics_sql,
    split,
    min_support_cte,
)
from tastegrid.plans.neighborhoods_sql import (
    SEEDS_CTE,
    item_based_lists_sql,
    neighbor_predictions_sql,
    neighbors,
    user_based_lists_sql,
)

_UNFILTERED_SPLIT = f"WITH {VALID_RATINGS_CTE}, {split('rated')}"
_SUPPORTED_SPLIT = (
    f"WITH RECURSIVE {VALID_RATINGS_CTE}, {min_support_cte()}, {split('supported')}"
)
_RELEVANT_CTE = (
    "relevant AS (SELECT DISTINCT user_id, movie_id FROM test WHERE rating >= 4)"
)

_TOP_EVAL_USERS_QUERY = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank, user_id, count(*) AS relevant_rows,
       list_sort(list(DISTINCT movie_id)) AS relevant_movies
FROM test WHERE rating >= 4 GROUP BY user_id QUALIFY rank <= 500"""

_TEST_SAMPLE_QUERY = f"""SELECT row_number() OVER (ORDER BY {PAIR_DIGEST}, user_id, movie_id, rating)::INT AS position, *
FROM test QUALIFY position <= 5000"""


def _user_metrics_sql(recommendations_sql: str) -> str:
    return f"""SELECT user_id, relevant, hits, {ranking_metrics_sql("hits", "gain", "relevant")} FROM (
    SELECT user_id, count(*) AS relevant, count(rank) AS hits, sum(1 / log2(rank + 1)) AS gain
    FROM relevant LEFT JOIN ({recommendations_sql}) USING (user_id, movie_id) GROUP BY user_id)"""


def _metrics(predictions_sql: str, recommendations_sql: str) -> str:
    metric_names = ("precision_at_10", "recall_at_10", "ndcg_at_10")
    mean_exprs = ", ".join(
        f"{round_half_up_sql(f'avg({name})', 4)} AS {name}" for name in metric_names
    )
    rmse_expr = round_half_up_sql("sqrt(avg(pow(rating - prediction, 2)))", 4)
    return f"(SELECT {rmse_expr} FROM ({predictions_sql})) AS rmse, {mean_exprs} FROM ({_user_metrics_sql(recommendations_sql)})"


def _model_comparison_sql(eval_ctes: str, sizes: str = "") -> str:
    metrics_by_model = {
        "popularity": _metrics(
            popularity_predictions_sql("asked"),
            popularity_lists_sql("train", "relevant"),
        ),
        "user_cf": _metrics(
            neighbor_predictions_sql("user", "asked"), user_based_lists_sql()
        ),
        "item_cf": _metrics(
            neighbor_predictions_sql("movie", "asked"), item_based_lists_sql()
        ),
    }
    model_ctes = f"{ranking('train')}, {matrix_cells_cte('train')}, {neighbors('user')}, {neighbors('movie')}, {SEEDS_CTE}"
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS model, {sizes} {metrics}"
        for name, metrics in metrics_by_model.items()
    )
    return f"{_SUPPORTED_SPLIT}, {eval_ctes}, {model_ctes} {union_sql}"


TOP_EVAL_USERS = f"{_UNFILTERED_SPLIT} {_TOP_EVAL_USERS_QUERY}"

SAMPLED_RATINGS = f"{_UNFILTERED_SPLIT} {_TEST_SAMPLE_QUERY}"

BASELINE_USER_METRICS = f"""{_UNFILTERED_SPLIT}, {_RELEVANT_CTE}, {ranking("train")}
{_user_metrics_sql(popularity_lists_sql("train", "relevant"))}"""

IMPRESSION_RANKING_METRICS = f"""WITH liked AS (
    SELECT user_id, list(DISTINCT movie_id::VARCHAR) AS ids FROM click_log WHERE reward >= 1 GROUP BY user_id),
shown AS (
    SELECT model, len(ids) AS relevant,
           [r FOR r IN [list_position(string_split(movie_ids, ','), id) FOR id IN ids] IF r <= 10] AS ranks
    FROM impressions JOIN liked USING (user_id))
SELECT model, count(*) AS impressions, avg(precision_at_10) AS precision_at_10, avg(recall_at_10) AS recall_at_10,
       avg(ndcg_at_10) AS ndcg_at_10
FROM (SELECT model, {ranking_metrics_sql("len(ranks)", "list_sum([1 / log2(r + 1) FOR r IN ranks])", "relevant")} FROM shown)
GROUP BY model"""

MODEL_COMPARISON = _model_comparison_sql(
    f"asked AS (SELECT * FROM test), {_RELEVANT_CTE}"
)

QUICK_MODEL_COMPARISON = _model_comparison_sql(
    f"asked AS ({_TEST_SAMPLE_QUERY}), relevant AS (SELECT user_id, unnest(relevant_movies) AS movie_id FROM ({_TOP_EVAL_USERS_QUERY}))",
    sizes="(SELECT count(*) FROM asked) AS sample_rows, count(*) AS users,",
)

_DEPLOYED_PREDICTIONS = f"""SELECT rating, {clip_rating_sql(PREDICTED_RATING)} AS prediction
FROM test LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)"""

DEPLOYED_MODEL_METRICS = f"""WITH {VALID_RATINGS_CTE}, {ACCEPTED_FEEDBACK_CTE}, test AS (SELECT * FROM accepted), {_RELEVANT_CTE}
SELECT {_metrics(_DEPLOYED_PREDICTIONS, vector_lists_sql())}"""

SAVED_MODEL_INVENTORY = f"""{_SUPPORTED_SPLIT}
SELECT model, model IN ('popularity', 'item_cf') AS available,
       if(available, (SELECT count(DISTINCT user_id) FROM train), NULL) AS users,
       if(available, (SELECT count(DISTINCT movie_id) FROM train), NULL) AS movies,
       available AS in_metrics, NULL::DOUBLE AS rmse
FROM unnest(['popularity', 'user_cf', 'item_cf', 'svd', 'ncf', 'two_tower']) slots(model)"""

FEEDBACK_PREDICTIONS = f"""WITH {VALID_RATINGS_CTE}, {ranking("rated")}, {matrix_cells_cte("rated")}, {neighbors("movie")},
pairs AS (SELECT feedback_id, user_id, movie_id FROM feedback WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT feedback_id, a.prediction AS popularity_prediction, b.prediction AS item_cf_prediction
FROM ({popularity_predictions_sql("pairs")}) a JOIN ({neighbor_predictions_sql("movie", "pairs")}) b USING (feedback_id)"""
