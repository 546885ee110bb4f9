"""Multi-armed bandit that selects a model for requests that do not specify one.

An *arms* table has ``model``, ``arm_order``, ``pulls`` and ``total_reward``, with one row per model.
It is small enough to rank in a single partition; logs are aggregated before being joined to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    ln,
    posexplode,
    row_number,
    sqrt,
    struct,
    transform,
    when,
)

from tastegrid.functions.numbers import quantize_score, round_half_up, safe_divide
from tastegrid.functions.vectors import array_sum
from tastegrid.operators.relational import hash_bucket, hash_fraction, single_row_df
from tastegrid.operators.sequence import with_running_sums
from tastegrid.operators.split import SEED

EPSILON = 0.1
MAX_ARMS = 256
STRATEGIES = ("ucb", "epsilon_greedy")


@dataclass(frozen=True)
class Policy:
    """Arm selection policy: upper confidence bound (UCB), or epsilon-greedy with exploration rate ``epsilon``."""

    strategy: str = "ucb"
    epsilon: float = EPSILON
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.strategy not in STRATEGIES:
            raise ValueError(
                f"strategy must be one of {STRATEGIES}, not {self.strategy!r}"
            )
        if not 0 <= self.epsilon <= 1:
            raise ValueError("epsilon must be between 0 and 1")


def create_arms(spark: SparkSession, models: Iterable[str]) -> DataFrame:
    """Create one unpulled arm per model, in the given order."""
    return reset_arm_stats(
        single_row_df(spark).select(
            posexplode(lit(list(models))).alias("arm_order", "model")
        )
    )


def reset_arm_stats(arms: DataFrame) -> DataFrame:
    """Reset each arm's ``pulls`` and ``total_reward`` to zero."""
    return arms.selectExpr("model", "arm_order", "0L AS pulls", "0D AS total_reward")


def pull_totals(clicks: DataFrame) -> DataFrame:
    """Aggregate ``pulls`` and ``total_reward`` per model from a batch or streaming DataFrame of rewards."""
    return clicks.groupBy("model").agg(
        count("*").alias("pulls"), F.sum("reward").alias("total_reward")
    )


def add_totals(arms: DataFrame, totals: DataFrame) -> DataFrame:
    """Add new pull and reward totals to the arms. Models with no matching arm are ignored."""
    increments = totals.selectExpr(
        "model", "pulls AS new_pulls", "total_reward AS new_reward"
    )
    return arms.join(increments, "model", "left").selectExpr(
        "model",
        "arm_order",
        "pulls + coalesce(new_pulls, 0) AS pulls",
        "total_reward + coalesce(new_reward, 0) AS total_reward",
    )


def score_arms(arms: DataFrame) -> DataFrame:
    """Add ``total_pulls``, ``avg_reward``, ``ucb``, and flags for the UCB1 (``chosen``) and greedy (``leads``) arms."""
    pulls = col("pulls")
    rewards = col("total_reward")
    total_pulls = col("total_pulls")

    def is_top_ranked(sort_key: Column) -> Column:
        return row_number().over(Window.orderBy(sort_key, "arm_order")) == 1

    return arms.withColumn(
        "total_pulls", F.sum(pulls).over(Window.partitionBy())
    ).withColumns(
        {
            "avg_reward": safe_divide(rewards, pulls),
            "ucb": _upper_confidence_bound(pulls, rewards, total_pulls),
            "chosen": is_top_ranked(_arm_sort_key(pulls, rewards, total_pulls)),
            "leads": is_top_ranked(-safe_divide(rewards, pulls)),
        }
    )


def arm_report(arms: DataFrame) -> DataFrame:
    """Return rounded statistics for display, flagging the best arm once any arm has been pulled."""
    return score_arms(arms).select(
        "model",
        "pulls",
        "total_pulls",
        round_half_up("total_reward", 2).alias("total_reward"),
        round_half_up("avg_reward", 4).alias("avg_reward"),
        expr("leads AND total_pulls > 0").alias("is_best"),
    )


def choose_model(arms: DataFrame) -> str | None:
    """Return the model of the first unpulled arm, or else of the arm with the highest upper confidence bound."""
    return next(
        (arm.model for arm in _collect_arms(score_arms(arms)) if arm.chosen), None
    )


def assign_epsilon_greedy(
    requests: DataFrame, arms: DataFrame, epsilon: float = EPSILON, seed: int = SEED
) -> DataFrame:
    """Set each request's ``model`` to the best arm, or to a random arm with probability ``epsilon``.

    Also adds ``best_model`` and ``explored``. If any arms are unpulled, all requests go to the first of them.
    """
    scored_arms = _collect_arms(score_arms(arms))
    best_model = lit(next((arm.model for arm in scored_arms if arm.leads), None)).cast(
        "string"
    )
    unpulled = [arm.model for arm in scored_arms if arm.pulls == 0]
    if unpulled or not scored_arms:
        explored = lit(False)
        model = lit(unpulled[0]) if unpulled else best_model
    else:
        explored, random_arm = _exploration(scored_arms, epsilon, seed)
        model = when(explored, random_arm).otherwise(best_model)
    return requests.withColumns(
        {"best_model": best_model, "explored": explored, "model": model}
    )


def replay_choices(
    events: DataFrame,
    arms: DataFrame,
    order_by: Sequence[str],
    policy: Policy = Policy(),
) -> DataFrame:
    """Replay the bandit over an event log. A row counts as a pull if it has a ``reward`` and its ``model`` is an arm.

    Adds ``would_pick``, the policy's choice just before the row, and the ``pulls`` and ``avg_reward`` of
    the pulled arm just after it. The state at any row is a running sum, so the log does not need to be
    processed sequentially. The epsilon-greedy policy derives its random draws from ``request_id``.
    """
    initial_arms = _collect_arms(arms)
    if not initial_arms:
        null_columns = (
            "bigint(null) AS pulls",
            "double(null) AS avg_reward",
            "string(null) AS would_pick",
        )
        return events.selectExpr("*", *null_columns)

    increments, arm_states = {}, []
    for i, arm in enumerate(initial_arms):
        is_pull = col("model").eqNullSafe(arm.model) & isnotnull("reward")
        increments[f"_pulls{i}"] = is_pull.cast("int")
        increments[f"_reward{i}"] = when(is_pull, col("reward")).otherwise(0.0)
        totals = (
            f"_pulls{i} + {arm.pulls} AS pulls",
            f"_reward{i} + {arm.total_reward!r}D AS reward",
        )
        arm_states.append(
            struct(
                lit(arm.model).alias("model"),
                is_pull.alias("is_pull"),
                *map(expr, totals),
            )
        )

    events_with_state = with_running_sums(events, order_by, increments).withColumn(
        "_after", array(*arm_states)
    )
    prev_state_sql = "struct(arm.pulls - int(arm.is_pull) AS pulls, arm.reward - if(arm.is_pull, reward, 0) AS reward)"
    events_with_state = events_with_state.withColumn(
        "_before", expr(f"transform(_after, arm -> {prev_state_sql})")
    )
    # Setting total pulls to 1 zeroes the UCB exploration bonus, which gives the greedy order.
    total_pulls = array_sum("_before.pulls") if policy.strategy == "ucb" else lit(1)
    sort_keys = transform(
        "_before", lambda arm: _arm_sort_key(arm.pulls, arm.reward, total_pulls)
    )
    selected_model = expr(
        "element_at(_after, int(array_position(_reluctance, array_min(_reluctance)))).model"
    )
    if policy.strategy != "ucb":
        explored, random_arm = _exploration(initial_arms, policy.epsilon, policy.seed)
        selected_model = when(
            explored & (array_min("_before.pulls") > 0), random_arm
        ).otherwise(selected_model)
    pulled_arm = expr("get(filter(_after, arm -> arm.is_pull), 0)")
    return events_with_state.withColumns(
        {"_reluctance": sort_keys, "_own": pulled_arm}
    ).select(
        *events.columns,
        "_own.pulls",
        expr("_own.reward / _own.pulls AS avg_reward"),
        selected_model.alias("would_pick"),
    )


def _exploration(
    arms: Sequence[Row], epsilon: float, seed: int
) -> tuple[Column, Column]:
    """Return columns for whether a request explores and the random arm assigned if it does."""
    arm_index = hash_bucket(len(arms), lit(seed), lit("arm"), "request_id").cast("int")
    explored = hash_fraction(lit(seed), lit("explore"), "request_id") < epsilon
    return explored, get(lit([arm.model for arm in arms]), arm_index)


def _upper_confidence_bound(
    pulls: Column, rewards: Column, total_pulls: Column
) -> Column:
    return when(pulls > 0, rewards / pulls + sqrt(2 * ln(total_pulls) / pulls))


def _arm_sort_key(pulls: Column, rewards: Column, total_pulls: Column) -> Column:
    """Return an ascending sort key that puts unpulled arms first, then the rest by descending UCB."""
    return coalesce(
        -quantize_score(_upper_confidence_bound(pulls, rewards, total_pulls)),
        lit(float("-inf")),
    )


def _collect_arms(arms: DataFrame) -> list[Row]:
    rows = arms.orderBy("arm_order").take(MAX_ARMS + 1)
    if len(rows) > MAX_ARMS:
        raise ValueError(f"a bandit has at most {MAX_ARMS} arms")
    return rows
