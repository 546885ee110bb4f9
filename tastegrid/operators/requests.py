"""Defaults and validation for recommendation requests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tastegrid.operators.bandit import Policy, assign_epsilon_greedy, choose_model

# Default and maximum recommendation list length.
TOP_N = 10
MAX_N = 50


def is_model_unspecified() -> Column:
    """True where ``model`` is null or empty, which leaves the choice to the bandit."""
    return expr("coalesce(model, '') = ''")


def is_valid_list_length() -> Column:
    """True where ``n`` is an allowed list length."""
    return col("n").between(1, MAX_N)


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill null request options with their defaults, except for the model."""
    return requests.fillna({"n": TOP_N, "exclude_seen": True, "use_cache": True})


def assign_models(
    requests: DataFrame, arms: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Fill in missing models using the bandit policy. Explicitly requested models are left unchanged.

    Adds ``best_model`` (the greedy choice) and ``explored`` (whether the bandit explored instead).
    """
    with_requested_model = requests.withColumn(
        "_asked", when(~is_model_unspecified(), col("model"))
    )
    if policy.strategy == "ucb":
        ucb_columns = {
            "model": choose_model(arms),
            "best_model": None,
            "explored": False,
        }
        assigned = with_requested_model.withColumns(
            {name: lit(value) for name, value in ucb_columns.items()}
        )
    else:
        assigned = assign_epsilon_greedy(
            with_requested_model, arms, policy.epsilon, policy.seed
        )
    return assigned.withColumn("model", coalesce("_asked", "model")).selectExpr(
        *requests.columns,
        "if(_asked IS NULL, string(best_model), null) AS best_model",
        "_asked IS NULL AND explored AS explored",
    )


def is_cache_eligible(models: Iterable[str]) -> Column:
    """True for requests eligible for a cache lookup on one of ``models``. All options must already be filled in."""
    return (
        expr("use_cache AND NOT shadow")
        & is_valid_list_length()
        & col("model").isin(list(models)).eqNullSafe(True)
    )


def filter_cache_eligible(requests: DataFrame, arms: DataFrame) -> DataFrame:
    """Keep valid, non-shadow requests that use a known model and have caching enabled."""
    resolved = assign_models(with_defaults(requests.where("NOT shadow")), arms)
    return resolved.where(col("use_cache") & is_valid_list_length()).join(
        arms.select("model"), "model", "left_semi"
    )
