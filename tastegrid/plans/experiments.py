"""Log-based analyses of click-through rates, the multi-armed bandit and shadow models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs.bandit_state import BanditState
from tastegrid.jobs.feedback import FeedbackLedger
from tastegrid.operators import bandit, experiments
from tastegrid.operators.requests import is_model_unspecified
from tastegrid.session import scratch_path
from tastegrid.sources.tables import read_table


def ctr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impressions, clicks and click-through rate per served model and overall."""
    logs = (read_table(spark, data_dir, name) for name in ("impressions", "click_log"))
    return experiments.click_through_report(*logs)


def ctr_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click-through rate for every arm and logged model name, exposing clicks attributed to unknown models."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("model_arms", "impressions", "click_log")
    )
    return experiments.click_through_of(*tables)


def shadow_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between the shadow and primary recommendations for each shadow log entry."""
    entries = read_table(spark, data_dir, "shadow_log")
    return entries.select(
        "entry_id", "user_id", "shadow_model", experiments.agreement().alias("overlap")
    )


def shadow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shadow model with the primary on recommendation overlap and latency."""
    return experiments.compare_shadows(read_table(spark, data_dir, "shadow_log"))


def shadow_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shadow model's tail latency and the runs that missed the latency target."""
    return experiments.shadow_latencies(read_table(spark, data_dir, "shadow_log"))


def experiment_report(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Report click-through rate, bandit state and shadow overlap for every model, or only ``model`` if given."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("model_arms", "impressions", "click_log", "shadow_log")
    )
    return experiments.experiment_overview(*tables, model=model)


def bandit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pulls and rewards per arm from the click log and identify the best arm so far."""
    return bandit.arm_report(_arms_from_click_log(spark, data_dir))


def bandit_ucb_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's upper confidence bound and flag the arm that would serve the next request."""
    return bandit.score_arms(_arms_from_click_log(spark, data_dir)).select(
        "model", "pulls", "ucb", "chosen"
    )


def bandit_epsilon_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the best arm to each request without a model, or a random arm with probability 0.1."""
    requests = (
        read_table(spark, data_dir, "rec_requests")
        .where("NOT shadow")
        .where(is_model_unspecified())
    )
    assigned = bandit.assign_epsilon_greedy(
        requests, _arms_from_click_log(spark, data_dir)
    )
    return assigned.select("request_id", "best_model", "explored", "model")


def bandit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the click log, returning the preferred arm before each pull and the pulled arm's statistics after it."""
    return _replay_click_log(
        bandit.reset_arm_stats(read_table(spark, data_dir, "model_arms")), data_dir
    )


def bandit_replay_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay like :func:`bandit_replay`, but start from the saved pulls and rewards, as the live service does."""
    return _replay_click_log(read_table(spark, data_dir, "model_arms"), data_dir)


def bandit_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the bandit from its saved state, apply subsequent clicks and return the updated state."""
    state = BanditState(spark, scratch_path(spark, "bandit"))
    state.start_from(read_table(spark, data_dir, "model_arms"))
    state.count_clicks(read_table(spark, data_dir, "click_log"))
    arms = bandit.score_arms(state.read())
    return arms.select(
        "model", "arm_order", "pulls", "total_reward", "avg_reward", "total_pulls"
    )


def process_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish submitted ratings, log their clicks and reward the bandit. Return one outcome per row."""
    ledger = FeedbackLedger(spark, scratch_path(spark, "feedback"))
    ledger.start_from(
        read_table(spark, data_dir, "model_arms"),
        read_table(spark, data_dir, "click_log"),
    )
    ledger.process(read_table(spark, data_dir, "feedback"))
    return ledger.outcomes.read().select(
        "feedback_id", "status", "model", "reward", "click_id", "arm_updated"
    )


def _replay_click_log(arms: DataFrame, data_dir: str) -> DataFrame:
    pulls = read_table(arms.sparkSession, data_dir, "click_log").join(
        arms, "model", "left_semi"
    )
    return bandit.replay_choices(
        pulls.select("click_id", "model", "reward"), arms, ["click_id"]
    ).drop("reward")


def _arms_from_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    arms = bandit.reset_arm_stats(read_table(spark, data_dir, "model_arms"))
    return bandit.add_totals(
        arms, bandit.pull_totals(read_table(spark, data_dir, "click_log"))
    )
