"""Streaming aggregates. State is one row per model or day, so no watermark is needed to drop late rows.

The state store holds the totals, and each batch writes totals rather than increments. Replaying a
batch after a restart is therefore idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastegrid.jobs.bandit_state import BanditState
from tastegrid.operators.bandit import add_totals, pull_totals
from tastegrid.operators.experiments import traffic_counts, with_ctr
from tastegrid.operators.feedback import accepted_feedback, daily_volume
from tastegrid.session import materialize
from tastegrid.sources.stored import StoredTable
from tastegrid.streaming.runner import for_each_batch


def click_through_table(spark: SparkSession, base_dir: str) -> StoredTable:
    """Return the output table for :func:`track_click_through`."""
    return StoredTable(
        spark,
        f"{base_dir}/ctr",
        "model string, impressions bigint, clicks bigint, ctr double",
        ["model"],
    )


def daily_volume_table(spark: SparkSession, base_dir: str) -> StoredTable:
    """Return the output table for :func:`track_daily_volume`."""
    return StoredTable(
        spark,
        f"{base_dir}/daily_volume",
        "day date, ratings bigint, avg_rating double",
        ["day"],
    )


def track_click_through(
    impressions: DataFrame,
    clicks: DataFrame,
    table: StoredTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain impression counts, click counts and click-through rate for every model in either stream."""
    counters = with_ctr(traffic_counts(impressions, clicks))
    return for_each_batch(
        counters, lambda df, _: table.upsert(df), checkpoint, trigger_interval, "update"
    )


def track_daily_volume(
    feedback: DataFrame,
    table: StoredTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the daily rating count and mean, including arbitrarily late rows."""
    return for_each_batch(
        daily_volume(feedback),
        lambda df, _: table.upsert(df),
        checkpoint,
        trigger_interval,
        "update",
    )


def track_rewards(
    feedback: DataFrame,
    state: BanditState,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update the saved bandit state from feedback. The first run stores the initial state with the checkpoint."""
    initial_state = BanditState(feedback.sparkSession, f"{checkpoint}/origin")
    initial_state.start_from(state.read())
    pulls = accepted_feedback(feedback).join(
        initial_state.read().select("model"), "model", "left_semi"
    )

    def save_state(totals: DataFrame, _: int) -> None:
        state.save(add_totals(initial_state.read(), materialize(totals)))

    return for_each_batch(
        pull_totals(pulls),
        save_state,
        f"{checkpoint}/stream",
        trigger_interval,
        "complete",
    )
