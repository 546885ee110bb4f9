"""Validation of submitted ratings and of messages from the rating topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
)

from tastegrid.functions.events import decode_event, event_time
from tastegrid.functions.ratings import is_valid_rating, reward
from tastegrid.functions.times import epoch_seconds

# The fallback for feedback with a null model, and the maximum valid event time in epoch seconds.
DEFAULT_MODEL = "svd"
MAX_EVENT_TIME = 4_000_000_000


def feedback_status() -> Column:
    """Return the first matching status: ``missing_id``, ``bad_rating`` or ``accepted``."""
    missing_id = isnull("user_id") | isnull("movie_id")
    return (
        when(missing_id, "missing_id")
        .when(is_valid_rating(), "accepted")
        .otherwise("bad_rating")
    )


def is_accepted() -> Column:
    """Return a predicate for accepted feedback that is never null and supports Parquet predicate pushdown."""
    return (
        expr("user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL")
        & is_valid_rating()
    )


def classify_feedback(feedback: DataFrame) -> DataFrame:
    """Add ``status`` and, for accepted rows, ``reward``; fill in the default model."""
    return feedback.withColumns(
        {
            "status": feedback_status(),
            "model": coalesce("model", lit(DEFAULT_MODEL)),
            "reward": when(is_accepted(), reward(col("rating"))),
        }
    )


def accepted_feedback(feedback: DataFrame) -> DataFrame:
    """Return accepted rows of a table or stream with ``model`` and ``reward``. Retries are not deduplicated."""
    return classify_feedback(feedback.where(is_accepted())).drop("status")


def filter_complete_pairs(feedback: DataFrame) -> DataFrame:
    """Return the id columns of rows with non-null ``user_id`` and ``movie_id``, regardless of rating."""
    return feedback.where("user_id IS NOT NULL AND movie_id IS NOT NULL").select(
        "feedback_id", "user_id", "movie_id"
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``status`` (``ok``, ``bad_rating`` or ``unreadable``) and the typed event fields to each message.

    ``rated_at`` is the event time if it is within the valid range, and falls back to ``received_at`` otherwise.
    """
    event = decode_event("payload").withField("timestamp", event_time("payload"))
    # explode acts as an optimization barrier, so downstream filters and projections do not re-parse the payload.
    parsed = messages.withColumn("event", explode(array(event)))
    has_ids = isnotnull("event.user_id") & isnotnull("event.movie_id")
    is_well_formed = (
        isnull("event.flawed") & has_ids & (F.abs("event.rating") < float("inf"))
    )
    sent_at = col("event.timestamp")
    rated_at = when(sent_at.between(0, MAX_EVENT_TIME), floor(sent_at)).otherwise(
        floor(epoch_seconds("received_at")).cast("bigint")
    )
    fields = {
        name: col(f"event.{name}") for name in ("user_id", "movie_id", "rating")
    } | {"rated_at": rated_at}
    flattened = parsed.withColumns(
        {name: when(is_well_formed, value) for name, value in fields.items()}
    ).drop("event")
    status = (
        when(isnull("rating"), "unreadable")
        .when(is_valid_rating(), "ok")
        .otherwise("bad_rating")
    )
    return flattened.withColumn("status", status)


def daily_volume(feedback: DataFrame) -> DataFrame:
    """Compute the count and mean of accepted ratings per UTC day, for a table or a stream."""
    by_day = feedback.where(is_accepted()).groupBy(col("ts").cast("date").alias("day"))
    return by_day.agg(count("*").alias("ratings"), avg("rating").alias("avg_rating"))
