"""Streaming producer and consumers for the rating topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tastegrid.functions.events import encode_event
from tastegrid.functions.numbers import coalesce_to_zero
from tastegrid.functions.ratings import clip_to_scale
from tastegrid.jobs.online import OnlineLearner
from tastegrid.operators.feedback import is_accepted, parse_messages
from tastegrid.operators.relational import union_all
from tastegrid.session import map_concurrently, materialize_with_count, run_concurrently
from tastegrid.sources.stored import StoredTable
from tastegrid.sources.tables import SCHEMAS
from tastegrid.sources.topics import FolderTopic, KafkaTopic
from tastegrid.streaming.runner import for_each_batch, start

_COUNTERS = ("delivered", "produced", "consumed", "unreadable")


def publish_feedback(
    feedback: DataFrame,
    topic: FolderTopic | KafkaTopic,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish every accepted feedback row as a JSON rating event."""
    messages = feedback.where(is_accepted()).select(
        col("feedback_id").alias("message_id"),
        "user_id",
        encode_event().alias("payload"),
    )
    return start(topic.writer(messages), checkpoint, trigger_interval)


class IngestedMessages:
    """Landing tables for the topic: parsed ``events``, the ``quarantine``, and running counters.

    Redelivered messages are deduplicated against stored ids rather than streaming state. This is exact
    regardless of how late they arrive, and avoids state that grows with the topic.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        event_schema = (
            f"message_id bigint, status string, {SCHEMAS['ratings']}, batch_id bigint"
        )
        self.events = StoredTable(
            spark, f"{base_dir}/rating_events", event_schema, id_column="message_id"
        )
        quarantine_schema = f"{event_schema}, payload string"
        self.quarantine = StoredTable(
            spark,
            f"{base_dir}/message_quarantine",
            quarantine_schema,
            id_column="message_id",
        )
        counter_schema = ", ".join(f"{name} bigint" for name in _COUNTERS)
        self._counters = StoredTable(
            spark, f"{base_dir}/topic_counters", counter_schema
        )

    def land(
        self, messages: DataFrame, checkpoint: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Ingest a stream of messages into the landing tables."""
        return for_each_batch(messages, self._land_batch, checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        """Return one row per ingested message, with its ``status``."""
        return (
            self.events.read()
            .unionByName(self.quarantine.read().drop("payload"))
            .drop("batch_id")
        )

    def counters(self, topic_df: DataFrame | None = None) -> DataFrame:
        """Return one row of totals as of the last completed batch. Safe to call while the stream runs.

        Pass all current topic messages as ``topic_df`` to count arrivals at the source; ``backlog`` is then
        the number of messages not yet ingested.
        """
        counts = self._counters.read()
        if topic_df is not None:
            topic_counts = topic_df.selectExpr(
                "count(*) AS delivered", "count(DISTINCT message_id) AS produced"
            )
            counts = counts.drop(*topic_counts.columns).unionByName(
                topic_counts, allowMissingColumns=True
            )
        totals = counts.agg(*(F.sum(name).alias(name) for name in _COUNTERS))
        return totals.select(*coalesce_to_zero(*_COUNTERS)).withColumn(
            "backlog", expr("produced - consumed - unreadable")
        )

    def _land_batch(self, messages: DataFrame, batch_id: int) -> None:
        parsed, num_delivered = materialize_with_count(
            parse_messages(messages).withColumn("batch_id", lit(batch_id))
        )

        def append_new_rows(table: StoredTable, df: DataFrame) -> None:
            table.append(table.unseen(df.drop("received_at")).distinct())

        run_concurrently(
            self.spark,
            lambda: append_new_rows(
                self.events, parsed.where("status = 'ok'").drop("payload")
            ),
            lambda: append_new_rows(self.quarantine, parsed.where("status != 'ok'")),
        )
        if self._counters.position() != batch_id:
            self._count(parsed, batch_id, num_delivered)

    def _count(self, batch: DataFrame, batch_id: int, num_delivered: int) -> None:
        in_range_dfs = map_concurrently(
            self.spark, lambda table: table.near(batch), [self.events, self.quarantine]
        )
        ingested = union_all(df.select("status", "batch_id") for df in in_range_dfs)
        batch_counts = ingested.where(col("batch_id") == batch_id).selectExpr(
            f"{num_delivered}L",
            "count(*)",
            "count_if(status != 'unreadable')",
            "count_if(status = 'unreadable')",
        )
        totals = (
            self._counters.read()
            .union(batch_counts)
            .agg(*(F.sum(name).alias(name) for name in _COUNTERS))
        )
        self._counters.replace(totals, batch_id)


def update_user_vectors_from_topic(
    messages: DataFrame,
    learner: OnlineLearner,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update user vectors from every parseable event, once per message. Out-of-range ratings are clipped."""
    learner.start()
    events = (
        parse_messages(messages)
        .where("status != 'unreadable'")
        .select(
            col("message_id").alias("event_id"),
            "user_id",
            "movie_id",
            clip_to_scale(col("rating")).alias("rating"),
        )
    )
    return for_each_batch(
        events,
        lambda batch, _: learner.learn(batch.distinct()),
        checkpoint,
        trigger_interval,
    )
