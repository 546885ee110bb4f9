"""Kafka and file-based implementations of the rating topic.

Consumers read rows with ``message_id``, ``payload`` and ``received_at``. Producers write rows
with ``message_id``, ``user_id`` and ``payload``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tastegrid.sources.tables import SCHEMAS, stream_files

# Kafka offsets are unique only within a partition, so message ids interleave offsets from this many partitions.
MAX_KAFKA_PARTITIONS = 65536


def _to_utc_sql(timestamp_expr: str) -> str:
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({timestamp_expr}) * INTERVAL 1 MICROSECOND"


def kafka_records_as_messages(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the consumer message schema."""
    return records.selectExpr(
        f"offset * {MAX_KAFKA_PARTITIONS} + partition AS message_id",
        "cast(value AS string) AS payload",
        f"{_to_utc_sql('timestamp')} AS received_at",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with exactly-once publishing."""

    path: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes ``messages``."""
        records = messages.selectExpr(
            "message_id",
            "payload",
            f"{_to_utc_sql('current_timestamp()')} AS received_at",
        )
        return records.writeStream.format("parquet").option("path", self.path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        return stream_files(spark, SCHEMAS["rating_messages"], self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(SCHEMAS["rating_messages"]).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector."""

    servers: str
    name: str
    starting_offsets: str = "latest"
    messages_per_batch: int = 100_000_000

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that keys messages by user, so each user's messages go to one Kafka partition."""
        records = messages.selectExpr(
            "cast(user_id AS string) AS key", "payload AS value"
        )
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return records.writeStream.format("kafka").options(**options)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": self.messages_per_batch,
        }
        return kafka_records_as_messages(
            spark.readStream.format("kafka").options(**options).load()
        )
