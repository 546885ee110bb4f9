"""Persistent recommendation cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tastegrid.jobs.writes import upsert_latest
from tastegrid.operators.cache import ENTRY_RECENCY, entries_from
from tastegrid.sources.stored import StoredTable

_ENTRY_SCHEMA = "cache_key string, user_id bigint, movie_ids string, ts timestamp_ntz, impression_id bigint"


class CacheSnapshot:
    """The latest recommendation list served for each cache key.

    The table is keyed by user because most invalidations are per user.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._table = StoredTable(
            spark, f"{output_dir}/cache", _ENTRY_SCHEMA, key=["user_id"]
        )

    def start_from(self, impressions_df: DataFrame) -> None:
        """Initialize the cache only if it does not exist, so a restart does not restore deleted entries."""
        if not self._table.exists():
            self.store(impressions_df)

    def store(self, impressions_df: DataFrame) -> None:
        """Upsert the served recommendation lists. An older list never overwrites a newer one."""
        upsert_latest(
            self._table, entries_from(impressions_df), ENTRY_RECENCY, per=["cache_key"]
        )

    def invalidate(self, keys_df: DataFrame) -> None:
        """Delete the entries with the given ``cache_key`` values."""
        invalidated_keys_df = keys_df.selectExpr(
            "cache_key", "true AS doomed"
        ).distinct()
        affected_users_df = (
            self.read()
            .join(invalidated_keys_df, "cache_key")
            .select("user_id")
            .distinct()
        )
        entries_df = (
            self.read()
            .join(affected_users_df, "user_id")
            .join(invalidated_keys_df, "cache_key", "left")
        )
        self._table.upsert(
            entries_df.withColumn("movie_ids", when(isnull("doomed"), col("movie_ids")))
        )

    def invalidate_users(self, users_df: DataFrame) -> None:
        """Delete the given users' entries for all models and list lengths, without reading the cache."""
        self._table.delete(users_df)

    def read(self) -> DataFrame:
        """Return all cache entries, including expired ones."""
        return self._table.read().where("movie_ids IS NOT NULL")
