"""Joins and per-key aggregations that use salting to keep partitions balanced under key skew.

Rows are salted by hashing columns that vary within a key. The other side is replicated only for the salts that
occur for a key, so rare keys add no overhead and hot keys are split into up to ``NUM_SALTS`` buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from tastegrid.operators.relational import hash_bucket
from tastegrid.session import materialize

NUM_SALTS = 4096


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run ``df.join(lookup_df, join_keys, how)`` with salting, for inner, left, semi and anti joins. Reads ``df`` twice."""
    salted_df = df.withColumn("_salt", hash_bucket(NUM_SALTS, *salt_cols))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def hot_key_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`salted_join`, but count rows per key first so that lookup rows are replicated only for hot keys.

    Each key gets a share of ``NUM_SALTS`` proportional to its row count. Fewer than ``NUM_SALTS`` keys can get
    more than one salt, so the hot keys are small enough to broadcast.
    """
    key_counts = materialize(df.groupBy(*join_keys).agg(count("*").alias("_rows")))
    total_rows = key_counts.agg(F.sum("_rows")).first()[0] or 1
    hot_keys_df = key_counts.select(
        *join_keys, ceil(col("_rows") * NUM_SALTS / total_rows).alias("_parts")
    ).where("_parts > 1")

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(broadcast(hot_keys_df), list(join_keys), "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    salts_per_key = coalesce("_parts", lit(1))
    has_null_key = array_contains(array(*map(isnull, join_keys)), True)
    salted_df = add_salt(
        df,
        hash_bucket(when(has_null_key, NUM_SALTS).otherwise(salts_per_key), *salt_cols),
    )
    salted_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), salts_per_key - 1)))
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join with a materialized table, by broadcast if it fits Spark's threshold and by :func:`hot_key_join` otherwise."""
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        int(str(lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= broadcast_threshold
    ):
        return df.join(lookup_df, list(join_keys), how)
    return hot_key_join(df, lookup_df, join_keys, salt_cols, how)


def with_key_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-key aggregates to each row, like a window partitioned by ``keys``. Rows with a null key are dropped.

    Each aggregate is ``(function, value)``. The function must also merge its partial results: ``sum``, ``min`` or ``max``.
    """
    salted_df = df.withColumn("_salt", hash_bucket(NUM_SALTS, *salt_cols))
    partial_aggs = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    key_window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted_df.join(final_aggs, [*keys, "_salt"]).drop("_salt")
