"""Relational helpers: top-k, deduplication, unions and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, pmod, row_number, xxhash64

from tastegrid.session import shuffle_partitions


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark limits each group to ``k`` rows before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def global_top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows overall, ranked from 1; only those rows are ranked in a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_column, row_number().over(Window.orderBy(*order_by)))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``recency_columns``; nulls rank lowest."""
    return top_k_per_group(
        df, keys, [desc_nulls_last(name) for name in recency_columns], 1
    ).drop("rank")


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).drop("id")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key to the full shuffle partition count, before work that is expensive for its input size."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark greatly underestimates size after an explode or a Python UDF."""
    return df.hint("merge")


def hash_sample(df: DataFrame, keys: Sequence[str], size: int, seed: int) -> DataFrame:
    """Return a deterministic pseudo-random sample of at most ``size`` rows."""
    return df.orderBy(xxhash64(lit(seed), *keys), *keys).limit(size)


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def hash_fraction(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in ``[0, 1)``."""
    return hash_bucket(2**53, *keys) / 2**53
