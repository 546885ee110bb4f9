"""Deterministic train/test splits based only on row contents, so they are unaffected by retries and row order."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    md5,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tastegrid.operators.sequence import expand_copies, kth_smallest
from tastegrid.session import materialize, materialize_with_count, shuffle_partitions

# Fraction of ratings held out for testing, and the seed for all pseudo-random operations.
TEST_FRACTION = 0.2
SEED = 42

ROWS_PER_TASK = 500_000


class TrainTestSplit(NamedTuple):
    """Ratings split into a training set and a test set."""

    train: DataFrame
    test: DataFrame

    def labelled(self) -> DataFrame:
        """Return the union of both sets, labelled by a ``split`` column."""
        return self.train.withColumn("split", lit("train")).unionByName(
            self.test.withColumn("split", lit("test"))
        )


def pair_digest(seed: int = SEED) -> Column:
    """Return the hex MD5 of ``<user_id>-<movie_id>-<seed>``, a sampling key that any SQL engine can reproduce."""
    return md5(concat_ws("-", "user_id", "movie_id", lit(seed)))


def split_by_pair(
    ratings: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> TrainTestSplit:
    """Hold out about ``test_share`` of the user-movie pairs without a shuffle. No pair appears in both sets."""
    is_test = _is_test_pair(test_share, seed)
    return TrainTestSplit(ratings.where(~is_test), ratings.where(is_test))


def materialize_split_by_pair(
    ratings: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> TrainTestSplit:
    """Split like :func:`split_by_pair`, materializing each row's assignment so that later passes do not rehash it."""
    flagged_df = materialize(
        ratings.withColumn("_test", _is_test_pair(test_share, seed))
    )
    is_test = col("_test")
    return TrainTestSplit(
        flagged_df.where(~is_test).drop("_test"),
        flagged_df.where(is_test).drop("_test"),
    )


def split_by_exact_count(
    ratings: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    rows_per_task: int = ROWS_PER_TASK,
) -> TrainTestSplit:
    """Hold out exactly ``ceil(row_count * test_share)`` rows, sampled uniformly.

    Every row, including each duplicate, gets its own 63-bit hash. The rows with the lowest hashes form the
    test set. The cutoff is found from histograms, which avoids a global sort.
    """
    _validate_test_fraction(test_share)
    columns = ratings.columns
    indexed_df = expand_copies(
        _count_duplicates(ratings, rows_per_task), "_copies", "_copy"
    )
    row_hash = shiftrightunsigned(xxhash64(lit(seed), "_copy", *columns), 1)
    hashed_df, row_count = materialize_with_count(
        indexed_df.select(*columns, row_hash.alias("_ticket"))
    )
    test_count = math.ceil(row_count * Fraction(str(test_share)))
    is_test = col("_ticket") <= (
        kth_smallest(hashed_df, "_ticket", test_count) if test_count else -1
    )
    return TrainTestSplit(
        hashed_df.where(~is_test).select(*columns),
        hashed_df.where(is_test).select(*columns),
    )


def _count_duplicates(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``_copies``.

    Nearly all rows are distinct, so an aggregation task holds its entire input. The data is therefore repartitioned
    first, into a number of partitions based on the row count. Duplicates are counted per input partition before
    the partial counts are merged.
    """
    columns = df.columns
    num_partitions = max(
        shuffle_partitions(df.sparkSession), math.ceil(df.count() / rows_per_task)
    )
    partitioned_df = df.withColumn("_source", spark_partition_id()).repartition(
        num_partitions, *columns, "_source"
    )
    partial_counts = partitioned_df.groupBy(*columns, "_source").agg(
        count("*").alias("_copies")
    )
    return (
        partial_counts.repartition(num_partitions, *columns)
        .groupBy(*columns)
        .agg(F.sum("_copies").alias("_copies"))
    )


def _is_test_pair(test_share: float, seed: int) -> Column:
    _validate_test_fraction(test_share)
    return pair_digest(seed) < f"{int(test_share * 16**8):08x}"


def _validate_test_fraction(test_share: float) -> None:
    if not 0 <= test_share < 1:
        raise ValueError(f"test_share must be at least 0 and below 1, not {test_share}")
