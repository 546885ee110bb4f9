"""Test that the skew-aware join splits only skewed keys across partitions."""

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tastegrid.operators.skew import skew_aware_join
from tests.helpers import assert_same_rows, collect_rows


@pytest.mark.usefixtures("scattered")
def test_splits_only_hot_and_null_keys_across_partitions(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "CASE WHEN id < 20000 THEN 0 WHEN id < 50000 THEN id div 5 END AS key"
    )
    joined_df = skew_aware_join(
        skewed_df,
        spark.range(10_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        ["id"],
        "left",
    )
    grouped = joined_df.withColumn("task", spark_partition_id()).groupBy("key", "value")
    split_keys_df = grouped.agg(
        count("*"), count_distinct("task").alias("tasks")
    ).where("tasks > 1")
    assert_same_rows(
        collect_rows(split_keys_df), [(0, 0, 20_000, 8), (None, None, 10_000, 8)]
    )


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join(spark, how):
    left_df = spark.range(40).selectExpr("id div 2 AS id", "nullif(id % 5, 4) AS key")
    lookup_df = spark.range(8).selectExpr("nullif(id % 4, 3) AS key", "id AS value")
    assert_same_rows(
        collect_rows(skew_aware_join(left_df, lookup_df, ["key"], ["id"], how)),
        collect_rows(left_df.join(lookup_df, "key", how)),
    )
