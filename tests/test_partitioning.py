"""Tests for splitting data into blocks and distributing them across partitions."""

from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col, spark_partition_id

from tastegrid.operators.partitioning import GroupBlockedTable, group_blocks_round_robin
from tests.helpers import collect_rows, settings


def test_blocks_per_partition_stay_bounded_as_block_count_grows(spark):
    def get_max_blocks_per_partition(num_blocks):
        df = (
            group_blocks_round_robin(spark.range(num_blocks), col("id"), num_blocks)
            .count()
            .select(spark_partition_id())
        )
        return max(Counter(collect_rows(df)).values())

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert get_max_blocks_per_partition(10) == 1
        assert get_max_blocks_per_partition(2048) == get_max_blocks_per_partition(4096)


def test_blocks_are_paired_once_per_group_and_skewed_groups_are_split(spark):
    def summarize_tile(left, right):
        groups = {*left["_group"].to_pylist(), *right["_group"].to_pylist()}
        return pa.table(
            {"groups": [sorted(groups)], "lefts": [len(left)], "rights": [len(right)]}
        )

    left = spark.range(330).selectExpr(
        "id", "int(if(id < 300, 0, 1 + id % 2)) AS _group"
    )
    right = spark.range(90).selectExpr(
        "id", "element_at(array(0, 1, 3), int(id % 3) + 1) AS _group"
    )
    left, right = GroupBlockedTable.of(left, ["id"], 5, 100), GroupBlockedTable.of(
        right, ["id"], 5, 15
    )
    tiles = left.meet(
        right, summarize_tile, "groups array<bigint>, lefts bigint, rights bigint"
    ).collect()
    assert Counter(tuple(tile.groups) for tile in tiles) == {(0,): 6, (1,): 2}
    assert sum(tile.lefts * tile.rights for tile in tiles) == 300 * 30 + 15 * 30
    assert max(tile.lefts for tile in tiles) < 150
