"""Tests that the train/test split used to compare models is materialized once and reused across reads."""

from tastegrid.operators.split import split_by_pair
from tastegrid.plans.inputs import load_supported_ratings, load_supported_split
from tests.helpers import assert_same_rows, collect_rows
from tests.test_query_plans import get_query_plan


def test_reading_materialized_split_does_not_rehash_pairs(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    for actual_df, expected_df in zip(
        load_supported_split(spark, data_dir),
        split_by_pair(load_supported_ratings(spark, data_dir)),
    ):
        assert "md5" not in get_query_plan(actual_df)
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
