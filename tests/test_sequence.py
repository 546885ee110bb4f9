"""Tests for row numbering, running sums and k-th smallest selection across partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit

from tastegrid.operators.sequence import (
    expand_copies,
    kth_smallest,
    with_row_number,
    with_running_sums,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.tables import make_df

pytestmark = pytest.mark.usefixtures("scattered")


def test_row_numbers_are_contiguous_with_skewed_sort_key(spark):
    values = [7] * 100 + list(range(-50, 50)) + [2**62, -(2**62)]
    df = make_df(spark, "value bigint", [(value,) for value in values])
    result_df = with_row_number(df, [desc("value")], "number", start=5)
    assert_same_rows(
        collect_rows(result_df),
        [
            (value, number)
            for number, value in enumerate(sorted(values, reverse=True), 5)
        ],
    )


def test_running_sums_accumulate_across_range_partitions(spark):
    amounts = [random.Random(key).uniform(-1, 1) for key in range(200)]
    df = make_df(spark, "key bigint, amount double", list(enumerate(amounts))[::-1])
    result_df = with_running_sums(df, ["key"], {"total": col("amount"), "rows": lit(1)})
    assert_same_rows(
        collect_rows(result_df),
        zip(range(200), amounts, accumulate(amounts), range(1, 201)),
    )


def test_large_copy_counts_are_expanded_in_chunks(spark):
    counts_df = make_df(
        spark, "key string, copies bigint", [("a", 1), ("b", 10), ("c", 23), (None, 2)]
    )
    expected = [
        (key, copy) for key, copies in collect_rows(counts_df) for copy in range(copies)
    ]
    assert_same_rows(
        collect_rows(expand_copies(counts_df, "copies", "copy", chunk=5)), expected
    )


@pytest.mark.parametrize("k", [1, 3, 40, 150, 260])
def test_kth_smallest_matches_full_sort(spark, k):
    values = (
        [random.Random(seed).getrandbits(63) for seed in range(200)]
        + [0, 2**63 - 1]
        + [99] * 58
    )
    df = make_df(spark, "value bigint", [(value,) for value in values])
    assert kth_smallest(df, "value", k, sorted_rows=2) == sorted(values)[k - 1]
