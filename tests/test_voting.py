"""Queries with few voters are not aggregated over the features of queries with many voters."""

import numpy as np
import pyarrow as pa

from tastegrid.operators.blocks import SparseRows
from tastegrid.operators.partitioning import LookupTable
from tastegrid.operators.voting import top_n_by_weighted_vote
from tests.helpers import assert_same_rows, collect_rows


def test_skewed_voter_lists_widen_only_one_aggregation_batch(spark):
    feature_count = spark.sparkContext.accumulator(0)

    class SparseRowsSpy(SparseRows):
        def entries_of(self, ids):
            entries = super().entries_of(ids)
            feature_count.add(len(entries.features))
            return entries

    voter_ids = [np.arange(1 if query_id % 64 else 100) for query_id in range(640)]
    columns = {
        "id": np.arange(640),
        "voter_ids": voter_ids,
        "voter_weights": [np.ones(len(ids)) for ids in voter_ids],
    }
    queries_df = (
        spark.createDataFrame(pa.table(columns))
        .selectExpr("*", "array(-1L) AS skip")
        .coalesce(1)
    )
    vectors_df = spark.range(100).selectExpr(
        "id", "array(id) AS features", "array(double(id)) AS weights"
    )
    top_n_df = top_n_by_weighted_vote(
        queries_df,
        LookupTable(vectors_df, SparseRowsSpy.of, 1000, 1),
        ["id"],
        1,
        divide_by_weights=False,
    )
    assert_same_rows(
        collect_rows(top_n_df.select("id", "feature")),
        [(query_id, len(ids) - 1) for query_id, ids in enumerate(voter_ids)],
    )
    assert 0 < feature_count.value < 2 * 100
