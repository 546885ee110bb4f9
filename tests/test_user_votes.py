"""The user-based model reads neighbor ratings from packed profiles without exploding them."""

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tastegrid.models.neighborhood import UserCF
from tests.helpers import assert_same_rows, collect_rows
from tests.tables import make_df
from tests.test_query_plans import get_query_plan


@pytest.fixture
def model(spark):
    profiles = {
        "user_id": [1, 2, 3],
        "movie_ids": [[10], [10, 11], [11, 12]],
        "cells": [[5.0], [4.0, 2.0], [5.0, 1.5]],
    }
    neighbors = {
        "user_id": [1, 1],
        "rank": [1, 2],
        "neighbor_id": [2, 3],
        "similarity": [0.5, 0.25],
    }
    return UserCF(
        *(spark.createDataFrame(pa.table(columns)) for columns in (profiles, neighbors))
    )


def test_predict_does_not_explode_profiles(spark, model, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    expected = [
        (1, 11, 3.0),
        (1, 11, 3.0),
        (1, 12, 1.5),
        (1, 13, 3.5),
        (2, 10, 3.5),
        (1, None, 3.5),
        (None, 11, 3.5),
    ]
    pairs_df = make_df(
        spark, "user_id bigint, movie_id bigint", [row[:2] for row in expected]
    )
    assert_same_rows(collect_rows(model.predict(pairs_df)), expected)
    assert plans and not any("posexplode" in plan for plan in plans)


def test_rank_aggregates_votes_from_packed_profiles(model):
    ranked_df = model.rank()
    assert "pack(" in get_query_plan(ranked_df)
    assert_same_rows(
        collect_rows(ranked_df), [(1, 1, 11, 3.0, [2, 3]), (1, 2, 12, 1.5, [3])]
    )
