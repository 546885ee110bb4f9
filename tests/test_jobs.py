"""Tests for batch job outputs and their idempotency across reruns and interruptions."""

import json

import pytest
from pyspark.sql.functions import col
from tastegrid.jobs.cache import CacheSnapshot
from tastegrid.models.registry import ModelStore
from tastegrid.plans import serving_sql
from tastegrid.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import make_df

MIDDLE_FEEDBACK_ID = 2**35 + 100


@pytest.fixture
def folder(data_dirs):
    return data_dirs["awkward"]


@pytest.fixture
def table(spark, folder):
    return lambda name: read_table(spark, folder, name)


def test_cache_snapshot_is_independent_of_write_order(spark, folder, table, tmp_path):
    snapshot = CacheSnapshot(spark, tmp_path)
    for remainder in (2, 0, 1, 0):
        snapshot.store(
            table("impressions").where(col("impression_id") % 3 == remainder)
        )
    expected_sql = (
        f"SELECT cache_key, user_id, movie_ids FROM ({serving_sql.CACHE_ENTRIES})"
    )
    assert_matches_sql(
        snapshot.read().select("cache_key", "user_id", "movie_ids"),
        expected_sql,
        folder,
    )


def test_individual_cache_keys_can_be_invalidated(spark, table, tmp_path):
    snapshot = CacheSnapshot(spark, tmp_path)
    snapshot.store(table("impressions"))
    before_df = snapshot.read()
    snapshot.invalidate(before_df.where("cache_key LIKE '%svd%'"))
    assert_same_rows(
        collect_rows(snapshot.read()),
        collect_rows(before_df.where("cache_key NOT LIKE '%svd%'")),
    )


def test_saved_metrics_map_invalid_values_to_null_and_reject_unknown_models(
    spark, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    schema = "model string, rmse double, precision_at_10 string, recall_at_10 double, ndcg_at_10 double"
    rows = [("svd", 0.87, "n/a", float("nan"), None), ("ncf", 1.0, "0.5", 1e-4, 0.0)]
    store.save_metrics(make_df(spark, schema, rows))
    assert collect_rows(store.metrics("svd")) == [("svd", 0.87, None, None, None)]
    assert collect_rows(store.metrics("ncf")) == [("ncf", 1.0, 0.5, 1e-4, 0.0)]
    with pytest.raises(KeyError):
        store.metrics("user_cf")
