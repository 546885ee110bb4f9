"""Tests for physical plan properties that affect scalability."""

import contextlib
import io

import pytest
from pyspark.sql import DataFrameWriter
from tastegrid.models.base import RatingHistory
from tastegrid.models.neighborhood import ItemCF
from tastegrid.plans import baseline, dataset, experiments, preparation
from tastegrid.sources.tables import read_ratings


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize(
    "analysis",
    [
        baseline.popularity_topn,
        dataset.watch_history,
        experiments.bandit_replay,
        preparation.index_maps,
        preparation.negative_samples,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_row_wise_udfs(
    spark, data_dirs, analysis, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_query_plan(analysis(spark, data_dirs["sample"])))
    for node in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert not any(node in plan.partition("===== Subqueries")[0] for plan in plans)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dirs):
    plan = get_query_plan(dataset.seen_index(spark, data_dirs["awkward"]))
    assert "GreaterThanOrEqual(rating,0.5)" in plan and "rated_at" not in plan


def test_item_cf_predictions_do_not_explode_neighbors(spark, data_dirs, monkeypatch):
    ratings_df = read_ratings(spark, data_dirs["sample"])
    model = ItemCF.fit(RatingHistory.stored(ratings_df)).stored()
    plans = []
    write_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_query_plan(model.predict(ratings_df)))
    assert not any("neighbor_id" in plan for plan in plans)
