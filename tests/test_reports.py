"""Tests for experiment reports and ranking metrics against hand-computed values."""

import math

import pytest
from tastegrid.operators.metrics import compare_to_targets, score_lists
from tastegrid.plans.experiments import experiment_report, shadow_latency_percentiles
from tastegrid.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_rows
from tests.tables import make_df


def test_ranking_metrics_at_custom_k(spark):
    recs_df = make_df(
        spark,
        "user_id bigint, rank int, movie_id bigint",
        [(1, 1, 7), (1, 2, 8), (1, 3, 9), (3, 1, 7)],
    )
    relevant_df = make_df(
        spark, "user_id bigint, movie_id bigint", [(1, 8), (1, 9), (1, 5), (2, 7)]
    )
    rank_2_discount = 1 / math.log2(3)
    expected = [
        (1, 3, 1, 1 / 2, 1 / 3, rank_2_discount / (1 + rank_2_discount)),
        (2, 1, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(collect_rows(score_lists(recs_df, relevant_df, k=2)), expected)


def test_metric_targets_use_strict_comparison(spark):
    schema = "model string, rmse double, precision_at_10 double, recall_at_10 double, ndcg_at_10 double"
    report_df = compare_to_targets(
        make_df(spark, schema, [("user_cf", 0.89, 0.35, None, 0.5)])
    )
    assert collect_rows(report_df.drop("model")) == [
        ("rmse", "User Cf", 0.89, 0.9, True),
        ("precision_at_10", "User Cf", 0.35, 0.35, False),
        ("recall_at_10", "User Cf", None, 0.3, None),
        ("ndcg_at_10", "User Cf", 0.5, None, None),
    ]


def test_experiment_report_filters_by_model(spark, data_dirs):
    all_rows = collect_rows(experiment_report(spark, data_dirs["awkward"]))
    filtered_rows = collect_rows(experiment_report(spark, data_dirs["awkward"], "svd"))
    assert filtered_rows == [row for row in all_rows if row[0] == "svd"]


@pytest.mark.parametrize("tables", ["larger", "awkward"])
def test_latency_percentiles_are_within_rank_error_tolerance(spark, data_dirs, tables):
    log = read_table(spark, data_dirs[tables], "shadow_log").toPandas()
    report = collect_rows(shadow_latency_percentiles(spark, data_dirs[tables]))
    assert sorted(row[0] for row in report) == sorted(set(log.shadow_model))
    for model, comparisons, slow_count, *estimates in report:
        latencies = sorted(log.shadow_latency[log.shadow_model == model])
        assert (comparisons, slow_count) == (
            len(latencies),
            sum(latency >= 500 for latency in latencies),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank for rank, latency in enumerate(latencies, 1) if latency == estimate
            ]
            assert (
                min(abs(rank - quantile * comparisons) for rank in ranks)
                <= 0.005 * comparisons + 1
            )
