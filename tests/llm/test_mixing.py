"""Test that source mixing meets hand-computed targets and interleaves sources proportionally."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastegrid.llm import queries
from tastegrid.llm.mixing import MixPlan
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import documents, generate_text, uses_python_udf, split_words

# Number of ten-word documents per source. In code point order, the source weights are 5, 2, 1, 5, 2.
SOURCES = {"Z": 5, "a": 300, "b": 60, "é": 35, None: 100}
ROWS = [
    (doc_id, generate_text(doc_id, 10), "en", source)
    for doc_id, source in enumerate(Counter(SOURCES).elements())
]


def summarize_by_source(plan):
    grouped = (
        plan.report()
        .join(plan.docs.select("doc_id", "source"), "doc_id")
        .groupBy("source", "target")
    )
    return {
        source: stats
        for source, *stats in collect_rows(
            grouped.agg(F.sum("taken"), F.min("copies"), F.max("copies"))
        )
    }


def test_redistributes_excess_until_targets_are_within_caps(spark, either_way):
    # Of 5,000 words, Z is capped at 150 and é at 1,050. The remaining 3,800 are split 2 : 1 : 2.
    assert summarize_by_source(MixPlan.plan(documents(spark, ROWS), (5, 2, 1))) == {
        "Z": [150, 150, 3, 3],
        "a": [1520, 1520, 0, 1],
        "b": [760, 760, 1, 2],
        "é": [1050, 1050, 3, 3],
        None: [1520, 1520, 1, 2],
    }


def test_named_weights_with_budget_exceeding_caps(spark):
    summary = summarize_by_source(
        MixPlan.plan(
            documents(spark, ROWS),
            {"b": 1, None: 3, "absent": 9},
            budget_share=2,
            max_epochs=2,
        )
    )
    sampled = {source: stats[:2] for source, stats in summary.items() if stats[1]}
    assert sampled == {"b": [1200, 1200], None: [2000, 2000]}


def test_prefixes_keep_source_proportions_regardless_of_partitioning(spark, scattered):
    docs = documents(spark, ROWS)
    outputs = [
        collect_rows(MixPlan.plan(df, (5, 2, 1)).documents())
        for df in (docs, docs.repartition(5))
    ]
    assert outputs[0] == outputs[1]
    assert [row[-2] for row in outputs[0]] == list(range(1, 501))
    for prefix_length in (50, 170, 333):
        source_counts = Counter(row[3] for row in outputs[0][:prefix_length])
        for source, target in {
            "Z": 150,
            "a": 1520,
            "b": 760,
            "é": 1050,
            None: 1520,
        }.items():
            assert source_counts[source] == pytest.approx(
                prefix_length * target / 5000, abs=1.5
            )


def test_handles_edge_case_rows(odd_docs, odd_rows):
    plan = MixPlan.plan(odd_docs, (5, 2, 1))
    report = plan.report().collect()
    sampled_df = plan.documents()
    assert not uses_python_udf(plan.report()) and not uses_python_udf(sampled_df)
    assert_same_rows(
        [row[:2] for row in report],
        [(row.doc_id, len(split_words(row.text))) for row in odd_rows],
    )
    assert all(
        row.taken == row.copies * row.size and row.copies <= 3 * (row.size > 0)
        for row in report
    )
    expected = [
        (row.doc_id, row.size, "mine") for row in report for _ in range(row.copies)
    ]
    assert_same_rows(
        [
            (row.doc_id, len(split_words(row.text)), row.size)
            for row in sampled_df.collect()
        ],
        expected,
    )


def test_query_source_totals_are_close_to_targets(spark, data_dirs):
    docs = queries.read_corpus_table(spark, data_dirs["larger"])
    mix_df = queries.source_mix(spark, data_dirs["larger"]).join(docs, "doc_id")
    source_stats = (
        mix_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"), F.sum("size"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        sum(row.source_size for row in source_stats)
    )
    for _, source_size, target, sampled_size, total_size, _ in source_stats:
        assert total_size == source_size and abs(sampled_size - target) <= max(
            row[-1] for row in source_stats
        )
