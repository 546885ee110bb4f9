"""Test bottom-k sketch estimates against exact set operations."""

import pytest
from pyspark.sql.functions import col, lit, size

from tastegrid.llm.fingerprints import BottomKSketcher, from_hex, to_hex
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    uses_python_udf,
    get_shingles,
)


def compute_sketch_estimates(spark, sketcher, pairs):
    texts = spark.createDataFrame(pairs, "a string, b string")
    sketches = texts.select(
        sketcher.sketch(col("a")).alias("a"), sketcher.sketch(col("b")).alias("b")
    )
    a, b = col("a"), col("b")
    return collect_rows(
        sketches.select(
            sketcher.resemblance(a, b),
            sketcher.containment(a, b),
            sketcher.distinct_count(a),
        )
    )


def compute_exact_metrics(text_a, text_b):
    a, b = get_shingles(text_a), get_shingles(text_b)
    return len(a & b) / len(a | b), len(a & b) / len(a), float(len(a))


def test_unsaturated_sketches_are_exact(spark):
    pairs = [
        (generate_text(0, 90), replace_random_words(generate_text(0, 90), 4, 0)),
        (generate_text(1, 20), generate_text(1, 60)),
        ("A b", "a\nB"),
        ("a b", "ab"),
    ]
    assert compute_sketch_estimates(spark, BottomKSketcher(), pairs) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_saturated_sketch_estimates_are_within_tolerance(spark):
    pairs = [
        (
            generate_text(seed, 4000),
            replace_random_words(
                generate_text(seed, 4000 + 500 * seed), 40 * seed, seed
            ),
        )
        for seed in range(8)
    ]
    for estimates, pair in zip(
        compute_sketch_estimates(spark, BottomKSketcher(k=512), pairs), pairs
    ):
        assert estimates[:2] == pytest.approx(
            compute_exact_metrics(*pair)[:2], abs=0.08
        )
        assert estimates[2] == pytest.approx(compute_exact_metrics(*pair)[2], rel=0.15)


def test_empty_sets(spark):
    assert compute_sketch_estimates(
        spark, BottomKSketcher(), [("", " "), ("", "a"), ("a", "")]
    ) == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    sketcher = BottomKSketcher(k=32)
    words = generate_text(0, 1004).split()
    chunks = [
        (start, " ".join(words[start : start + 104]), "en", None)
        for start in range(0, 1000, 100)
    ]
    sketches = sketcher.with_sketch(
        documents(spark, [*chunks, *chunks, (-1, " ".join(words), "en", "whole")])
    )
    merged = dict(collect_rows(sketcher.merge_groups(sketches, ["source"])))
    assert (
        merged[None] == merged["whole"] == sketches.where("doc_id = -1").first().sketch
    )
    half_sketches = [
        sketcher.sketch(lit(" ".join(half))) for half in (words[:504], words[500:])
    ]
    assert (
        spark.range(1).select(sketcher.merge(*half_sketches)).first()[0]
        == merged["whole"]
    )


def test_handles_edge_case_rows(odd_docs, odd_rows):
    sketches = BottomKSketcher().with_sketch(odd_docs)
    assert not uses_python_udf(sketches)
    result_df = sketches.select(
        "doc_id", size("sketch"), from_hex(to_hex(col("sketch"))) == col("sketch")
    )
    assert_same_rows(
        collect_rows(result_df),
        [(row.doc_id, min(128, len(get_shingles(row.text))), True) for row in odd_rows],
    )
