"""Test token counts against Hugging Face tokenizers and the length histogram against plain Python sums."""

import pytest
from tokenizers import Tokenizer

from tastegrid.llm import queries
from tastegrid.llm.pieces import tokenizer_path
from tastegrid.llm.token_counts import LengthHistogram, with_token_count
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def build_expected_table(lengths):
    def build_row(limit):
        n_truncated = sum(length > limit for length in lengths)
        retained_tokens = sum(min(length, limit) for length in lengths)
        return (
            limit,
            lengths.count(limit),
            n_truncated,
            1 - n_truncated / len(lengths),
            retained_tokens,
            len(lengths),
            sum(lengths),
        )

    return [build_row(limit) for limit in set(lengths)]


def test_handles_edge_case_rows(count, odd_docs, odd_rows):
    result_df = LengthHistogram.of(with_token_count(odd_docs)).table()
    assert_same_rows(
        collect_rows(result_df),
        build_expected_table([count(row.text) for row in odd_rows]),
    )


def test_long_whitespace_runs_match_reference_token_counts(spark, count):
    texts = [
        f"a{whitespace * 10_001}{suffix}"
        for whitespace in ("\n", " ", " \n")
        for suffix in ("", "b", " b", "\x1c")
    ]
    result_df = with_token_count(
        documents(spark, enumerate([*texts, " " * 1_200_000 + "a"]))
    )
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "n_tokens")),
        enumerate([*map(count, texts), 1_200_000]),
    )


def test_quantiles_and_truncation_at_arbitrary_limits(spark, scattered):
    lengths = [0, 3, 3, 3, 10, 10, 50, 700]
    histogram = LengthHistogram.of(
        spark.createDataFrame(
            [(length or None,) for length in lengths], "n_tokens long"
        )
    )
    assert (histogram.documents, histogram.tokens) == (8, 779)
    assert dict(collect_rows(histogram.quantiles([0, 0.5, 0.51, 1]))) == {
        0: 0,
        0.5: 3,
        0.51: 10,
        1: 700,
    }
    truncation_df = histogram.at_limits([0, 3, 20, 9000])
    assert_same_rows(
        collect_rows(truncation_df),
        [(0, 7, 0), (3, 4, 21), (20, 2, 69), (9000, 0, 779)],
    )


def test_query_matches_reference_histogram(spark, count, data_dirs):
    lengths = [
        count(row.text)
        for row in queries.read_corpus_table(spark, data_dirs["sample"]).collect()
    ]
    assert_same_rows(
        collect_rows(queries.token_length_histogram(spark, data_dirs["sample"])),
        build_expected_table(lengths),
    )
