"""Tests for vector search over a synthetic corpus that spans many chunks."""

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.operators import retrieval
from tastegrid.operators.blocks import from_matrix
from tastegrid.operators.retrieval import ScoringConfig
from tests.helpers import assert_same_rows, brute_force_top_k, cosine_similarities


def search_excluding_self(queries, corpus, offsets, scoring):
    """Return the top 5 matches for each query, excluding the corpus vector with the same index."""
    query_ids = np.arange(len(queries))
    query_table = pa.table(
        {
            "key": query_ids,
            "vector": from_matrix(queries),
            "offset": offsets,
            "skip": from_matrix(query_ids[:, None]),
        }
    )
    corpus_table = pa.table(
        {"id": np.arange(len(corpus)), "vector": from_matrix(corpus)}
    )
    matches = retrieval._search_corpus(
        query_table,
        retrieval._prepare_corpus(corpus_table, scoring),
        ["key"],
        5,
        scoring,
    )
    return list(zip(*matches.to_pydict().values()))


@pytest.mark.parametrize(
    "scoring",
    [
        ScoringConfig(),
        ScoringConfig(cosine=True),
        ScoringConfig(clip=(3, 4)),
        ScoringConfig(clip=(90, 99)),
    ],
)
def test_prefilter_preserves_ties_and_differences_below_float32_precision(scoring):
    rng = np.random.default_rng(0)
    corpus = rng.normal(size=(4100, 16))
    offsets = rng.normal(size=20)
    corpus[::10] = corpus[0] + 3e-4 * rng.normal(size=(410, 16))
    corpus[1::10], corpus[2] = corpus[1], 0.0
    raw_scores = (
        cosine_similarities(corpus[:20], corpus)
        if scoring.cosine
        else corpus[:20] @ corpus.T
    )
    scores = np.clip(raw_scores + offsets[:, None], *scoring.clip or (-np.inf, np.inf))
    np.fill_diagonal(scores, -np.inf)
    expected = brute_force_top_k(range(20), range(4100), scores, 5)
    assert_same_rows(
        search_excluding_self(corpus[:20], corpus, offsets, scoring), expected
    )


def test_few_scores_reach_top_k_selection_on_large_corpus(monkeypatch):
    corpus = np.random.default_rng(0).normal(size=(30_000, 16))
    score_counts = []
    original_partition = np.partition

    def partition_spy(scores, *args, **kwargs):
        score_counts.append(scores.size)
        return original_partition(scores, *args, **kwargs)

    monkeypatch.setattr(np, "partition", partition_spy)
    assert (
        len(
            search_excluding_self(
                corpus[:50], corpus, np.zeros(50), ScoringConfig(cosine=True)
            )
        )
        == 250
    )
    assert sum(score_counts) < 0.1 * 50 * 30_000
