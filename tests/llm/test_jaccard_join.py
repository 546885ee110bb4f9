"""Test PartEnum's signature guarantee, and check the Jaccard join and its components against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm import jaccard_join, queries, queries_sql
from tastegrid.llm.components import EDGE_SCHEMA, connected_components
from tastegrid.llm.jaccard_join import JaccardJoin
from tastegrid.llm.partenum import PartEnum
from tastegrid.llm.ragged import RaggedArray, shingle_hashes, word_hashes
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    replace_random_words,
    generate_text,
    get_shingles,
    get_component_ids,
)


def brute_force_clusters(rows, percent=80, width=5):
    ids = [row[0] for row in rows]
    sets = [get_shingles(row[1], width) for row in rows]

    def has_edge(i, j):
        overlap = len(sets[i] & sets[j])
        return overlap and 100 * overlap >= percent * (
            len(sets[i]) + len(sets[j]) - overlap
        )

    return list(zip(ids, map(len, sets), get_component_ids(ids, has_edge)))


def make_near_duplicate_texts():
    """Generate texts on both sides of the threshold: edits, growing prefixes, chained edits and a shared passage."""
    texts = [
        replace_random_words(
            generate_text(size, size), 1 + size * variant // 300, variant
        )
        for size in (40, 130, 500)
        for variant in range(12)
    ]
    texts += [
        " ".join(generate_text(7, 90).split()[:size])
        for size in (3, 5, 8, 9, 12, 14, 20, 24, 36, 44, 55, 68, 85)
    ]
    texts += [
        generate_text(8, 200) + " " + generate_text(100 + i, 15 + i) for i in range(30)
    ]
    chain = [generate_text(9, 150)]
    for step in range(20):
        chain.append(replace_random_words(chain[-1], 3, step))
    texts += chain + [generate_text(10, 30)] * 40
    return list(zip(random.Random(0).sample(range(10**6), len(texts)), texts))


@given(
    st.lists(st.none() | st.text("aAbé \n\0", max_size=60), max_size=5),
    st.integers(1, 5),
)
def test_distinct_shingles_have_distinct_hashes(texts, width):
    blobs = RaggedArray.of_texts([text and text.encode() for text in texts])
    sets = shingle_hashes(word_hashes(blobs), width).distinct()[0]
    expected = [get_shingles(t, width) for t in texts]
    assert sets.lengths.tolist() == list(map(len, expected))
    assert len(set(sets.values)) == len(set().union(*expected))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 300),
    st.integers(30, 100),
    st.integers(2, 4),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_shared_signature_count_exceeds_slack_at_threshold(
    overlap, percent, num_parts, split_ratio, seed
):
    union_size = overlap * 100 // percent
    elements = np.random.default_rng(seed).integers(1, 2**64, union_size, np.uint64)
    left_only = round(split_ratio * (union_size - overlap))
    sets = RaggedArray.of_lengths(
        np.concatenate([elements[: left_only + overlap], elements[left_only:]]),
        [left_only + overlap, union_size - left_only],
    )
    signatures = PartEnum(percent, num_parts, headroom=1).signatures(sets)
    is_shared = np.isin(
        signatures.key,
        np.intersect1d(
            signatures.key[signatures.row == 0], signatures.key[signatures.row == 1]
        ),
    )
    for row in (0, 1):
        in_band = (signatures.row == row) & (
            signatures.band == int(sets.lengths.max() - 1).bit_length()
        )
        assert is_shared[in_band].sum() > signatures.slack[in_band][0] >= 0


def test_components_match_brute_force(spark):
    rows = make_near_duplicate_texts()
    assert_same_rows(
        collect_rows(JaccardJoin().components(documents(spark, rows))),
        brute_force_clusters(rows),
    )


def test_small_tiles_find_all_edges_without_fast_path(spark, scattered, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_QUICK_GROUPS", 0)
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 5)
    rows = make_near_duplicate_texts()
    result_df = JaccardJoin(percent=85, width=3).components(documents(spark, rows))
    assert_same_rows(
        collect_rows(result_df), brute_force_clusters(rows, percent=85, width=3)
    )


def test_handles_edge_case_rows(odd_docs, odd_rows):
    assert_same_rows(
        collect_rows(JaccardJoin().components(odd_docs)), brute_force_clusters(odd_rows)
    )


def test_query_matches_sql(spark, data_dirs):
    result_df = queries.near_duplicate_documents(spark, data_dirs["larger"])
    assert_matches_sql(
        result_df, queries_sql.NEAR_DUPLICATE_DOCUMENTS, data_dirs["larger"]
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 201)
    ]
    assert_same_rows(
        collect_rows(connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))),
        expected,
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="percent"):
        PartEnum(0, 3, 2)
