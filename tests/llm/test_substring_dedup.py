"""Test suffix arrays and substring deduplication against brute-force implementations."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm import queries, substring_dedup
from tastegrid.llm.substring_dedup import SubstringDedup
from tastegrid.llm.suffix_array import lcp_array, suffix_array
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    find_repeated_spans,
)


def brute_force_dedup(rows, window):
    """Yield each row's ID, byte count, removed byte count, retained bytes and span start offsets."""
    for row, spans in zip(rows, find_repeated_spans([row[1] for row in rows], window)):
        text_bytes, boundaries = (row[1] or "").encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        retained_bytes = b"".join(
            text_bytes[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield row[0], len(text_bytes), len(text_bytes) - len(
            retained_bytes
        ), retained_bytes, [start for start, _ in spans]


def assert_matches_brute_force(dedup, docs, rows):
    result_df = dedup.mark(docs).select(
        "doc_id", "n_bytes", "n_removed", "kept", "spans.start"
    )
    assert_same_rows(collect_rows(result_df), brute_force_dedup(rows, dedup.window))


def make_repeated_passages():
    """Build rows with repeats just below, at and above the window size, periodic texts, and a passage split across documents."""
    passage = generate_text(0, 100)
    texts = [
        f"{generate_text(i, i)}<{passage[: 190 + i % 20]}>{generate_text(i + 500, 9)}"
        for i in range(1, 70)
    ]
    texts += [
        f"{i}{generate_text(size, 80)[:size]}{i}"
        for size in (199, 200, 201)
        for i in range(2)
    ]
    texts += ["z" * 200, "y" * 201, "ab" * 101, "cde" * 2000, generate_text(90, 60) * 2]
    full_passage = generate_text(91, 80)[:300]
    return list(
        enumerate(
            [
                *texts,
                full_passage[:150],
                full_passage[150:],
                full_passage,
                generate_text(92, 900),
                replace_random_words(generate_text(92, 900), 12, 0),
            ]
        )
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a", b"abababab", bytes(9)]), max_size=60
    ),
    st.integers(1, 50),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, limit):
    blob = b"".join(parts)
    data = np.frombuffer(blob, np.uint8)
    suffix_order = sorted(range(len(blob)), key=lambda start: blob[start:])
    assert suffix_array(data).tolist() == suffix_order
    expected = [
        len(os.path.commonprefix([blob[a:][:limit], blob[b:]]))
        for a, b in zip([len(blob), *suffix_order], suffix_order)
    ]
    assert lcp_array(data, np.array(suffix_order, int), limit).tolist() == expected


def test_anchor_keys_are_distributed_across_hash_range():
    batch = pa.record_batch(
        {"doc": [1], "content": [0], "text": [generate_text(0, 50_000)]}
    )
    keys = np.concatenate([pieces["key"] for pieces in SubstringDedup()._pieces(batch)])
    assert np.bincount((keys >> 61).astype(int), minlength=8).min() > len(keys) / 10


def test_marked_spans_match_brute_force(spark):
    assert_matches_brute_force(
        SubstringDedup(),
        documents(spark, make_repeated_passages()),
        make_repeated_passages(),
    )


@pytest.mark.parametrize("window", [200, 21])
def test_frequent_anchors_are_merged_across_shards(
    spark, scattered, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "_MERGE_BUCKET_BYTES", 50_000)
    monkeypatch.setattr(substring_dedup, "_BYTES_AT_ONCE", 700)
    dedup = SubstringDedup(window, shard_bytes=500, anchor_bytes=500)
    assert_matches_brute_force(
        dedup, documents(spark, make_repeated_passages()), make_repeated_passages()
    )


def test_handles_edge_case_rows(odd_docs, odd_rows):
    assert_matches_brute_force(SubstringDedup(), odd_docs, odd_rows)


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    # The multi-byte characters adjacent to the passage differ only in the bytes farthest from it.
    rows = [
        (1, f"ä one é{generate_text(0, 60)}😀 end"),
        (2, f"two ũ{generate_text(0, 60)}😁"),
        (3, None),
        (4, "short"),
    ]
    docs = documents(spark, rows, clashing=True)
    deduped_df = SubstringDedup().remove(docs)
    assert deduped_df.columns == docs.columns
    assert dict(collect_rows(deduped_df.select("doc_id", "text"))) == {
        1: "ä one  end",
        2: "two ",
        3: None,
        4: "short",
    }


def test_query_matches_brute_force(spark, data_dirs):
    rows = collect_rows(
        queries.read_corpus_table(spark, data_dirs["sample"]).select("doc_id", "text")
    )
    reference_rows = brute_force_dedup(rows, 200)
    expected = [
        (*fields, len(starts), hashlib.sha256(retained_bytes).hexdigest())
        for *fields, retained_bytes, starts in reference_rows
    ]
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, data_dirs["sample"])), expected
    )
