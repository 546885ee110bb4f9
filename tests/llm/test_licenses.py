"""Test license template matching against regular expressions, hand-written examples and SQL."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm import queries, queries_sql
from tastegrid.llm.licenses import Automaton, LicenseScanner
from tastegrid.llm.ragged import RaggedArray, word_hashes
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import assert_matches_sql, documents

# Templates over one-letter words, mapped to equivalent regular expressions over those letters.
EQUIVALENT_REGEXES = {
    "a a": "aa",
    "[a] b [c [a]] b": "a?b(ca?)?b",
    "a <x:3> (b | c a)": "a.{1,3}(b|ca)",
    "[<x:2>] c [a | b]": ".{0,2}c(a|b)?",
}
_CLAUSE = "nor the names of its contributors may be used to endorse or promote products derived from this software"
# The notices and the copyright holder's name are synthetic test data.
NOTICES = {
    "Licensed under the Apache License,\nVersion 2.0.": ["apache-2.0"],
    "RELEASED UNDER MIT LICENCE": ["mit"],
    "Released under the new MIT License": [],
    "Licensed under CC BY-NC-SA 4.0. All rights\treserved!": [
        "cc-by",
        "cc-by-nc",
        "cc-by-sa",
        "reserved",
    ],
    "the GNU General Public License, version 3": ["gpl", "gpl-3.0"],
    f"Neither the name of Example & Sons {_CLAUSE} without specific prior written permission.": [
        "bsd-3-clause"
    ],
    f"Neither the name of Example & Sons {_CLAUSE} without prior written permission.": [],
    "small rights reserved, acc by, cc byé": [],
}


@pytest.mark.parametrize("markup", EQUIVALENT_REGEXES)
@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=12), min_size=1, max_size=4))
def test_automaton_matches_equivalent_regex(markup, texts):
    words = word_hashes(
        RaggedArray.of_texts([" ".join(text).encode() for text in texts])
    )
    expected = {}
    for offset, text in zip(words.offsets, texts):
        for end in reversed(range(len(text) + 1)):
            starts = [
                pos
                for pos in range(end)
                if re.fullmatch(EQUIVALENT_REGEXES[markup], text[pos:end])
            ]
            expected |= {offset + start: offset + end for start in starts}
    assert dict(zip(*Automaton(markup).matches(words))) == expected


@pytest.mark.parametrize("markup", ["a [b", "a (b]", "a <x>", "[a] <x:2>", ""])
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        Automaton(markup)


def test_mandatory_wording_must_match(spark):
    scanned_df = LicenseScanner().scan(documents(spark, enumerate(NOTICES)))
    assert dict(collect_rows(scanned_df.select("text", "labels"))) == NOTICES


def test_reports_match_positions_and_coverage(spark):
    result = (
        LicenseScanner()
        .scan(documents(spark, [(1, "see: CC BY-NC, or cc by it")]))
        .first()
    )
    assert [match[1:] for match in result.matches] == [
        ("cc-by", 1, 2),
        ("cc-by-nc", 1, 3),
        ("cc-by", 5, 2),
    ]
    assert (result.n_words, result.score) == (8, 5 / 8)


def test_handles_edge_case_rows(odd_docs, odd_rows):
    result_df = (
        LicenseScanner().scan(odd_docs).select("doc_id", "n_words", "labels", "score")
    )
    word_counts = [
        len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", row.text or ""))
        for row in odd_rows
    ]
    assert_same_rows(
        collect_rows(result_df),
        [(row.doc_id, n_words, [], 0.0) for row, n_words in zip(odd_rows, word_counts)],
    )


def test_query_matches_sql(spark, data_dirs):
    result_df = queries.license_findings(spark, data_dirs["larger"])
    assert_matches_sql(result_df, queries_sql.KEY_PHRASE_POSITIONS, data_dirs["larger"])
