"""Test the corpus pipeline on synthetic cases, edge-case rows and the sample dataset."""

from collections import Counter

import corpus_pipeline
from tastegrid.llm.frames import stored
from tests.llm.corpus import documents, replace_random_words, generate_text


def get_stage_outputs(spark, docs):
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = stored(stage(spark, docs, "unused"))
        assert result_df.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
        outputs.append((docs := result_df).collect())
    return outputs


def test_removes_noise_and_duplicates_and_keeps_clean_documents(spark):
    clean_texts = {
        doc_id: generate_text(doc_id, 200, "de" if doc_id % 2 else "en")
        for doc_id in range(10, 30)
    }
    passage = generate_text(99, 60)
    unique_parts = {2: f"{generate_text(2, 100)}:", 3: f"; {generate_text(3, 100)}"}
    dirty_texts = {
        1: "404 ... 500",
        2: unique_parts[2] + passage,
        3: passage + unique_parts[3],
    }
    texts = (
        clean_texts
        | dirty_texts
        | {40: clean_texts[10], 41: replace_random_words(clean_texts[12], 2, 0)}
    )
    rows = [
        (doc_id, text, "de" if doc_id % 2 else "en", "big" if doc_id > 14 else "a")
        for doc_id, text in texts.items()
    ]
    lang_filtered, doc_deduped, substring_deduped, mixed, encoded = get_stage_outputs(
        spark, documents(spark, rows)
    )

    assert {row.doc_id for row in lang_filtered} == {2, 3, 40, 41, *clean_texts}
    assert {row.doc_id for row in doc_deduped} == {2, 3, *clean_texts}
    assert {
        row.doc_id: row.text for row in substring_deduped
    } == clean_texts | unique_parts
    assert all(row.n_chars == len(row.text) for row in substring_deduped)
    word_counts = Counter(row.source for row in mixed for _ in row.text.split())
    assert abs(word_counts["a"] - word_counts.total() * 5 / 7) <= 200 and set(
        mixed
    ) <= set(substring_deduped)
    assert Counter(row.doc_id for row in encoded if row.round_trip) == Counter(
        row.doc_id for row in mixed
    )


def test_handles_edge_case_rows(spark, odd_docs, odd_rows):
    lang_filtered, doc_deduped, substring_deduped, mixed, encoded = get_stage_outputs(
        spark, odd_docs
    )
    assert list(map(len, (lang_filtered, doc_deduped, substring_deduped))) == (
        [10, 8, 6] if odd_rows else [0, 0, 0]
    )
    assert all(
        row.lang and (row.score, row.position, row.document) == ("mine",) * 3
        for row in mixed
    )
    assert [row.round_trip for row in encoded] == [True] * len(mixed)


def test_downstream_stages_handle_null_and_duplicate_rows_independently(spark):
    docs = documents(
        spark,
        [(None, None, None, None), (1, ""), (2, "twice"), (2, "twice")],
        clashing=True,
    )
    assert [
        stage(spark, docs, "unused").count() for _, stage in corpus_pipeline.STAGES[1:]
    ] == [3, 2, 2, 4]


def test_cli_encodes_sample_documents(spark, data_dirs, tmp_path):
    corpus_pipeline.main(
        ["--data", data_dirs["sample"], "--out", f"{tmp_path}/encoded"]
    )
    result = spark.read.parquet(f"{tmp_path}/encoded").collect()
    assert result and all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in result
    )
    assert max(Counter(row.doc_id for row in result).values()) <= 3
