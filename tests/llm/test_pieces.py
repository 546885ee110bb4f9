"""Test SentencePiece encoding with exhaustive search, the SentencePiece library and round trips."""

import random
import struct

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm import queries
from tastegrid.llm.long_runs import PART_BYTES, split_on_best_path
from tastegrid.llm.piece_codec import PieceCodec
from tastegrid.llm.pieces import DEFAULT_MODEL, Vocabulary, tokenizer_path
from tastegrid.llm.ragged import RaggedArray
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    generate_text,
    compute_reference_score,
    enumerate_segmentations,
    make_long_word_texts,
)


def encode(vocabulary, texts):
    return (
        PieceCodec(vocabulary)
        .encode_block(RaggedArray.of_texts([text.encode() for text in texts]))
        .to_lists()
        .tolist()
    )


def make_unigram_model(pieces, byte_fallback=True):
    """Serialize a synthetic unigram model with the given pieces and random scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    entries = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)),
    ]
    entries += map(
        encode_piece,
        pieces,
        np.random.default_rng(0).uniform(-9, -2, len(pieces)),
        [1] * len(pieces),
    )
    return (
        b"".join(entries)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x18\x01\x20\x00")
    )


@settings(deadline=None)
@given(st.text("thera né漢\n", min_size=1, max_size=7))
def test_selects_highest_scoring_segmentation(vocabulary, text):
    best_score = max(
        vocabulary.scores[path].sum()
        for path in enumerate_segmentations(vocabulary, f" {text}".encode())
    )
    assert vocabulary.scores[encode(vocabulary, [text])[0]].sum() == pytest.approx(
        best_score
    )


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=40) | st.text(max_size=40).map(str.encode), max_size=6)
)
def test_arbitrary_bytes_round_trip(vocabulary, blobs):
    codec = PieceCodec(vocabulary)
    assert (
        codec.decode_block(codec.encode_block(RaggedArray.of_texts(blobs)))
        .to_binary()
        .tolist()
        == blobs
    )


def test_long_word_is_segmented_in_chunks_and_round_trips(vocabulary):
    codec = PieceCodec(vocabulary)
    text = RaggedArray.of_texts([bytes(random.Random(0).choices(b"acgt", k=200_000))])
    assert (
        split_on_best_path(vocabulary, vocabulary.words(text).distinct).lengths.max()
        < PART_BYTES + vocabulary.longest
    )
    assert np.array_equal(
        codec.decode_block(codec.encode_block(text)).values, text.values
    )


def test_long_word_segmentation_is_optimal(vocabulary):
    texts = make_long_word_texts()
    for text, token_ids in zip(texts, encode(vocabulary, texts)):
        text_bytes = f" {text}".encode()
        assert (
            vocabulary.surfaces.take(np.array(token_ids)).values.tobytes() == text_bytes
        )
        best_score = compute_reference_score(
            vocabulary, text_bytes, vocabulary.scores, np.maximum
        )
        assert vocabulary.scores[token_ids].sum() == pytest.approx(best_score, abs=1e-6)
        assert encode(vocabulary, [text]) == [token_ids]


def test_unigram_token_ids_match_sentencepiece(tmp_path):
    pieces = sorted(
        {
            *"▁theraniguoswly",
            *generate_text(0, 60).split(),
            *(f"▁{word}" for word in generate_text(1, 60).split()),
        }
    )
    (tmp_path / "model").write_bytes(make_unigram_model(pieces))
    texts = [generate_text(seed, 30) for seed in range(20)] + [
        "",
        " two  spaces ",
        "Ü 漢\n",
    ]
    processor = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "model"))
    # Compare sorted IDs: permutations of the same pieces tie on score, and the library's rounding breaks those ties.
    token_ids = encode(Vocabulary.load(str(tmp_path / "model")), texts)
    assert list(map(sorted, token_ids)) == list(map(sorted, processor.encode(texts)))
    assert list(map(processor.decode, token_ids)) == texts


def test_codec_interoperates_with_sentencepiece(vocabulary):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(DEFAULT_MODEL)
    )
    text = f"The quick brown fox,\n  naïve 😀 漢字 {generate_text(0, 50)}"
    assert processor.decode(encode(vocabulary, [text])[0]) == text
    reference_ids = np.array(processor.encode(text))
    decoded = PieceCodec(vocabulary).decode_block(
        RaggedArray.of_lengths(reference_ids, [len(reference_ids)])
    )
    assert decoded.values.tobytes() == text.encode()


def test_rejects_model_without_byte_fallback(tmp_path):
    (tmp_path / "model").write_bytes(
        make_unigram_model(["a", "b"], byte_fallback=False)
    )
    with pytest.raises(ValueError, match="byte fallback"):
        Vocabulary.load(str(tmp_path / "model"))


def test_handles_edge_case_rows(vocabulary, odd_docs, odd_rows):
    codec = PieceCodec(vocabulary)
    result_df = codec.decode(codec.encode(odd_docs)).selectExpr(
        "doc_id", "decoded", "array_size(token_ids) = 0", "key"
    )
    expected = [
        (row.doc_id, row.text, None if row.text is None else row.text == "", "mine")
        for row in odd_rows
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_decode_skips_non_text_ids_and_replaces_invalid_utf8(spark, vocabulary):
    # Synthetic corrupt input: control, unknown and null IDs around a word, and a lone UTF-8 lead byte.
    rows = [([1, *encode(vocabulary, ["word"])[0], None, -5, 10**6, 2],), ([3 + 0xC3],)]
    decoded_df = PieceCodec(vocabulary).decode(
        spark.createDataFrame(rows, "token_ids array<int>")
    )
    assert_same_rows(collect_rows(decoded_df.select("decoded")), [("word",), ("�",)])


def test_all_documents_round_trip(spark, data_dirs):
    assert collect_rows(
        queries.encoded_documents(spark, data_dirs["larger"])
        .select("round_trip")
        .distinct()
    ) == [(True,)]
