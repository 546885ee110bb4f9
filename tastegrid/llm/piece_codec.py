"""SentencePiece encoding (batched Viterbi search) and decoding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tastegrid.llm.frames import with_computed_columns
from tastegrid.llm.long_runs import split_on_best_path
from tastegrid.llm.pieces import Vocabulary, batch_by_length
from tastegrid.llm.ragged import RaggedArray


@dataclass(frozen=True)
class PieceCodec:
    """Lossless codec that encodes text as the segmentation with the highest total piece score.

    For a unigram model the ids match SentencePiece's. For a BPE model they are valid vocabulary ids, but may
    differ from those its merges produce. A literal ``▁`` is encoded as bytes so that it round-trips.
    Rows are processed independently, so duplicate rows, null ids and empty tables need no special handling.
    """

    vocabulary: Vocabulary

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``token_ids``, which is empty for empty text and null for null text.

        Ties between segmentations are broken in favour of the longer last piece. In a long unbroken run,
        this rule applies between the earliest boundaries at which an optimal segmentation enters each chunk.
        """

        def encode_batch(texts: pa.Array) -> dict:
            return {
                "token_ids": _propagate_nulls(
                    texts, self.encode_block(RaggedArray.of_texts(texts)).to_lists()
                )
            }

        return with_computed_columns(
            docs,
            col("text").cast("string"),
            "token_ids array<int>",
            lambda: encode_batch,
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add or replace ``decoded``, the text decoded from ``token_ids``, or null for a null list.

        Control, unknown and null ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """

        def decode_batch(id_lists: pa.Array) -> dict:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ids = RaggedArray.of_lengths(
                pc.list_flatten(id_lists).fill_null(-1).to_numpy(), lengths
            )
            return {
                "decoded": _propagate_nulls(
                    id_lists, self.decode_block(ids).to_binary()
                )
            }

        decoded = with_computed_columns(
            df, col("token_ids"), "decoded binary", lambda: decode_batch
        )
        return decoded.withColumn(
            "decoded", make_valid_utf8(col("decoded").cast("string"))
        )

    def encode_block(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text as token ids, segmenting each distinct word only once."""
        words = self.vocabulary.words(texts)
        chunks = split_on_best_path(self.vocabulary, words.distinct)
        ids_by_end = np.full(len(chunks.values), -1, np.int32)
        for rows, block in batch_by_length(chunks):
            ids_by_end[chunks.offsets[rows] + np.arange(len(block))[:, None]] = (
                self._best_paths(block)
            )
        ids = (
            RaggedArray(ids_by_end, words.distinct.offsets)
            .where(ids_by_end >= 0)
            .take(words.of_text.values)
        )
        return RaggedArray(ids.values, ids.offsets[words.of_text.offsets])

    def decode_block(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.vocabulary)))
        pieces = self.vocabulary.surfaces.take(ids.values)
        texts = RaggedArray(pieces.values, pieces.offsets[ids.offsets])
        prefixed = (texts.lengths > 0) & self.vocabulary.adds_space
        prefixed[prefixed] = texts.values[texts.offsets[:-1][prefixed]] == ord(" ")
        return RaggedArray.of_lengths(
            np.delete(texts.values, texts.offsets[:-1][prefixed]),
            texts.lengths - prefixed,
        )

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Run Viterbi on equal-length words and return the id of the piece ending at each byte, or -1."""
        length, n_words = words.shape
        scores = np.append(self.vocabulary.scores, -np.inf)
        word_idx = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.zeros(words.shape, np.int32)
        for end, ids in enumerate(self.vocabulary.pieces_ending(words), 1):
            path_scores = best_scores[end - len(ids) : end] + scores.take(ids)
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end - 1] = (
                path_scores[best_idx, word_idx],
                ids[best_idx, word_idx],
            )

        path = np.full(words.shape, -1, np.int32)
        positions = np.full(n_words, length - 1)
        piece_lengths = self.vocabulary.surfaces.lengths
        while len(word_idx):
            path[positions, word_idx] = piece_ids = last_piece[positions, word_idx]
            positions = positions - piece_lengths[piece_ids]
            word_idx = word_idx[positions >= 0]
            positions = positions[positions >= 0]
        return path


def _propagate_nulls(source: pa.Array, result: pa.Array) -> pa.Array:
    """Return ``result`` with nulls wherever ``source`` is null."""
    return (
        pc.if_else(source.is_valid(), result, pa.scalar(None, result.type))
        if source.null_count
        else result
    )
