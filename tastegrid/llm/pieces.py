"""SentencePiece vocabulary loading and batched construction of piece lattices."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tastegrid.llm.ragged import GOLDEN_RATIO_64, RaggedArray, run_starts
from tastegrid.operators.blocks import iter_slices

DEFAULT_MODEL = "piece_bpe_32k.model"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_UNIGRAM = 1

_DIRECTORY_BITS = 18
_BYTES_AT_ONCE = 2**15


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("pass the vocabulary's path or set TOKENIZER_DIR")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``of_text`` holds each text's indices into the ``distinct`` words."""

    distinct: RaggedArray
    of_text: RaggedArray


def batch_by_length(words: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of equal-length words as row indices and a byte matrix with one word per column."""
    lengths = words.lengths
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(run_starts(lengths[order])))[1:]:
        byte_offsets = np.arange(lengths[rows[0]])[:, None]
        for batch in iter_slices(len(rows), _BYTES_AT_ONCE // len(byte_offsets)):
            yield rows[batch], words.values[words.offsets[rows[batch]] + byte_offsets]


class Vocabulary:
    """Pieces stored as byte strings and indexed by sorted hash, with a space as the word boundary marker.

    Every byte value has a piece, so any text can be segmented. The sentinel id ``len(vocabulary)`` means "no piece".
    """

    def __init__(self, surfaces: list[bytes], scores: np.ndarray, adds_space: bool):
        self.surfaces = RaggedArray.of_texts(surfaces)
        self.scores = scores
        self.adds_space = adds_space
        self.longest = max(map(len, surfaces))
        # Deduplicate surfaces (e.g. a letter and its byte fallback piece), keeping the highest score.
        surface_to_id = {
            surfaces[piece]: piece
            for piece in np.argsort(scores, kind="stable").tolist()
            if surfaces[piece]
        }
        if sum(len(surface) == 1 for surface in surface_to_id) < 256:
            raise ValueError("the vocabulary needs byte fallback")
        keys = np.array([*map(_piece_hash, surface_to_id), 2**64 - 1], np.uint64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ids = np.array([*surface_to_id.values(), len(surfaces)], np.int32)[order]
        prefixes = np.arange(2**_DIRECTORY_BITS, dtype=np.uint64) << np.uint64(
            64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, prefixes).astype(np.int32)
        self._inside_piece = np.zeros(2**16, bool)
        self._inside_piece[
            _byte_pairs(self.surfaces.values)[
                ~run_starts(self.surfaces.row_of_value())[1:]
            ]
        ] = True

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a model file that has byte fallback and leaves text unnormalised.

        A unigram model's scores are log-probabilities already. A BPE model only ranks its pieces,
        so they get the log-probabilities that Zipf's law gives to their ranks.
        """
        with open(path or tokenizer_path(DEFAULT_MODEL), "rb") as file:
            fields = list(_fields(file.read()))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER, _NORMALIZER)
        )
        if normalizer.get(_CHARACTER_MAP) or normalizer.get(_SQUEEZE_SPACES, True):
            raise ValueError("models that normalise text are not supported")
        if trainer.get(_MODEL_TYPE, _UNIGRAM) == _UNIGRAM:
            scores = np.array(
                [
                    struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0]
                    for piece in pieces
                ]
            )
        else:
            weights = 1 / np.arange(1, len(pieces) + 1)
            scores = np.log(weights / weights.sum())
        is_fallback = [piece.get(_PIECE_TYPE) == _BYTE for piece in pieces]
        scores = np.where(is_fallback, scores.min() - 10, scores)
        return cls(
            [*map(_piece_bytes, pieces)],
            scores,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
        )

    def __len__(self) -> int:
        return len(self.surfaces)

    def words(self, texts: RaggedArray) -> Words:
        """Split texts between bytes that are never adjacent in a piece, which preserves every segmentation."""
        is_nonempty = texts.lengths > 0
        if self.adds_space:
            prefixed = np.insert(
                texts.values, texts.offsets[:-1][is_nonempty], ord(" ")
            )
            texts = RaggedArray.of_lengths(prefixed, texts.lengths + is_nonempty)
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[1:-1] = ~self._inside_piece[_byte_pairs(texts.values)]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        word_ids = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
        )
        return Words(RaggedArray.of_texts(encoded.dictionary), word_ids)

    def pieces_ending(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the ids of the pieces ending at each byte of equal-length words, longest in the first row."""
        hashes = np.zeros((0, words.shape[1]), np.uint64)
        initial_hashes = np.zeros((1, words.shape[1]), np.uint64)
        for byte in words:
            hashes = np.concatenate([hashes, initial_hashes])[-self.longest :]
            hashes = (
                (hashes ^ hashes >> np.uint64(32)) + (byte + np.uint64(1))
            ) * GOLDEN_RATIO_64
            yield self._find(hashes.reshape(-1)).reshape(hashes.shape)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece ids through the hash prefix directory, falling back to binary search of the sorted keys."""
        slots = self._directory.take(
            (hashes >> np.uint64(64 - _DIRECTORY_BITS)).view(np.int64)
        ).astype(np.int64)
        unresolved = np.flatnonzero(self._keys.take(slots) < hashes)
        slots[unresolved] = np.searchsorted(self._keys, hashes[unresolved])
        return np.where(
            self._keys.take(slots) == hashes, self._ids.take(slots), len(self)
        )


def _piece_hash(surface: bytes) -> int:
    value = 0
    for byte in surface:
        value = ((value ^ value >> 32) + byte + 1) * int(GOLDEN_RATIO_64) % 2**64
    return value


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _piece_bytes(piece: dict) -> bytes:
    """Return the bytes a piece represents, which are empty for control pieces."""
    piece_type = piece.get(_PIECE_TYPE, _NORMAL)
    text = piece[_PIECE_TEXT]
    if piece_type == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return (
        text.replace("▁".encode(), b" ")
        if piece_type in (_NORMAL, _USER_DEFINED)
        else b""
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, value) pairs."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] >= 128:
            offset += 1
        offset += 1
        return sum(
            (byte & 127) << 7 * index
            for index, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
