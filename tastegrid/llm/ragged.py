"""Ragged arrays backed by flat NumPy buffers, with vectorised word and shingle hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.operators.blocks import expand_spans

CHUNK_BYTES = 2 * 2**20
WHITESPACE = b" \t\n\x0b\x0c\r"

# Odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Texts are rows of bytes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_texts(
        cls, texts: pa.Array | pa.ChunkedArray | Iterable[bytes]
    ) -> RaggedArray:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        column = pa.array(column, pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from a list column with no null elements. Null lists become empty rows."""
        return cls.of_lengths(
            pc.list_flatten(column).to_numpy(),
            pc.list_value_length(column).fill_null(0).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_value(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray.of_lengths(
            self.values[expand_spans(self.offsets[rows], lengths)[1]], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``operation``, returning 0 for empty rows."""
        nonempty_rows = np.flatnonzero(self.lengths)
        reduced = operation.reduceat(self.values, self.offsets[nonempty_rows])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[nonempty_rows] = reduced
        return result

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = run_starts(values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return RaggedArray(values, self.offsets).where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(values)
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        offsets = self.offsets * self.values.itemsize
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def iter_chunk_slices(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a text or numeric list column at row boundaries into even slices of about ``chunk_bytes`` bytes."""
    if pa.types.is_nested(column.type):
        row_bytes = (
            pc.list_value_length(column).fill_null(0).to_numpy()
            * column.type.value_type.byte_width
        )
    else:
        row_bytes = pc.binary_length(column).fill_null(0).to_numpy()
    total_bytes = int(row_bytes.sum(dtype=np.int64))
    chunk_ids = (
        np.cumsum(row_bytes, dtype=np.int64)
        * round(total_bytes / chunk_bytes)
        // (total_bytes + 1)
    )
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_starts(chunk_ids)).tolist(), len(column)]
        )
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def find_marked_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of true values, split at ``boundaries``."""
    padded = np.concatenate([[False], mask, [False]])
    continues_run = padded[1:] & padded[:-1]
    continues_run[boundaries] = False
    return np.flatnonzero(padded[1:] & ~continues_run), np.flatnonzero(
        padded[:-1] & ~continues_run
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values.astype(np.uint64)
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(31)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the zero-padded eight-byte window at each offset from 0 to ``len(data)`` inclusive, as uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def word_hashes(texts: RaggedArray, separators: bytes = WHITESPACE) -> RaggedArray:
    """Split texts on ``separators`` and compute a 64-bit hash of each word, ignoring ASCII case."""
    in_word = translate_bytes(
        texts.values, bytes(byte not in separators for byte in range(256))
    ).view(bool)
    starts, ends = find_marked_runs(in_word, texts.offsets)
    windows = uint64_windows(translate_bytes(texts.values, bytes(range(256)).lower()))

    def hash_windows(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_windows(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    word_idx, window_idx = expand_spans(
        np.ones_like(long_words), (ends[long_words] - starts[long_words] - 1) // 8
    )
    offsets = starts[long_words][word_idx] + 8 * window_idx
    np.add.at(
        hashes,
        long_words[word_idx],
        hash_windows(offsets, ends[long_words][word_idx] - offsets),
    )
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets))


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` consecutive words. Shorter rows yield one shingle and empty rows yield none."""
    remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = words.values.copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes[:-step] += words.values[step:] * (remaining[:-step] > step)
    is_shingle_start = remaining >= width
    is_shingle_start[words.offsets[:-1][words.lengths > 0]] = True
    return RaggedArray(mix64(hashes), words.offsets).where(is_shingle_start)
