"""Binary encoding of sparse vectors, for stages that replicate each vector to many tasks.

Spark serializes arrays element by element, at 16 bytes per movie id and cell value. Losslessly downcasting to
the narrowest dtypes usually reduces this to 6 bytes, and lets a whole vector be copied in one operation.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastegrid.operators.blocks import (
    SparseEntries,
    find_in_sorted,
    flatten_list_column,
    dictionary_encode_sorted,
)

_SCHEMA = "id bigint, size int, features binary, weights binary"
_CANDIDATE_DTYPES = {
    "features": ("<u2", "<i4", "<i8"),
    "weights": ("<f2", "<f4", "<f8"),
}


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """Encode the ``features`` and ``weights`` arrays as binary, keeping ``id`` and adding their length as ``size``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch["features"]), 0)
            encoded_columns = {
                name: _encode_arrays(batch[name], sizes.to_numpy(), dtypes)
                for name, dtypes in _CANDIDATE_DTYPES.items()
            }
            yield pa.record_batch({"id": batch["id"], "size": sizes} | encoded_columns)

    return vectors.selectExpr("bigint(id) AS id", "features", "weights").mapInArrow(
        pack_batches, _SCHEMA
    )


def unpack_vectors(table: pa.Table) -> pa.Table:
    """Decode :func:`pack_vectors` output to list columns within a task. Dtypes may be narrower than the originals."""
    sizes = table["size"].to_numpy()
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    for (name, dtypes), min_dtype in zip(
        _CANDIDATE_DTYPES.items(), (np.int32, np.float32)
    ):
        list_array = pa.ListArray.from_arrays(
            offsets, _decode_arrays(table[name], sizes, dtypes, min_dtype)
        )
        table = table.set_column(table.column_names.index(name), name, list_array)
    return table


class PackedVectorLookup(NamedTuple):
    """Lookup by id over :func:`pack_vectors` output. Only the requested vectors are unpacked."""

    ids: np.ndarray
    places: np.ndarray
    rows: pa.Table

    @classmethod
    def of(cls, table: pa.Table) -> PackedVectorLookup:
        """Build a lookup from packed rows, which need not be sorted."""
        ids = table["id"].to_numpy()
        sort_indices = np.argsort(ids)
        return cls(
            ids[sort_indices],
            sort_indices,
            table.select(["size", *_CANDIDATE_DTYPES]).combine_chunks(),
        )

    def entries_of(self, ids: np.ndarray) -> SparseEntries:
        """Return all entries of the requested vectors, skipping unknown ids; ``owners`` are indices into ``ids``."""
        query_indices, lookup_indices = find_in_sorted(self.ids, ids)
        vectors = unpack_vectors(self.rows.take(self.places[lookup_indices]))
        row_indices, flat_features = flatten_list_column(vectors["features"])
        features, column_indices = dictionary_encode_sorted(flat_features)
        weights = pc.list_flatten(vectors["weights"]).to_numpy().astype(np.float64)
        return SparseEntries(
            query_indices[row_indices],
            np.arange(len(row_indices)),
            column_indices,
            weights,
            features.astype(np.int64),
        )


def _encode_arrays(
    list_array: pa.Array, sizes: np.ndarray, dtypes: tuple[str, ...]
) -> pa.Array:
    values = list_array.flatten().to_numpy()
    with np.errstate(over="ignore"):
        lossless_dtypes = (
            dtype for dtype in dtypes if np.array_equal(values.astype(dtype), values)
        )
        downcast = values.astype(next(lossless_dtypes, dtypes[-1]))
    offsets = pa.array(np.append(0, np.cumsum(sizes)) * downcast.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, offsets.buffers()[1], pa.py_buffer(downcast.tobytes())],
    )


def _decode_arrays(
    column: pa.ChunkedArray, sizes: np.ndarray, dtypes: tuple[str, ...], min_dtype: type
) -> np.ndarray:
    """Decode a binary column into one flat array, inferring each row's dtype from its bytes per element."""
    byte_widths = pc.binary_length(column).to_numpy() // np.maximum(sizes, 1)
    used_dtypes = [
        dtype for dtype in map(np.dtype, dtypes) if dtype.itemsize in byte_widths
    ]
    values = np.empty(sizes.sum(), np.result_type(min_dtype, *used_dtypes))
    for dtype in used_dtypes:
        has_dtype = byte_widths == dtype.itemsize
        encoded = column.filter(has_dtype).combine_chunks()
        byte_offset = np.frombuffer(encoded.buffers()[1], np.int32)[encoded.offset]
        decoded = np.frombuffer(
            encoded.buffers()[2], dtype, sizes[has_dtype].sum(), byte_offset
        )
        values[np.repeat(has_dtype, sizes) if len(used_dtypes) > 1 else slice(None)] = (
            decoded
        )
    return values
