"""Find duplicate keys in a very large number of small records.

Deduplication generates hundreds of keys per document, nearly all of them unique. Records are therefore packed
into one binary value per batch and bucket for the shuffle, and only those with a shared key become rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.llm.frames import use_small_batches
from tastegrid.llm.ragged import RaggedArray, mix64, run_starts

_BATCH_RECORDS = 500_000
_BUCKET_RECORDS = 250_000
# A key with more records than this in one batch is treated as hot.
_CROWDING_THRESHOLD = 8

Columns = Mapping[str, np.ndarray]


def pack_records(records: np.ndarray, buckets: np.ndarray) -> dict:
    """Pack each bucket's records, in input order, into one binary value. Return columns ``bucket`` and ``records``."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_starts(buckets[order]))
    blobs = RaggedArray(records.take(order), np.append(starts, len(order))).to_binary()
    return {"bucket": buckets[order[starts]].astype(np.int64), "records": blobs}


def unpack_records(blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack binary values into a single concatenated record array."""
    return RaggedArray.of_texts(blobs).values.view(dtype)


def find_records_with_shared_key(
    df: DataFrame,
    make_records: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    expected_records: float,
    owner: str | None = None,
) -> DataFrame:
    """Return the records generated from ``df`` whose ``key``, a uniformly hashed bigint, occurs at least twice.

    If ``owner`` names a field, keys whose records all have the same value in that field may also be dropped.
    A key that is hot within a batch is already known to be shared. One flagged record goes to the key's
    bucket and the rest are routed by a salted key, so a key present in every document does not cause skew.
    """
    use_small_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    dtype = np.dtype(
        [
            *((field.name, field.type.to_pandas_dtype()) for field in arrow_schema),
            ("hot", bool),
        ]
    )
    n_buckets = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(expected_records / _BUCKET_RECORDS),
    )

    def bucket_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _batch_records(
            (columns for batch in batches for columns in make_records(batch)), dtype
        ):
            records = records.take(np.argsort(records["key"].astype(np.uint64)))
            shuffle_keys = records["key"].astype(np.uint64)
            is_first = run_starts(records["key"])
            key_counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
            records["hot"] = np.repeat(key_counts > _CROWDING_THRESHOLD, key_counts)
            needs_salt = records["hot"] & ~is_first
            shuffle_keys[needs_salt] = mix64(
                shuffle_keys[needs_salt] + shuffle_keys.sum()
            )
            yield pa.record_batch(
                pack_records(
                    records,
                    (shuffle_keys >> np.uint64(32)) * np.uint64(n_buckets)
                    >> np.uint64(32),
                )
            )

    def filter_shared_keys(bucket: pa.Table) -> pa.Table:
        records = unpack_records(bucket["records"], dtype)
        order = np.argsort(records["key"])
        same_key = ~run_starts(records["key"][order])
        is_duplicate = (
            same_key & run_starts(records[owner][order]) if owner else same_key
        )
        key_idx = np.cumsum(~same_key)
        is_shared = np.zeros(len(order) + 1, bool)
        is_shared[key_idx[is_duplicate | records["hot"][order]]] = True
        shared_records = records.take(order[is_shared[key_idx]])
        return pa.table(
            {name: shared_records[name].copy() for name in arrow_schema.names}
        )

    # Bucket assignment depends on batch contents, so a retried task must see its rows in the same order.
    sorted_df = df.sortWithinPartitions(xxhash64(*df.columns))
    bucketed_df = sorted_df.mapInArrow(bucket_records, "bucket bigint, records binary")
    return bucketed_df.groupBy("bucket").applyInArrow(filter_shared_keys, schema)


def _batch_records(chunks: Iterable[Columns], dtype: np.dtype) -> Iterator[np.ndarray]:
    """Buffer small column chunks into record arrays, flushing at ``_BATCH_RECORDS`` records and at end of input."""
    buffer, count = [], 0
    for columns in chunks:
        records = np.zeros(len(columns["key"]), dtype)
        for name in dtype.names[:-1]:
            records[name] = columns[name]
        buffer.append(records.view(np.uint8))
        count += len(records)
        if count >= _BATCH_RECORDS:
            yield np.concatenate(buffer).view(dtype)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer).view(dtype)
