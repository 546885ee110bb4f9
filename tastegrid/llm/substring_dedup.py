"""Exact substring deduplication using sharded suffix arrays.

A *window* is a fixed-length byte string, and its *minimizer* is the minimum hash of its n-grams, so identical
windows have identical minimizers. Consecutive windows with the same minimizer form a *chunk* of a document.

1. Filter out chunks whose minimizer is unique, since they cannot contain duplicates. This prunes most of a corpus.
2. Shard the remaining chunks by minimizer, and find duplicates within each shard using its suffix and LCP arrays.
3. Salt minimizers that are too frequent for one shard across several. Those shards also emit their distinct
   windows as sorted runs, and windows still unmatched are looked up in the merged runs by binary search.

Hashes are only used for partitioning. Window equality is always determined by comparing bytes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tastegrid.llm.frames import (
    materialize_with_cleanup,
    let,
    stored,
    text_bytes,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from tastegrid.llm.ragged import (
    GOLDEN_RATIO_64,
    RaggedArray,
    uint64_windows,
    find_marked_runs,
    mix64,
    run_starts,
)
from tastegrid.llm.shared_keys import (
    pack_records,
    unpack_records,
    find_records_with_shared_key,
)
from tastegrid.llm.suffix_array import lcp_array, suffix_array
from tastegrid.operators.blocks import expand_spans, iter_slices
from tastegrid.operators.relational import hash_bucket, force_shuffle_join
from tastegrid.operators.skew import with_key_aggregates

_BYTES_AT_ONCE = 2**17
_WINDOWS_PER_CHUNK = 1024
_MERGE_BUCKET_BYTES = 16 * 2**20
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# A run of consecutive windows in the document identified by ``doc`` and ``content``.
_RUN_SCHEMA = "doc bigint, content bigint, start bigint, windows bigint"


@dataclass(frozen=True)
class SubstringDedup:
    """Finds all bytes covered by a ``window``-byte substring that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. All count as
    duplicates, including the first. Null text is treated as empty, and text shorter than the window is left
    unchanged. Each row is a separate document, so duplicate rows count as duplicate text; ``doc_id`` may be null.
    """

    window: int = 200
    # Shards are small enough to sort within the CPU cache. A minimizer is salted only when its data is far larger.
    shard_bytes: int = 2**17
    anchor_bytes: int = 2**20

    def __post_init__(self) -> None:
        if self.window < 8:
            raise ValueError("the window must have at least 8 bytes")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``n_bytes``, ``spans``, ``n_removed`` and ``kept`` columns.

        ``spans`` holds the maximal ranges of duplicate bytes, zero-based and end-exclusive; ``kept`` holds the
        remaining bytes. Empty input returns an empty result.
        """
        marked = self._with_spans(docs, name := temp_column_name(docs))
        spans = col(name)
        n_removed = aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        output_fields = struct(
            octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            spans.alias("spans"),
            n_removed.alias("n_removed"),
            let(text_or_empty().cast("binary"), lambda data: _remove_spans(data, spans))
            .cast("binary")
            .alias("kept"),
        )
        return with_struct_fields(marked, output_fields).drop(name)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans from ``text``, expanded to whole characters. Keeps all rows; null text stays null."""
        marked = self._with_spans(docs, name := temp_column_name(docs))
        deduped = let(
            col("text").cast("binary"),
            lambda data: _remove_spans(data, _align_spans_to_utf8(data, col(name))),
        )
        return marked.withColumn(
            "text", when(size(name) > 0, deduped).otherwise(col("text"))
        ).drop(name)

    def _with_spans(self, docs: DataFrame, name: str) -> DataFrame:
        doc_id = coalesce(col("doc_id").cast("long"), lit(0))
        content_hash = xxhash64(text_or_empty())
        texts = docs.select(
            doc_id.alias("doc"),
            content_hash.alias("content"),
            text_or_empty().alias("text"),
        )
        spans = materialize_with_cleanup(
            docs.sparkSession, lambda: self._joined_runs(self._repeated_runs(texts))
        )
        span_structs = spans.select(struct("*").alias(name))
        joined = docs.join(
            span_structs,
            (doc_id == col(name)["doc"]) & (content_hash == col(name)["content"]),
            "left",
        )
        return joined.withColumn(
            name, coalesce(col(name)["spans"], array().cast(_SPANS_TYPE))
        )

    def _repeated_runs(self, texts: DataFrame) -> DataFrame:
        estimated_chunks = 3 * text_bytes(texts) / self.window
        schema = "key bigint, doc bigint, content bigint, start int, windows smallint"
        chunks = stored(
            find_records_with_shared_key(texts, self._pieces, schema, estimated_chunks)
        )

        chunk_bytes = col("windows") + (self.window - 1)
        sized_chunks = with_key_aggregates(
            chunks, ["key"], ["doc", "start"], load=(F.sum, chunk_bytes)
        )
        n_salts = ceil(col("load") / self.anchor_bytes)
        salted_key = xxhash64(
            "key", hash_bucket(n_salts, "doc", "content", "start")
        ).alias("route")
        salted = stored(
            sized_chunks.select(
                "doc",
                "content",
                "start",
                "windows",
                salted_key,
                (n_salts > 1).alias("spread"),
            )
        )
        total_bytes, n_salted_windows = salted.agg(
            F.sum(chunk_bytes), F.sum(when(col("spread"), col("windows")))
        ).first()
        n_shards = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            math.ceil((total_bytes or 0) / self.shard_bytes),
        )
        n_buckets = 1 + (n_salted_windows or 0) * self.window // _MERGE_BUCKET_BYTES

        chunk_struct = struct(
            "start", "windows", "spread", pmod("route", lit(n_shards)).alias("shard")
        )
        chunks_by_doc = salted.groupBy("doc", "content").agg(
            collect_set(chunk_struct).alias("pieces")
        )

        def extract_chunks(data: Column) -> Column:
            def with_bytes(chunk: Column) -> Column:
                length = chunk["windows"] + (self.window - 1)
                return chunk.withField(
                    "bytes", substring(data, chunk["start"] + 1, length)
                )

            return transform("pieces", with_bytes)

        sharded = texts.join(force_shuffle_join(chunks_by_doc), ["doc", "content"])
        sharded = sharded.select(
            "doc", "content", inline(let(col("text").cast("binary"), extract_chunks))
        )

        def search_shard(shard: pa.Table) -> pa.Table:
            return self._search_shard(shard, n_buckets)

        def merge_bucket(
            key: tuple[pa.Scalar, ...], runs: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield self._merge_runs(runs)

        results = stored(
            sharded.groupBy("shard").applyInArrow(
                search_shard, f"{_RUN_SCHEMA}, bucket bigint, records binary"
            )
        )
        sorted_runs = results.where("bucket IS NOT NULL").select("bucket", "records")
        cross_shard_matches = sorted_runs.groupBy("bucket").applyInArrow(
            merge_bucket, _RUN_SCHEMA
        )
        return (
            results.where("bucket IS NULL")
            .drop("bucket", "records")
            .unionByName(cross_shard_matches)
        )

    def _pieces(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Emit one record per chunk, keyed by minimizer, or two if the minimizer may repeat within the chunk."""
        texts = RaggedArray.of_texts(batch["text"])
        doc_ids = batch["doc"].to_numpy()
        content_hashes = batch["content"].to_numpy()
        gram_size = max(8, 2 ** int(math.log2(self.window / 2)))
        boundaries = np.sort(
            np.concatenate([texts.offsets, texts.offsets[1:] - self.window + 1])
        )
        for block in iter_slices(len(texts.values) - self.window + 1, _BYTES_AT_ONCE):
            hashes = _gram_hashes(
                texts.values[block.start : block.stop + self.window - 1], gram_size
            )
            minimizers = _sliding_minimum(hashes, self.window - gram_size + 1)
            is_start = run_starts(minimizers)
            is_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [block.start, block.stop]))
                ]
                - block.start
            ] = True
            starts = np.flatnonzero(is_start)
            run_idx, chunk_idx = expand_spans(
                np.zeros_like(starts),
                -(-np.diff(starts, append=len(is_start)) // _WINDOWS_PER_CHUNK),
            )
            starts = starts[run_idx] + chunk_idx * _WINDOWS_PER_CHUNK
            keys = minimizers[starts]
            window_counts = np.diff(starts, append=len(is_start))
            positions = starts + block.start
            rows = np.searchsorted(texts.offsets, positions, "right") - 1
            within_doc = positions + self.window <= texts.offsets[rows + 1]

            candidate_hashes = np.sort(hashes[hashes <= keys.max()])
            is_repeated = (
                np.searchsorted(candidate_hashes, keys, "right")
                - np.searchsorted(candidate_hashes, keys)
                > 1
            )
            selected = np.concatenate(
                [np.flatnonzero(within_doc), np.flatnonzero(within_doc & is_repeated)]
            )
            rows = rows[selected]
            location = {
                "doc": doc_ids[rows],
                "content": content_hashes[rows],
                "start": positions[selected] - texts.offsets[rows],
            }
            # Minimizers are biased toward small values, so rehash them to distribute the keys uniformly.
            yield location | {
                "key": mix64(keys[selected]),
                "windows": window_counts[selected],
            }

    @property
    def _window_record(self) -> np.dtype:
        """The dtype for a window and its location. ``open`` is true if the window is unique within its shard."""
        location_fields = [
            ("doc", np.int64),
            ("content", np.int64),
            ("start", np.int64),
        ]
        return np.dtype(
            [("bytes", f"S{self.window}"), ("open", bool), *location_fields]
        )

    def _search_shard(self, shard: pa.Table, n_buckets: int) -> pa.Table:
        """Return runs of windows duplicated within a shard, plus sorted runs of windows with salted minimizers."""
        encoded = shard["bytes"].combine_chunks().dictionary_encode()
        chunks = RaggedArray.of_texts(encoded.dictionary)
        chunk_by_row = encoded.indices.to_numpy()
        rows_by_chunk = RaggedArray.of_lengths(
            np.argsort(chunk_by_row), np.bincount(chunk_by_row)
        )

        suffix_order = suffix_array(chunks.values)
        window_ids = np.cumsum(
            lcp_array(chunks.values, suffix_order, self.window) < self.window
        )
        chunk_by_position = chunks.row_of_value()
        is_full_window = (
            np.arange(len(suffix_order)) + self.window
            <= chunks.offsets[1:][chunk_by_position]
        )
        counts = (rows_by_chunk.lengths[chunk_by_position] * is_full_window)[
            suffix_order
        ]
        positions = suffix_order[counts > 0]
        window_ids = window_ids[counts > 0]
        counts = counts[counts > 0]
        is_duplicate = np.zeros(len(suffix_order), bool)
        is_duplicate[positions] = np.bincount(window_ids, counts)[window_ids] > 1

        def resolve_locations(rows: np.ndarray, shard_offsets: np.ndarray) -> dict:
            start = (
                shard["start"].to_numpy()[rows]
                + shard_offsets
                - chunks.offsets[chunk_by_position[shard_offsets]]
            )
            return {
                "doc": shard["doc"].to_numpy()[rows],
                "content": shard["content"].to_numpy()[rows],
                "start": start,
            }

        starts, ends = find_marked_runs(is_duplicate, chunks.offsets)
        rows_by_run = rows_by_chunk.take(chunk_by_position[starts])
        run_idx = rows_by_run.row_of_value()
        runs = pa.table(
            resolve_locations(rows_by_run.values, starts[run_idx])
            | {"windows": (ends - starts)[run_idx]}
        )

        first_row = rows_by_chunk.values[rows_by_chunk.offsets[:-1]]
        is_salted = shard["spread"].to_numpy()[first_row]
        positions = positions[
            run_starts(window_ids) & is_salted[chunk_by_position[positions]]
        ]
        records = np.zeros(len(positions), self._window_record)
        windows = np.ndarray(
            len(suffix_order) - self.window + 1,
            f"S{self.window}",
            chunks.values,
            strides=(1,),
        )[positions]
        records["bytes"], records["open"] = windows, ~is_duplicate[positions]
        for name, values in resolve_locations(
            first_row[chunk_by_position[positions]], positions
        ).items():
            records[name] = values
        bucket_ids = (
            np.fromiter(map(zlib.crc32, windows.tolist()), np.int64, len(windows))
            % n_buckets
        )
        return pa.concat_tables(
            [runs, pa.table(pack_records(records, bucket_ids))],
            promote_options="default",
        )

    def _merge_runs(self, runs: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        """Merge one bucket's sorted runs and return the ``open`` windows that also occur in another shard."""
        merged = np.zeros(0, self._window_record)
        match_batches = []
        for batch in runs:
            merged = np.concatenate(
                [merged, unpack_records(batch["records"], self._window_record)]
            )
            # The runs are already sorted, so the stable sort reduces to a galloping (binary search) merge.
            merged = merged.take(np.argsort(merged["bytes"], kind="stable"))
            windows = np.ascontiguousarray(merged["bytes"])
            is_duplicate = (
                np.searchsorted(windows, windows, "right")
                - np.searchsorted(windows, windows)
                > 1
            )
            match_batches.append(merged[is_duplicate & merged["open"]])
            merged["open"] &= ~is_duplicate
            merged = merged[run_starts(windows)]
        matches = np.concatenate(match_batches)
        location = {name: matches[name].copy() for name in ("doc", "content", "start")}
        return pa.record_batch(location | {"windows": np.ones(len(matches), np.int64)})

    def _joined_runs(self, runs: DataFrame) -> DataFrame:
        """Merge overlapping or adjacent runs into a sorted array of byte ``spans`` per document."""
        window_spec = Window.partitionBy("doc", "content").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals = runs.withColumn(
            "end", col("start") + col("windows") + (self.window - 1)
        )
        flagged = intervals.withColumn(
            "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
        )
        numbered = flagged.withColumn("span", F.sum("opens").over(window_spec))
        spans = numbered.groupBy("doc", "content", "span").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        sorted_spans = sort_array(collect_list(struct("start", "end")))
        return spans.groupBy("doc", "content").agg(sorted_spans.alias("spans"))


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash the n-gram at each byte offset. ``gram_size`` must be a power of two and at least 8."""
    hashes = mix64(uint64_windows(data)[: len(data) - 7])
    hashed_bytes = 8
    while hashed_bytes < gram_size:
        hashes = (
            hashes[:-hashed_bytes] * (GOLDEN_RATIO_64 + np.uint64(hashed_bytes**3))
            + hashes[hashed_bytes:]
        )
        hashed_bytes *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans as a string, without UTF-8 validation."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(data)))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _align_spans_to_utf8(data: Column, spans: Column) -> Column:
    """Expand the spans to UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = sequence(offset, offset + 3 * direction)
        boundaries = F.filter(
            candidates,
            lambda pos: ~substring(data, pos + 1, lit(1)).between(b"\x80", b"\xbf"),
        )
        return coalesce(get(boundaries, 0), offset)

    def align_span(span: Column) -> Column:
        return struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        )

    return transform(spans, align_span)
