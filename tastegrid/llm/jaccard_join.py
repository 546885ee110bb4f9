"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using PartEnum.

1. Prefilter: a document with enough unique signatures cannot match any other and is pruned.
2. The remaining candidates are deduplicated by shingle set.
3. For a few of its signatures, each set is compared with one other set that shares the signature. This connects
   a cluster of near duplicates, however large, with a number of comparisons linear in its size.
4. Any edge still missing connects two components that share one of their rarest signatures. Those sets are
   compared in tiles of bounded size, so no edge is missed and their pairs are never materialized as rows.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    xxhash64,
)

from tastegrid.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_edges,
    with_component,
)
from tastegrid.llm.frames import (
    materialize_with_cleanup,
    stored,
    text_bytes,
    text_or_empty,
    temp_column_name,
)
from tastegrid.llm.partenum import PartEnum, Signatures
from tastegrid.llm.ragged import (
    RaggedArray,
    iter_chunk_slices,
    run_starts,
    shingle_hashes,
    word_hashes,
)
from tastegrid.llm.shared_keys import find_records_with_shared_key
from tastegrid.operators.blocks import iter_slices
from tastegrid.operators.relational import (
    hash_bucket,
    force_shuffle_join,
    top_k_per_group,
)
from tastegrid.operators.skew import salted_join, with_key_aggregates

_TEXT_BYTES_PER_BATCH = 2**19
_SET_BYTES_PER_BATCH = 2**20
_TEXT_BYTES_PER_SIGNATURE = 8
_BANDS = 64
_PARTS = 3
_QUICK_GROUPS = 6
_BLOCK_SETS = 512
_BLOCK_SHINGLES = 250_000
_PRODUCT_COLUMNS = 4096


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``width`` words is a single
    shingle. A text that is null or has no words has no shingles and matches nothing. Every row is a document,
    including duplicates and rows with a null ``doc_id``. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    percent: int = 80
    width: int = 5

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

        ``component_id`` is the smallest ``doc_id`` in the connected component, and null only if all are null.
        Empty input returns an empty result.
        """
        return materialize_with_cleanup(
            docs.sparkSession, lambda: self._components(docs)
        )

    def representatives(self, docs: DataFrame) -> DataFrame:
        """Return deduplicated rows whose ``doc_id`` is null or the smallest in its component, with all columns."""
        flag_col = temp_column_name(docs)
        representative_ids = (
            self.components(docs)
            .where("doc_id = component_id")
            .select("doc_id")
            .distinct()
        )
        flagged = docs.join(
            representative_ids.withColumn(flag_col, lit(True)), "doc_id", "left"
        )
        retained = flagged.where(col(flag_col) | isnull("doc_id"))
        return retained.to(docs.schema).dropDuplicates(["doc_id", "text"])

    def _components(self, docs: DataFrame) -> DataFrame:
        screened = stored(
            self._screened(
                docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
            )
        )
        candidates = screened.where("digest IS NOT NULL")
        deduplicated = top_k_per_group(
            candidates, ["digest"], [asc_nulls_last("doc_id")], 1
        )
        sets = stored(
            deduplicated.withColumn("node", monotonically_increasing_id()).drop("rank")
        )

        components = connected_components(self._quick_links(sets))
        cross_edges = stored(self._links_between_groups(sets, components))
        if not cross_edges.isEmpty():
            components = connected_components(components.unionByName(cross_edges))

        clustered = with_component(sets.select("node", "digest", "doc_id"), components)
        labeled = with_key_aggregates(
            clustered, ["component"], ["node"], component_id=(F.min, "doc_id")
        )
        labeled_candidates = salted_join(
            candidates, labeled.select("digest", "component_id"), ["digest"], ["doc_id"]
        )
        singletons = screened.where("digest IS NULL").withColumn(
            "component_id", col("doc_id")
        )
        return labeled_candidates.unionByName(singletons).select(
            "doc_id", "n_shingles", "component_id"
        )

    def _sets(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
        for chunk in iter_chunk_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            words = word_hashes(RaggedArray.of_texts(batch["text"][chunk]))
            yield batch[chunk], shingle_hashes(words, self.width).distinct()[0]

    def _screened(self, docs: DataFrame) -> DataFrame:
        """Return each document's shingle count, plus its shingle set and digest unless it provably has no match."""
        scheme = PartEnum(self.percent, parts=2, headroom=1.35)

        def emit_signatures(batch: pa.RecordBatch) -> Iterator[dict]:
            for rows, sets in self._sets(batch):
                sigs = scheme.signatures(sets)
                yield {
                    "key": sigs.key,
                    "holder": rows["holder"].to_numpy()[sigs.row],
                    "band": sigs.band,
                }

        def flag_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, sets in (
                chunk for batch in batches for chunk in self._sets(batch)
            ):
                bands = RaggedArray.of_lists(rows["bands"])
                shared_counts = np.zeros((len(sets), _BANDS), np.int64)
                shared_counts[bands.row_of_value(), bands.values] = (
                    RaggedArray.of_lists(rows["counts"]).values
                )
                colliding_rows = np.flatnonzero(bands.lengths)
                is_candidate = np.zeros(len(sets), bool)
                sigs = scheme.signatures(sets.take(colliding_rows))
                row_idx = colliding_rows[sigs.row]
                is_candidate[
                    row_idx[shared_counts[row_idx, sigs.band] > sigs.slack]
                ] = True
                candidate_sets = RaggedArray(
                    sets.values.view(np.int64), sets.offsets
                ).where(np.repeat(is_candidate, sets.lengths))
                digests = [
                    hashlib.sha256(data).digest()[:16] if data else None
                    for data in candidate_sets.to_binary().tolist()
                ]
                columns = [
                    rows["doc_id"],
                    sets.lengths,
                    pa.array(digests, pa.binary()),
                    candidate_sets.to_lists(),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_shingles", "digest", "shingles"]
                )

        # Rows with the same `holder` key are counted together, which can only add candidates.
        keyed_docs = docs.withColumn("holder", coalesce("doc_id", xxhash64("text")))
        estimated_rows = text_bytes(docs) / _TEXT_BYTES_PER_SIGNATURE
        shared_sigs = find_records_with_shared_key(
            keyed_docs,
            emit_signatures,
            "key bigint, holder bigint, band tinyint",
            estimated_rows,
        )
        band_counts = shared_sigs.groupBy("holder", "band").count()
        counts = band_counts.groupBy("holder").agg(
            collect_list(struct("band", "count")).alias("all")
        )
        counts = stored(
            counts.selectExpr("holder", "all.band AS bands", "all.count AS counts")
        )
        schema = (
            "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>"
        )
        return keyed_docs.join(counts, "holder", "left").mapInArrow(
            flag_candidates, schema
        )

    def _signed(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, Signatures]]:
        scheme = PartEnum(self.percent, _PARTS, headroom=2.0)
        for chunk in iter_chunk_slices(batch["shingles"], _SET_BYTES_PER_BATCH):
            sets = RaggedArray.of_lists(batch["shingles"][chunk])
            yield batch[chunk], scheme.signatures(
                RaggedArray(sets.values.view(np.uint64), sets.offsets)
            )

    def _quick_links(self, sets: DataFrame) -> DataFrame:
        """Return verified edges from each set to the smallest node sharing each signature in its first few groups."""

        def emit_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, sigs in (
                chunk for batch in batches for chunk in self._signed(batch)
            ):
                mask = sigs.group < _QUICK_GROUPS
                yield pa.record_batch(
                    {"key": sigs.key[mask], "node": rows["node"].take(sigs.row[mask])}
                )

        node_sigs = stored(
            sets.select("node", "shingles").mapInArrow(
                emit_signatures, "key bigint, node bigint"
            )
        )
        pairs = with_key_aggregates(node_sigs, ["key"], ["node"], other=(F.min, "node"))
        pairs = stored(pairs.where("node > other").select("node", "other").distinct())
        other_sets = sets.selectExpr("node AS other", "shingles AS theirs")
        set_pairs = salted_join(pairs, other_sets, ["other"], ["node"]).join(
            sets.select("node", "shingles"), "node"
        )
        overlap = size(array_intersect("shingles", "theirs")).cast("long")
        scaled_threshold = expr(
            f"(bigint(size(shingles)) + size(theirs)) * {self.percent}"
        )
        return set_pairs.where(
            overlap * (100 + self.percent) >= scaled_threshold
        ).select("node", "other")

    def _links_between_groups(
        self, sets: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return edges between components that contain similar sets."""

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            tile_sets = RaggedArray.of_lists(tile["shingles"])
            labels = tile["component"].to_numpy()
            size_sums = np.add.outer(tile_sets.lengths, tile_sets.lengths)
            is_similar = (
                _intersection_sizes(tile_sets) * (100 + self.percent)
                >= size_sums * self.percent
            )
            return pa.table(
                spanning_edges(
                    labels, *np.nonzero(is_similar & np.less.outer(labels, labels))
                )
            )

        tile_assignments = _assign_tiles(
            stored(self._rarest_signatures(sets, components))
        )
        tiles = force_shuffle_join(tile_assignments).join(
            sets.select("node", "shingles"), "node"
        )
        return (
            with_component(tiles, components)
            .groupBy("tile")
            .applyInArrow(find_tile_edges, EDGE_SCHEMA)
        )

    def _rarest_signatures(self, sets: DataFrame, components: DataFrame) -> DataFrame:
        """Return signatures shared across components, dropping each set's most frequent ones within its slack.

        This is prefix filtering: all sets use the same ordering and keep enough signatures for the PartEnum
        guarantee, so two similar sets both keep the rarest signature they share.
        """

        def emit_signatures(batch: pa.RecordBatch) -> Iterator[dict]:
            for rows, sigs in self._signed(batch):
                set_columns = {
                    name: rows[name].to_numpy()[sigs.row]
                    for name in ("node", "component", "n_shingles")
                }
                yield vars(sigs) | set_columns

        schema = (
            "key bigint, node bigint, component bigint, n_shingles int, "
            "band tinyint, group int, siblings tinyint, slack int"
        )
        estimated_rows = 2 * (sets.agg(F.sum("n_shingles")).first()[0] or 0)
        nodes = with_component(
            sets.select("node", "n_shingles", "shingles"), components
        )
        shared_sigs = stored(
            find_records_with_shared_key(
                nodes, emit_signatures, schema, estimated_rows, owner="component"
            )
        )
        with_counts = with_key_aggregates(
            shared_sigs, ["key"], ["node"], holders=(F.sum, lit(1))
        )

        prune_order = [desc(col("key").bitwiseAND(1)), desc("holders"), "key"]
        group_window = Window.partitionBy("node", "band", "group").orderBy(*prune_order)
        set_window = Window.partitionBy("node", "band").orderBy(*prune_order)
        # A group tolerates one fewer difference once its first signature is dropped, and again after its last.
        remaining = col("siblings") - row_number().over(group_window)
        with_loss = with_counts.repartition("node").withColumn(
            "loss", remaining.isin(_PARTS - 1, 0).cast("int")
        )
        required_sigs = with_loss.withColumn(
            "loss", F.sum("loss").over(set_window)
        ).where("loss > slack")
        return required_sigs.select("key", "node", "component", "n_shingles")


def _assign_tiles(signatures: DataFrame) -> DataFrame:
    """Return (``tile``, ``node``) rows so that sets in different components with a common signature share a tile.

    Sets adjacent to the same component are hash-partitioned into blocks. A tile is a pair of blocks, and
    contains only the sets that share a signature with the other block.
    """
    with_bounds = with_key_aggregates(
        signatures,
        ["key"],
        ["node"],
        first=(F.min, "component"),
        last=(F.max, "component"),
    )
    nodes = with_bounds.where("first < last").groupBy("node", "component", "n_shingles")
    nodes = nodes.agg(
        F.min("first").alias("near"), collect_list(struct("key", "first")).alias("keys")
    )
    nodes = stored(nodes.withColumn("home", xxhash64("near", expr("near = component"))))
    load = greatest(col("n_shingles") / _BLOCK_SHINGLES, lit(1 / _BLOCK_SETS)).cast(
        "decimal(18, 9)"
    )
    with_load = with_key_aggregates(nodes, ["home"], ["node"], load=(F.sum, load))
    block = xxhash64("home", hash_bucket(ceil("load"), "node")).alias("block")

    side_expr = "struct(block, sort_array(collect_list(node)) AS nodes, min(component) AS low, max(component) AS high)"
    key_blocks = with_load.select("node", "component", block, inline("keys")).groupBy(
        "key", "first", "block"
    )
    key_blocks = stored(key_blocks.agg(expr(side_expr).alias("side")).drop("block"))
    # Skip pairs in which both blocks contain only the signature's smallest component.
    right_blocks = key_blocks.where("side.high > first").selectExpr(
        "key", "side AS visitor"
    )
    block_pairs = salted_join(key_blocks, right_blocks, ["key"], ["side.block"])
    tile_nodes = block_pairs.where(
        "least(side.low, visitor.low) < greatest(side.high, visitor.high)"
    ).selectExpr(
        "xxhash64(least(side.block, visitor.block), greatest(side.block, visitor.block)) AS tile",
        "array_union(side.nodes, visitor.nodes) AS nodes",
    )
    tiles = tile_nodes.groupBy("tile").agg(
        array_distinct(flatten(collect_set("nodes"))).alias("nodes")
    )
    return tiles.select("tile", explode("nodes").alias("node"))


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute the intersection size of every pair of different sets by multiplying 0/1 incidence matrices."""
    order = np.argsort(sets.values)
    is_run_start = run_starts(sets.values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = sets.row_of_value()[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for column_slice in iter_slices(
        int(is_run_start[is_shared].sum()), _PRODUCT_COLUMNS
    ):
        entries = slice(
            *np.searchsorted(columns, [column_slice.start, column_slice.stop])
        )
        matrix = np.zeros(
            (len(sets), column_slice.stop - column_slice.start), np.float32
        )
        matrix[rows[entries], columns[entries] - column_slice.start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps
