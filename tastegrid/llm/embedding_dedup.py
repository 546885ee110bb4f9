"""Near-duplicate detection for embeddings, using blocked cosine similarity within spherical k-means cells.

A vector's primary cell (the ``home`` column) is that of its nearest centroid. Two similar vectors may fall on
opposite sides of a cell boundary, but then one of them is within half their distance of that boundary. Each
vector is therefore also replicated to every cell whose boundary is within that margin, so no match is missed
regardless of the centroids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tastegrid.llm.components import (
    connected_components,
    spanning_edges,
    with_component,
)
from tastegrid.llm.frames import stored
from tastegrid.llm.ragged import RaggedArray
from tastegrid.operators.blocks import (
    find_in_sorted,
    iter_slices,
    to_matrix,
    normalize_rows,
)
from tastegrid.operators.relational import hash_bucket, hash_sample
from tastegrid.operators.skew import salted_join, with_key_aggregates

_SCORES_PER_BATCH = 2**22
_SAMPLE_PER_CENTRE = 32
_MIN_SAMPLE_PER_CENTRE = 4
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class EmbeddingDedup:
    """Matches vectors with the same non-null ``label`` and dimension whose cosine similarity is at least ``threshold``.

    Centroids are fitted on a sample of at most ``sample_numbers`` vector elements and affect only performance.
    A ``reach`` below 1 replicates vectors to fewer cells, which reduces shuffle size but may miss matches.
    Each cell is compared in blocks of about ``block_size`` vectors.
    """

    threshold: float = 0.98
    reach: float = 1.0
    sample_numbers: int = 2**22
    iterations: int = 8
    block_size: int = 1024

    def components(self, vectors_df: DataFrame) -> DataFrame:
        """Compute ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``, ``label``) row.

        ``n_links`` counts the other rows that match directly, including exact duplicates. ``component_id`` is the
        smallest ``vec_id`` in the connected component, and ``kept`` is true if it equals the row's ``vec_id``.
        Null, empty and zero vectors, and vectors with a null or non-finite element, never match. Duplicate rows
        and rows with a null ``vec_id`` are counted. Other columns are ignored, and empty input produces an
        empty result.
        """
        is_finite = forall(
            "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
        )
        is_valid = (
            col("label").isNotNull()
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        digest = struct(
            *(
                xxhash64(lit(seed), "label", "embedding").alias(f"half{seed}")
                for seed in (0, 1)
            )
        )
        df = vectors_df.select(col("vec_id").cast("long"), "label", "embedding")
        df = df.withColumn("digest", when(is_valid, digest))
        members_df = stored(df.select("vec_id", "digest"))

        deduplicated = df.where("digest IS NOT NULL").groupBy(
            "digest", "label", "embedding"
        )
        deduplicated = deduplicated.agg(
            count("*").alias("copies"), F.min("vec_id").alias("first")
        )
        nodes_df = stored(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        matches_df = stored(self._compare(nodes_df))

        match_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
        components_df = connected_components(matches_df.where("other IS NOT NULL"))
        clustered_df = with_component(
            nodes_df.drop("label", "embedding").join(match_counts_df, "node", "left"),
            components_df,
        )
        component_ids_df = with_key_aggregates(
            clustered_df, ["component"], ["node"], component_id=(F.min, "first")
        )
        component_ids_df = component_ids_df.selectExpr(
            "digest", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
        )
        valid_df = salted_join(
            members_df, component_ids_df, ["digest"], ["vec_id"]
        ).drop("digest")
        invalid_df = members_df.where("digest IS NULL").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        return valid_df.unionByName(invalid_df).withColumn(
            "kept", expr("vec_id <=> component_id")
        )

    def _compare(self, nodes_df: DataFrame) -> DataFrame:
        """Return partial match counts (``node``, ``links``) and edges (``node``, ``other``) as separate rows."""
        centroids = self._centres(nodes_df)
        margin = (
            self.reach * math.sqrt(max(0.0, 2 - 2 * self.threshold)) / 2
            + _ROUNDING_TOLERANCE
        )

        def add_cell_assignments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_slices(
                    len(batch), _SCORES_PER_BATCH // max(centroids.shape)
                ):
                    primary_cells, cells = _assign_cells(
                        _to_unit_vectors(batch["embedding"][chunk], centroids.shape[1]),
                        centroids,
                        margin,
                    )
                    yield batch[chunk].append_column(
                        "home", pa.array(primary_cells)
                    ).append_column("cells", cells.to_lists())

        def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
            return self._compare_tile(tile, same_block=key[-1] == key[-2])

        input_df = nodes_df.select(
            "node", "label", "embedding", "copies", size("embedding").alias("length")
        )
        schema = input_df.selectExpr(
            "*", "0L AS home", "array(bigint(null)) AS cells"
        ).schema
        assigned_df = stored(
            input_df.mapInArrow(add_cell_assignments, schema)
        ).withColumn("cell", explode("cells"))
        cell_key = ["label", "length", "cell"]
        num_blocks = ceil(col("seated") / self.block_size)
        blocked_df = with_key_aggregates(
            assigned_df, cell_key, ["node"], seated=(F.sum, lit(1))
        )
        other_block = explode(sequence(lit(0), num_blocks - 1)).alias("partner")
        blocked_df = blocked_df.select(
            "*", hash_bucket(num_blocks, "node").alias("block"), other_block
        )
        tiles_df = blocked_df.withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        return tiles_df.groupBy(*cell_key, "low", "high").applyInArrow(
            compare_tile, "node bigint, links bigint, other bigint"
        )

    def _centres(self, nodes_df: DataFrame) -> np.ndarray:
        """Fit about sqrt(n) spherical k-means centroids, where n is the size of the largest (label, dimension) group."""
        group_counts_df = nodes_df.groupBy(
            "label", size("embedding").alias("length")
        ).count()
        largest_group = group_counts_df.orderBy(desc("count"), "length").first()
        if largest_group is None:
            return np.ones((1, 1))
        max_centroids = math.isqrt(largest_group["count"])
        dim = largest_group["length"]
        sample_size = max(
            1, min(max_centroids * _SAMPLE_PER_CENTRE, self.sample_numbers // dim)
        )
        sample_df = hash_sample(
            nodes_df.where(size("embedding") == dim), ["digest"], sample_size, seed=0
        )
        sample = normalize_rows(
            to_matrix(sample_df.select("embedding").toArrow()["embedding"])
        )
        centroids = sample[
            : min(max_centroids, math.ceil(len(sample) / _MIN_SAMPLE_PER_CENTRE))
        ]
        for _ in range(self.iterations):
            sums = np.zeros_like(centroids)
            for chunk in iter_slices(len(sample), _SCORES_PER_BATCH // len(centroids)):
                np.add.at(
                    sums, (sample[chunk] @ centroids.T).argmax(axis=1), sample[chunk]
                )
            centroids = np.where(
                sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
            )
        return np.unique(centroids, axis=0)

    def _compare_tile(self, tile: pa.Table, same_block: bool) -> pa.Table:
        """Find matches between two blocks of a cell, or within one block, skipping pairs counted by other cells."""
        nodes, primary_cells, copies, cell = (
            tile[name].to_numpy() for name in ("node", "home", "copies", "cell")
        )
        vectors = normalize_rows(to_matrix(tile["embedding"]))
        in_low_block = tile["block"].to_numpy() == tile["low"].to_numpy()
        primary_rows = np.flatnonzero(primary_cells == cell)
        is_match = vectors[primary_rows] @ vectors.T >= self.threshold
        if not same_block:
            is_match &= in_low_block[primary_rows, None] != in_low_block
        # If a pair occurs in both vectors' primary cells, count it only in the smaller node's primary cell.
        assigned_cells = RaggedArray.of_lists(tile["cells"]).take(primary_rows)
        unique_primary_cells = np.unique(primary_cells)
        assignment_idx, cell_idx = find_in_sorted(
            unique_primary_cells, assigned_cells.values
        )
        is_assigned = np.zeros((len(primary_rows), len(unique_primary_cells)), bool)
        is_assigned[assigned_cells.row_of_value()[assignment_idx], cell_idx] = True
        is_match &= ~is_assigned[
            :, np.searchsorted(unique_primary_cells, primary_cells)
        ] | (nodes[primary_rows, None] < nodes)

        primary_idx, right = np.nonzero(is_match)
        left = primary_rows[primary_idx]
        match_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        counts_table = pa.table(
            {
                "node": nodes[match_counts > 0],
                "links": match_counts[match_counts > 0].astype(np.int64),
            }
        )
        return pa.concat_tables(
            [counts_table, pa.table(spanning_edges(nodes, left, right))],
            promote_options="default",
        )


def _to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Normalize vectors, then truncate or zero-pad them to ``dim``. Resizing never increases pairwise distances."""
    vectors = RaggedArray.of_lists(embeddings)
    unit_vectors = np.zeros((len(vectors), dim))
    for length in np.unique(vectors.lengths):
        rows = np.flatnonzero(vectors.lengths == length)
        unit_vectors[rows, :length] = normalize_rows(
            vectors.take(rows).values.reshape(-1, length).astype(float)
        )[:, :dim]
    return unit_vectors


def _assign_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[np.ndarray, RaggedArray]:
    """Return each vector's primary cell and all of its assigned cells.

    A vector is assigned to its primary cell and to every cell whose boundary with that cell is within ``margin``.
    """
    scores = unit_vectors @ centroids.T
    primary_cells = scores.argmax(axis=1)
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centroids[primary_cells] @ centroids.T, 0)
    )
    within_margin = (
        scores.max(axis=1, keepdims=True) - scores
        <= margin * centroid_distances + _ROUNDING_TOLERANCE
    )
    return primary_cells, RaggedArray.of_lengths(
        np.nonzero(within_margin)[1], within_margin.sum(axis=1)
    )
