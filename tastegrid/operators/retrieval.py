"""Top-n retrieval over dense vectors, shared by all factor and embedding models.

Scores are computed within each task in fixed-size tiles, and only the top matches are emitted as rows.
A corpus that fits the broadcast limit is broadcast to avoid shuffling the queries. A larger one is split into
shards that are paired with query blocks through a shuffle, and the per-shard results are merged.
With a centroid filter, each block holds one centroid's queries and is paired only with that centroid's shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode

from tastegrid.functions.numbers import ranking_order
from tastegrid.operators.blocks import (
    TopKAccumulator,
    find_in_sorted,
    flatten_list_column,
    iter_slices,
    to_matrix,
    normalize_rows,
)
from tastegrid.operators.partitioning import (
    BlockedTable,
    GroupBlockedTable,
    fits_broadcast,
)
from tastegrid.operators.relational import repartition_by_keys, top_k_per_group
from tastegrid.session import materialize, materialize_with_count

SHARD_BYTES = 64 * 2**20
QUERIES_PER_BLOCK = 50_000
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 4096

Corpus = dict[int, tuple[np.ndarray, np.ndarray]]
# A contiguous slice of the corpus: (start index, row vectors, transposed vectors for prefiltering).
CorpusChunk = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CentroidFilter:
    """Limits a query to corpus vectors whose cosine similarity to the query's nearest centroid is at least ``reach``."""

    centres: np.ndarray
    reach: float

    def query_blocks(
        self, queries: DataFrame, keys: Sequence[str], block_size: int
    ) -> GroupBlockedTable:
        """Group the queries into blocks by nearest centroid."""

        @arrow_udf("int")
        def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
            return pa.array(self._cosines(vectors).argmax(axis=1), pa.int32())

        assigned_df = materialize(
            queries.withColumn("_group", find_nearest_centroid("vector"))
        )
        return GroupBlockedTable.of(assigned_df, keys, len(self.centres), block_size)

    def corpus_shards(self, corpus: DataFrame, shard_bytes: int) -> GroupBlockedTable:
        """Shard the corpus, replicating each vector for every centroid that meets the similarity threshold."""

        @arrow_udf("array<int>")
        def find_matching_centroids(vectors: pa.Array) -> pa.Array:
            is_candidate = self._cosines(vectors) >= self.reach
            offsets = np.cumsum([0, *is_candidate.sum(axis=1)], dtype=np.int32)
            return pa.ListArray.from_arrays(
                offsets, np.nonzero(is_candidate)[1].astype(np.int32)
            )

        assigned_df = materialize(
            corpus.withColumn("centres", find_matching_centroids("vector"))
        )
        num_centroids, dim = self.centres.shape
        replicated_df = assigned_df.select(
            *corpus.columns, explode("centres").alias("_group")
        )
        return GroupBlockedTable.of(
            replicated_df, ["id"], num_centroids, shard_bytes / (8 * (dim + 1))
        )

    def _cosines(self, vectors: pa.Array) -> np.ndarray:
        return normalize_rows(to_matrix(vectors)) @ self.centres.T


@dataclass(frozen=True)
class ScoringConfig:
    """Scoring options. A score is the query's ``offset`` plus a dot product or cosine, optionally clipped before ranking."""

    cosine: bool = False
    clip: tuple[float, float] | None = None
    shortlists: CentroidFilter | None = None


def retrieve_top_n(
    queries: DataFrame,
    corpus: DataFrame,
    keys: Sequence[str],
    n: int,
    scoring: ScoringConfig = ScoringConfig(),
    shard_bytes: int = SHARD_BYTES,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's ``keys`` with the ``rank``, ``match_id`` and ``score`` of its top ``n`` matches.

    ``queries`` has the ``keys``, a ``vector``, an ``offset`` and the ids to ``skip`` (null for none).
    ``corpus`` has ``id`` and ``vector``. Only vectors of the same dimension are compared, and ties are
    broken by ascending id.
    """
    keys = list(keys)
    queries = queries.select(*keys, "vector", "offset", "skip")
    corpus = corpus.select("id", "vector")
    schema = f"{queries.select(*keys).schema.toDDL()}, rank int, match_id bigint, score double"
    corpus_bytes = corpus.selectExpr(
        "coalesce(sum(8L * (size(vector) + 1)), 0)"
    ).first()[0]

    if fits_broadcast(corpus, corpus_bytes):
        broadcast_corpus = queries.sparkSession.sparkContext.broadcast(
            _prepare_corpus(corpus.toArrow(), scoring)
        )

        def search_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_corpus(
                    pa.table(batch), broadcast_corpus.value, keys, n, scoring
                ).to_batches()

        return queries.mapInArrow(search_broadcast, schema)

    unfiltered_scoring = replace(scoring, shortlists=None)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_corpus(
            block,
            _prepare_corpus(shard, unfiltered_scoring),
            keys,
            n,
            unfiltered_scoring,
        )

    if scoring.shortlists:
        blocks = scoring.shortlists.query_blocks(queries, keys, queries_per_block)
        shards = scoring.shortlists.corpus_shards(corpus, shard_bytes)
    else:
        queries, query_count = materialize_with_count(queries)
        blocks = BlockedTable(
            queries, keys, max(1, math.ceil(query_count / queries_per_block))
        )
        shards = BlockedTable(corpus, ["id"], math.ceil(corpus_bytes / shard_bytes))
    return top_k_per_group(
        blocks.meet(shards, search_shard, schema),
        keys,
        ranking_order("score", "match_id"),
        n,
    )


def find_nearest_neighbors(embeddings: DataFrame, k: int) -> DataFrame:
    """Return each ``embedding``'s ``k`` nearest neighbors by cosine similarity, skipping empty and non-finite vectors."""
    valid_df = embeddings.where(
        "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    queries = valid_df.selectExpr(
        "vec_id", "embedding AS vector", "0D AS offset", "array(vec_id) AS skip"
    )
    corpus = valid_df.selectExpr("vec_id AS id", "embedding AS vector")
    matches = retrieve_top_n(
        repartition_by_keys(queries, "vec_id"),
        corpus,
        ["vec_id"],
        k,
        ScoringConfig(cosine=True),
    )
    return matches.selectExpr(
        "vec_id", "rank", "match_id AS neighbor_id", "score AS similarity"
    )


def _group_by_dimension(
    table: pa.Table, scoring: ScoringConfig
) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    dims = pc.list_value_length(table["vector"])
    for dim in pc.unique(dims).to_pylist():
        group = table.filter(pc.equal(dims, dim))
        vectors = to_matrix(group["vector"])
        yield dim, group, normalize_rows(vectors) if scoring.cosine else vectors


def _prepare_corpus(table: pa.Table, scoring: ScoringConfig) -> Corpus:
    return {
        dim: (group["id"].to_numpy(), vectors)
        for dim, group, vectors in _group_by_dimension(table.sort_by("id"), scoring)
    }


def _search_corpus(
    queries: pa.Table, corpus: Corpus, keys: list[str], n: int, scoring: ScoringConfig
) -> pa.Table:
    results = [_build_match_table(queries.select(keys).slice(0, 0), [], [], [])]
    for dim, group, vectors in _group_by_dimension(queries, scoring):
        if dim not in corpus:
            continue
        for query_indices, ids, candidates in _iter_candidate_groups(
            vectors, *corpus[dim], scoring.shortlists
        ):
            chunks = _pieces(candidates, scoring)
            for batch in iter_slices(len(query_indices), _QUERY_BATCH_SIZE):
                query_batch = group.take(query_indices[batch])
                rows, match_ids, scores, ranks = _scan_top_n(
                    query_batch, vectors[query_indices[batch]], ids, chunks, n, scoring
                ).ranked()
                results.append(
                    _build_match_table(
                        query_batch.select(keys).take(rows), ranks, match_ids, scores
                    )
                )
    return pa.concat_tables(results).combine_chunks()


def _iter_candidate_groups(
    queries: np.ndarray,
    ids: np.ndarray,
    corpus: np.ndarray,
    centroid_filter: CentroidFilter | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield groups of query indices, each with its candidate ids and vectors."""
    if centroid_filter is None:
        yield np.arange(len(queries)), ids, corpus
        return
    nearest_centroids = (queries @ centroid_filter.centres.T).argmax(axis=1)
    for centroid in np.unique(nearest_centroids):
        is_candidate = (
            corpus @ centroid_filter.centres[centroid] >= centroid_filter.reach
        )
        if is_candidate.any():
            yield np.flatnonzero(nearest_centroids == centroid), ids[
                is_candidate
            ], corpus[is_candidate]


def _pieces(corpus: np.ndarray, scoring: ScoringConfig) -> list[CorpusChunk]:
    """Split the corpus into chunks. Cosine prefiltering uses float32, which has a known error bound on unit vectors."""
    dtype = np.float32 if scoring.cosine else np.float64
    batches = iter_slices(len(corpus), _CANDIDATE_BATCH_SIZE)
    return [
        (batch.start, corpus[batch], corpus[batch].T.astype(dtype, copy=False))
        for batch in batches
    ]


def _scan_top_n(
    query_batch: pa.Table,
    vectors: np.ndarray,
    ids: np.ndarray,
    chunks: list[CorpusChunk],
    n: int,
    scoring: ScoringConfig,
) -> TopKAccumulator:
    """Scan the corpus, scoring and ranking only the candidates that could enter a query's current top ``n``."""
    offsets, (min_score, max_score) = query_batch[
        "offset"
    ].to_numpy(), scoring.clip or (-np.inf, np.inf)
    skip_rows, skip_items = flatten_list_column(query_batch["skip"])
    in_corpus, skip_items = find_in_sorted(ids, skip_items)
    order = np.argsort(skip_items)
    skip_rows = skip_rows[in_corpus][order]
    skip_items = skip_items[order]
    prefilter_vectors = vectors.astype(np.float32) if scoring.cosine else vectors
    error_bound = np.finfo(prefilter_vectors.dtype).eps * (
        vectors.shape[1] + 2 + np.abs(offsets)
    )
    top_matches = TopKAccumulator(np.full(len(vectors), -np.inf), n)

    def exceeds_thresholds(products: np.ndarray) -> np.ndarray:
        thresholds = np.where(
            top_matches.floors < min_score,
            -np.inf,
            top_matches.floors - offsets - error_bound,
        )
        return products > thresholds.astype(products.dtype)[:, None]

    for start, exact_chunk, prefilter_chunk in chunks:
        products = prefilter_vectors @ prefilter_chunk
        skip_slice = slice(*skip_items.searchsorted([start, start + len(exact_chunk)]))
        products[skip_rows[skip_slice], skip_items[skip_slice] - start] = -np.inf
        candidate_mask = exceeds_thresholds(products)
        if top_matches.is_crowded(candidate_mask):
            nth_largest = np.partition(products, -n, axis=1)[:, -n:].min(axis=1)
            top_matches.lift(
                slice(None), np.minimum(nth_largest + offsets - error_bound, max_score)
            )
            candidate_mask = exceeds_thresholds(products)
        flat_indices = np.flatnonzero(candidate_mask)
        for batch in iter_slices(len(flat_indices), _PAIR_BATCH_SIZE):
            rows, columns = np.divmod(flat_indices[batch], len(exact_chunk))
            exact_products = (
                np.einsum("ij,ij->i", vectors[rows], exact_chunk[columns])
                if scoring.cosine
                else products[rows, columns]
            )
            top_matches.add(
                rows,
                ids[start + columns],
                (exact_products + offsets[rows]).clip(min_score, max_score),
            )
    return top_matches


def _build_match_table(keys: pa.Table, ranks, ids, scores) -> pa.Table:
    return (
        keys.append_column("rank", pa.array(ranks, pa.int32()))
        .append_column("match_id", pa.array(ids, pa.int64()))
        .append_column("score", pa.array(scores, pa.float64()))
    )
