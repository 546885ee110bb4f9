"""Exact nearest neighbours of users and movies by cosine similarity.

A self-join on ratings would emit a row for every pair of users who rated a popular movie. Instead,
vectors are hash-partitioned into blocks, and each task multiplies a pair of blocks (a tile) and keeps only
the top matches per vector. A vector is shuffled once per block, so blocks are as large as task memory allows
and are multiplied in chunks. Movie vectors grow with the user base, so they are also sharded by user; tasks
then emit partial sums per shard, which Spark aggregates. Task input size is unaffected by key skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    struct,
)

from tastegrid.functions.numbers import COMPARISON_SCALE, ranking_order
from tastegrid.operators.blocks import (
    VECTORS_PER_BATCH,
    SparseBlock,
    find_in_sorted,
    iter_slices,
    top_k_entries,
)
from tastegrid.operators.matrix import user_vectors
from tastegrid.operators.packed_vectors import pack_vectors, unpack_vectors
from tastegrid.operators.partitioning import (
    BlockedTable,
    group_blocks_round_robin,
    explode_range,
)
from tastegrid.operators.relational import hash_bucket, top_k_per_group
from tastegrid.operators.user_tiles import tile_matches
from tastegrid.session import materialize

NEIGHBORS = 20

VECTORS_PER_BLOCK = 4096
CELLS_PER_TASK = 4_000_000
_CHUNKS_PER_USER_BLOCK = 8
_MIN_BLOCK_SIZE = 512
_SWEEP_GROWTH = 2
_SLABS_PER_SHARD = 8

MATCH_SCHEMA = "id bigint, neighbor_id bigint, similarity double"
DOT_SCHEMA = "id bigint, neighbor_id bigint, dot double"


def nearest_users(
    profiles: DataFrame, k: int = NEIGHBORS, block_size: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """Return each user's ``k`` most similar users: ``user_id``, ``rank``, ``neighbor_id``, ``similarity``.

    Exact search is quadratic in the number of users; use ``approximate_users`` for larger user bases.
    """
    return _find_user_neighbors(_materialize_user_vectors(profiles), k, block_size)


def nearest_users_of(
    chosen: DataFrame,
    profiles: DataFrame,
    k: int = NEIGHBORS,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Compute :func:`nearest_users` for each ``user_id`` in ``chosen``; linear in users for a fixed query set."""
    query_vectors = _materialize_user_vectors(
        profiles.join(chosen, "user_id", "left_semi")
    )
    other_vectors = _materialize_user_vectors(
        profiles.join(chosen, "user_id", "left_anti")
    )
    top_k = materialize(_find_user_neighbors(query_vectors, k, block_size))
    query_blocks = _build_user_blocks(query_vectors, block_size)._replace(
        rows=_with_kth_similarity(query_vectors, top_k, k)
    )

    def match_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        return tile_matches(
            unpack_vectors(left), unpack_vectors(right), k, block_size, both_ways=False
        )

    return _merge_top_k(
        top_k,
        query_blocks.meet(
            _build_user_blocks(other_vectors, block_size), match_blocks, MATCH_SCHEMA
        ),
        k,
    )


def nearest_movies(
    cells: DataFrame,
    k: int = NEIGHBORS,
    block_size: int = VECTORS_PER_BLOCK,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Return each movie's ``k`` most similar movies: ``movie_id``, ``rank``, ``neighbor_id``, ``similarity``."""
    num_blocks, num_shards = _choose_movie_grid(cells, block_size, cells_per_task)
    num_slabs = 1 if num_shards == 1 else num_shards * _SLABS_PER_SHARD
    slab_entries = cells.groupBy(
        col("movie_id").alias("id"), hash_bucket(num_slabs, "user_id").alias("slab")
    ).agg(collect_list(struct("user_id", "cell")).alias("entries"))
    vectors = slab_entries.selectExpr(
        "id", "entries.user_id AS features", "entries.cell AS weights", "slab"
    )
    tiles = _group_into_tiles(
        vectors.withColumn("shard", col("slab") % num_shards), num_blocks, num_shards
    )
    matches = (
        _unsharded_candidates(tiles, k, block_size)
        if num_shards == 1
        else _sharded_candidates(tiles, cells)
    )
    return rank_neighbors(matches, "movie_id", k)


def rank_neighbors(matches: DataFrame, id_column: str, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per vector, applying the limit both before and after the shuffle."""
    top_k = top_k_per_group(
        matches, ["id"], ranking_order("similarity", "neighbor_id"), k
    )
    return top_k.select(col("id").alias(id_column), "rank", "neighbor_id", "similarity")


def dots_to_cosines(dots: DataFrame, norms: DataFrame) -> DataFrame:
    """Compute cosine similarities from each pair's ``dot`` product and the norm (``length``) of each ``id``."""
    return (
        dots.join(norms.select("id", "length"), "id")
        .join(
            norms.selectExpr("id AS neighbor_id", "length AS neighbor_length"),
            "neighbor_id",
        )
        .selectExpr(
            "id", "neighbor_id", "dot / (length * neighbor_length) AS similarity"
        )
    )


def symmetric_cosines(partial_dots: DataFrame, norms: DataFrame) -> DataFrame:
    """Return similarities in both directions from partial dot products that list each pair in one direction."""
    dots = partial_dots.groupBy("id", "neighbor_id").agg(F.sum("dot").alias("dot"))
    symmetric_pairs_expr = (
        "stack(2, id, neighbor_id, neighbor_id, id) AS (id, neighbor_id)"
    )
    return dots_to_cosines(dots, norms).selectExpr(symmetric_pairs_expr, "similarity")


def block_top_k_cosine(
    left: SparseBlock, right: SparseBlock, k: int, both_ways: bool = False
) -> pa.Table:
    """Return each left vector's top ``k`` positive cosines in ``right``, excluding self-matches. Runs in a task."""
    dots = left.dot(right)
    dots[find_in_sorted(right.ids, left.ids)] = 0.0
    matches = list(_top_k_cosines_from_dots(dots, left, right, k))
    if both_ways:
        matches += _top_k_cosines_from_dots(dots.T, right, left, k)
    return pa.concat_tables(matches).combine_chunks()


def _materialize_user_vectors(profiles: DataFrame) -> DataFrame:
    return materialize(pack_vectors(user_vectors(profiles)))


def _find_user_neighbors(vectors: DataFrame, k: int, chunk_size: int) -> DataFrame:
    """Find neighbours within one set of users by comparing blocks at increasing offsets around a ring.

    Each sweep covers a few times as many users as all earlier sweeps, and emits only matches at or above the current
    k-th best similarity. This yields a small multiple of ``k`` candidates per user per sweep, instead of ``k`` per block.
    """

    def match_within_block(block: pa.Table) -> pa.Table:
        block = unpack_vectors(block)
        return tile_matches(block, block, k, chunk_size, both_ways=False)

    def match_between_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        return tile_matches(
            unpack_vectors(left), unpack_vectors(right), k, chunk_size, both_ways=True
        )

    user_blocks = _build_user_blocks(vectors, chunk_size)
    # With an odd block count, offsets up to half the ring cover each pair of blocks exactly once.
    num_blocks = user_blocks.blocks | 1
    block_id = hash_bucket(num_blocks, "id")
    top_k = rank_neighbors(
        group_blocks_round_robin(user_blocks.rows, block_id, num_blocks).applyInArrow(
            match_within_block, MATCH_SCHEMA
        ),
        "user_id",
        k,
    )
    offset = 1
    while offset <= num_blocks // 2:
        num_steps = min(_SWEEP_GROWTH * (2 * offset - 1), num_blocks // 2 + 1 - offset)
        top_k = materialize(top_k)
        replicated = _with_kth_similarity(vectors, top_k, k).withColumn(
            "step", explode_range(num_steps)
        )
        step = col("step")
        left_groups = group_blocks_round_robin(
            replicated, step * num_blocks + block_id, num_steps * num_blocks
        )
        right_groups = group_blocks_round_robin(
            replicated.toDF(*replicated.columns),
            step * num_blocks + (block_id + offset + step) % num_blocks,
            num_steps * num_blocks,
        )
        top_k = _merge_top_k(
            top_k,
            left_groups.cogroup(right_groups).applyInArrow(
                match_between_blocks, MATCH_SCHEMA
            ),
            k,
        )
        offset += num_steps
    return top_k


def _with_kth_similarity(vectors: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    thresholds = top_k.where(col("rank") == k).selectExpr(
        "user_id AS id", "similarity AS reached"
    )
    return vectors.join(thresholds, "id", "left").fillna({"reached": 0.0})


def _merge_top_k(top_k: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Merge new matches into the current top ``k``. Both are already pruned, so the pre-shuffle limit is skipped."""
    current_matches = top_k.selectExpr("user_id AS id", "neighbor_id", "similarity")
    return rank_neighbors(
        current_matches.union(matches).repartition("id"), "user_id", k
    )


def _chunked_top_k_cosine(
    left: pa.Table, right: pa.Table, k: int, chunk_size: int, both_ways: bool
) -> pa.Table:
    """Run :func:`block_top_k_cosine` in chunks, for blocks whose full product would not fit in memory."""

    def split_into_chunks(block: pa.Table) -> list[SparseBlock]:
        return [
            SparseBlock.of(block[row_slice])
            for row_slice in iter_slices(max(1, len(block)), chunk_size)
        ]

    left_chunks, matches = split_into_chunks(left), []
    right_chunks = left_chunks if right is left else split_into_chunks(right)
    for index, left_chunk in enumerate(left_chunks):
        partner_chunks = right_chunks[index:] if right is left else right_chunks
        matches += [
            block_top_k_cosine(
                left_chunk, right_chunk, k, both_ways and right_chunk is not left_chunk
            )
            for right_chunk in partner_chunks
        ]
        matches = (
            [_top_k_per_id(pa.concat_tables(matches), k)]
            if len(matches) > 1
            else matches
        )
    return matches[0]


def _top_k_per_id(matches: pa.Table, k: int) -> pa.Table:
    ids, neighbor_ids, similarities = (column.to_numpy() for column in matches.columns)
    order = np.lexsort((neighbor_ids, -np.rint(similarities * COMPARISON_SCALE), ids))
    return matches.take(
        order[np.arange(len(ids)) - np.searchsorted(ids[order], ids[order]) < k]
    ).combine_chunks()


def _top_k_cosines_from_dots(
    dots: np.ndarray, own: SparseBlock, other: SparseBlock, k: int
) -> Iterator[pa.Table]:
    """Yield the top ``k`` positive cosines per row, in batches. An empty block yields one empty table."""
    own_norms = own.lengths()
    other_norms = other.lengths()
    for row_slice in iter_slices(max(1, len(dots)), VECTORS_PER_BATCH):
        cosines = np.ascontiguousarray(dots[row_slice]) / np.outer(
            own_norms[row_slice], other_norms
        )
        rows, columns, _ = top_k_entries(cosines, k, above=0.0)
        id_columns = {"id": own.ids[row_slice][rows], "neighbor_id": other.ids[columns]}
        yield pa.table(id_columns | {"similarity": cosines[rows, columns]})


def _choose_block_count(spark: SparkSession, vectors: int, block_size: int) -> int:
    """Choose a block count that respects ``block_size`` and, unless blocks get too small, gives every core a tile."""
    blocks_for_parallelism = min(
        math.isqrt(2 * spark.sparkContext.defaultParallelism),
        vectors // _MIN_BLOCK_SIZE,
    )
    return max(1, math.ceil(vectors / block_size), blocks_for_parallelism)


def _build_user_blocks(vectors: DataFrame, chunk_size: int) -> BlockedTable:
    """Split users into the fewest blocks that keep a tile within ``CELLS_PER_TASK`` and give every core a tile."""
    num_users, num_cells = vectors.selectExpr("count(*)", "nvl(sum(size), 0)").first()
    blocks_for_users = _choose_block_count(
        vectors.sparkSession, num_users, chunk_size * _CHUNKS_PER_USER_BLOCK
    )
    num_blocks = max(blocks_for_users, math.ceil(2 * num_cells / CELLS_PER_TASK))
    return BlockedTable(vectors.withColumn("reached", lit(0.0)), ["id"], num_blocks)


def _choose_movie_grid(
    cells: DataFrame, block_size: int, cells_per_task: int
) -> tuple[int, int]:
    """Return the movie block count and user shard count that keep a tile within ``cells_per_task``."""
    rating_counts = cells.groupBy("movie_id").count()
    num_movies, total_cells, max_movie_cells = rating_counts.selectExpr(
        "count(*)", "nvl(sum(count), 1)", "nvl(max(count), 1)"
    ).first()

    def compute_shard_count(num_blocks: int) -> int:
        return math.ceil(
            min(total_cells, 2 * (total_cells / num_blocks + max_movie_cells))
            / cells_per_task
        )

    num_blocks = _choose_block_count(cells.sparkSession, num_movies, block_size)
    if compute_shard_count(num_blocks) > 1:
        # Sharding already provides parallelism. Half-size blocks keep a tile's partial sums no larger than its input.
        num_blocks = math.ceil(2 * num_movies / block_size)
    return num_blocks, compute_shard_count(num_blocks)


def _group_into_tiles(
    vectors: DataFrame, num_blocks: int, num_shards: int
) -> GroupedData:
    """Group vectors by shard and unordered pair of blocks."""
    replicated = vectors.select(
        "*",
        hash_bucket(num_blocks, "id").alias("own"),
        explode_range(num_blocks).alias("partner"),
    )
    high = greatest("own", "partner")
    low = least("own", "partner")
    tile_id = (shiftright(high * (high + 1), 1) + low) * num_shards + col("shard")
    return group_blocks_round_robin(
        replicated, tile_id, num_shards * num_blocks * (num_blocks + 1) // 2
    )


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its two blocks; a block paired with itself is returned as the same object twice."""
    block_ids = tile["own"].to_numpy()
    partner_ids = tile["partner"].to_numpy()
    left = tile.filter(block_ids <= partner_ids)
    return left, (
        left if block_ids[0] == partner_ids[0] else tile.filter(block_ids > partner_ids)
    )


def _unsharded_candidates(tiles: GroupedData, k: int, chunk_size: int) -> DataFrame:
    """Compute candidates from tiles of whole vectors. They are already pruned, so the pre-shuffle limit is skipped."""

    def match_tile(tile: pa.Table) -> pa.Table:
        return _chunked_top_k_cosine(*_split_tile(tile), k, chunk_size, both_ways=True)

    return tiles.applyInArrow(match_tile, MATCH_SCHEMA).repartition("id")


def _sharded_candidates(tiles: GroupedData, cells: DataFrame) -> DataFrame:
    """Compute candidates from tiles that hold one shard of each vector."""
    norms = cells.groupBy(col("movie_id").alias("id")).agg(
        expr("sqrt(sum(cell * cell)) AS length")
    )
    return symmetric_cosines(
        tiles.applyInArrow(_partial_dot_products, DOT_SCHEMA), materialize(norms)
    )


def _partial_dot_products(tile: pa.Table) -> pa.Table:
    """Compute a tile's non-zero dot products, unpacking only one ``slab`` of users at a time."""
    ids, block_ids, partner_ids, slabs = (
        tile[name].to_numpy() for name in ("id", "own", "partner", "slab")
    )
    is_left = block_ids <= partner_ids
    is_right = block_ids >= partner_ids
    is_diagonal = block_ids[0] == partner_ids[0]
    left_ids = np.unique(ids[is_left])
    right_ids = np.unique(ids[is_right])
    dots = np.zeros((len(left_ids), len(right_ids)))
    for slab in np.unique(slabs):
        left = SparseBlock.of(tile.filter(is_left & (slabs == slab)))
        right = (
            left
            if is_diagonal
            else SparseBlock.of(tile.filter(is_right & (slabs == slab)))
        )
        dots[
            np.ix_(left_ids.searchsorted(left.ids), right_ids.searchsorted(right.ids))
        ] += left.dot(right)
    rows, columns = np.nonzero(np.triu(dots, 1) if is_diagonal else dots)
    return pa.table(
        {
            "id": left_ids[rows],
            "neighbor_id": right_ids[columns],
            "dot": dots[rows, columns],
        }
    )
