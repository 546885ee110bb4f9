"""Top-n over weighted sums of sparse vectors, used by both neighbour models to build recommendations.

Each *query* (a row of ``ballots``) lists a few vectors, its *voters*, with a weight for each: a user's neighbours
with their similarities, or a user's favourites with their ratings. Exploding these would produce dozens of times
as many rows as the rating history, so scores are aggregated within each task and only the top n are emitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastegrid.operators.blocks import (
    SparseEntries,
    SparseRows,
    expand_spans,
    find_in_sorted,
    flatten_list_column,
    iter_slices,
    top_k_entries,
)
from tastegrid.operators.packed_vectors import PackedVectorLookup
from tastegrid.operators.partitioning import LookupTable, fits_broadcast
from tastegrid.session import materialize

_QUERY_BATCH_SIZE = 64
_LABELS_PER_BLOCK = 1_000_000

_TOP_FEATURE_COLUMNS = {
    "rank": pa.int32(),
    "feature": pa.int64(),
    "score": pa.float64(),
    "voters": pa.list_(pa.int64()),
}
_TOP_FEATURE_SCHEMA = "rank int, feature bigint, score double, voters array<bigint>"
_MEAN_SCHEMA = "user_id bigint, movie_id bigint, _mean double"


def top_n_by_weighted_vote(
    ballots: DataFrame,
    vectors: LookupTable,
    keys: Sequence[str],
    n: int,
    divide_by_weights: bool,
) -> DataFrame:
    """Return each query's ``keys`` with the ``rank``, ``feature``, ``score`` and ``voters`` of its top ``n`` features.

    ``ballots`` has the ``keys``, the parallel arrays ``voter_ids`` and ``voter_weights``, and the features
    to exclude in ``skip`` (null for none). ``vectors`` are prepared as sparse or packed rows. A feature's score
    is the sum of voter weight times feature weight over the voters that have it, divided by their total weight
    if ``divide_by_weights`` is set and by their count otherwise. ``voters`` lists their ids in query order.
    Ties are broken by ascending feature id.
    """
    keys = list(keys)

    def score_batches(
        batches: Iterable[pa.RecordBatch], lookup: SparseRows | PackedVectorLookup
    ) -> Iterator[pa.Table]:
        for batch in map(_sort_queries_by_size, batches):
            results = []
            for chunk in iter_slices(batch.num_rows, _QUERY_BATCH_SIZE):
                rows, *columns = _select_top_features(
                    batch[chunk], lookup, n, divide_by_weights
                )
                results.append(
                    _build_top_feature_table(
                        batch[chunk].select(keys).take(rows), columns
                    )
                )
            yield pa.concat_tables(results).combine_chunks()

    schema = f"{ballots.select(*keys).schema.toDDL()}, {_TOP_FEATURE_SCHEMA}"
    return vectors.apply(score_batches, schema, ballots, keys, "voter_ids")


def weighted_neighbor_means(profiles: DataFrame, neighbors: LookupTable) -> DataFrame:
    """Compute the similarity-weighted mean of a user's ratings for the neighbours of each movie in ``wanted``.

    Returns ``user_id``, ``movie_id`` and ``_mean``, omitting movies with no neighbours in the user's profile.
    """

    def compute_means(
        batches: Iterable[pa.RecordBatch], lookup: SparseRows
    ) -> Iterator[pa.Table]:
        for batch in batches:
            results = [
                _compute_neighbor_means(batch[chunk], lookup)
                for chunk in iter_slices(batch.num_rows, _QUERY_BATCH_SIZE)
            ]
            yield pa.concat_tables(results).combine_chunks()

    return neighbors.apply(compute_means, _MEAN_SCHEMA, profiles, ["user_id"], "wanted")


def weighted_voter_means(ballots: DataFrame, profiles: LookupTable) -> DataFrame:
    """Compute the weighted mean of the voters' ratings for each movie in a query's ``wanted`` array.

    Returns ``user_id``, ``movie_id`` and ``_mean``, omitting movies that none of the voters has rated.
    """

    def compute_means(
        batches: Iterable[pa.RecordBatch], lookup: PackedVectorLookup
    ) -> Iterator[pa.Table]:
        for batch in batches:
            results = [
                _compute_voter_means(batch[chunk], lookup)
                for chunk in iter_slices(batch.num_rows, _QUERY_BATCH_SIZE)
            ]
            yield pa.concat_tables(results).combine_chunks()

    return profiles.apply(
        compute_means, _MEAN_SCHEMA, ballots, ["user_id"], "voter_ids"
    )


def resolve_voter_labels(
    top_features: DataFrame, labels: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Replace ``voters`` with ``named``, their first ``limit`` distinct labels, falling back to the id if unlabelled.

    ``labels`` has non-null ``id`` and ``label`` columns. ``keys`` are the partition keys for ``top_features``.
    """
    passthrough_columns = top_features.drop("voters").columns

    def sort_labels(table: pa.Table) -> pa.Table:
        return table.sort_by([("id", "ascending"), ("label", "ascending")])

    def add_labels(
        batches: Iterable[pa.RecordBatch], sorted_labels: pa.Table
    ) -> Iterator[pa.Table]:
        for batch in map(pa.table, batches):
            yield batch.select(passthrough_columns).append_column(
                "named", _first_distinct_labels(batch["voters"], sorted_labels, limit)
            )

    size_in_bytes = labels.selectExpr("nvl(sum(octet_length(label) + 12L), 1)").first()[
        0
    ]
    if not fits_broadcast(labels, size_in_bytes):
        top_features = materialize(top_features)
    schema = f"{top_features.select(*passthrough_columns).schema.toDDL()}, named array<string>"
    return LookupTable(labels, sort_labels, _LABELS_PER_BLOCK, size_in_bytes).apply(
        add_labels, schema, top_features, keys, "voters"
    )


def _sort_queries_by_size(ballots: pa.RecordBatch) -> pa.Table:
    """Sort queries by voter count.

    A batch is scored over the union of its features, so one large query would slow down many small ones.
    """
    return pa.table(ballots).take(
        pc.sort_indices(pc.list_value_length(ballots["voter_ids"]))
    )


def _select_top_features(
    ballots: pa.Table,
    lookup: SparseRows | PackedVectorLookup,
    n: int,
    divide_by_weights: bool,
) -> tuple:
    """Return the query row, rank, feature, score and voters of each top-n result, scoring only features with votes."""
    query_rows, voter_ids = flatten_list_column(ballots["voter_ids"])
    entries = lookup.entries_of(voter_ids)
    weights = flatten_list_column(ballots["voter_weights"])[1][entries.owners]
    shape = (ballots.num_rows, len(entries.features))
    flat_indices = (query_rows * shape[1])[entries.owners] + entries.columns

    def scatter_add(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(flat_indices, values, shape[0] * shape[1]).reshape(shape)

    divisors = scatter_add(weights if divide_by_weights else None)
    scores = np.divide(
        scatter_add(weights * entries.weights),
        divisors,
        out=np.full(shape, -np.inf),
        where=divisors > 0,
    )
    skip_rows, skip_features = flatten_list_column(ballots["skip"])
    matched, columns = find_in_sorted(entries.features, skip_features)
    scores[skip_rows[matched], columns] = -np.inf

    rows, columns, ranks = top_k_entries(scores, n)
    result_indices = np.full(shape, -1, np.int32)
    result_indices[rows, columns] = np.arange(len(rows))
    voter_lists = _collect_voter_ids(
        result_indices.ravel()[flat_indices], entries, voter_ids, len(rows)
    )
    return rows, ranks, entries.features[columns], scores[rows, columns], voter_lists


def _collect_voter_ids(
    result_indices: np.ndarray,
    entries: SparseEntries,
    voter_ids: np.ndarray,
    num_results: int,
) -> pa.Array:
    selected = np.flatnonzero(result_indices >= 0)
    selected = selected[np.argsort(result_indices[selected], kind="stable")]
    offsets = np.searchsorted(
        result_indices[selected], np.arange(num_results + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, voter_ids[entries.owners[selected]])


def _build_top_feature_table(table: pa.Table, columns: Sequence) -> pa.Table:
    for (name, data_type), values in zip(_TOP_FEATURE_COLUMNS.items(), columns):
        table = table.append_column(name, pa.array(values, data_type))
    return table


def _compute_neighbor_means(
    profiles: pa.RecordBatch, neighbors: SparseRows
) -> pa.Table:
    target_rows, target_ids = flatten_list_column(profiles["wanted"])
    entries = neighbors.entries_of(target_ids)
    rated_rows, rated_ids = flatten_list_column(profiles["movie_ids"])
    matched, columns = find_in_sorted(entries.features, rated_ids)
    rating_indices = np.full((profiles.num_rows, len(entries.features)), -1, np.int32)
    rating_indices[rated_rows[matched], columns] = matched
    rating_indices = rating_indices[target_rows[entries.owners], entries.columns]
    hits = np.flatnonzero(rating_indices >= 0)
    pair_indices = entries.owners[hits]
    weights = entries.weights[hits]
    ratings = flatten_list_column(profiles["cells"])[1][rating_indices[hits]]
    return _weighted_means(
        profiles["user_id"].to_numpy()[target_rows],
        target_ids,
        pair_indices,
        weights,
        ratings,
    )


def _compute_voter_means(
    ballots: pa.RecordBatch, lookup: PackedVectorLookup
) -> pa.Table:
    query_rows, voter_ids = flatten_list_column(ballots["voter_ids"])
    entries = lookup.entries_of(voter_ids)
    target_rows, target_ids = flatten_list_column(ballots["wanted"])
    matched, columns = find_in_sorted(entries.features, target_ids)
    pair_indices = np.full((ballots.num_rows, len(entries.features)), -1, np.int32)
    pair_indices[target_rows[matched], columns] = matched
    pair_indices = pair_indices.take(
        (query_rows * len(entries.features))[entries.owners] + entries.columns
    )
    hits = np.flatnonzero(pair_indices >= 0)
    weights = flatten_list_column(ballots["voter_weights"])[1][entries.owners[hits]]
    return _weighted_means(
        ballots["user_id"].to_numpy()[target_rows],
        target_ids,
        pair_indices[hits],
        weights,
        entries.weights[hits],
    )


def _weighted_means(
    user_ids: np.ndarray,
    movie_ids: np.ndarray,
    pair_indices: np.ndarray,
    weights: np.ndarray,
    ratings: np.ndarray,
) -> pa.Table:
    """Return the weighted mean for each (user, movie) pair with ratings. ``pair_indices`` maps ratings to pairs."""
    divisors = np.bincount(pair_indices, weights)
    nonzero = np.flatnonzero(divisors)
    ids = {"user_id": user_ids[nonzero], "movie_id": movie_ids[nonzero]}
    means = np.bincount(pair_indices, weights * ratings)[nonzero] / divisors[nonzero]
    return pa.table(
        {name: values.astype(np.int64) for name, values in ids.items()}
        | {"_mean": means}
    )


def _first_distinct_labels(
    voters: pa.ChunkedArray, sorted_labels: pa.Table, limit: int
) -> pa.Array:
    rows, ids = flatten_list_column(voters)
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    starts, ends = (
        np.searchsorted(sorted_labels["id"].to_numpy(), unique_ids, side)
        for side in ("left", "right")
    )
    counts = np.maximum(ends - starts, 1)
    id_indices, label_indices = expand_spans(starts, counts)
    labels = (
        sorted_labels["label"]
        .take(pa.array(label_indices, mask=(starts == ends)[id_indices]))
        .combine_chunks()
    )
    encoded_labels = pc.coalesce(
        labels, pa.array(unique_ids[id_indices]).cast(labels.type)
    ).dictionary_encode()

    voter_indices, entries = expand_spans(
        (np.cumsum(counts) - counts)[inverse], counts[inverse]
    )
    rows = rows[voter_indices]
    codes = encoded_labels.indices.to_numpy()[entries]
    first_seen = np.sort(
        np.unique(rows * len(encoded_labels) + codes, return_index=True)[1]
    )
    first_seen = first_seen[
        np.arange(len(first_seen)) - np.searchsorted(rows[first_seen], rows[first_seen])
        < limit
    ]
    offsets = np.searchsorted(rows[first_seen], np.arange(len(voters) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, encoded_labels.dictionary.take(codes[first_seen])
    )
