"""A tall-and-skinny matrix Q with one row per movie, and its products with the user-centered rating matrix X.

Q is held in memory if the full matrix passes the broadcast size check, and in a DataFrame otherwise. Both
implementations do the same arithmetic. X stays on the executors: each task accumulates X'(XQ) for its own
users and emits only those partial sums, so popular movies cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tastegrid.functions.vectors import vector_sum
from tastegrid.operators.blocks import (
    VECTORS_PER_BATCH,
    from_matrix,
    flatten_list_column,
    iter_slices,
    to_matrix,
)
from tastegrid.operators.partitioning import (
    LookupTable,
    BatchProcessor,
    sum_partition_matrices,
)
from tastegrid.session import materialize

_CELLS_PER_BLOCK = 250_000

# Movie ids in ascending order, and the corresponding matrix rows.
FactorRows = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class DistributedColumns:
    """A ``movies`` by ``width`` matrix stored in ``rows``, with an ``id`` and a ``factors`` array per movie."""

    profiles: DataFrame
    rows: DataFrame
    movies: int
    width: int

    def with_image(self, block_size: int) -> Self:
        """Append the product of X'X and the last ``block_size`` columns."""
        rows = materialize(self.rows)
        block = replace(
            self,
            rows=rows.withColumn(
                "factors", F.slice("factors", -block_size, block_size)
            ),
            width=block_size,
        )
        partial_products = block._over_profiles(
            _partial_gram_products, "id bigint, share array<double>"
        )
        gram_product = partial_products.groupBy("id").agg(
            vector_sum(col("share")).alias("image")
        )
        extended = rows.join(gram_product, "id").selectExpr(
            "id", "concat(factors, image) AS factors"
        )
        return replace(self, rows=materialize(extended), width=self.width + block_size)

    def inner_products(self, block_size: int) -> np.ndarray:
        """Compute the dot product of every column with each of the last ``block_size`` columns."""

        def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
            factors = to_matrix(batch["factors"])
            total += factors.T @ factors[:, -block_size:]

        return sum_partition_matrices(self.rows, add_batch, (self.width, block_size))

    def mixed(self, num_retained: int, weights: np.ndarray) -> Self:
        """Keep the first ``num_retained`` columns and append the product of the full matrix and ``weights``."""

        @arrow_udf("array<double>")
        def combine(factors: pa.Array) -> pa.Array:
            return from_matrix(
                _combine_columns(to_matrix(factors), num_retained, weights)
            )

        return replace(
            self,
            rows=self.rows.withColumn("factors", combine("factors")),
            width=num_retained + weights.shape[1],
        )

    def table(self) -> DistributedColumns:
        return self

    def in_memory(self) -> InMemoryColumns:
        return InMemoryColumns(self.profiles, *_sorted_rows(self.rows.toArrow()))

    def user_side(self) -> DataFrame:
        """Compute XQ, returning ``user_id``, the user's mean as ``bias``, and ``factors``."""
        return self._over_profiles(
            _project_users, "user_id bigint, bias double, factors array<double>"
        )

    def _over_profiles(self, processor: BatchProcessor, schema: str) -> DataFrame:
        lookup = LookupTable(
            self.rows,
            _sorted_rows,
            _CELLS_PER_BLOCK,
            size_in_bytes=8 * self.movies * self.width,
        )
        return lookup.apply(processor, schema, self.profiles, ["user_id"], "movie_ids")


@dataclass(frozen=True)
class InMemoryColumns:
    """In-memory :class:`DistributedColumns` for small catalogues. Only operations that read X run Spark jobs."""

    profiles: DataFrame
    ids: np.ndarray
    matrix: np.ndarray

    @property
    def width(self) -> int:
        return self.matrix.shape[1]

    def with_image(self, block_size: int) -> Self:
        broadcast = self.profiles.sparkSession.sparkContext.broadcast(
            (self.ids, self.matrix[:, -block_size:])
        )
        try:
            shape = (len(self.ids), block_size)
            gram_product = sum_partition_matrices(
                self.profiles,
                lambda total, batch: _accumulate_gram_product(
                    total, batch, broadcast.value
                ),
                shape,
            )
        finally:
            broadcast.destroy()
        return replace(self, matrix=np.hstack([self.matrix, gram_product]))

    def inner_products(self, block_size: int) -> np.ndarray:
        return self.matrix.T @ self.matrix[:, -block_size:]

    def mixed(self, num_retained: int, weights: np.ndarray) -> Self:
        return replace(
            self, matrix=_combine_columns(self.matrix, num_retained, weights)
        )

    def table(self) -> DistributedColumns:
        rows = pa.table({"id": self.ids, "factors": from_matrix(self.matrix)})
        return DistributedColumns(
            self.profiles,
            self.profiles.sparkSession.createDataFrame(rows),
            *self.matrix.shape,
        )


MovieColumns = DistributedColumns | InMemoryColumns


def _combine_columns(
    matrix: np.ndarray, num_retained: int, weights: np.ndarray
) -> np.ndarray:
    return np.hstack([matrix[:, :num_retained], matrix @ weights])


def _sorted_rows(rows: pa.Table) -> FactorRows:
    rows = rows.sort_by("id")
    return rows["id"].to_numpy(), to_matrix(rows["factors"])


def _accumulate_gram_product(
    total: np.ndarray, profiles: pa.RecordBatch, rows: FactorRows
) -> None:
    for movie_indices, dense, _ in _centered_chunks(profiles, rows[0]):
        total[movie_indices] += dense.T @ (dense @ rows[1][movie_indices])


def _partial_gram_products(
    batches: Iterable[pa.RecordBatch], rows: FactorRows
) -> Iterator[pa.Table]:
    total = np.zeros(rows[1].shape)
    for batch in batches:
        _accumulate_gram_product(total, batch, rows)
    yield pa.table({"id": rows[0], "share": from_matrix(total)})


def _project_users(
    batches: Iterable[pa.RecordBatch], rows: FactorRows
) -> Iterator[pa.Table]:
    for batch in batches:
        chunks = [
            (means, dense @ rows[1][movie_indices])
            for movie_indices, dense, means in _centered_chunks(batch, rows[0])
        ]
        bias, factors = map(np.concatenate, zip(*chunks))
        yield pa.table(
            {"user_id": batch["user_id"], "bias": bias, "factors": from_matrix(factors)}
        )


def _centered_chunks(
    profiles: pa.RecordBatch, movie_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each user chunk, yield the rated movie indices, their dense mean-centered submatrix and the user means."""
    for row_slice in iter_slices(profiles.num_rows, VECTORS_PER_BATCH):
        row_indices, rated_ids = flatten_list_column(profiles["movie_ids"][row_slice])
        cells = flatten_list_column(profiles["cells"][row_slice])[1]
        means = np.bincount(row_indices, cells) / np.bincount(row_indices)
        distinct_ids, column_indices = np.unique(rated_ids, return_inverse=True)
        dense = np.zeros((len(means), len(distinct_ids)))
        dense[row_indices, column_indices] = cells - means[row_indices]
        yield np.searchsorted(movie_ids, distinct_ids), dense, means
