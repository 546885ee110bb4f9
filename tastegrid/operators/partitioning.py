"""Partitioning of data into bounded-size blocks, for stages that run NumPy code inside a task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get, lit, sequence, size

from tastegrid.functions.vectors import literal_array
from tastegrid.operators.blocks import from_matrix, to_matrix
from tastegrid.operators.relational import hash_bucket
from tastegrid.session import shuffle_partitions

# Session config key and default for the maximum size of a single broadcast or collect.
BROADCAST_SETTING = "spark.tastegrid.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 128 * 2**20

_WAVES = 16
_MAX_BLOCKS_PER_TASK = 64
_COALESCED_TASKS_PER_CORE = 4
_MIN_COALESCED_TASKS = 256
_ROWS_PER_STRIPE = 64

# Callback that processes a task's batches using the prepared lookup table.
BatchProcessor = Callable[[Iterable[pa.RecordBatch], Any], Iterator[pa.Table]]


def fits_broadcast(df: DataFrame, size_in_bytes: float) -> bool:
    """Return whether data of this size is small enough to broadcast or collect to the driver."""
    return size_in_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )


def explode_range(count: int) -> Column:
    """Return a generator column that emits one row for each integer from 0 to ``count - 1``."""
    return expr(f"explode(sequence(0L, {count - 1}))")


def coalesce_for_aggregation(df: DataFrame) -> DataFrame:
    """Coalesce to a few partitions per core, for tasks that emit a large partial sum regardless of input size."""
    return df.coalesce(
        max(
            _MIN_COALESCED_TASKS,
            _COALESCED_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def group_blocks_round_robin(
    df: DataFrame, block_id: Column, num_blocks: int
) -> GroupedData:
    """Group rows by a zero-based ``block_id`` and assign the blocks to tasks round-robin.

    Hash partitioning a few large blocks would give some tasks two and others none, and adaptive query
    execution would coalesce partitions that are small but expensive to process. The number of blocks per
    task is bounded, so the work lost when an executor fails does not grow with the data.
    """
    num_tasks = max(
        min(num_blocks, _WAVES * shuffle_partitions(df.sparkSession)),
        math.ceil(num_blocks / _MAX_BLOCKS_PER_TASK),
    )
    assigned = df.withColumn("_block", block_id).withColumn(
        "_task", expr(f"int(_block % {num_tasks})")
    )
    return assigned.repartitionById(num_tasks, "_task").groupBy("_task", "_block")


class BlockedTable(NamedTuple):
    """A table to be hash-partitioned on ``keys`` into a given number of ``blocks``."""

    rows: DataFrame
    keys: Sequence[str]
    blocks: int

    def meet(
        self,
        other: BlockedTable,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cross join the blocks of both tables and run ``compare`` on each pair; either block may be empty."""

        def replicate(side: BlockedTable, num_partners: int) -> DataFrame:
            block_id = hash_bucket(side.blocks, *side.keys).alias("_own")
            return side.rows.select(
                "*", block_id, explode_range(num_partners).alias("_partner")
            )

        block_id = col("_own")
        partner_id = col("_partner")
        num_tiles = self.blocks * other.blocks
        left = group_blocks_round_robin(
            replicate(self, other.blocks),
            block_id * other.blocks + partner_id,
            num_tiles,
        )
        right = group_blocks_round_robin(
            replicate(other, self.blocks),
            partner_id * other.blocks + block_id,
            num_tiles,
        )
        return left.cogroup(right).applyInArrow(compare, schema)


class GroupBlockedTable(NamedTuple):
    """A table in which each zero-based ``_group`` is hash-partitioned on ``keys`` into its own number of ``blocks``."""

    rows: DataFrame
    keys: Sequence[str]
    blocks: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], num_groups: int, rows_per_block: float
    ) -> GroupBlockedTable:
        """Derive each group's block count from its row count; empty groups get no blocks."""
        group_sizes = dict(df.groupBy("_group").count().collect())
        return cls(
            df,
            keys,
            [
                math.ceil(group_sizes.get(group, 0) / rows_per_block)
                for group in range(num_groups)
            ],
        )

    def meet(
        self,
        other: GroupBlockedTable,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`BlockedTable.meet`, but only pair blocks from the same group."""

        def get_group_value(values: Sequence[int]) -> Column:
            return get(literal_array(values, "bigint"), "_group")

        def replicate(side: GroupBlockedTable, num_partners: Column) -> DataFrame:
            block_id = hash_bucket(get_group_value(side.blocks), *side.keys).alias(
                "_own"
            )
            exploded_partner_id = explode(sequence(lit(0), num_partners - 1)).alias(
                "_partner"
            )
            return side.rows.where(num_partners > 0).select(
                "*", block_id, exploded_partner_id
            )

        *tile_offsets, num_tiles = np.cumsum(
            [0, *np.multiply(self.blocks, other.blocks)]
        ).tolist()
        block_id = col("_own")
        partner_id = col("_partner")
        tile_offset = get_group_value(tile_offsets)
        grid_width = get_group_value(other.blocks)
        left = group_blocks_round_robin(
            replicate(self, grid_width),
            tile_offset + block_id * grid_width + partner_id,
            max(1, num_tiles),
        )
        right = group_blocks_round_robin(
            replicate(other, get_group_value(self.blocks)),
            tile_offset + partner_id * grid_width + block_id,
            max(1, num_tiles),
        )
        return left.cogroup(right).applyInArrow(compare, schema)


@dataclass(frozen=True)
class LookupTable:
    """A table keyed by ``id``, with a ``prepare`` function that builds a task's lookup structure from it.

    The table is broadcast if ``size_in_bytes`` is known and small enough. Otherwise each input block receives
    only the rows it references, deduplicated per block, so a popular id does not become a hot key.
    """

    rows: DataFrame
    prepare: Callable[[pa.Table], Any]
    names_per_block: int
    size_in_bytes: float = math.inf

    def apply(
        self,
        processor: BatchProcessor,
        schema: str,
        inputs: DataFrame,
        keys: Sequence[str],
        ids_column: str,
    ) -> DataFrame:
        """Run ``processor`` on batches of ``inputs``, whose array column ``ids_column`` holds the ids to look up."""
        sc = inputs.sparkSession.sparkContext
        prepare = self.prepare
        if fits_broadcast(self.rows, self.size_in_bytes):
            broadcast_table = sc.broadcast(self.rows.toArrow())

            def process_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for result in processor(batches, prepare(broadcast_table.value)):
                    yield from result.to_batches()

            return inputs.mapInArrow(process_partition, schema)

        def process_block(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            return pa.concat_tables(processor(block.to_batches(), prepare(lookup_rows)))

        num_lookups = inputs.agg(F.sum(size(ids_column))).first()[0] or 1
        num_blocks = sc.defaultParallelism * math.ceil(
            num_lookups / self.names_per_block / sc.defaultParallelism
        )
        block_id = hash_bucket(num_blocks, *keys)
        referenced_ids = inputs.select(
            block_id.alias("wanted_by"), explode(ids_column).alias("id")
        ).distinct()
        cogrouped = group_blocks_round_robin(inputs, block_id, num_blocks).cogroup(
            group_blocks_round_robin(
                referenced_ids.join(self.rows, "id"), col("wanted_by"), num_blocks
            )
        )
        return cogrouped.applyInArrow(process_block, schema)


def sum_partition_matrices(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum one matrix per partition. If too large to collect, they are first reduced by row stripe on the executors."""
    num_stripes = math.ceil(shape[0] / _ROWS_PER_STRIPE)
    schema = "stripe bigint, sums array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_stripes * _ROWS_PER_STRIPE, shape[1]))
        for batch in batches:
            add_batch(sums[: shape[0]], batch)
        yield pa.record_batch(
            {
                "stripe": np.arange(num_stripes),
                "sums": from_matrix(sums.reshape(num_stripes, -1)),
            }
        )

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            to_matrix(batch["sums"]).sum(axis=0, keepdims=True) for batch in batches
        )
        yield pa.record_batch({"stripe": [key[0].as_py()], "sums": from_matrix(sums)})

    df = coalesce_for_aggregation(df)
    partial_sums = df.mapInArrow(sum_partition, schema)
    if not fits_broadcast(df, df.rdd.getNumPartitions() * shape[0] * shape[1] * 8):
        partial_sums = partial_sums.groupBy("stripe").applyInArrow(sum_stripe, schema)
    total = np.zeros((num_stripes, _ROWS_PER_STRIPE * shape[1]))
    for batch in partial_sums.toArrow().to_batches():
        if batch.num_rows:
            total[batch["stripe"].to_numpy()] += to_matrix(batch["sums"])
    return total.reshape(-1, shape[1])[: shape[0]]


def gram_matrix(vectors: DataFrame, num_factors: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of the outer products of each row's ``factors`` with itself."""

    def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix = to_matrix(batch["factors"])
        total += matrix.T @ matrix

    return sum_partition_matrices(
        vectors.select("factors"), add_batch, (num_factors, num_factors)
    )
