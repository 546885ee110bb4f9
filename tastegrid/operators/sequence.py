"""Global row numbers, running sums and order statistics, without a single-partition window.

The table is sorted into range partitions, which Spark balances regardless of key distribution. Each partition is
processed independently and offset by the totals of the preceding ones; only one row per partition is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, monotonically_increasing_id

from tastegrid.functions.vectors import literal_array
from tastegrid.session import materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33

COPIES_PER_CHUNK = 10_000
_SELECTION_BUCKETS = 4096
_SELECTION_ROWS = 100_000


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add the bigint column ``output_col`` with consecutive row numbers from ``start`` in the given order."""
    sorted_df = _materialize_sorted_ranges(df, order_by)
    range_counts = (
        sorted_df.groupBy("_range").count().collect()
        if _has_multiple_ranges(sorted_df)
        else []
    )
    row_number = _range_offset(range_counts, "count", "bigint") + col("_place") + start
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_place")


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a running sum, up to and including the current row, for each named non-null expression."""
    sorted_df = _materialize_sorted_ranges(df, order_by).withColumns(dict(sum_exprs))
    totals_df = sorted_df.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in sum_exprs)
    )
    dtypes = dict(totals_df.dtypes)
    range_totals = totals_df.collect() if _has_multiple_ranges(sorted_df) else []
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(name).over(running_window)
        + _range_offset(range_totals, name, dtypes[name])
        for name in sum_exprs
    }
    return sorted_df.withColumns(running_sums).drop("_range", "_place")


def expand_copies(
    df: DataFrame, count_col: str, index_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Large counts are split into chunks, which are repartitioned across the cluster before being exploded.
    """
    chunks_df = df.withColumn(
        "_first", expr(f"explode(sequence(0L, {count_col} - 1, {chunk}))")
    )
    copy_index = expr(
        f"explode(sequence(_first, least(_first + {chunk}, {count_col}) - 1))"
    )
    return (
        chunks_df.repartition(*chunks_df.columns)
        .withColumn(index_col, copy_index)
        .drop("_first", count_col)
    )


def kth_smallest(
    df: DataFrame, column: str, k: int, sorted_rows: int = _SELECTION_ROWS
) -> int:
    """Return the k-th smallest value of a non-negative bigint column using iterative histogram refinement."""
    low, high = 0, 2**63 - 1
    value = col(column)
    while k > sorted_rows and low < high:
        bucket_width = -(-(high - low + 1) // _SELECTION_BUCKETS)
        histogram = (
            df.where(value.between(low, high))
            .groupBy(expr(f"({column} - {low}) div {bucket_width}"))
            .count()
        )
        for bucket, row_count in sorted(histogram.collect()):
            if k <= row_count:
                low, high = low + bucket * bucket_width, min(
                    high, low + (bucket + 1) * bucket_width - 1
                )
                break
            k -= row_count
        else:
            raise ValueError("k exceeds the number of rows")
    if low == high:
        return low
    return (
        df.where(value.between(low, high))
        .select(column)
        .orderBy(column)
        .limit(k)
        .agg(F.max(column))
        .first()[0]
    )


def _materialize_sorted_ranges(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and add their partition id (``_range``) and index within the partition (``_place``).

    The sorted rows are materialized so that every downstream action sees the same partitioning.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_row", monotonically_increasing_id())
    )
    return sorted_df.selectExpr(
        "* EXCEPT (_row)",
        f"cast(shiftright(_row, {_ROW_BITS}) AS int) AS _range",
        f"_row % {2**_ROW_BITS} AS _place",
    )


def _has_multiple_ranges(sorted_df: DataFrame) -> bool:
    """Return whether offsets may be needed. Each range partition writes its own files, so one file means one range."""
    return len(sorted_df.inputFiles()) > 1


def _range_offset(range_totals: list[Row], column: str, data_type: str) -> Column:
    """Return the sum of ``column`` over all range partitions preceding the current row's."""
    if not range_totals:
        return lit(0)
    totals_by_range = {row["_range"]: row[column] for row in range_totals}
    offsets = [0]
    for range_id in range(max(totals_by_range)):
        offsets.append(offsets[-1] + totals_by_range.get(range_id, 0))
    return get(literal_array(offsets, data_type), "_range")
