"""Conversions for UTC ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, make_dt_interval

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
EPOCH_SECONDS_TYPE = "decimal(18,6)"
MICROS_PER_SECOND = 1_000_000


def epoch_seconds(timestamp_col: str) -> Column:
    """Return seconds since the Unix epoch as an exact decimal with microsecond precision."""
    return (col(timestamp_col) - expr(_EPOCH)).cast(EPOCH_SECONDS_TYPE)


def epoch_micros(timestamp_col: str) -> Column:
    """Return microseconds since the Unix epoch as a bigint."""
    return (epoch_seconds(timestamp_col) * MICROS_PER_SECOND).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`epoch_seconds`."""
    return expr(_EPOCH) + make_dt_interval(secs=seconds)


def seconds_interval(seconds: int) -> Column:
    """Build an interval of ``seconds`` that can be added to a timestamp."""
    return make_dt_interval(secs=lit(seconds))
