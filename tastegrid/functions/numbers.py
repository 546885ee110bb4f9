"""Rounding and comparison helpers that keep floating-point results deterministic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide

# Compare scores at nine decimal places so that summation order cannot affect rankings.
COMPARISON_SCALE = 1e9


def quantize_score(score: Column) -> Column:
    """Scale and round a score to the precision used for ranking."""
    return rint(score * COMPARISON_SCALE)


def ranking_order(score_col: str, tiebreaker_col: str) -> list[Column]:
    """Return the sort order for rankings: score descending, with ties broken by ascending id."""
    return [quantize_score(col(score_col)).desc(), col(tiebreaker_col)]


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round half up, first removing floating-point error that could change how an exact half rounds."""
    return F.round(F.round(value, 12), decimals)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def coalesce_to_zero(*col_names: str) -> list[Column]:
    """Replace nulls with 0 in the given columns, such as counts after an outer join."""
    return [coalesce(name, lit(0)).alias(name) for name in col_names]
