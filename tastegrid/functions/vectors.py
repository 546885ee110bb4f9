"""Vector arithmetic on array columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    expr,
    lit,
    split,
    sqrt,
    transform,
    zip_with,
)


def literal_array(values: Iterable[float], element_type: str) -> Column:
    """Build a constant numeric array from a single string literal instead of one literal per element."""
    return array_remove(split(lit(",".join(map(repr, values))), ","), "").cast(
        f"array<{element_type}>"
    )


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array's elements."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector))


def scale_vector(vector: Column | str, factor: Column | float) -> Column:
    """Multiply a vector by a scalar."""
    return transform(vector, lambda value: value * factor)


def random_vector(key: str, size: int, seed: int) -> Column:
    """Generate a pseudo-random vector with approximately unit norm, deterministic for a given key and seed."""
    return expr(
        f"transform(sequence(1, {size}), i -> xxhash64({seed}, {key}, i) / {2**63}D * sqrt(3 / {size}))"
    )


def vector_sum(vector: Column) -> Column:
    """Aggregate arrays into their element-wise sum, using map-side partial aggregation."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector)))
