"""Bottom-k sketches of word shingles, implemented using only built-in Spark functions.

A sketch holds the ``k`` smallest distinct shingle hashes in ascending order. These form a uniform sample of the
shingle set, and the sketch of a union can be computed by merging the individual sketches (Broder, 1997).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tastegrid.llm.frames import let, text_or_empty, temp_column_name

_HEX_DIGITS = 16
_MERGE_FAN_IN = 1024
_MERGE_LEVELS = 4


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds sketches of ``k`` hashes over shingles of ``width`` lowercased words.

    A text with fewer words forms a single shingle. A text that is null or has no words yields an empty sketch.
    Estimates are exact until a sketch is full; after that the standard error is about ``0.5 / sqrt(k)`` for
    Jaccard similarity and the relative standard error is about ``1 / sqrt(k)`` for distinct counts.
    A null sketch yields null estimates.
    """

    k: int = 128
    width: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.width < 1:
            raise ValueError("k must be at least 2 and width at least 1")

    def with_sketch(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``sketch`` column, computed per row. Empty input produces an empty result."""
        return docs.withColumn("sketch", self.sketch(text_or_empty()))

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of an entire text."""

        def hash_shingles(words: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                return xxhash64(
                    *(get(words, start + offset) for offset in range(self.width))
                )

            starts = sequence(lit(0), greatest(size(words) - self.width, lit(0)))
            return when(size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
                array()
            )

        return self._bottom(
            let(
                regexp_extract_all(lower(text), lit(r"[^\x20\x09-\x0D]+"), 0),
                hash_shingles,
            )
        )

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of the union of their sets."""
        return self._bottom(concat(*sketches))

    def merge_groups(self, sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge sketches into one ``sketch`` per group of ``keys``, including null keys. Null sketches are ignored.

        Uses tree aggregation, so even a group of a trillion sketches collects only about a thousand at a time.
        """
        bucket_col = temp_column_name(sketches_df)
        num_buckets = _MERGE_FAN_IN ** (_MERGE_LEVELS - 1)
        merged_df = (
            sketches_df.select(*keys, "sketch")
            .distinct()
            .withColumn(bucket_col, pmod(xxhash64("sketch"), lit(num_buckets)))
        )
        union_sketch = self._bottom(flatten(collect_list("sketch")))
        for _ in range(_MERGE_LEVELS):
            merged_df = merged_df.groupBy(*keys, bucket_col).agg(
                union_sketch.alias("sketch")
            )
            merged_df = merged_df.withColumn(
                bucket_col, floor(col(bucket_col) / _MERGE_FAN_IN)
            )
        return merged_df.drop(bucket_col)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity. Returns 1 if both sets are empty."""
        return self._common_share(left, right, array_union(left, right), lit(1.0))

    def containment(self, left: Column, right: Column) -> Column:
        """Estimate the fraction of the left set contained in the right set. Returns 1 if the left set is empty.

        Returns null if the right set is so much larger that no left hash falls in the range its sketch covers.
        """
        return self._common_share(left, right, left, when(size(left) == 0, 1.0))

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        hash_space_fraction = (
            self._horizon(sketch).cast("double") + 2.0**63 + 1
        ) / 2.0**64
        return when(
            array_size(sketch) >= self.k, (self.k - 1) / hash_space_fraction
        ).otherwise(array_size(sketch))

    def _bottom(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)

    def _horizon(self, sketch: Column) -> Column:
        """Return the threshold up to which the sketch contains every hash in its set."""
        return coalesce(get(sketch, self.k - 1), lit(2**63 - 1))

    def _common_share(
        self, left: Column, right: Column, denominator_hashes: Column, default: Column
    ) -> Column:
        hash_threshold = least(self._horizon(left), self._horizon(right))
        sample_size = let(
            hash_threshold,
            lambda max_hash: size(
                F.filter(denominator_hashes, lambda value: value <= max_hash)
            ),
        )
        ratio = coalesce(
            try_divide(size(array_intersect(left, right)), sample_size), default
        )
        return when(left.isNotNull() & right.isNotNull(), ratio)


def to_hex(sketch: Column) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(
        transform(sketch, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )


def from_hex(fingerprint: Column) -> Column:
    """Parse a sketch serialized by :func:`to_hex`."""
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda digits: conv(digits, 16, -10).cast("long"))
