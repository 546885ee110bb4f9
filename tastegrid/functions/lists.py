"""Column expressions for arrays of movie ids and genre names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    collect_list,
    lit,
    named_struct,
    size,
    sort_array,
    split,
    transform,
    when,
)

# Placeholder used in the catalogue for movies without genres.
NO_GENRES = "(no genres listed)"


def split_genres(genres_col: str = "genres") -> Column:
    """Split a ``|``-delimited genre string into names, without normalizing or deduplicating them."""
    return array_remove(array_remove(split(genres_col, r"\|"), ""), NO_GENRES)


def ids_to_csv(ids: Column | str) -> Column:
    """Format an array of ids as the comma-separated string used in the logs. Null input returns null."""
    return array_join(transform(ids, lambda value: value.cast("string")), ",")


def overlap_ratio(primary_col: str, other_col: str) -> Column:
    """Return the fraction of distinct ids in ``primary_col`` also in ``other_col``, or 0 if there are none."""
    primary_ids = array_distinct(array_compact(primary_col))
    return when(
        size(primary_ids) > 0,
        size(array_intersect(primary_ids, other_col)) / size(primary_ids),
    ).otherwise(0.0)


def collect_by_rank(value: Column | str) -> Column:
    """Aggregate the values of a recommendation list into an array ordered by ``rank``, best first."""
    entry = named_struct(lit("rank"), "rank", lit("value"), value)
    return sort_array(collect_list(entry))["value"]
