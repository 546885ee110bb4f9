"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import copy_context

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tastegrid.llm.ragged import CHUNK_BYTES, iter_chunk_slices
from tastegrid.session import materialize, scratch_scope

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps a batch of input values to a dict of named output columns with the same row count.
BatchFunction = Callable[[pa.Array], dict]


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, cleaning up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already configures a size.

    Several copies of each batch are held outside the JVM heap at once, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, str(2 * CHUNK_BYTES))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(stored, build())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(array(value), body)[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    return "_" * (1 + max(map(len, rows.columns)))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same name."""
    temp_col = temp_column_name(rows)
    nested_df = rows.withColumn(temp_col, struct_col)
    return (
        nested_df.drop(*nested_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_computed_columns(
    rows: DataFrame,
    input_col: Column,
    schema: str,
    batch_fn_factory: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``input_col`` by an Arrow UDF in chunks of a few megabytes.

    ``batch_fn_factory`` is called once per task and returns the function applied to each chunk.
    """
    use_small_batches(rows.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for batch in batches:
            for chunk in iter_chunk_slices(batch):
                result = batch_fn(batch[chunk])
                yield pa.StructArray.from_arrays(
                    [pa.array(result[f.name], f.type) for f in fields], fields=fields
                )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and run it twice.
    batch_udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return with_struct_fields(rows, batch_udf(input_col))
