"""Input table schemas, with batch and streaming readers for a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.ratings import is_valid_rating

BYTES_PER_BATCH = 8 * 2**30

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": "line_id bigint, file_name string, line_text string",
    "feedback": "feedback_id bigint, user_id bigint, movie_id bigint, rating double, model string, ts timestamp_ntz",
    "rating_messages": "message_id bigint, payload string, received_at timestamp_ntz",
    "rec_requests": (
        "request_id bigint, user_id bigint, model string, n int, exclude_seen boolean, use_cache boolean, "
        "shadow boolean, ts timestamp_ntz"
    ),
    "impressions": "impression_id bigint, user_id bigint, model string, movie_ids string, ts timestamp_ntz",
    "click_log": "click_id bigint, user_id bigint, movie_id bigint, model string, reward double, ts timestamp_ntz",
    "shadow_log": (
        "entry_id bigint, user_id bigint, primary_model string, shadow_model string, primary_top3 array<bigint>, "
        "shadow_top3 array<bigint>, primary_latency double, shadow_latency double"
    ),
    "model_arms": "model string, arm_order int, pulls bigint, total_reward double",
    "user_factors": "user_id bigint, bias double, factors array<double>",
    "movie_factors": "movie_id bigint, factors array<double>",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating history, dropping null, NaN and out-of-range ratings. Duplicates are kept."""
    return read_table(spark, data_dir, "ratings").where(is_valid_rating())


def stream_files(
    spark: SparkSession, schema: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files oldest first, limiting batches to ``files_per_batch`` if set, else ``BYTES_PER_BATCH``."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream."""
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    return stream_files(
        spark, SCHEMAS[name], f"{data_dir}/{{{name}.parquet}}", files_per_batch
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .selectExpr(f"inline(array(cast(null AS struct<{schema}>)))")
        .limit(0)
    )
