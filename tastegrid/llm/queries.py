"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
)

from tastegrid.llm.embedding_dedup import EmbeddingDedup
from tastegrid.llm.frames import stored
from tastegrid.llm.jaccard_join import JaccardJoin
from tastegrid.llm.language_id import LanguageIdentifier
from tastegrid.llm.license_templates import KEY_PHRASES
from tastegrid.llm.licenses import LicenseScanner
from tastegrid.llm.mixing import MixPlan
from tastegrid.llm.piece_codec import PieceCodec
from tastegrid.llm.pieces import Vocabulary
from tastegrid.llm.quality import QualityClassifier, with_statistics
from tastegrid.llm.substring_dedup import SubstringDedup
from tastegrid.llm.token_counts import LengthHistogram, with_token_count

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in ``fold``, assigned by the CRC32 of ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are excluded from training and flagged ``held_out``."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    model = LanguageIdentifier.fit(docs.where("NOT held_out"), Vocabulary.load())
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 5, 2, 1 and at most three epochs."""
    return MixPlan.plan(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS).report()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of five-word shingles."""
    return JaccardJoin().components(read_corpus_table(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and connected component within its label, at cosine similarity 0.98."""
    return EmbeddingDedup().components(read_corpus_table(spark, data_dir, "embeddings"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's key phrase (``base``) positions and labels, and the labels of all matched templates."""
    scanned = LicenseScanner().scan(read_corpus_table(spark, data_dir))
    phrases = [template.name for template in KEY_PHRASES]
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(phrases))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by exact token length, with each length's quantile and the tokens kept by truncating to it."""
    return LengthHistogram.of(
        with_token_count(read_corpus_table(spark, data_dir))
    ).table()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth are excluded from training and flagged ``held_out``."""
    features = with_statistics(read_corpus_table(spark, data_dir))
    features = stored(
        features.select("doc_id", in_fold(0, 5).alias("held_out"), "statistics")
    )
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    scored = QualityClassifier.fit(
        features.where("NOT held_out").join(labels, "doc_id")
    ).score_statistics(features)
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and whether decoding restores the text (``round_trip``)."""
    codec = PieceCodec(Vocabulary.load())
    decoded = codec.decode(codec.encode(docs.select("doc_id", "text")))
    n_tokens = coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens")
    return decoded.select(
        "doc_id", n_tokens, "token_ids", expr("decoded <=> text AS round_trip")
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify the round trip."""
    return encode_and_verify(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 200-byte substrings duplicated in the corpus, and hash the remaining text."""
    marked = SubstringDedup().mark(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    summary_cols = [
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
    return marked.select("doc_id", "n_bytes", "n_removed", *summary_cols)
