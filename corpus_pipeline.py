"""Pipeline that turns raw documents into a tokenised training mix.

Each stage is a function of ``(spark, docs, sf_dir)`` that consumes the full output of the previous stage.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from tastegrid.llm.frames import stored
from tastegrid.llm.jaccard_join import JaccardJoin
from tastegrid.llm.language_id import LanguageIdentifier
from tastegrid.llm.mixing import MixPlan
from tastegrid.llm.pieces import Vocabulary
from tastegrid.llm.queries import SOURCE_WEIGHTS, encode_and_verify, read_corpus_table
from tastegrid.llm.substring_dedup import SubstringDedup
from tastegrid.session import build_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents it cannot classify.

    Texts that are null or contain no letters are dropped. If no document is labelled, all rows are dropped.
    A null ``lang`` is filled with the predicted language.
    """
    accepted_df = LanguageIdentifier.fit(docs, Vocabulary.load()).accepted(
        _wrap_documents(docs, "text")
    )
    labelled_doc = col("document").withField(
        "lang", coalesce("document.lang", "lang_pred")
    )
    return accepted_df.select(labelled_doc.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster and deduplicate identical rows.

    Texts with no words and rows with a null id are retained.
    """
    return JaccardJoin().representatives(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and recompute ``n_chars``.

    Documents whose resulting text is null or empty are dropped.
    """
    return (
        SubstringDedup()
        .remove(docs)
        .withColumn("n_chars", length("text").cast("long"))
        .where("n_chars > 0")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus by source, using its total word count as the budget.

    Sources are assigned the weights 5, 2 and 1 in rotation, with the null source last. Each document appears
    up to three times, in training order. Documents with no words are never sampled.
    """
    return (
        MixPlan.plan(_wrap_documents(docs, "doc_id", "text", "source"), SOURCE_WEIGHTS)
        .documents()
        .select("document.*")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids (null for null text) and verify that it round-trips."""
    return encode_and_verify(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Empty input produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data directory and write the encoded documents as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenised training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    run(build_session(), args.data).write.parquet(args.out)


def _wrap_documents(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and nest the full row in a ``document`` struct to avoid column name collisions."""
    return docs.select(*input_cols, struct("*").alias("document"))


if __name__ == "__main__":
    main()
