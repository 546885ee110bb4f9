"""Exact token counts, a histogram of document lengths, and statistics derived from its suffix sums."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    make_valid_utf8,
    when,
)

from tastegrid.functions.vectors import literal_array
from tastegrid.llm.frames import (
    BatchFunction,
    stored,
    text_or_empty,
    with_computed_columns,
)
from tastegrid.llm.pieces import tokenizer_path
from tastegrid.operators.sequence import with_running_sums

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LONG_WHITESPACE_LENGTH = 10_000
# Uses the split pattern's definition of whitespace, which excludes four control characters.
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{_LONG_WHITESPACE_LENGTH},}}"
)


def with_token_count(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text`` using a byte-level BPE rank file.

    Null or empty text has 0 tokens, and special tokens are encoded as ordinary text. Rows are counted independently.
    """
    with open(ranks_path or tokenizer_path(DEFAULT_RANKS), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }

    def make_batch_counter() -> BatchFunction:
        encoders: dict[str, tiktoken.Encoding] = {}

        def count_tokens(text: str, pattern: str) -> int:
            if pattern not in encoders:
                encoders[pattern] = tiktoken.Encoding(
                    "bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
                )
            return len(encoders[pattern].encode_ordinary(text))

        return lambda texts: {
            "n_tokens": [
                sum(count_tokens(*part) for part in _split_on_long_whitespace(text))
                for text in texts.to_pylist()
            ]
        }

    return with_computed_columns(
        docs, make_valid_utf8(text_or_empty()), "n_tokens bigint", make_batch_counter
    )


def _split_on_long_whitespace(text: str) -> Iterator[tuple[str, str]]:
    """Yield text segments, each paired with its pre-tokenization pattern.

    A very long whitespace run overflows the stack in the regex lookahead. Such a run is split off where
    the pattern would split it (before its last character if text follows) and encoded as a single pre-token.
    """
    offset = 0
    for match in (
        _LONG_WHITESPACE_PATTERN.finditer(text)
        if len(text) >= _LONG_WHITESPACE_LENGTH
        else ()
    ):
        yield text[offset : match.start()], SPLIT_PATTERN
        offset = match.end() - (match.end() < len(text))
        yield text[match.start() : offset], r"\s+"
    yield text[offset:], SPLIT_PATTERN


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram with one row per distinct token count. ``T`` tokens yield fewer than ``sqrt(2 T) + 1`` rows.

    ``suffix_documents`` and ``suffix_tokens`` sum over the row's length and all longer ones. Every input row
    counts, including duplicates. For empty input, both totals are 0 and :meth:`table` has no rows.
    """

    rows: DataFrame
    documents: int
    tokens: int

    @classmethod
    def of(cls, token_counts: DataFrame) -> LengthHistogram:
        """Build the histogram of ``n_tokens``, treating null as 0."""
        length = coalesce(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
        bins = stored(token_counts.groupBy(length).agg(count("*").alias("documents")))
        sum_exprs = {
            "suffix_documents": col("documents"),
            "suffix_tokens": col("documents") * col("n_tokens"),
        }
        rows = with_running_sums(bins, [desc("n_tokens")], sum_exprs)
        total_documents, total_tokens = bins.agg(
            *map(F.sum, sum_exprs.values())
        ).first()
        return cls(rows, total_documents or 0, total_tokens or 0)

    def table(self) -> DataFrame:
        """Return each length's ``documents`` count, cumulative fraction, and truncation statistics as a context limit.

        Between consecutive lengths, ``truncated_tokens`` grows by ``longer_documents`` per additional token
        of context, so the result for any limit can be derived from this table.
        """
        longer_documents = col("suffix_documents") - col("documents")
        truncated_tokens = (
            self.tokens
            - col("suffix_tokens")
            + col("suffix_documents") * col("n_tokens")
        )
        return self.rows.select(
            "n_tokens",
            "documents",
            longer_documents.alias("longer_documents"),
            ((self.documents - longer_documents) / self.documents).alias("quantile"),
            truncated_tokens.alias("truncated_tokens"),
            lit(self.documents).cast("long").alias("total_documents"),
            lit(self.tokens).cast("long").alias("total_tokens"),
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """For each probability (``share``), return the smallest ``n_tokens`` covering at least that fraction of documents."""
        if not all(0 <= p <= 1 for p in probabilities):
            raise ValueError("shares must be between 0 and 1")
        exploded = self.table().withColumn(
            "share", explode(literal_array(probabilities, "double"))
        )
        return (
            exploded.where("quantile >= share")
            .groupBy("share")
            .agg(F.min("n_tokens").alias("n_tokens"))
        )

    def at_limits(self, limits: Sequence[int]) -> DataFrame:
        """For each ``context_limit``, count the documents that exceed it and the tokens remaining after truncation."""
        if min(limits, default=0) < 0:
            raise ValueError("limits must not be negative")
        limit = col("context_limit")

        def sum_above_limit(suffix_sum_col: str) -> Column:
            return F.max(
                when(col("n_tokens") > limit, col(suffix_sum_col)).otherwise(0)
            )

        exploded = self.rows.withColumn(
            "context_limit", explode(literal_array(limits, "long"))
        )
        longer_documents = sum_above_limit("suffix_documents")
        truncated_tokens = (
            self.tokens - sum_above_limit("suffix_tokens") + longer_documents * limit
        )
        return exploded.groupBy(limit).agg(
            longer_documents.alias("longer_documents"),
            truncated_tokens.alias("truncated_tokens"),
        )
