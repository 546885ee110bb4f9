"""Language identification with unigram subword models, marginalized over all segmentations."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
    when,
    xxhash64,
)

from tastegrid.llm.frames import stored, text_or_empty, with_computed_columns
from tastegrid.llm.long_runs import (
    PART_BYTES,
    split_on_best_path,
    marginal_log_probabilities,
)
from tastegrid.llm.pieces import Vocabulary, batch_by_length
from tastegrid.llm.ragged import RaggedArray
from tastegrid.operators.partitioning import sum_partition_matrices
from tastegrid.operators.relational import top_k_per_group

UNDETERMINED = "und"
# Caps the model size, since it stores one probability per piece and language.
MAX_LANGUAGES = 256

_PSEUDO_COUNT = 0.01
_LANGUAGES_PER_BATCH = 16


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one unigram model per language over a fixed vocabulary of pieces.

    A text's likelihood is the product of its piece probabilities, summed over all segmentations.
    Only letters are scored: the text is lowercased and all other characters act as word separators.
    """

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    # One row per piece plus a final "no piece" sentinel row; one column per language.
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labeled_docs: DataFrame,
        vocabulary: Vocabulary,
        documents_per_language: int = 2000,
        iterations: int = 3,
    ) -> LanguageIdentifier:
        """Fit the model on ``text`` and ``lang`` using expectation-maximization.

        Piece probabilities come from a deterministic sample of at most ``documents_per_language`` distinct full
        texts per language, and the priors from all rows. Rows with a null language or no letters are ignored.
        A long unbroken run is split into several words for training, but is scored as one.
        """
        valid_docs = labeled_docs.where(col("lang").isNotNull() & _has_letter())
        valid_docs = valid_docs.select(
            col("lang").cast("string"), "text", xxhash64("text").alias("draw")
        )
        text_hashes = stored(valid_docs.groupBy("lang", "draw").count())
        lang_counts = (
            text_hashes.groupBy("lang")
            .agg(F.sum("count"))
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = tuple(row[0] for row in lang_counts)
        doc_counts = np.array([row[1] for row in lang_counts], float)
        piece_counts = np.zeros((len(vocabulary), len(languages)))
        if languages:
            cutoffs = broadcast(_sample_cutoffs(text_hashes, documents_per_language))
            sample = (
                valid_docs.join(cutoffs, "lang")
                .where("draw <= last")
                .dropDuplicates(["lang", "draw"])
            )
            lang_idx = array_position(lit(list(languages)), col("lang")) - 1
            words = sample.select(
                lang_idx.alias("language"),
                explode(split(_normalized_text(), " ")).alias("word"),
            )
            words = stored(words.groupBy("language", "word").count())
            for _ in range(iterations):
                piece_counts = _expected_counts(
                    words, vocabulary, _log_probabilities(piece_counts)
                )
        return cls(
            vocabulary,
            languages,
            np.log(doc_counts / doc_counts.sum()),
            _log_probabilities(piece_counts),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and its posterior probability ``score``, using only ``text``.

        Text that is null or has no letters gets ``und`` and 0, as does all text if the model has no languages.
        Ties are broken by language name. Rows are scored independently, and empty input returns an empty result.
        """

        def predict_batch(column: pa.Array) -> dict:
            if not self.languages:
                return {
                    "lang_pred": [UNDETERMINED] * len(column),
                    "score": np.zeros(len(column)),
                }
            texts = RaggedArray.of_texts(column)
            log_joint = self.log_likelihoods(texts) + self.log_priors
            has_text = texts.lengths > 0
            labels = np.array([*self.languages, UNDETERMINED], object)[
                np.where(has_text, log_joint.argmax(axis=1), -1)
            ]
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            return {"lang_pred": labels, "score": has_text / odds.sum(axis=1)}

        return with_computed_columns(
            docs,
            when(_has_letter(), _normalized_text()),
            "lang_pred string, score double",
            lambda: predict_batch,
        )

    def accepted(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Run :meth:`predict` and drop rows that are undetermined, below ``min_score`` or not in ``languages``."""
        allowed_languages = [
            name for name in self.languages if languages is None or name in languages
        ]
        return self.predict(docs).where(
            col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
        )

    def log_likelihoods(self, texts: RaggedArray) -> np.ndarray:
        """Return log-likelihoods of shape (texts, languages). Each distinct word is scored once."""
        words, columns = self.vocabulary.words(texts), []
        is_long = words.distinct.lengths > PART_BYTES
        short_idx = np.flatnonzero(~is_long)
        long_idx = np.flatnonzero(is_long)
        for start in range(0, len(self.languages), _LANGUAGES_PER_BATCH):
            log_probs = np.ascontiguousarray(
                self.log_probabilities[:, start : start + _LANGUAGES_PER_BATCH]
            )
            word_scores = np.zeros((len(words.distinct), log_probs.shape[1]))
            for rows, block in batch_by_length(words.distinct.take(short_idx)):
                word_scores[short_idx[rows]] = _forward(
                    self.vocabulary.pieces_ending(block), log_probs, block.shape
                )[-1]
            word_scores[long_idx] = marginal_log_probabilities(
                self.vocabulary, words.distinct.take(long_idx), log_probs
            )
            columns.append(
                RaggedArray(
                    word_scores.take(words.of_text.values, axis=0),
                    words.of_text.offsets,
                ).reduce()
            )
        return np.hstack(columns)


def _sample_cutoffs(text_hashes: DataFrame, sample_size: int) -> DataFrame:
    """Return each language's sampling cutoff ``last``: the largest of its ``sample_size`` smallest hashes.

    Hashes are uniformly distributed, so only a predictable fraction at the low end of the range is ranked.
    """
    fractions = broadcast(
        text_hashes.groupBy("lang").agg(
            ((2 * sample_size + 100) / count("*")).alias("share")
        )
    )
    candidates = text_hashes.join(fractions, "lang").where(
        col("draw") / 2.0**64 + 0.5 <= col("share")
    )
    return (
        top_k_per_group(candidates, ["lang"], ["draw"], sample_size)
        .groupBy("lang")
        .agg(F.max("draw").alias("last"))
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _normalized_text() -> Column:
    """Return the lowercased words of the text, separated by single spaces."""
    return trim(regexp_replace(lower(text_or_empty()), r"[^\p{L}\p{M}]+", " "))


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _PSEUDO_COUNT
    return np.vstack(
        [np.log(smoothed / smoothed.sum(axis=0)), np.full(counts.shape[1], -np.inf)]
    )


def _forward(
    lattice: Iterable[np.ndarray], log_probs: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Run the forward algorithm: return the log-probability of every word prefix, per column of ``log_probs``."""
    log_alpha = np.zeros((shape[0] + 1, shape[1], *log_probs.shape[1:]))
    for end, ids in enumerate(lattice, 1):
        path_scores = log_probs.take(ids, axis=0)
        path_scores += log_alpha[end - len(ids) : end]
        max_score = path_scores.max(axis=0)
        path_scores -= max_score
        log_alpha[end] = max_score + np.log(
            np.exp(path_scores, out=path_scores).sum(axis=0)
        )
    return log_alpha


def _expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language from word counts, using the forward-backward algorithm."""

    def add_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        texts = RaggedArray.of_texts(batch["word"])
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            lang_rows = np.flatnonzero(languages == language)
            log_probs = log_probabilities[:, language].copy()
            runs = vocabulary.words(texts.take(lang_rows))
            run_counts = np.bincount(
                runs.of_text.values,
                np.repeat(batch["count"].to_numpy()[lang_rows], runs.of_text.lengths),
            )
            parts = split_on_best_path(vocabulary, runs.distinct)
            weights = run_counts[
                np.searchsorted(runs.distinct.offsets, parts.offsets[:-1], "right") - 1
            ]
            for rows, block in batch_by_length(parts):
                lattice = list(vocabulary.pieces_ending(block))
                log_alpha = _forward(lattice, log_probs, block.shape)
                log_beta = np.full_like(log_alpha, -np.inf)
                log_beta[-1] = np.log(weights[rows]) - log_alpha[-1]
                for end, ids in reversed(list(enumerate(lattice, 1))):
                    starts = slice(end - len(ids), end)
                    suffix_scores = log_probs[ids] + log_beta[end]
                    log_beta[starts] = np.logaddexp(log_beta[starts], suffix_scores)
                    np.add.at(
                        totals[:, language],
                        ids.reshape(-1),
                        np.exp(log_alpha[starts] + suffix_scores).reshape(-1),
                    )

    return sum_partition_matrices(word_counts, add_batch, log_probabilities.shape)[:-1]
