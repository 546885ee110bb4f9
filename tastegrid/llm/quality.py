"""Quality classification using regularised quadratic discriminant analysis on document-level statistics."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tastegrid.llm.frames import text_or_empty, with_computed_columns
from tastegrid.llm.ragged import (
    WHITESPACE,
    RaggedArray,
    run_starts,
    shingle_hashes,
    word_hashes,
)
from tastegrid.operators.blocks import from_matrix, to_matrix
from tastegrid.operators.partitioning import sum_partition_matrices

_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITESPACE,
    "line_breaks": b"\n",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": bytes(
        byte for byte in string.punctuation.encode() if byte not in b".,;:!?'\"-()"
    ),
}
_WORD_RATIOS = (
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
)

# To stabilise variance, counts use a log transform and ratios use an arcsine square root transform.
STATISTICS = ("words", "word_length", *_CHARACTER_CLASSES, *_WORD_RATIOS)

_MIN_SPREAD = 1e-3


def document_statistics(texts: RaggedArray) -> np.ndarray:
    """Compute one row of transformed :data:`STATISTICS` per text. An empty text yields all zeros."""
    spans = pairwise(texts.offsets.tolist())
    byte_counts = np.array(
        [np.bincount(texts.values[start:end], minlength=256) for start, end in spans]
    )
    n_chars = texts.lengths - byte_counts[:, 0x80:0xC0].sum(axis=1)
    words = word_hashes(texts)
    lines = word_hashes(texts, b"\r\n")
    (vocabulary, frequencies), trigrams = words.distinct(), shingle_hashes(words, 3)
    repeats_previous = ~(run_starts(words.values) | run_starts(words.row_of_value()))
    ratios = [
        *(
            (byte_counts[:, list(chars)].sum(axis=1), n_chars)
            for chars in _CHARACTER_CLASSES.values()
        ),
        (vocabulary.lengths, words.lengths),
        (
            RaggedArray(frequencies, vocabulary.offsets).reduce(np.maximum),
            words.lengths,
        ),
        (words.where(repeats_previous).lengths, words.lengths),
        *(
            (hashes.lengths - hashes.distinct()[0].lengths, hashes.lengths)
            for hashes in (trigrams, lines)
        ),
    ]
    counts = [words.lengths, n_chars / np.maximum(words.lengths, 1)]
    ratio_features = [
        np.arcsin(np.sqrt(count / np.maximum(total, 1))) for count, total in ratios
    ]
    return np.column_stack([*map(np.log1p, counts), *ratio_features])


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace ``statistics``, computed from ``text``. Null text is treated as empty."""

    def compute_statistics(texts: pa.Array) -> dict:
        return {
            "statistics": from_matrix(document_statistics(RaggedArray.of_texts(texts)))
        }

    return with_computed_columns(
        docs, text_or_empty(), "statistics array<double>", lambda: compute_statistics
    )


@dataclass(frozen=True)
class Gaussian:
    """Per-class Gaussian: mean, inverse Cholesky factor of the covariance, and log(prior / sqrt(determinant))."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log weight minus half the squared Mahalanobis distance."""
        return (
            self.log_weight
            - np.square((features - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents by their posterior probability of good quality, using one Gaussian per class."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
    ) -> QualityClassifier:
        """Fit on all rows with non-null ``statistics`` and a ``quality`` of 0 or 1, including duplicates.

        As in Friedman (1989), each class covariance is shrunk by ``pooling`` towards the pooled covariance, then by
        ``shrinkage`` towards the diagonal of overall variances. If either class has no examples, every score is
        the smoothed prior of the good class (0.5 with no examples at all). Tasks return only sums of products.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError(
                "pooling must be from 0 to 1, and shrinkage above 0 up to 1"
            )
        dim = len(STATISTICS) + 1

        def accumulate_moments(totals: np.ndarray, batch: pa.RecordBatch) -> None:
            features = np.column_stack(
                [np.ones(len(batch)), to_matrix(batch["statistics"])]
            )
            for label in (0, 1):
                class_features = features[batch["quality"].to_numpy() == label]
                totals[label * dim : (label + 1) * dim] += (
                    class_features.T @ class_features
                )

        train_df = examples.where(
            col("quality").isin(0, 1) & col("statistics").isNotNull()
        )
        train_df = train_df.select(col("quality").cast("int"), "statistics")
        moments = sum_partition_matrices(
            train_df, accumulate_moments, (2 * dim, dim)
        ).reshape(2, dim, dim)
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(
                *(
                    Gaussian.of(np.zeros(dim - 1), np.eye(dim - 1), prior)
                    for prior in priors
                )
            )

        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled = np.average(covariances, axis=0, weights=counts)
        diagonal = np.diag(
            np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + _MIN_SPREAD**2
        )
        shrunk = [
            (1 - shrinkage) * (cov + pooling * (pooled - cov)) + shrinkage * diagonal
            for cov in covariances
        ]
        return cls(*map(Gaussian.of, means, shrunk, priors))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, a value from 0 to 1 computed from ``text`` only.

        Null text is treated as empty. Rows are scored independently, and empty input produces empty output.
        """
        return self._scored(
            docs,
            text_or_empty(),
            lambda texts: document_statistics(RaggedArray.of_texts(texts)),
        )

    def score_statistics(self, df: DataFrame) -> DataFrame:
        """Like :meth:`score`, but use the ``statistics`` precomputed by :func:`with_statistics`."""
        return self._scored(df, col("statistics"), to_matrix)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of good quality for each row of statistics."""
        return (
            1
            + np.tanh(
                (self.good.log_density(features) - self.poor.log_density(features)) / 2
            )
        ) / 2

    def _scored(
        self,
        df: DataFrame,
        input_col: Column,
        to_features: Callable[[pa.Array], np.ndarray],
    ) -> DataFrame:
        def score_batch(column: pa.Array) -> dict:
            return {"score": self.probabilities(to_features(column))}

        return with_computed_columns(df, input_col, "score double", lambda: score_batch)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from ``X.T @ X``, where ``X`` has a leading column of ones."""
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
