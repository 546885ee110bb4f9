"""Approximate cosine retrieval that scores only a candidate set per query. The returned similarities are exact."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tastegrid.operators.blocks import to_matrix, normalize_rows
from tastegrid.operators.relational import hash_sample
from tastegrid.operators.retrieval import ScoringConfig, CentroidFilter, retrieve_top_n
from tastegrid.operators.split import SEED
from tastegrid.session import materialize, run_concurrently

AUDITED_QUERIES = 1024
CENTRE_SAMPLE_SIZE = 8192

_CENTRE_ITERATIONS = 8


def approximate_best_matches(
    queries: DataFrame,
    corpus: DataFrame,
    keys: Sequence[str],
    n: int,
    recall: float = 0.9,
    seed: int = SEED,
    centroid_sample_size: int = CENTRE_SAMPLE_SIZE,
) -> DataFrame:
    """Run :func:`retrieve_top_n` by cosine similarity, scoring each query only against its cluster's candidates.

    Queries are clustered by direction, and a cluster's candidates are the corpus vectors near its
    centroid. The similarity threshold is calibrated to reach ``recall`` against the exact matches
    of a validation sample. All vectors must have the same dimension.

    Clusters are fitted on at most ``centroid_sample_size`` queries, and the cluster count is the square
    root of the number sampled. More clusters give smaller candidate sets at the same recall.
    """
    queries = materialize(queries)
    nonzero_queries = queries.where("exists(vector, x -> x != 0)")
    validation_queries = hash_sample(
        nonzero_queries, keys, AUDITED_QUERIES, seed + 1
    ).withColumn("query", col("vector"))

    def collect_exact_pairs() -> pa.Table:
        exact_matches = retrieve_top_n(
            validation_queries, corpus, [*keys, "query"], n, ScoringConfig(cosine=True)
        )
        return (
            exact_matches.join(corpus, expr("match_id = id"))
            .select("query", "vector")
            .toArrow()
        )

    sample, exact_pairs = run_concurrently(
        queries.sparkSession,
        hash_sample(nonzero_queries, keys, centroid_sample_size, seed)
        .select("vector")
        .toArrow,
        collect_exact_pairs,
    )
    centroid_filter = None
    if exact_pairs.num_rows:
        centroids = _cluster_centres(normalize_rows(to_matrix(sample["vector"])))
        nearest_centroids = centroids[
            (to_matrix(exact_pairs["query"]) @ centroids.T).argmax(axis=1)
        ]
        similarities = (
            nearest_centroids * normalize_rows(to_matrix(exact_pairs["vector"]))
        ).sum(axis=1)
        centroid_filter = CentroidFilter(
            centroids,
            float(np.quantile(similarities, 1 - recall, method="lower")) - 1e-9,
        )
    return retrieve_top_n(
        queries, corpus, keys, n, ScoringConfig(cosine=True, shortlists=centroid_filter)
    )


def _cluster_centres(unit_vectors: np.ndarray) -> np.ndarray:
    """Fit centroids with spherical k-means. The input must already be in random order."""
    centroids = unit_vectors[: int(np.sqrt(len(unit_vectors)))]
    for _ in range(_CENTRE_ITERATIONS):
        sums = centroids.copy()
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        centroids = normalize_rows(sums)
    return centroids
