"""Test near-duplicate embedding detection against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tastegrid.llm import queries, queries_sql
from tastegrid.llm.embedding_dedup import EmbeddingDedup
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import assert_matches_sql, get_component_ids

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 3,
    [1.0, None, 3.0],
    [math.nan] * 3,
    [math.inf] * 3,
]
EDGE_CASE_VECTORS = [
    *[(1, [1.0, 2.0, 3.0], 0)] * 2,
    (2, [2e30, 4e30, 6e30], 0),
    (None, [1e-30, 2e-30, 3.1e-30], 0),
    (3, [1.0, 2.0, 3.0], 1),
    *((id_, [1.0, 2.0, 3.0], None) for id_ in (4, 5)),
    *((id_, [1.0, 2.0, 3.0, 0.01 * id_], 0) for id_ in (6, 7)),
    *((10 + id_, vector, 0) for id_, vector in enumerate(INVALID_VECTORS * 2)),
]


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        {name: lit("mine") for name in ("node", "digest", "kept", "cell", "n_links")}
    )


def brute_force_dedup(rows):
    def normalize(vector, label):
        values = np.array(vector or [0], float)
        is_valid = label is not None and np.isfinite(values).all() and values.any()
        return values / np.linalg.norm(values) if is_valid else None

    unit_vectors = [normalize(*row[1:]) for row in rows]
    ids = [row[0] for row in rows]
    group_keys = [
        None if vector is None else (row[2], len(vector))
        for row, vector in zip(rows, unit_vectors)
    ]

    def has_edge(i, j):
        return bool(
            i != j
            and group_keys[i]
            and group_keys[i] == group_keys[j]
            and unit_vectors[i] @ unit_vectors[j] >= 0.98
        )

    degrees = [sum(has_edge(i, j) for j in range(len(rows))) for i in range(len(rows))]
    return [
        (id_, n, min_id, id_ == min_id)
        for id_, n, min_id in zip(ids, degrees, get_component_ids(ids, has_edge))
    ]


def make_dense_embeddings():
    """Generate low-dimensional embeddings so that many edges cross cell boundaries.

    One vector also has many exact and near duplicates.
    """
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal(size=(500, 4)), np.ones((60, 4)), 1 + rng.normal(size=(120, 4)) / 8]
    )
    return [
        (int(id_), point.tolist(), int(id_ % 2))
        for id_, point in zip(rng.permutation(len(points)), points)
    ]


@pytest.mark.parametrize("block_size", [1024, 16])
def test_finds_each_edge_exactly_once(spark, block_size):
    rows = make_dense_embeddings()
    result_df = EmbeddingDedup(block_size=block_size).components(vectors(spark, rows))
    assert_same_rows(collect_rows(result_df), brute_force_dedup(rows))


def test_reduced_reach_keeps_high_recall(spark):
    rows = make_dense_embeddings()
    total_degree = (
        EmbeddingDedup(reach=0.5)
        .components(vectors(spark, rows))
        .agg(F.sum("n_links"))
        .first()[0]
    )
    assert 0.9 <= total_degree / sum(row[1] for row in brute_force_dedup(rows)) <= 1


@pytest.mark.parametrize("rows", [EDGE_CASE_VECTORS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    assert_same_rows(
        collect_rows(EmbeddingDedup().components(vectors(spark, rows))),
        brute_force_dedup(rows),
    )


def test_query_matches_sql(spark, data_dirs):
    result_df = queries.near_duplicate_vectors(spark, data_dirs["larger"])
    assert_matches_sql(
        result_df, queries_sql.NEAR_DUPLICATE_VECTORS, data_dirs["larger"]
    )
