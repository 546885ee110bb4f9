"""Helpers for comparing Spark results with DuckDB and plain Python reference values."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pytest

from tastegrid.sources.folders import VersionedFolder
from tastegrid.sources.tables import SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir):
    """Return an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_rows(df):
    """Collect a DataFrame's rows as plain tuples."""
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == [
            (name, _to_spark_type(str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(collect_rows(df), expected.fetchall())


def run_checks_concurrently(request, check):
    """Submit ``check`` for all selected cases in the module, and yield a function that waits for one case.

    Use as a fixture body. Small Spark jobs spend most of their time waiting, so concurrency speeds up the suite.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in module_items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, resetting them to their defaults on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@contextmanager
def stopped_at(table_name):
    """Inject a failure just before a change to the named stored table commits, and expect the block to raise."""
    original_new_version = VersionedFolder.new_version

    @contextmanager
    def fail_before_commit(folder, label):
        is_initial_load = label == "full" and not folder.versions()
        with original_new_version(folder, label) as path:
            yield path
            if Path(folder.path).name == table_name and not is_initial_load:
                raise RuntimeError("stopped by the test")

    with patch.object(
        VersionedFolder, "new_version", fail_before_commit
    ), pytest.raises(Exception, match="stopped by the test"):
        yield


def build_dense_matrix(ratings):
    """Return user ids, movie ids and the dense matrix of summed ratings."""
    table = ratings.toPandas().pivot_table(
        "rating", "user_id", "movie_id", aggfunc="sum", fill_value=0.0
    )
    return table.index.to_numpy(), table.columns.to_numpy(), table.to_numpy(dtype=float)


def cosine_similarities(left, right):
    """Return pairwise cosine similarities between the rows of two matrices, with 0 for zero vectors."""
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return np.divide(
        left @ right.T,
        norm_products,
        out=np.zeros_like(norm_products),
        where=norm_products > 0,
    )


def brute_force_top_k(row_ids, column_ids, scores, k, above=-math.inf):
    """Return ``(row id, rank, column id, score)`` for the top ``k`` columns of every row."""
    results = []
    for row_id, row in zip(row_ids, scores.tolist()):
        entries = zip(map(int, column_ids), row)
        ranked = sorted(
            (-round(score, 9), column, score)
            for column, score in entries
            if score > above
        )
        results += [
            (int(row_id), rank, column, score)
            for rank, (_, column, score) in enumerate(ranked[:k], 1)
        ]
    return results


def _to_spark_type(dtype):
    return (
        f"array<{_to_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype.lower())
    )


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
