"""Tests that vector packing is compact and lossless."""

import numpy as np
import pyarrow as pa

from tastegrid.operators.packed_vectors import (
    PackedVectorLookup,
    pack_vectors,
    unpack_vectors,
)
from tests.helpers import settings


def test_packed_vectors_round_trip_at_every_byte_width(spark):
    vectors = {
        "id": [5, 4, 3, 2, 1],
        "features": [[1, 65_535], [-1, 250_001], [], [7, 2**53 + 1], [9]],
        "weights": [[0.5, 5.0], [4.5, 12.0], [], [0.37, 1e300], [4097.5]],
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        packed = pack_vectors(
            spark.createDataFrame(pa.table(vectors)).coalesce(1)
        ).toArrow()
    assert unpack_vectors(packed).drop_columns("size").to_pydict() == vectors
    assert [len(row["features"] + row["weights"]) for row in packed.to_pylist()] == [
        8,
        12,
        0,
        32,
        6,
    ]

    entries = PackedVectorLookup.of(packed).entries_of(np.array([1, 99, 4, 3]))
    actual = zip(entries.owners, entries.features[entries.columns], entries.weights)
    assert list(actual) == [(0, 9, 4097.5), (2, -1, 4.5), (2, 250_001, 12.0)]
    assert not PackedVectorLookup.of(packed[:0]).entries_of(np.array([1])).owners.size
