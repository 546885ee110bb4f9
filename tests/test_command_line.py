"""Test the CLI workflow end to end using a single output directory."""

import pytest

from tastegrid.__main__ import main
from tastegrid.models.registry import ModelStore


def test_trains_models_with_approximate_neighbors(spark, data_dirs, tmp_path):
    path_args = ["--data", data_dirs["awkward"], "--out", str(tmp_path)]
    main(
        [
            "train",
            *path_args,
            "--models",
            "user_cf",
            "item_cf",
            "--approximate-neighbors",
            "--quick-evaluation",
        ]
    )
    store = ModelStore(spark, f"{tmp_path}/models")
    assert [model.neighbors.isEmpty() for model in store.load_all().values()] == [
        False,
        False,
    ]
    assert store.metrics().dropna().count() == 2
