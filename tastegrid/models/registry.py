"""Model registry: stores models by name, along with their evaluation metrics."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tastegrid.models.base import Recommender
from tastegrid.models.factors import SVD, ExplicitFactorModel, TwoTower
from tastegrid.models.neighborhood import ItemCF, UserCF
from tastegrid.models.popularity import Popularity
from tastegrid.operators.metrics import METRICS
from tastegrid.operators.relational import single_row_df
from tastegrid.session import map_concurrently
from tastegrid.sources.folders import VersionedFolder, Version
from tastegrid.sources.stored import StoredTable

MODELS: dict[str, type[Recommender]] = {
    model.name: model
    for model in (Popularity, UserCF, ItemCF, SVD, ExplicitFactorModel, TwoTower)
}


def resolve_model_types(names: Iterable[str]) -> list[type[Recommender]]:
    """Return the named model classes in registry order. Raises ``KeyError`` for unknown names."""
    requested = set(names)
    if unknown := requested - MODELS.keys():
        raise KeyError(f"unknown models {sorted(unknown)}; choose from {list(MODELS)}")
    return [model for name, model in MODELS.items() if name in requested]


def model_names_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return the model names as a DataFrame with a single ``model`` column."""
    return single_row_df(spark).select(
        explode(lit(list(names)).cast("array<string>")).alias("model")
    )


def skipped_metrics(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return rows of null metrics for models that were trained but not evaluated."""
    return model_names_df(spark, names).selectExpr(
        "model", *(f"double(null) AS {metric}" for metric in METRICS)
    )


class ModelStore:
    """Versioned model storage. Saving a model atomically replaces the previous one with the same name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        string_schema = ", ".join(f"{name} string" for name in ("model", *METRICS))
        self._metrics = StoredTable(
            spark, f"{path}/metrics", string_schema, file_format="json"
        )
        self._titles = StoredTable(
            spark, f"{path}/titles", "movie_id bigint, title string"
        )

    def save(self, model: Recommender) -> None:
        """Write the model's tables as Parquet to a new version under its name."""
        with VersionedFolder(self.spark, f"{self.path}/{model.name}").new_version(
            "model"
        ) as path:
            tables = model.tables()
            map_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(f"{path}/{name}"),
                tables,
            )

    def load(self, name: str) -> Recommender | None:
        """Load the latest version of the named model, or return None if it has not been saved."""
        (model_type,) = resolve_model_types([name])
        if not (latest := self.latest(name)):
            return None
        paths = [f"{latest.path}/{field.name}" for field in fields(model_type)]
        return model_type(
            *map_concurrently(
                self.spark, lambda path: self.spark.read.parquet(path), paths
            )
        )

    def latest(self, name: str) -> Version | None:
        """Return the model's latest version, if any. Its ``path`` holds one plain Parquet directory per table."""
        return next(
            reversed(VersionedFolder(self.spark, f"{self.path}/{name}").versions()),
            None,
        )

    def edition(self) -> str:
        """Return a combined version string for all models, which changes whenever one is saved."""
        return ".".join(
            str(latest.number if latest else 0) for latest in map(self.latest, MODELS)
        )

    def save_titles(self, movies: DataFrame) -> None:
        """Save the movie titles shown in recommendations and explanations."""
        self._titles.replace(movies)

    def titles(self) -> DataFrame | None:
        """Return the saved titles, if any."""
        return self._titles.read() if self._titles.exists() else None

    def load_all(self) -> dict[str, Recommender]:
        """Load all saved models, keyed by name, skipping any that are missing."""
        return {
            model.name: model
            for model in map_concurrently(self.spark, self.load, MODELS)
            if model
        }

    def load_for_serving(self) -> dict[str, Recommender]:
        """Like :meth:`load_all`, but raise ``FileNotFoundError`` if no model is saved."""
        if models := self.load_all():
            return models
        raise FileNotFoundError(f"no trained model is saved in {self.path}")

    def save_metrics(self, metrics: DataFrame) -> None:
        """Overwrite the metrics file with one JSON object per model."""
        self._metrics.replace(metrics.select("model", *METRICS).repartition(1))

    def metrics(self, model: str | None = None) -> DataFrame:
        """Read the saved metrics for one model or all models. Missing and non-numeric values become null."""
        cast_exprs = (
            f"nanvl(try_cast({metric} AS double), null) AS {metric}"
            for metric in METRICS
        )
        all_metrics = self._metrics.read().selectExpr("model", *cast_exprs)
        if model is None:
            return all_metrics
        model_metrics = all_metrics.where(col("model") == model)
        if model_metrics.isEmpty():
            raise KeyError(f"no metrics are saved for model {model!r}")
        return model_metrics

    def inventory(self) -> DataFrame:
        """Summarize each registered model: availability, user and movie counts, metrics status and RMSE."""
        coverage = model_names_df(self.spark, []).selectExpr(
            "model", "0L AS users", "0L AS movies"
        )
        for name, model in self.load_all().items():
            coverage = coverage.unionByName(
                model.coverage().withColumn("model", lit(name))
            )
        metrics = self.metrics().selectExpr("model", "true AS measured", "rmse")
        return (
            model_names_df(self.spark, MODELS)
            .join(coverage, "model", "left")
            .join(metrics, "model", "left")
            .selectExpr(
                "model",
                "users IS NOT NULL AS available",
                "users",
                "movies",
                "measured IS NOT NULL AS in_metrics",
                "rmse",
            )
        )
