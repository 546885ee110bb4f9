"""Restart-safe output tables that support overwrite, append and upsert."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from tastegrid.functions.times import MICROS_PER_SECOND, epoch_micros
from tastegrid.sources.folders import VersionedFolder, Version
from tastegrid.sources.tables import empty_table

# A keyed table is compacted once this many changes have accumulated on top of its base version.
MAX_PENDING_CHANGES = 16

_FULL, _ROWS, _DELETED = "full", "rows", "deleted"
_ID_RANGE, _TIME_RANGE = "_ids_", "_times_"
_FULL_RANGE = (-(2**63), 2**63 - 1)
_EMPTY_RANGE = _FULL_RANGE[::-1]


class StoredTable:
    """A versioned table stored as plain Parquet or JSON, with one directory per write.

    Writes are atomic, and their cost depends only on the rows written. A write may include a
    ``position``, the input offset it has reached. The position is committed with the data, so jobs
    can resume without applying anything twice. If ``schema`` is set, only its columns are written
    and read. Log tables record min/max statistics for ``id_column`` and ``time_column`` on each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        file_format: str = "parquet",
        id_column: str | None = None,
        time_column: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self._format = file_format
        self._folder = VersionedFolder(spark, path)
        self._id_column = id_column
        self._time_column = time_column
        self._ranges: dict[tuple[str, str], tuple[int, ...]] = {}

    def exists(self) -> bool:
        """Return whether the table has any committed version."""
        return bool(self._folder.versions())

    def position(self) -> int | None:
        """Return the most recently committed input position, if any."""
        positions = [
            version.label.partition("-at")[2] for version in self._folder.versions()
        ]
        return next(
            (int(position) for position in reversed(positions) if position), None
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        versions = self._current_versions()
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(
                    f"nothing has been written to {self._folder.path}"
                )
            return empty_table(self.spark, self.schema)
        if not self.key or len(versions) == 1:
            return self._load(versions)
        return self._apply_changes(versions[0], versions[1:])

    def path(self) -> str:
        """Return the data directory of the last :meth:`replace`, for external readers."""
        versions = self._current_versions()
        if len(versions) != 1:
            raise ValueError(
                f"{self._folder.path} does not consist of exactly one write"
            )
        return versions[0].path

    def replace(self, rows: DataFrame, position: int | None = None) -> None:
        """Overwrite the table with ``rows``. The previous snapshot is retained for in-flight readers."""
        previous_versions = self._current_versions()
        self._write(rows, _FULL, position)
        if previous_versions:
            self._folder.discard_own_versions(before=previous_versions[0].number)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` unless it already exists."""
        if not self.exists():
            self.replace(rows)

    def append(self, rows: DataFrame, position: int | None = None) -> None:
        """Append rows to a table without a key."""
        self._write(rows, _ROWS, position)

    def upsert(self, rows: DataFrame, position: int | None = None) -> None:
        """Insert ``rows``, replacing all stored rows with a matching key."""
        self._compact_if_due()
        self._write(rows, _ROWS, position)

    def delete(self, keys: DataFrame) -> None:
        """Delete all rows whose key appears in ``keys``."""
        if self.exists():
            self._compact_if_due()
            self._write(keys.select(*self.key).distinct(), _DELETED, None)

    def unseen(self, rows: DataFrame, *scope: str) -> DataFrame:
        """Return the ``rows`` not yet stored, matching on the id column and the ``scope`` columns."""
        if not self.exists():
            return rows
        join_keys = [self._id_column, *scope]
        return rows.join(self.near(rows).select(*join_keys), join_keys, "left_anti")

    def near(self, rows: DataFrame) -> DataFrame:
        """Return stored rows within the id range of ``rows``, skipping all versions outside that range."""
        return self._between(_ID_RANGE, *self._range_of(rows, _ID_RANGE))

    def recent(self, rows: DataFrame, lookback_seconds: int) -> DataFrame:
        """Return stored rows since ``lookback_seconds`` before the earliest of ``rows``, skipping older versions."""
        min_time, _ = self._range_of(rows, _TIME_RANGE)
        return self._between(
            _TIME_RANGE,
            min_time - lookback_seconds * MICROS_PER_SECOND,
            max(_FULL_RANGE),
        )

    def last_id(self, id_column: str) -> int | None:
        """Return the maximum id from the latest non-empty version. Assumes ids increase with every append."""
        newest_first = reversed(self._current_versions())
        max_ids = (
            self._load([version]).agg(F.max(id_column)).first()[0]
            for version in newest_first
        )
        return next((value for value in max_ids if value is not None), None)

    def appended_after(self, position: int | None) -> tuple[int, DataFrame] | None:
        """Return the latest append's position and the rows appended after ``position``, or None if no new appends."""
        appends = (
            version
            for version in self._folder.versions()
            if version.label.startswith(_ROWS)
        )
        pending = [version for version in appends if version.number > (position or 0)]
        return (pending[-1].number, self._load(pending)) if pending else None

    def _write(self, rows: DataFrame, kind: str, position: int | None) -> None:
        if self.schema and kind != _DELETED:
            rows = rows.select(*StructType.fromDDL(self.schema).names)
        with self._folder.new_version(
            kind if position is None else f"{kind}-at{position}"
        ) as path:
            rows.write.format(self._format).option("ignoreNullFields", False).save(path)
            for stat in self._noted():
                min_value, max_value = self._range_of(
                    self.spark.read.load(path, self._format, rows.schema), stat
                )
                VersionedFolder(self.spark, path).touch(
                    f"{stat}{min_value}_{max_value}"
                )

    def _noted(self) -> dict[str, Column]:
        id_stat = {_ID_RANGE: col(self._id_column)} if self._id_column else {}
        return id_stat | (
            {_TIME_RANGE: epoch_micros(self._time_column)} if self._time_column else {}
        )

    def _range_of(self, rows: DataFrame, stat: str) -> tuple[int, int]:
        column = self._noted()[stat]
        min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
        return _EMPTY_RANGE if min_value is None else (min_value, max_value)

    def _between(self, stat: str, lower: int, upper: int) -> DataFrame:
        versions = self._current_versions()
        if overlapping := [
            version
            for version in versions
            if self._may_hold(version, stat, lower, upper)
        ]:
            return self._load(overlapping).where(
                self._noted()[stat].between(lower, upper)
            )
        return self._load(versions[-1:]).limit(0) if versions else self.read()

    def _may_hold(self, version: Version, stat: str, lower: int, upper: int) -> bool:
        if (cache_key := (version.path, stat)) not in self._ranges:
            markers = (
                name
                for name in VersionedFolder(self.spark, version.path).children()
                if name.startswith(stat)
            )
            self._ranges[cache_key] = next(
                (tuple(map(int, name.split("_")[2:])) for name in markers), _FULL_RANGE
            )
        stored_range = self._ranges[cache_key]
        return stored_range[0] <= upper and lower <= stored_range[1]

    def _load(self, versions: Sequence[Version]) -> DataFrame:
        return self.spark.read.load(
            [version.path for version in versions], self._format, self.schema
        )

    def _current_versions(self) -> list[Version]:
        versions = self._folder.versions()
        snapshot_indices = [
            index
            for index, version in enumerate(versions)
            if version.label.startswith(_FULL)
        ]
        return versions[max(snapshot_indices, default=0) :]

    def _apply_changes(self, base: Version, changes: Sequence[Version]) -> DataFrame:
        """Merge upserts and deletes into the base. Only the changes are ranked; the large base is anti-joined."""
        changes_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            (
                self._load([version]).withColumns(
                    {
                        "_version": lit(version.number),
                        "_deleted": lit(version.label == _DELETED),
                    }
                )
                for version in changes
            ),
        )
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        latest_df = changes_df.withColumn("_age", version_rank).where(
            "_age = 1 AND NOT _deleted"
        )
        base_df = self._load([base])
        unchanged_df = base_df.join(changes_df.select(*self.key), self.key, "left_anti")
        return unchanged_df.unionByName(latest_df, allowMissingColumns=True).select(
            *base_df.columns
        )

    def _compact_if_due(self) -> None:
        if len(self._current_versions()) > MAX_PENDING_CHANGES:
            self.replace(self.read(), self.position())
