"""Mutable tables stored as plain Parquet, partitioned by season.

Changes are merged with a join, and only the affected partitions are written to a new version directory,
``write=<version>-<suffix>``. A version is committed once Spark writes its ``_SUCCESS`` marker, so writes are atomic.
Reads are a plain scan of the latest version of each partition. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators.games import collect_seasons
from matchcast.operators.skew import join_summary
from matchcast.runtime import default_settings, materialize, create_small_df
from matchcast.sources import files

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Keeping one writer open per season partition saves a task from buffering and sorting its rows before writing.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

log = logging.getLogger(__name__)


class _ParquetVersions:
    """Base class for tables stored as versioned Parquet directories under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._no_rows = create_small_df(spark, [], schema)
        self._complete: dict[str, list[str]] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self._writes())

    def _writes(self) -> list[tuple[int, str, list[str]]]:
        """Return the version, path and partition names of each committed write, oldest first."""
        for name in files.list_dir(self.spark, self.path):
            if name.startswith("write=") and name not in self._complete:
                entries = files.list_dir(self.spark, f"{self.path}/{name}")
                if "_SUCCESS" in entries:
                    self._complete[name] = [
                        entry for entry in entries if entry.startswith("season=")
                    ]
        versions = {
            name: int(name.removeprefix("write=").split("-")[0])
            for name in self._complete
        }
        return sorted(
            (versions[name], f"{self.path}/{name}", seasons)
            for name, seasons in self._complete.items()
        )

    def _season_folders(self, seasons: Sequence[int] | None) -> list[list[str]]:
        """Return the committed partition paths for each given season (all if ``None``), oldest first."""
        paths_by_partition: dict[str, list[str]] = {}
        for _, version_path, partitions in self._writes():
            for partition in partitions:
                paths_by_partition.setdefault(partition, []).append(
                    f"{version_path}/{partition}"
                )
        selected_partitions = (
            paths_by_partition
            if seasons is None
            else {f"season={season}" for season in seasons}
        )
        return [
            paths
            for partition, paths in paths_by_partition.items()
            if partition in selected_partitions
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._no_rows
        reader = self.spark.read.schema(f"{self.schema}, write string").option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(self._no_rows.columns)

    def _write(
        self, rows: DataFrame, version: int, seasons: Sequence[int] = ()
    ) -> None:
        version_path = f"{self.path}/write={version}-{uuid.uuid4().hex[:12]}"
        # A season with no remaining rows gets an empty partition directory, which supersedes earlier versions.
        for season in seasons:
            files.make_dirs(self.spark, f"{version_path}/season={season}")
        with default_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            rows.select(self._no_rows.columns).write.options(
                **_SUCCESS_MARKER_OPTIONS
            ).parquet(version_path, "append", "season")
        log.info("Wrote %s", version_path)


class SeasonTable(_ParquetVersions):
    """A copy-on-write table that rewrites only the affected season partitions. Writes are idempotent."""

    def read(self, seasons: Sequence[int] | None = None) -> DataFrame:
        """Read the latest version of the given seasons (all by default)."""
        return self._scan([paths[-1] for paths in self._season_folders(seasons)])

    def replace(self, rows: DataFrame, seasons: Sequence[int] = ()) -> None:
        """Overwrite the season partitions present in ``rows`` and truncate any others listed in ``seasons``."""
        self._write(
            rows,
            max((version + 1 for version, _, _ in self._writes()), default=0),
            seasons,
        )

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], deleted_when: str = "false"
    ) -> None:
        """Insert, update or delete rows. Expects at most one change per key, and a key's season must never change."""
        if not self.exists():
            self.replace(changes.filter(f"NOT ({deleted_when})"))
        elif seasons := collect_seasons(
            changes := materialize(changes.select(self._no_rows.columns))
        ):
            unchanged_df = join_summary(
                self.read(seasons), changes.select(*keys), keys, "left_anti"
            )
            self.replace(
                unchanged_df.unionByName(changes.filter(f"NOT ({deleted_when})")),
                seasons,
            )

    def superseded(self) -> list[str]:
        """Return the partition paths that new reads no longer use, for a retention job to delete."""
        return [path for paths in self._season_folders(None) for path in paths[:-1]]


class BatchArchive(_ParquetVersions):
    """An append-only archive of a stream, with one directory per micro-batch."""

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping it if it was already committed before a restart."""
        if all(version != batch_id for version, _, _ in self._writes()):
            self._write(batch_df, batch_id)

    def read(self, seasons: Sequence[int] | None = None) -> DataFrame:
        """Read the archived rows for the given seasons (all by default)."""
        return self._scan(
            [path for paths in self._season_folders(seasons) for path in paths]
        )
