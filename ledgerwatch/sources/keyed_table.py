"""Merge-on-read Parquet table that supports upserts without a full rewrite each time."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerwatch.errors import MissingInputError
from ledgerwatch.operators.ranking import get_latest_per_key
from ledgerwatch.sources.location import Location

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_PROGRESS_FILE = "_progress.json"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as a snapshot followed by versioned change sets.

    Upserts are idempotent, write only the changed rows and commit with a single rename, so the table stays readable
    if a write is interrupted. Concurrent writers are not supported.
    """

    folder: Location
    schema: str | StructType
    key: Sequence[str]
    compact_after: int = 16

    def _live_parts(self) -> list[Location]:
        names = self.folder.names()
        snapshot_index = max(
            (index for index, name in enumerate(names) if name.endswith(_SNAPSHOT)),
            default=0,
        )
        return [self.folder / name for name in names[snapshot_index:]]

    def _scan(self, parts: Sequence[Location]) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            *[part.path for part in parts]
        )

    def _add(self, part_type: str, df: DataFrame, progress: Mapping | None) -> None:
        version = (
            max(
                (int(name.partition("-")[0]) for name in self.folder.names()), default=0
            )
            + 1
        )
        with (self.folder / f"{version:010d}-{part_type}").publishing() as staging_dir:
            df.write.parquet(staging_dir.path)
            if progress:
                (staging_dir / _PROGRESS_FILE).write_text(json.dumps(progress))

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self._live_parts())

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with subsequent change sets."""
        parts = self._live_parts()
        if not parts:
            raise MissingInputError(f"no table at {self.folder}")
        base_df = self._scan(parts[:1])
        change_sets = parts[1:]
        if not change_sets:
            return base_df
        changes_df = self._scan(change_sets)
        if len(change_sets) > 1:
            versioned_df = changes_df.withColumn("_part", col("_metadata.file_path"))
            changes_df = get_latest_per_key(versioned_df, self.key, "_part").drop(
                "_part"
            )
        return (
            base_df.join(changes_df, list(self.key), "left_anti")
            .unionByName(changes_df)
            .select(base_df.columns)
        )

    def progress(self) -> dict:
        """Return the progress metadata committed with the latest upsert, such as the input's high-water mark."""
        progress_files = [part / _PROGRESS_FILE for part in self._live_parts()[-1:]]
        return (
            json.loads(progress_files[0].read_text())
            if progress_files and progress_files[0].exists()
            else {}
        )

    def upsert(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Insert or replace rows by key. ``df`` must not contain duplicate keys."""
        n_parts = len(self._live_parts())
        self._add(_CHANGES if n_parts else _SNAPSHOT, df, progress)
        if n_parts >= self.compact_after:
            self._add(_SNAPSHOT, self.read(), progress)
