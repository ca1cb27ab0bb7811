"""Parquet tables sorted by key, supporting point lookups and range reads without a full scan.

Data is skipped at three levels. A sparse min/max index with one row per file prunes files outside the requested keys.
In the remaining files, Parquet statistics skip row groups, and Bloom filters skip row groups whose range covers a key
they do not contain.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exists, lit, substring
from pyspark.sql.types import StructType

from ledgerwatch.session import create_empty_df
from ledgerwatch.sources.location import Location

# A read that matches more files than this bypasses file pruning and relies on Parquet's data skipping alone.
_MAX_LISTED_FILES = 10_000

_ROWS = "rows"
_FENCES = "fences"
_ABOUT = "table.json"


@dataclass(frozen=True)
class FileLayout:
    """Maximum rows per file and per row group. A row group is the smallest unit that can be read."""

    file_rows: int = 4_000_000
    group_rows: int = 50_000


@dataclass(frozen=True)
class SortedTable:
    """A Parquet table sorted by a non-null ``key`` column."""

    folder: Location
    key: str
    schema: StructType

    @classmethod
    def write(
        cls,
        df: DataFrame,
        folder: Location,
        sort_columns: Sequence[str],
        layout: FileLayout = FileLayout(),
    ) -> SortedTable:
        """Write ``df`` as a sorted table. It is scanned twice, so it should be cheap to compute.

        The first sort column is the key; the others spread a skewed key across partitions.
        """
        table = cls(folder, sort_columns[0], df.schema)
        options = {
            "maxRecordsPerFile": layout.file_rows,
            "parquet.block.row.count.limit": layout.group_rows,
            f"parquet.bloom.filter.enabled#{table.key}": True,
            f"parquet.bloom.filter.expected.ndv#{table.key}": layout.group_rows,
        }
        df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        ).write.options(**options).parquet(table._path())
        table._find_fences().write.parquet((folder / _FENCES).path)
        (folder / _ABOUT).write_text(
            json.dumps({"key": table.key, "schema": df.schema.jsonValue()})
        )
        return table

    @classmethod
    def open(cls, folder: Location) -> SortedTable:
        """Open a table previously created by ``write``."""
        metadata = json.loads((folder / _ABOUT).read_text())
        return cls(folder, metadata["key"], StructType.fromJson(metadata["schema"]))

    def all(self) -> DataFrame:
        """Return all rows."""
        return self._read([self._path()])

    def between(self, low: object, high: object) -> DataFrame:
        """Return the rows whose key is between ``low`` and ``high``, inclusive."""
        file_filter = (col("low") <= high) & (col("high") >= low)
        return self._files(file_filter).filter(col(self.key).between(low, high))

    def at(self, keys: Sequence) -> DataFrame:
        """Look up the rows for a small set of keys."""
        file_filter = exists(
            lit(list(keys)), lambda key: key.between(col("low"), col("high"))
        )
        return self._files(file_filter).filter(col(self.key).isin(list(keys)))

    def starting_with(self, prefix: str) -> DataFrame:
        """Return the rows whose string key starts with ``prefix``."""
        file_filter = (substring("low", 1, len(prefix)) <= prefix) & (
            col("high") >= prefix
        )
        return self._files(file_filter).filter(col(self.key).startswith(prefix))

    def _find_fences(self) -> DataFrame:
        """Return each file's min and max key.

        Only the first and last rows are aggregated, because Spark would sort all rows to compute min/max on strings.
        """
        keys = self.all().selectExpr(
            "_metadata.file_name AS file",
            "_metadata.row_index AS at",
            f"{self.key} AS key",
        )
        last_row_indexes = keys.groupBy("file").agg(F.max("at").alias("last"))
        boundary_rows = keys.join(broadcast(last_row_indexes), "file").filter(
            "at = 0 OR at = last"
        )
        return boundary_rows.groupBy("file").agg(
            F.min("key").alias("low"), F.max("key").alias("high")
        )

    def _path(self, file_name: str = "") -> str:
        return (self.folder / _ROWS / file_name).path

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self.schema)
        )

    def _files(self, file_filter: Column) -> DataFrame:
        key_type = self.schema[self.key].dataType.simpleString()
        reader = self.folder.spark.read.schema(
            f"file string, low {key_type}, high {key_type}"
        )
        matching_files = (
            reader.parquet((self.folder / _FENCES).path)
            .filter(file_filter)
            .take(_MAX_LISTED_FILES + 1)
        )
        return (
            self.all()
            if len(matching_files) > _MAX_LISTED_FILES
            else self._read([self._path(row.file) for row in matching_files])
        )
