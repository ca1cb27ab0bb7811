"""Input tables, each stored as a ``<name>.parquet`` file or directory under one data directory."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerwatch import schemas
from ledgerwatch.errors import MissingInputError
from ledgerwatch.functions.columns import nan_as_null, require_columns
from ledgerwatch.sources.location import Location


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a hash of the paths, sizes and modification times of all files under ``paths``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )


@dataclass(frozen=True)
class Tables:
    """Reads the tables in a data directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def _location(self, name: str) -> Location:
        return Location(self.spark, str(self.folder)) / f"{name}.parquet"

    def _existing_path(self, name: str) -> str:
        location = self._location(name)
        if not location.exists():
            raise MissingInputError(f"table {name} not found at {location}")
        return location.path

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._location(name).exists()

    def version(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any of these tables changes."""
        return fingerprint_files(self.spark, *map(self._existing_path, names))

    def validate(self, name: str) -> None:
        """Raise unless the stored table has every declared column with the declared type."""
        require_columns(
            self.spark.read.parquet(self._existing_path(name)),
            schemas.TABLES[name],
            f"table {name}",
        )

    def read(
        self, name: str, *columns: str, where: str | Column | None = None
    ) -> DataFrame:
        """Read a table, keeping duplicates and replacing NaN amounts with null.

        ``where`` is applied to the raw values, so the whole predicate can be pushed down to the scan.
        """
        df = self.spark.read.schema(schemas.TABLES[name]).parquet(
            self._existing_path(name)
        )
        if where is not None:
            df = df.filter(where)
        return df.select(
            *[nan_as_null(c) if c == "amount" else c for c in columns or df.columns]
        )

    def distinct(self, name: str, *columns: str, where: str | None = None) -> DataFrame:
        """Return distinct rows of the record key and ``columns``. Duplicates are merged map-side before the shuffle."""
        return self.read(
            name, *schemas.RECORD_KEYS[name], *columns, where=where
        ).distinct()

    def by_payment(
        self, name: str, *columns: str, where: str | Column | None = None
    ) -> DataFrame:
        """Deduplicate by ``tx_id``. The result stays partitioned by it, so joining on it needs no extra shuffle."""
        return self.read(name, "tx_id", *columns, where=where).dropDuplicates(["tx_id"])

    def payers(self, *columns: str) -> DataFrame:
        """Read payer profile columns, with the join key renamed to ``payer_id`` to match the payments."""
        return self.read("payer_profiles", "customer_id", *columns).withColumnRenamed(
            "customer_id", "payer_id"
        )
