"""Payment-level tables registered in the Spark catalog for SQL users.

All tables are bucketed and sorted identically by ``tx_id``, so joins and aggregations on that key avoid a shuffle.
They are external tables: replacing one points its catalog entry at a new location and leaves the old files in place.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from ledgerwatch.errors import InvalidInputError, MissingInputError
from ledgerwatch.session import run_concurrently, get_task_count
from ledgerwatch.sources.outputs import Outputs

_MANIFEST = "tables.json"

# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class NamedTables:
    """Catalog tables stored in ``out`` whose names start with ``prefix``, which may include a database name."""

    out: Outputs
    prefix: str

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the session catalog."""
        return self.out.spark.catalog.tableExists(self.prefix + name)

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        if not self.exists(name):
            raise MissingInputError(
                f"there is no table {self.prefix}{name}; publish or attach the tables first"
            )
        return self.out.spark.table(self.prefix + name)

    def publish(
        self, tables: Mapping[str, DataFrame | None], n_buckets: int | None = None
    ) -> None:
        """Replace tables and drop those mapped to None. Their catalog entries change only after all writes complete."""
        for name in tables:
            self._refuse_if_foreign(name)
        n_buckets = n_buckets or min(get_task_count(self.out.spark), _MAX_BUCKETS)
        entries = run_concurrently(
            self.out.spark,
            *[partial(self._write, *table, n_buckets) for table in tables.items()],
        )
        self.out.write_text(
            _MANIFEST, json.dumps(dict(zip(tables, entries, strict=True)), indent=2)
        )
        self.attach()

    def attach(self) -> None:
        """Register the tables in the latest manifest. Required in each new session if there is no metastore."""
        for name, table in json.loads(self.out.require(_MANIFEST).read_text()).items():
            self._refuse_if_foreign(name)
            self._withdraw(self.prefix + name)
            if table is not None:
                self.out.spark.sql(
                    f"""CREATE TABLE IDENTIFIER(:name) ({table["columns"]}) USING parquet
                        CLUSTERED BY (tx_id) SORTED BY (tx_id) INTO {table["n_buckets"]} BUCKETS LOCATION :path""",
                    {
                        "name": self.prefix + name,
                        "path": (self.out.folder / table["folder"]).uri,
                    },
                )

    def _refuse_if_foreign(self, name: str) -> None:
        """Raise if the table exists and is not external, since dropping a managed table would delete its files."""
        if (
            self.exists(name)
            and self.out.spark.catalog.getTable(self.prefix + name).tableType
            != "EXTERNAL"
        ):
            raise InvalidInputError(
                f"{self.prefix}{name} exists and was not published here; choose another prefix"
            )

    def _withdraw(self, full_name: str) -> None:
        self.out.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": full_name}
        )

    def _write(self, name: str, df: DataFrame | None, n_buckets: int) -> dict | None:
        """Write one file per bucket through a staging table, since Spark supports bucketed writes only for tables."""
        if df is None:
            return None
        staging_name = f"{name}_{uuid4().hex}"
        writer = (
            df.repartition(n_buckets, "tx_id")
            .write.bucketBy(n_buckets, "tx_id")
            .sortBy("tx_id")
        )
        writer.saveAsTable(
            self.prefix + staging_name,
            "parquet",
            path=(self.out.folder / staging_name).uri,
        )
        self._withdraw(self.prefix + staging_name)
        return {
            "folder": staging_name,
            "columns": df.schema.toNullable().toDDL(),
            "n_buckets": n_buckets,
        }
