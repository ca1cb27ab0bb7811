"""Append-only audit trail stored as JSON Lines and partitioned by date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from ledgerwatch.session import create_empty_df
from ledgerwatch.sources.formats import create_reader, create_writer
from ledgerwatch.sources.location import Location


@dataclass(frozen=True)
class AuditTrail:
    """Stores one record per ``tx_id``, partitioned by the date of ``ts``. Records are never updated or deleted."""

    folder: Location
    record_schema: str

    def read(self) -> DataFrame:
        """Read all records, including their ``tx_date`` and the ``run_name`` that wrote them."""
        spark = self.folder.spark
        schema = f"{self.record_schema}, run_name string, tx_date date, load string"
        if not self.folder.names():
            return create_empty_df(spark, schema).drop("load")
        return (
            create_reader(".jsonl", spark)
            .schema(schema)
            .load(self.folder.path)
            .drop("load")
        )

    def append(self, df: DataFrame, run_name: str) -> None:
        """Append records not already in the trail. Rows that share a ``tx_id`` must be exact duplicates.

        Each partition's new files are committed with a single rename, so an interrupted run leaves no partial records
        and a retry appends only the missing ones.
        """
        new_df = df.withColumn("tx_date", to_date("ts"))
        if self.folder.names():
            min_date, max_date = new_df.agg(F.min("tx_date"), F.max("tx_date")).first()
            existing_df = self.read().filter(col("tx_date").between(min_date, max_date))
            new_df = new_df.dropDuplicates(["tx_id"]).join(
                existing_df, "tx_id", "left_anti"
            )
        else:
            new_df = new_df.dropDuplicates(["tx_id"])

        staging_dir = self.folder.new_temporary_child("_draft")
        partitions_dir = staging_dir / "days"
        rebalanced_df = new_df.withColumn("run_name", lit(run_name)).hint(
            "rebalance", "tx_date"
        )
        create_writer(".jsonl", rebalanced_df).partitionBy("tx_date").save(
            partitions_dir.path
        )
        load_id = staging_dir.path.rpartition("-")[2]
        for partition in partitions_dir.names():
            (partitions_dir / partition).move_to(
                self.folder / partition / f"load={load_id}"
            )
