"""Feeds (landing directories for batches of Parquet files) and the streaming jobs that consume them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerwatch.errors import InvalidInputError
from ledgerwatch.functions.times import MICROS_PER_DAY
from ledgerwatch.session import configured, create_empty_df
from ledgerwatch.sources.location import Location

# Duplicates are detected for this long after a row is first read.
DEDUPLICATION_WINDOW = 30 * MICROS_PER_DAY

# RocksDB keeps state on disk rather than on the heap, and changelog checkpointing saves only each batch's changes.
# A hot key's session windows are merged locally before the shuffle.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def deduplicate_within_partitions(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch by ``key``, so a heavily duplicated key does not skew the shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(
    stream: DataFrame, key: str, retention_micros: int | None = DEDUPLICATION_WINDOW
) -> DataFrame:
    """Drop rows whose ``key`` was seen within the last ``retention_micros``, or at any time if that is ``None``.

    The watermark uses the batch timestamp, which is stable across replays, rather than event time, so no row is dropped
    as late. A key is evicted from state once rows are read twice the retention period after it; a duplicate is then
    treated as new.
    """
    if retention_micros is None:
        return deduplicate_within_partitions(stream, key).dropDuplicates([key])
    if retention_micros < 1000:
        raise InvalidInputError(
            f"keys must be remembered for a millisecond at least, not {retention_micros} microseconds"
        )
    timestamped = deduplicate_within_partitions(stream, key).withColumn(
        "_read_at", current_timestamp()
    )
    watermarked = timestamped.withWatermark(
        "_read_at", f"{retention_micros} microseconds"
    )
    return watermarked.dropDuplicatesWithinWatermark([key]).drop("_read_at")


@dataclass(frozen=True)
class Feed:
    """A directory of numbered batches. Each is published atomically, so a micro-batch never reads a partial one."""

    folder: Location
    schema: str | StructType

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch idempotently: do nothing if ``batch_id`` already exists."""
        batch_dir = self.folder / f"{batch_id:010d}"
        if not batch_dir.exists():
            with batch_dir.publishing() as staging_dir:
                df.write.parquet(staging_dir.path)

    def backfill(
        self,
        df: DataFrame,
        position: Column,
        n_batches: int,
        between_batches: Callable[[], None],
    ) -> None:
        """Publish historical rows in batches, in ascending order of the integer column ``position``.

        An interrupted backfill can be rerun. A backfill of different data is rejected, because its batches would be
        skipped as already published.
        """
        checksum_expr = F.sum(xxhash64(*df.columns).cast("decimal(38)"))
        min_position, max_position, checksum = (
            value or 0
            for value in df.agg(F.min(position), F.max(position), checksum_expr).first()
        )
        manifest = f"rows with digest {checksum} in {n_batches} deliveries"
        if (self.folder / "_backfill").first_text(manifest) != manifest:
            raise InvalidInputError(
                f"{self.folder} holds another backfill; use a new output folder"
            )

        stride = (max_position - min_position) // n_batches + 1
        for batch_id, start in enumerate(range(min_position, max_position + 1, stride)):
            if batch_id:
                between_batches()
            self.deliver(
                df.filter(position.between(start, start + stride - 1)), batch_id
            )

    def stream(self, max_state_partitions: int | None = None) -> DataFrame:
        """Read the feed as a stream with the declared schema.

        Operator state uses the shuffle partition count, capped at ``max_state_partitions``. Spark cannot coalesce
        small state partitions, and commits all of them in every batch.
        """
        self.folder.make_folder()
        spark = self.folder.spark
        if max_state_partitions and max_state_partitions < int(
            spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark = spark.newSession()
            spark.conf.set("spark.sql.shuffle.partitions", max_state_partitions)
        return (
            spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self.folder.path)
        )


@dataclass(frozen=True)
class StreamJob:
    """A stream, its micro-batch handler, and a reader for its current result.

    ``announce_end`` signals end of input to a job that waits for later arrivals. ``follower`` is an optional downstream
    job that consumes this job's output.
    """

    stream: DataFrame
    checkpoint: Location
    process: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    announce_end: Callable[[], None] = lambda: None
    output_mode: str = "update"
    follower: StreamJob | None = None

    def _start_own(self, trigger: dict) -> StreamingQuery:
        # Adaptive query execution (AQE) is disabled in a stateful query's session. A union uses the session of its
        # left side, so this moves each batch to the caller's session, where AQE splits skewed joins.
        empty_df = create_empty_df(self.checkpoint.spark, self.stream.schema)
        writer = self.stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.process(empty_df.union(batch_df), batch_id)
        )
        writer = writer.outputMode(self.output_mode).option(
            "checkpointLocation", self.checkpoint.path
        )
        with configured(self.stream.sparkSession, _STREAM_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start or resume this job and its downstream job, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        return [
            self._start_own(trigger),
            *(self.follower.start(**trigger) if self.follower else ()),
        ]

    def catch_up(self) -> list[StreamingQuery]:
        """Process all available data, then stop. Return the finished queries so their progress can be inspected."""
        query = self._start_own({"availableNow": True})
        query.awaitTermination()
        return [query, *(self.follower.catch_up() if self.follower else ())]

    def close(self) -> None:
        """Process the remaining data, signal end of input, and flush anything still buffered."""
        self.catch_up()
        self.announce_end()
        self.catch_up()
