"""Named job outputs, staged and replaced in full so that readers never see partial writes."""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwatch.errors import MissingInputError
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.formats import (
    has_multiline_fields,
    create_reader,
    create_writer,
)
from ledgerwatch.sources.location import Location
from ledgerwatch.sources.scratch import materialize, get_checkpoint_dir

log = logging.getLogger(__name__)

# Outputs that one job writes and another reads.
SCREENING_AUDIT = "screening_audit.jsonl"
SCREENING_SUMMARY = "screening_summary.csv"
RULE_AUDIT = "rule_audit.jsonl"
CANDIDATES = "candidates.csv"
LATE_PAYMENTS = "late_payments.parquet"
CORRECTIONS = "corrections.jsonl"
MODEL = "model"
EXAMPLES = "examples.parquet"
PREDICTIONS = "predictions.csv"
ENSEMBLE_SCORES = "ensemble_scores.csv"
COMBINED_RISK = "combined_risk.csv"
EXPLANATIONS = "explanations.csv"


class Outputs:
    """An output folder. Without a path, a new folder is taken inside ``spark.checkpoint.dir``.

    An output that is replaced is kept under ``_superseded``: past reports are records, and how long to keep them is
    the operator's decision.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = (
            Location(spark, str(path))
            if path
            else get_checkpoint_dir(spark).unused_child("ledgerwatch-output")
        )

    def has(self, name: str) -> bool:
        """Return whether the output has been fully written."""
        return (self.folder / name).exists()

    def require(self, name: str) -> Location:
        """Return the output's location, or raise ``MissingInputError`` if it does not exist."""
        if not self.has(name):
            raise MissingInputError(
                f"{name} not found in {self.folder}; run the job that writes it first"
            )
        return self.folder / name

    @contextmanager
    def replacing(self, name: str) -> Iterator[Location]:
        """Yield a staging location that replaces the output on success."""
        target = self.folder / name
        with target.publishing() as staging_location:
            yield staging_location
            if target.exists():
                target.move_to((self.folder / "_superseded").unused_child(name))
        log.info("wrote %s", target)

    def write(self, name: str, df: DataFrame) -> None:
        """Write ``df``, inferring the format from the extension of ``name``."""
        with self.replacing(name) as staging_dir:
            create_writer(name, df).save(staging_dir.path)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a materialized copy that can be reused without recomputing it or parsing text."""
        if name.endswith(".parquet"):
            self.write(name, df)
            return self.read(name, df.schema)
        df = materialize(df)
        self.write(name, df)
        return df

    def write_all(self, outputs: Mapping[str, DataFrame]) -> None:
        """Write independent outputs concurrently."""
        run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in outputs.items()]
        )

    def write_text(self, name: str, text: str) -> None:
        """Write a short text report."""
        with self.replacing(name) as staging_file:
            staging_file.write_text(text)

    def write_counts(self, name: str, counts: Mapping[str, int]) -> None:
        """Log a run's counts and write them to a JSON file."""
        log.info("%s: %s", name, counts)
        self.write_text(name, json.dumps(counts, indent=2))

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """Read an output with an explicit schema."""
        path = self.require(name).path
        reader = create_reader(
            name, self.spark, multi_line=has_multiline_fields(name, self.spark, path)
        )
        return reader.schema(schema).load(path)

    def first_available(self, names: Sequence[str]) -> str:
        """Return the first name in ``names`` whose output exists."""
        available_name = next((name for name in names if self.has(name)), None)
        if available_name is None:
            raise MissingInputError(
                f"none of {', '.join(names)} found in {self.folder}"
            )
        return available_name

    def read_as_text(self, name: str) -> DataFrame:
        """Read a CSV output with an unknown schema as string columns, using the trimmed header names."""
        path = self.require(name).path
        df = create_reader(
            name, self.spark, True, has_multiline_fields(name, self.spark, path)
        ).load(path)
        return df.toDF(*[column.strip() for column in df.columns])
