"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import re
import tempfile
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerwatch.errors import MissingInputError
from ledgerwatch.sources.location import Location

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise MissingInputError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwatch-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


@cache
def _get_app_scratch_dir(shared: Location) -> Location:
    return shared.new_temporary_child("ledgerwatch-scratch")


def new_scratch_path(spark: SparkSession) -> Location:
    """Return an unused path whose contents are retained until the application exits."""
    return _get_app_scratch_dir(get_checkpoint_dir(spark)).unused_child("table")


def store(rows: DataFrame, location: Location) -> DataFrame:
    """Write ``rows`` to a new directory as Parquet and read them back."""
    rows.write.parquet(location.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(location.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by the stored result.

    This truncates lineage like ``checkpoint``, and also gives later steps column pruning and accurate size statistics
    for join planning.
    """
    location = new_scratch_path(rows.sparkSession)
    materialized = store(rows, location)
    _MATERIALIZED_PATHS[materialized] = location
    return materialized


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized, observation.get


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. The tables must not be read afterwards."""
    for table in tables:
        _MATERIALIZED_PATHS.pop(table).remove_own()
