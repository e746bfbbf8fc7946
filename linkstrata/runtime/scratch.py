"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Lineage is cut by writing Parquet. Such a table survives the loss of any executor, can be pruned by
column, and has a true size, so Spark broadcasts it only when it really is small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkstrata.runtime.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="linkstrata-"))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, name: str, path: str | None = None
) -> str:
    """Return ``path`` if given, otherwise a unique output path that outlives the application."""
    return (
        path
        or f"{get_checkpoint_folder(spark)}/linkstrata-output/{name}-{uuid.uuid4().hex}"
    )


@cache
def _run_folder(spark: SparkSession, parent: str) -> str:
    scratch_dir = f"{parent}/linkstrata-scratch-{uuid.uuid4().hex}"
    location = Location(spark, scratch_dir)
    location.make_folder()
    location.remove_on_exit()
    return scratch_dir


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    return f"{_run_folder(spark, get_checkpoint_folder(spark))}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating lineage."""
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    return table


def materialize_measuring(rows: DataFrame, measure: Column) -> tuple[DataFrame, float]:
    """Materialize ``rows`` and compute one aggregate in the same pass (0 for empty input)."""
    observation = Observation()
    table = materialize(rows.observe(observation, measure.alias("measure")))
    return table, observation.get.get("measure") or 0


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `materialize`. Other DataFrames are ignored."""
    for table in tables:
        path = _materialized_paths.pop(table, None)
        if path is not None:
            Location(table.sparkSession, path).remove()


@contextmanager
def temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block."""
    table = materialize(rows)
    try:
        yield table
    finally:
        release_materialized(table)
