"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from changefold.files import Location

_staged_paths: list[str] = []


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _local_temp_dir()
    return (
        f"{root.rstrip('/')}/changefold/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the rows to a staging table and return a DataFrame that reads it.

    The table is kept until ``cleanup_staged_tables`` is called, because downstream results may still read it.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    _staged_paths.append(path)
    return _write(rows, path, rows.sparkSession)


class IterationCheckpointer:
    """Checkpoints an iterative computation, keeping only the latest checkpoint until ``cleanup_staged_tables``."""

    def __init__(self) -> None:
        self._newest: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next iteration, then delete the previous checkpoint, which the write may depend on."""
        previous_path, self._newest = self._newest, new_scratch_path(
            rows.sparkSession, "pass"
        )
        _staged_paths.append(self._newest)
        checkpoint_df = _write(rows, self._newest, rows.sparkSession)
        if previous_path is not None:
            _staged_paths.remove(previous_path)
            Location(rows.sparkSession, previous_path).remove_if_own()
        return checkpoint_df


def cleanup_staged_tables(spark: SparkSession) -> None:
    """Delete the staging tables created by this process. Call this once all results have been consumed."""
    while _staged_paths:
        Location(spark, _staged_paths.pop()).remove_if_own()


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Context manager version of ``stage`` that deletes the staging table on exit.

    ``reader`` is the session used to read the table back. It defaults to ``rows.sparkSession``.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    try:
        yield _write(rows, path, reader or rows.sparkSession)
    finally:
        Location(rows.sparkSession, path).remove_if_own()


@cache
def _local_temp_dir() -> str:
    return f"file://{tempfile.mkdtemp(prefix='changefold-')}"


def _write(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    Location(reader, path).claim()
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)
