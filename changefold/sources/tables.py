"""Reading and writing plain Parquet tables. Writers never overwrite existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changefold.files import Location
from changefold.scratch import new_scratch_path

# Increment when the state format changes, so that incompatible state is rejected instead of misread.
_STATE_LAYOUT_VERSION = 2


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a directory."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: str) -> DataFrame:
    """Read the named table with an explicit schema, which avoids a schema inference job."""
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(table_path(base_dir, name))
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in the shared scratch directory."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, "output")


def resolve_job_dirs(
    spark: SparkSession, output_dir: str | None, state_dir: str | None
) -> tuple[str, str]:
    """Return the output and state directories of a restartable job. State defaults to ``<output>/_state``.

    A job without saved state restarts its batch IDs, so it rejects a non-empty output directory.
    """
    if state_dir and not output_dir:
        raise ValueError(
            "a saved-state folder needs the output folder that it belongs to"
        )
    output_path = resolve_output_dir(spark, output_dir)
    state_path = state_dir.rstrip("/") if state_dir else f"{output_path}/_state"
    layout_marker = Location(spark, f"{state_path}/layout-{_STATE_LAYOUT_VERSION}")
    if not layout_marker.exists():
        if Location(spark, output_path).names():
            raise FileExistsError(
                f"{output_path} is not empty, but {state_path} holds no state to continue from"
            )
        layout_marker.make_folder()
    return output_path, state_path


def write_table(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and return a DataFrame that reads it.

    Rows are rebalanced before a partitioned write, so small partitions get one file and large ones several.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")
