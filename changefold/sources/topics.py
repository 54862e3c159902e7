"""Stored topics: one Parquet table of raw records per entity, read in batch or as a stream.

``seq`` is a record's arrival sequence number and is unique within its topic. Across topics, records are
ordered by ``seq`` and then by topic name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changefold.concurrency import run_concurrently
from changefold.entity import Entity
from changefold.files import Location
from changefold.operators.relational import aggregate, union_all
from changefold.sources.tables import read_table, table_path

RECORD_SCHEMA = "seq bigint, partition_no int, log_offset bigint, logged_at timestamp_ltz, msg_key string, msg_value binary"
RECORD_COLUMNS = (
    "seq",
    "partition_no",
    "log_offset",
    "logged_at",
    "msg_key",
    "msg_value",
)
QUARANTINE_SCHEMA = f"topic string, {RECORD_SCHEMA}, reason string"


def read_topic(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """Read all records of an entity's topic, with the topic name in a ``topic`` column."""
    return with_topic_column(
        read_table(spark, base_dir, entity.table, RECORD_SCHEMA), entity
    )


def read_topics(
    spark: SparkSession, base_dir: str, entities: Iterable[Entity]
) -> DataFrame:
    """Read and union the records of several topics."""
    return union_all(read_topic(spark, base_dir, entity) for entity in entities)


def read_min_seq_per_file(
    spark: SparkSession, base_dir: str, entities: Iterable[Entity], predicate: str
) -> DataFrame:
    """For each topic file, return the ``topic`` and the minimum ``seq`` of the rows that satisfy ``predicate``."""
    return union_all(
        aggregate(
            read_topic(spark, base_dir, entity).filter(predicate),
            ["topic", "_metadata.file_path"],
            "min(seq) AS seq",
        )
        for entity in entities
    ).select("topic", "seq")


def union_per_topic(
    spark: SparkSession, entities: Iterable[Entity], func: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Call ``func`` for each entity and union the results. File listing, planning and writes run concurrently."""
    return union_all(
        run_concurrently(spark, *(partial(func, entity) for entity in entities))
    )


def stream_topic(
    spark: SparkSession, base_dir: str, entity: Entity, **options: str
) -> DataFrame:
    """Stream a topic from its earliest record. ``options`` are passed to Spark's file source."""
    reader = spark.readStream.schema(RECORD_SCHEMA).options(
        recursiveFileLookup="true", **options
    )
    return with_topic_column(
        reader.parquet(stream_path(spark, base_dir, entity)), entity
    )


def stream_path(spark: SparkSession, base_dir: str, entity: Entity) -> str:
    """Return the topic's path for the streaming file source, which accepts a single file only as a glob pattern."""
    base_dir = Location(spark, base_dir).absolute()
    path = table_path(base_dir, entity.table)
    return (
        table_path(base_dir, f"{{{entity.table}}}")
        if Location(spark, path).is_file()
        else path
    )


def with_topic_column(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Add the ``topic`` column that operators expect."""
    return records_df.selectExpr(f"'{entity.topic}' AS topic", "*")
