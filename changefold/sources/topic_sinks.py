"""Sinks for stored topics: copying records, publishing new events and appending batches."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from changefold.concurrency import run_concurrently
from changefold.entity import Entity
from changefold.files import Location
from changefold.functions.columns import listed
from changefold.operators.encoding import encode
from changefold.operators.offsets import with_offsets, with_partition
from changefold.operators.relational import aggregate, union_all
from changefold.scratch import staged
from changefold.sources.batches import BatchFolder
from changefold.sources.tables import read_table, table_path
from changefold.sources.topics import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    with_topic_column,
    read_topic,
)

DEFAULT_PARTITIONS = 6


def write_topic(records_df: DataFrame, base_dir: str, entity: Entity) -> DataFrame:
    """Write records as a new topic for the entity and return a DataFrame that reads it."""
    records_df.selectExpr(*RECORD_COLUMNS).write.parquet(
        table_path(base_dir, entity.table)
    )
    return read_topic(records_df.sparkSession, base_dir, entity)


class Publication:
    """A named set of messages, published idempotently to the stored topics in a directory.

    Each topic's messages are committed by a single rename, and topics are committed in ``seq`` order. Readers
    therefore never see messages out of order, and a retry writes only the missing topics. Concurrent
    publishers to the same directory are not supported.
    """

    def __init__(self, spark: SparkSession, base_dir: str, name: str) -> None:
        if not re.fullmatch(r"[A-Za-z0-9._-]+", name):
            raise ValueError(f"{name!r} is not a valid name for a publication")
        self._spark = spark
        self._folder = base_dir
        self._name = name

    def send(
        self,
        envelopes: Mapping[Entity, DataFrame],
        num_partitions: int = DEFAULT_PARTITIONS,
    ) -> None:
        """Append the envelopes topic by topic, sequenced after all existing records in the directory's topics.

        Columns other than ``before``, ``after`` and ``op`` define the message order within each key; the first
        must be numeric. Offsets continue from each partition's end offset.
        """
        spark = self._spark
        pending = [
            entity
            for entity in envelopes
            if not Location(spark, self._path(entity)).exists()
        ]
        temp_paths = [
            f"{table_path(self._folder, entity.table)}/_attempt-{uuid.uuid4().hex}"
            for entity in pending
        ]
        with ExitStack() as stack:

            def stage_messages(entity: Entity) -> tuple[DataFrame, int]:
                order_by = [
                    column
                    for column in envelopes[entity].columns
                    if column not in ("before", "after", "op")
                ]
                messages_df = with_partition(
                    encode(envelopes[entity], entity, keep=order_by), num_partitions
                )
                staged_df = stack.enter_context(
                    staged(messages_df.selectExpr("*", "hash(msg_value) AS _draw"))
                )
                return (
                    with_offsets(staged_df, [*order_by, "_draw", "msg_value"]),
                    staged_df.count(),
                )

            last_seq, *topic_batches = run_concurrently(
                spark,
                partial(self._last_seq, envelopes),
                *(partial(stage_messages, entity) for entity in pending),
            )
            first_seqs = accumulate(
                (count * num_partitions for _, count in topic_batches),
                initial=last_seq + 1,
            )
            write_tasks = [
                partial(self._write, entity, df, num_partitions, first_seq, path)
                for entity, (df, _), first_seq, path in zip(
                    pending, topic_batches, first_seqs, temp_paths, strict=False
                )
            ]
            run_concurrently(spark, *write_tasks)
        for entity, path in zip(pending, temp_paths, strict=True):
            Location(spark, path).rename(self._path(entity))

    def records(self, entity: Entity) -> DataFrame:
        """Read the records that this publication added to a topic."""
        return with_topic_column(
            self._spark.read.schema(RECORD_SCHEMA).parquet(self._path(entity)), entity
        )

    def _path(self, entity: Entity) -> str:
        return f"{table_path(self._folder, entity.table)}/publication-{self._name}"

    def _last_seq(self, entities: Iterable[Entity]) -> int:
        """Return the highest ``seq`` across the entities' topics and all other ``*_topic`` tables, or 0 if empty."""
        tables = {
            name.removesuffix(".parquet")
            for name in Location(self._spark, self._folder).names()
        }
        names = {name for name in tables if name.endswith("_topic")} | tables & {
            entity.table for entity in entities
        }
        topic_dfs = [
            read_table(self._spark, self._folder, name, "seq bigint") for name in names
        ]
        return (
            union_all(topic_dfs).selectExpr("coalesce(max(seq), 0)").first()[0]
            if topic_dfs
            else 0
        )

    def _write(
        self,
        entity: Entity,
        messages_df: DataFrame,
        num_partitions: int,
        first_seq: int,
        path: str,
    ) -> None:
        end_offsets = {}
        if Location(self._spark, table_path(self._folder, entity.table)).exists():
            existing_df = read_topic(self._spark, self._folder, entity).filter(
                f"partition_no BETWEEN 0 AND {num_partitions}"
            )
            end_offsets = dict(
                aggregate(
                    existing_df, ["partition_no"], "max(log_offset) + 1"
                ).collect()
            )
        end_offset_expr = f"array({listed(f'{end_offsets.get(i, 0)}L' for i in range(num_partitions))})[partition_no]"
        messages_df.selectExpr(
            f"{first_seq}L + log_offset * {num_partitions} + partition_no AS seq",
            "partition_no",
            f"{end_offset_expr} + log_offset AS log_offset",
            "current_timestamp() AS logged_at",
            "msg_key",
            "msg_value",
        ).write.parquet(path)


class TopicBatchSink:
    """A sink for restartable jobs that appends each batch to stored topics exactly once."""

    def __init__(
        self, spark: SparkSession, base_dir: str, entities: Iterable[Entity]
    ) -> None:
        self.spark = spark
        self._topics = {
            entity: BatchFolder(
                spark, table_path(base_dir, entity.table), RECORD_SCHEMA
            )
            for entity in entities
        }
        # Create the directories up front so that readers can start before the first batch is written.
        for topic in self._topics.values():
            Location(spark, topic.path).make_folder()

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Append each record to the topic named in its ``topic`` column."""

        def append_to_topic(entity: Entity) -> None:
            self._topics[entity].write(
                batch_id,
                df.filter(f"topic = '{entity.topic}'").selectExpr(*RECORD_COLUMNS),
            )

        run_concurrently(
            self.spark, *(partial(append_to_topic, entity) for entity in self._topics)
        )

    def read(self) -> DataFrame:
        """Read all records written so far."""
        return union_all(
            with_topic_column(topic.read(), entity)
            for entity, topic in self._topics.items()
        )
