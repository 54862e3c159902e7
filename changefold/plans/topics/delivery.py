"""Exactly-once delivery: archiving, deduplicating redeliveries and resuming from committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import Entity
from changefold.functions.columns import LOG_DATE
from changefold.model import ENTITIES
from changefold.operators.decoding import decode
from changefold.operators.offsets import (
    PARTITION,
    POSITION,
    committed_positions,
    find_redeliveries,
    unread_records,
    exclude_records,
)
from changefold.operators.relational import aggregate, union_all
from changefold.operators.snapshots import latest
from changefold.scratch import staged
from changefold.sources.batches import BatchFolder
from changefold.sources.exports import COMMIT_SCHEMA, read_commits
from changefold.sources.tables import resolve_job_dirs
from changefold.sources.topic_sinks import TopicBatchSink
from changefold.sources.topics import RECORD_SCHEMA, union_per_topic, read_topics
from changefold.streaming import DRAIN, Pace, StreamJob
from changefold.streaming.deliveries import DeliveredOffsets

_TOPIC_GROUP_EXPR = "concat(topic, '-group')"


def archive_topics_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Write each raw record exactly once to ``archive``, partitioned by topic and UTC date, and return a summary.

    Spark's file sink tracks committed files in its metadata log, so readers never see a duplicate batch. Each batch
    is rebalanced first, so a date's late records go to one file while a high-volume date is split across several.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    partition_columns = ("topic", "log_date")
    records = union_all(map(job.records, ENTITIES)).selectExpr("*", LOG_DATE)
    path = job.run_to_files(
        records.hint("rebalance", *partition_columns),
        "archive",
        "parquet",
        partition_columns,
    )
    return aggregate(
        spark.read.schema(records.schema).parquet(path),
        partition_columns,
        "count(*) AS records",
        "count_if(msg_value IS NULL) AS tombstones",
        "coalesce(sum(octet_length(msg_value)), 0) AS value_bytes",
        "min(seq) AS first_seq",
        "max(seq) AS last_seq",
    )


def drop_redeliveries_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Deduplicate by topic, partition and offset, keeping the first delivery however late a duplicate arrives.

    The remaining records are written unchanged as topics, so ``output_dir`` can be any other job's ``source_dir``.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    delivered_offsets = DeliveredOffsets(spark, job.state_dir)
    sink = TopicBatchSink(spark, job.output_dir, ENTITIES)

    def process_batch(batch_id: int, records: DataFrame) -> None:
        with delivered_offsets.repeats(batch_id, records) as redeliveries:
            sink.write(batch_id, exclude_records(records, redeliveries))

    job.run_in_order(union_all(map(job.records, ENTITIES)), process_batch, ENTITIES)
    return sink.read().selectExpr(*POSITION, "seq", "msg_key")


def resume_from_commits(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Copy the records that each topic's stopped consumer group has not read, then save the new offsets.

    Each run appends one batch to ``unread`` and returns it. The new offsets are derived from the written
    records, so if a run fails between the two writes, the next one completes it without duplicates.
    """
    output_dir, state_dir = resolve_job_dirs(spark, output_dir, state_dir)
    unread_table = BatchFolder(
        spark, f"{output_dir}/unread", f"topic string, {RECORD_SCHEMA}"
    )
    offsets_table = BatchFolder(spark, f"{state_dir}/positions", COMMIT_SCHEMA)
    batch_id = len(offsets_table.batches())

    group_offsets = committed_positions(
        read_commits(spark, source_dir).filter(f"group_name = {_TOPIC_GROUP_EXPR}")
    )
    all_offsets = group_offsets.selectExpr("*", "false AS own").unionByName(
        offsets_table.read().selectExpr("*", "true AS own")
    )
    start_offsets = latest(all_offsets, PARTITION, ["own", "next_offset"])
    records = unread_records(read_topics(spark, source_dir, ENTITIES), start_offsets)
    with staged(find_redeliveries(records)) as redeliveries:
        unread_table.write(batch_id, exclude_records(records, redeliveries))

    written_records = unread_table.read(batch_id)
    end_offsets = aggregate(
        written_records, PARTITION, "max(log_offset) + 1 AS next_offset"
    )
    offsets_table.write(
        batch_id,
        end_offsets.selectExpr(
            f"{_TOPIC_GROUP_EXPR} AS group_name",
            "*",
            "current_timestamp() AS committed_at",
        ),
    )

    def decode_ops(entity: Entity) -> DataFrame:
        return decode(
            written_records.filter(f"topic = '{entity.topic}'"), entity
        ).selectExpr(*POSITION, "seq", "op")

    return union_per_topic(spark, ENTITIES, decode_ops)
