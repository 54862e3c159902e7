"""Ingestion of broker topics into stored topics, which any job can read and replay."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from changefold.entity import Entity
from changefold.operators.offsets import assign_arrival_seq, with_send_order
from changefold.operators.relational import union_all
from changefold.scratch import staged
from changefold.sources.batches import BatchFolder
from changefold.sources.broker import Broker, from_broker_schema
from changefold.sources.topic_sinks import TopicBatchSink
from changefold.streaming.jobs import StreamJob


def ingest_topics(
    job: StreamJob,
    broker: Broker,
    entities: Sequence[Entity],
    then: Callable[[], object],
) -> None:
    """Append the broker's records, exactly once, to the stored topics in the job's output directory.

    Each record is assigned a ``seq``, continuing from the previous batch. ``then`` is called after each
    batch has been written to all topics.
    """
    topic_sink = TopicBatchSink(job.spark, job.output_dir, entities)
    totals_table = BatchFolder(job.spark, f"{job.state_dir}/totals", "landed bigint")

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        ingested_count = (
            totals_table.read(batch_id - 1).first().landed if batch_id else 0
        )
        with staged(with_send_order(batch_df)) as ordered_df, staged(
            assign_arrival_seq(ordered_df, ingested_count)
        ) as sequenced_df:
            topic_sink.write(batch_id, sequenced_df)
        totals_table.write(
            batch_id, batch_df.selectExpr(f"{ingested_count}L + count(*) AS landed")
        )
        totals_table.discard_own([batch_id - 2])
        then()

    job.run(
        from_broker_schema(
            union_all(broker.stream(job.spark, entity) for entity in entities)
        ),
        process_batch,
    )
