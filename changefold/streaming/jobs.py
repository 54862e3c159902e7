"""Shared streaming job setup: directories, trigger settings and micro-batch execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changefold.concurrency import run_concurrently
from changefold.entity import Entity
from changefold.files import Location
from changefold.operators.changes import (
    Interpretation,
    interpret,
    skipped,
    filter_change_rows,
)
from changefold.operators.decoding import decode
from changefold.scratch import staged
from changefold.session import session_defaults
from changefold.sources.batches import BatchFolder, ResultTable
from changefold.sources.tables import resolve_job_dirs
from changefold.sources.topics import QUARANTINE_SCHEMA, union_per_topic, stream_topic
from changefold.streaming.ordering import ReorderBuffer
from changefold.streaming.pace import DRAIN, Pace

# Aggregation state grows with the number of keys, so it is stored off-heap and checkpointed incrementally.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_INTERVAL_SECONDS = 1

BatchHandler = Callable[[int, DataFrame], None]


class StreamJob:
    """A streaming query with its source, output and state directories.

    Restarting a job with the same directories resumes from its checkpoint without losing or duplicating rows:
    Spark replays the uncommitted micro-batch, and every write is keyed by batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None = None,
        state_dir: str | None = None,
        pace: Pace = DRAIN,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.output_dir, self.state_dir = resolve_job_dirs(spark, output_dir, state_dir)
        self.pace = pace

    def pin(self, name: str, value: str) -> None:
        """Persist a setting that the state depends on, raising ``ValueError`` if it differs from the stored value."""
        setting_file = Location(self.spark, f"{self.state_dir}/{name}")
        if not setting_file.exists():
            setting_file.write_text(value)
        elif (stored_value := setting_file.read_text()) != value:
            raise ValueError(
                f"{self.state_dir} holds the state of another {name}: {stored_value}"
            )

    def records(self, entity: Entity) -> DataFrame:
        """Return a stream of the raw records in the entity's topic."""
        return stream_topic(
            self.spark, self.source_dir, entity, **self.pace.source_options
        )

    def interpreted(
        self, interpretations: Mapping[Entity, Interpretation], *, strict: bool = False
    ) -> DataFrame:
        """Return a stream of change rows and skipped records, applying each topic's interpretation."""

        def interpret_topic(entity: Entity) -> DataFrame:
            return interpret(
                decode(self.records(entity), entity),
                entity,
                interpretations[entity],
                strict=strict,
            )

        return union_per_topic(self.spark, interpretations, interpret_topic)

    def output(
        self, label: str, schema: str, file_format: str = "parquet"
    ) -> BatchFolder:
        """Return the append-only output table for ``label``."""
        return BatchFolder(
            self.spark, f"{self.output_dir}/{label}", schema, file_format
        )

    def quarantining(self, handler: BatchHandler) -> BatchHandler:
        """Wrap ``handler`` so that it receives only change rows, and skipped records are written to ``quarantine``."""
        quarantine = self.output("quarantine", QUARANTINE_SCHEMA)

        def route_batch(batch_id: int, batch_df: DataFrame) -> None:
            run_concurrently(
                self.spark,
                lambda: handler(batch_id, filter_change_rows(batch_df)),
                lambda: quarantine.write(batch_id, skipped(batch_df)),
            )

        return route_batch

    def run_on_changes(
        self,
        interpreted_df: DataFrame,
        handler: BatchHandler,
        *,
        ordered: Sequence[Entity] = (),
    ) -> None:
        """Pass each micro-batch's change rows to ``handler`` and write its skipped records to ``quarantine``.

        List the stream's topics in ``ordered`` to preserve arrival order across micro-batches.
        """
        if ordered:
            self.run_in_order(interpreted_df, self.quarantining(handler), ordered)
        else:
            self.run(interpreted_df, self.quarantining(handler))

    def run(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        meanwhile: Callable[[], object] | None = None,
    ) -> None:
        """Call ``handler`` with each micro-batch's ID and rows, materialized so they can be read repeatedly.

        ``meanwhile`` is called every second while the query runs.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staged(batch_df, self.spark) as staged_df:
                handler(batch_id, staged_df)

        _await_termination(
            self._start(stream_df.writeStream.foreachBatch(process_batch)), meanwhile
        )

    def run_in_order(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        topics: Sequence[Entity],
        *,
        until: int | None = None,
    ) -> None:
        """Like ``run``, but preserve the arrival order of the stream's topics across micro-batches.

        Records with ``seq >= until`` are buffered unchanged for a later run.
        """
        buffer = ReorderBuffer(
            self.spark,
            self.source_dir,
            self.state_dir,
            topics,
            stream_df,
            self.pace,
            until,
        )

        def process_batch(batch_id: int, batch_df: DataFrame) -> None:
            handler(batch_id, buffer.release(batch_id, batch_df))

        if self.pace.every:
            self.run(buffer.stream, process_batch, meanwhile=buffer.wake_if_due)
            return
        self.run(buffer.stream, process_batch)
        for _ in range(self.pace.min_batches):
            if not buffer.wake_if_due():
                break
            self.run(buffer.stream, process_batch)

    def run_upserts(
        self,
        updates_df: DataFrame,
        table: ResultTable,
        *,
        stands: str,
        then: Callable[[int], None] | None = None,
    ) -> None:
        """Upsert a streaming aggregation's updates into ``table``, calling ``then`` after each batch."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # The state store commits a replayed batch only if its rows are consumed.
                batch_df.count()
            table.update(batch_id, batch_df, stands=stands)
            if then:
                then(batch_id)

        with session_defaults(self.spark, _STATE_STORE_DEFAULTS):
            query = self._start(
                updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
            )
        _await_termination(query)

    def run_to_files(
        self,
        stream_df: DataFrame,
        name: str,
        file_format: str,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Append a stream to the named output through Spark's exactly-once file sink, and return its path."""
        path = f"{self.output_dir}/{name}"
        _await_termination(
            self._start(
                stream_df.writeStream.format(file_format)
                .partitionBy(*partition_by)
                .option("path", path)
            )
        )
        return path

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def _await_termination(
    query: StreamingQuery, meanwhile: Callable[[], object] | None = None
) -> None:
    try:
        while meanwhile and not query.awaitTermination(_POLL_INTERVAL_SECONDS):
            meanwhile()
        query.awaitTermination()
    finally:
        query.stop()
