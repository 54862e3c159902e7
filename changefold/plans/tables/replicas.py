"""Replicas of source tables: an initial load from a dump, followed by incremental merges from the topic.

Each run merges the records added since the previous run. If a run is interrupted at any point, the last
complete version stays readable, and the next run with the same directories resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.model import CLIENTS, LEDGER
from changefold.operators.changes import SIGNED, as_initial_changes, change_rows
from changefold.operators.decoding import decode
from changefold.operators.offsets import exclude_records
from changefold.sources.batches import (
    INITIAL_LOAD_BATCH,
    MergeOnReadTable,
    open_multiset_table,
    open_keyed_table,
)
from changefold.sources.exports import read_export
from changefold.sources.progress import plan_pending_batches
from changefold.sources.tables import resolve_job_dirs
from changefold.sources.topics import read_topic
from changefold.streaming.deliveries import DeliveredOffsets


def client_replica_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Maintain a replica of the client table from the dump and the client topic.

    ``last_seq`` is the ``seq`` of the change that last wrote the row, or null if it is unchanged since the dump.
    """
    output_dir, state_dir = resolve_job_dirs(spark, output_dir, state_dir)
    replica = get_client_replica_table(spark, output_dir)
    stored_columns = [*CLIENTS.columns, "seq", "_weight"]
    if not replica.has(INITIAL_LOAD_BATCH):
        dump = as_initial_changes(
            read_export(spark, source_dir, "client_dump"), CLIENTS
        )
        replica.apply(INITIAL_LOAD_BATCH, dump.selectExpr(*stored_columns))
    records = read_topic(spark, source_dir, CLIENTS)
    for batch_id, batch_filter in plan_pending_batches(
        records, f"{state_dir}/progress", replica.last_batch(), batches
    ):
        replica.apply(
            batch_id,
            change_rows(
                decode(records.filter(batch_filter), CLIENTS), CLIENTS
            ).selectExpr(*stored_columns),
        )
    return (
        replica.read()
        .filter("_weight > 0")
        .selectExpr(*CLIENTS.columns, "seq AS last_seq")
    )


def payment_ledger_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Maintain a table of all payments from the dump and the payment topic, with each row's count in ``copies``.

    Redelivered records are deduplicated across all batches. A retraction that arrives before its
    matching addition is retained and cancels that addition when it arrives.
    """
    output_dir, state_dir = resolve_job_dirs(spark, output_dir, state_dir)
    ledger = get_payment_ledger_table(spark, output_dir)
    stored_columns = [*LEDGER.columns, "_weight"]
    if not ledger.has(INITIAL_LOAD_BATCH):
        dump = as_initial_changes(
            read_export(spark, source_dir, "payment_dump"), LEDGER
        )
        ledger.apply(INITIAL_LOAD_BATCH, dump.selectExpr(*stored_columns))
    records = read_topic(spark, source_dir, LEDGER)
    delivered_offsets = DeliveredOffsets(spark, state_dir)
    for batch_id, batch_filter in plan_pending_batches(
        records, f"{state_dir}/progress", ledger.last_batch(), batches
    ):
        changes = change_rows(
            decode(records.filter(batch_filter), LEDGER), LEDGER, SIGNED
        )
        with delivered_offsets.repeats(
            batch_id, records.filter(batch_filter)
        ) as redeliveries:
            ledger.apply(
                batch_id,
                exclude_records(changes, redeliveries).selectExpr(*stored_columns),
            )
    return ledger.read().filter("_weight > 0").withColumnRenamed("_weight", "copies")


def get_client_replica_table(spark: SparkSession, output_dir: str) -> MergeOnReadTable:
    """Return the table that ``client_replica_merge`` maintains in ``output_dir``."""
    return open_keyed_table(
        spark, f"{output_dir}/{CLIENTS.label}", CLIENTS.schema, CLIENTS.key
    )


def get_payment_ledger_table(spark: SparkSession, output_dir: str) -> MergeOnReadTable:
    """Return the table that ``payment_ledger_merge`` maintains in ``output_dir``."""
    return open_multiset_table(spark, f"{output_dir}/{LEDGER.label}", LEDGER.schema)
