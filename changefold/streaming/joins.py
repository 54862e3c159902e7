"""Incrementally maintained joins over changing tables.

Spark's stream-stream join pairs every version of a key with every other and cannot emit retractions. These
joins run the batch operators on each micro-batch instead, starting from the stored slots of the keys
in that batch. This keeps the work in the JVM and splits hot keys the same way as a backfill.

A stream emits exactly the same rows as a batch replay, regardless of micro-batch boundaries. A late change,
stored after newer ones were processed, is applied on arrival, and the final table is still the same.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changefold.concurrency import run_concurrently
from changefold.entity import KeyJoin
from changefold.functions.columns import listed
from changefold.operators.changes import AFTER_FIRST, Interpretation, filter_change_rows
from changefold.operators.key_joins import (
    ARRIVAL_ORDER,
    select_join_inputs,
    joined_row,
    last_seq,
    latest_slots,
    replay,
    slots_schema,
    to_slots,
)
from changefold.operators.running import KEY_SIZE
from changefold.scratch import staged
from changefold.sources.batches import BatchFolder, MergeOnReadTable
from changefold.streaming.jobs import BatchHandler, StreamJob

Emitter = Callable[[DataFrame], DataFrame]


def changelog_schema(join: KeyJoin) -> str:
    """Return the schema of a join's upsert changelog."""
    return f"seq bigint, topic string, row_kind string, {join.schema}"


def open_join_state(
    spark: SparkSession, state_dir: str, join: KeyJoin, counters: Sequence[str] = ()
) -> MergeOnReadTable:
    """Open a streaming join's state table: one row per key ever seen, with each input table's latest slot.

    The ``counters`` columns are summed per key alongside the slots. They are null in rows written without them.
    """
    schema = listed([slots_schema(join), *(f"{column} bigint" for column in counters)])
    merge = partial(latest_slots, join=join, counters=counters)
    return MergeOnReadTable(spark, f"{state_dir}/slots", schema, merge, join.key)


def to_full_slots(changes_df: DataFrame, join: KeyJoin) -> DataFrame:
    """Convert change rows to slots that contain all of their table's value columns, matching the state schema."""
    value_columns = dict.fromkeys(
        column for entity in join.entities for column in entity.values
    )
    return to_slots(
        changes_df.selectExpr(*ARRIVAL_ORDER, *join.key, *value_columns), join
    )


def stream_key_join_updates(
    job: StreamJob, join: KeyJoin, reading: Interpretation = AFTER_FIRST
) -> DataFrame:
    """Return an update-mode stream with the joined row for each key affected by a micro-batch.

    The values are null while the key has no joined row, and ``version_seq`` is its highest ``seq``. When
    intermediate changes within a batch are not needed, this streaming aggregation is the cheaper way to maintain a join.
    """
    changes_df = filter_change_rows(
        job.interpreted(dict.fromkeys(join.entities, reading))
    )
    return (
        latest_slots(to_slots(select_join_inputs(changes_df, join), join), join)
        .selectExpr(
            *join.key, f"{joined_row(join)} AS _row", f"{last_seq(join)} AS version_seq"
        )
        .selectExpr(
            *join.key, *(f"_row.{column}" for column in join.columns), "version_seq"
        )
    )


def run_key_join(
    job: StreamJob,
    join: KeyJoin,
    reading: Interpretation,
    outputs: Mapping[BatchFolder, Emitter],
    *,
    strict: bool = False,
) -> None:
    """Maintain a key join, applying each output's emitter to the ``replay`` rows and appending the result."""
    interpreted_df = job.interpreted(
        dict.fromkeys(join.entities, reading), strict=strict
    )
    job.run_on_changes(
        interpreted_df, make_key_join_handler(job, join, outputs), ordered=join.entities
    )


def make_key_join_handler(
    job: StreamJob, join: KeyJoin, outputs: Mapping[BatchFolder, Emitter]
) -> BatchHandler:
    """Build the handler that ``run_key_join`` calls for each micro-batch of change rows.

    The batch is written to the state table first. The resulting delta, one row per key, identifies affected and hot keys.
    """
    state_table = open_join_state(job.spark, job.state_dir, join, counters=[KEY_SIZE])

    def write_outputs(batch_id: int, slots_df: DataFrame) -> None:
        key_counts_df = state_table.changes_of(batch_id).select(*join.key, KEY_SIZE)
        with ExitStack() as stack:
            initial_state_df = None
            if not state_table.is_empty(batch_id - 1):
                affected_keys_df = key_counts_df.select(*join.key)
                initial_state_df = stack.enter_context(
                    staged(
                        state_table.read(batch_id - 1, matching=affected_keys_df).drop(
                            KEY_SIZE
                        )
                    )
                )
            replayed_df = replay(slots_df, join, initial_state_df, key_counts_df)
            if len(outputs) > 1:
                # Staging the wide rows as files bounds the split size and allows column pruning for each output.
                replayed_df = stack.enter_context(staged(replayed_df))
            run_concurrently(
                job.spark,
                *(
                    partial(output.write, batch_id, emitter(replayed_df))
                    for output, emitter in outputs.items()
                ),
            )

    def process_batch(batch_id: int, changes_df: DataFrame) -> None:
        slots_df = to_full_slots(changes_df, join)
        state_table.apply(batch_id, slots_df.selectExpr("*", f"1L AS {KEY_SIZE}"))
        write_outputs(batch_id, slots_df)

    return process_batch
