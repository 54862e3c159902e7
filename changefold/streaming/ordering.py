"""Restoring arrival order across micro-batches.

One topic can run ahead of another because files are read a few at a time or arrive at slightly different times, and
files within a topic can also be out of order. The output of jobs that emit a row per event would then depend on
micro-batch boundaries. To prevent this, a record is buffered while an unread stored file may contain an earlier
record, and for a limited time while another topic has not reached its ``seq``.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import Entity
from changefold.files import Location
from changefold.functions.columns import listed, quoted
from changefold.operators.relational import aggregate
from changefold.scratch import staged
from changefold.sources.batches import BatchFolder
from changefold.sources.tables import empty_table
from changefold.sources.topics import read_min_seq_per_file
from changefold.streaming.pace import DRAIN, Pace

# Maximum number of already-read files to exclude by name per topic. Any others are identified by their records.
_MOST_NAMED_FILES = 10_000


class _BufferedBatch(NamedTuple):
    """A batch with unreleased records: its ID, maximum ``seq`` and arrival time."""

    batch: int
    highest: int
    since: float


class _ReleaseState(NamedTuple):
    """State after a batch: each received record is either released (``seq <= mark``) or buffered in a ``held`` batch."""

    mark: int
    held: Sequence[_BufferedBatch]


_INITIAL_RELEASE_STATE = _ReleaseState(mark=-(1 << 63) - 1, held=())


class ReorderBuffer:
    """Buffers a stream's records, which must have ``topic`` and ``seq``, and releases them in ascending ``seq`` ranges.

    Each batch's ``seq`` watermark is based on the topics' current contents, regardless of trigger settings, and is
    persisted before any record is released. Run the query on ``stream``: it also reads a directory of empty files,
    which ``wake_if_due`` uses to trigger a micro-batch when no new records arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        state_dir: str,
        topics: Sequence[Entity],
        records: DataFrame,
        pace: Pace,
        until: int | None = None,
    ) -> None:
        records = records.selectExpr("*", "input_file_name() AS _file")
        schema = records.schema.toNullable().toDDL()
        self._spark = spark
        self._source_dir = source_dir
        self._topics = topics
        self._patience = pace.patience
        self._steps_left = pace.min_batches
        self._until = until
        self._decisions = Location(spark, f"{state_dir}/marks")
        self._held = BatchFolder(spark, f"{state_dir}/held", schema)
        self._alarms = BatchFolder(spark, f"{state_dir}/alarms", schema)
        self._last_batch = max(map(int, self._decisions.names()), default=-1)
        Location(spark, self._alarms.path).make_folder()
        trigger_reader = spark.readStream.schema(schema).options(
            recursiveFileLookup="true", **DRAIN.source_options
        )
        self.stream = records.union(trigger_reader.parquet(self._alarms.path))

    def release(self, batch: int, records: DataFrame) -> DataFrame:
        """Return the new and buffered records at or below the watermark. A replayed batch returns the same records."""
        previous_state = self._decision(batch - 1) or _INITIAL_RELEASE_STATE
        self._forget(batch - 2, still_held=previous_state.held)
        unreleased_predicate = f"seq > {previous_state.mark}"
        pending_df = records
        if previous_state.held:
            pending_df = records.union(
                self._held.read(
                    *(buffered.batch for buffered in previous_state.held)
                ).filter(unreleased_predicate)
            )

        if (state := self._decision(batch)) is None:
            state = self._decide(
                batch, pending_df, previous_state, unreleased_predicate
            )
            (self._decisions / str(batch)).write_text(json.dumps(state))
            (self._decisions / str(batch)).claim()
        self._last_batch = batch
        if any(buffered.batch == batch for buffered in state.held):
            self._held.write(batch, records.filter(f"seq > {state.mark}"))
        return pending_df.filter(f"seq <= {state.mark}").drop("_file")

    def wake_if_due(self) -> bool:
        """Request another micro-batch if buffered records have timed out, and return whether one was requested."""
        batch = self._last_batch
        watermark, buffered_batches = self._decision(batch) or _INITIAL_RELEASE_STATE
        if (
            not self._overdue(buffered_batches)
            or self._until is not None
            and watermark >= self._until - 1
        ):
            return False
        self._alarms.write(batch, empty_table(self._spark, self._alarms.schema))
        return True

    def _decide(
        self,
        batch: int,
        pending_df: DataFrame,
        before: _ReleaseState,
        unreleased_predicate: str,
    ) -> _ReleaseState:
        topic_stats = aggregate(
            pending_df.filter(unreleased_predicate),
            ["topic"],
            "min(seq) AS lowest",
            "max(seq) AS highest",
            f"slice(collect_set(_file), 1, {_MOST_NAMED_FILES}) AS files",
        ).collect()
        if not topic_stats:
            return before
        min_seq = min(stats.lowest for stats in topic_stats)
        max_seq = max(stats.highest for stats in topic_stats)
        read_files = [file for stats in topic_stats for file in stats.files]
        min_unread_seq = self._first_unread(
            pending_df, f"{unreleased_predicate} AND seq <= {max_seq}", read_files
        )
        buffered_batches = [*before.held, _BufferedBatch(batch, max_seq, time.time())]

        min_topic_watermark = (
            min(stats.highest for stats in topic_stats)
            if len(topic_stats) == len(self._topics)
            else before.mark
        )
        upper_bounds = [
            max(
                [
                    min_topic_watermark,
                    *(buffered.highest for buffered in self._overdue(buffered_batches)),
                ]
            ),
            min_seq + (max_seq - min_seq) // self._steps_left,
            *(
                stop_seq - 1
                for stop_seq in (min_unread_seq, self._until)
                if stop_seq is not None
            ),
        ]
        self._steps_left = max(self._steps_left - 1, 1)
        watermark = max(min(upper_bounds), before.mark)
        return _ReleaseState(
            watermark,
            [buffered for buffered in buffered_batches if buffered.highest > watermark],
        )

    def _first_unread(
        self, pending_df: DataFrame, predicate: str, read_files: Sequence[str]
    ) -> int | None:
        """Return the minimum ``seq`` matching ``predicate`` in any unread file, without opening ``read_files``."""
        if read_files:
            # The metadata column omits the empty host of a URL such as file:///data.
            excluded_paths = listed(
                quoted(file.replace(":///", ":/", 1)) for file in read_files
            )
            predicate = f"{predicate} AND _metadata.file_path NOT IN ({excluded_paths})"
        with staged(
            read_min_seq_per_file(
                self._spark, self._source_dir, self._topics, predicate
            )
        ) as min_seqs_df:
            if min_seqs_df.isEmpty():
                return None
            return (
                min_seqs_df.join(pending_df, min_seqs_df.columns, "left_anti")
                .selectExpr("min(seq)")
                .first()[0]
            )

    def _overdue(
        self, buffered_batches: Sequence[_BufferedBatch]
    ) -> list[_BufferedBatch]:
        return [
            buffered
            for buffered in buffered_batches
            if not self._patience or buffered.since + self._patience <= time.time()
        ]

    def _decision(self, batch: int) -> _ReleaseState | None:
        return _read_release_state(self._decisions / str(batch))

    def _forget(self, batch: int, still_held: Sequence[_BufferedBatch]) -> None:
        """Delete the state this run wrote for an old batch, except what a later batch or its replay still needs."""
        if old_state := self._decision(batch):
            self._held.discard_own(
                buffered.batch
                for buffered in old_state.held
                if buffered not in still_held
            )
            (self._decisions / str(batch)).remove_if_own()


def find_released_batches(spark: SparkSession, state_dir: str) -> list[str]:
    """Return the directories of buffered batches that were fully released before the latest batch started."""
    watermarks_dir = Location(spark, f"{state_dir}/marks")
    committed_batch = max(map(int, watermarks_dir.names()), default=0) - 1
    retained_batches = {
        buffered.batch
        for buffered in (
            _read_release_state(watermarks_dir / str(committed_batch))
            or _INITIAL_RELEASE_STATE
        ).held
    }
    buffer_table = BatchFolder(spark, f"{state_dir}/held", schema="")
    return [
        buffer_table.path_of(batch)
        for batch in buffer_table.batches()
        if batch <= committed_batch and batch not in retained_batches
    ]


def _read_release_state(state_file: Location) -> _ReleaseState | None:
    if not state_file.exists():
        return None
    watermark, buffered_batches = json.loads(state_file.read_text())
    return _ReleaseState(
        watermark, [_BufferedBatch(*entry) for entry in buffered_batches]
    )
