"""Cross-batch deduplication that turns at-least-once delivery into exactly-once, with no state expiry."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from changefold.operators.offsets import (
    BLOCK,
    BLOCKS_SCHEMA,
    merge_blocks,
    offset_blocks,
    find_redeliveries,
)
from changefold.scratch import staged
from changefold.sources.batches import MergeOnReadTable


class DeliveredOffsets:
    """Tracks the offsets delivered by earlier batches, using about one bit per offset."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self._seen = MergeOnReadTable(
            spark, f"{state_dir}/seen_positions", BLOCKS_SCHEMA, merge_blocks, BLOCK
        )

    @contextmanager
    def repeats(self, batch_id: int, records_df: DataFrame) -> Iterator[DataFrame]:
        """Record a batch's offsets and yield the ``topic`` and ``seq`` of its redelivered records.

        Only state from lower batch IDs is checked, so retrying a batch yields the same records.
        """
        self._seen.apply(batch_id, offset_blocks(records_df))
        with ExitStack() as stack:
            seen_blocks_df = None
            if not self._seen.is_empty(batch_id - 1):
                block_keys_df = self._seen.changes_of(batch_id).drop("mask")
                seen_blocks_df = stack.enter_context(
                    staged(self._seen.read(batch_id - 1, matching=block_keys_df))
                )
            yield stack.enter_context(
                staged(find_redeliveries(records_df, seen_blocks_df))
            )
