"""Shuffle large numbers of three-integer entries as packed binary blocks instead of one row per entry.

Packing is only efficient when blocks hold many entries, so each batch is split into at most ``fan_out`` blocks. If
there are more buckets than that, a block covers a range of ``span`` buckets and is routed to one of them as an
intermediate hop. There it is merged with blocks for the same range from other batches and repartitioned into
narrower ranges. Each hop adds a shuffle; with the default fan-out, one intermediate hop supports 16 million buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changefold.llm.batches import lengths_to_offsets
from changefold.llm.corpus import Batches, get_shuffle_partitions

FAN_OUT = 4_096
# A block is a matrix with one column per entry. When its span exceeds 1, a fourth row holds each entry's target bucket.
PACKED_BLOCK_SCHEMA = "bucket int, span int, kind int, block binary"

_MAX_BUCKETS_PER_TASK = 32
_RELAYED_BYTES_AT_ONCE = 32 << 20


class BucketPartitioner(NamedTuple):
    """Partitions entries into ``buckets``. Entries of different kinds can share a shuffle but never a block."""

    buckets: int
    fan_out: int = FAN_OUT

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map unsigned 64-bit hashes to bucket ids using their upper 32 bits."""
        return (hashes >> np.uint64(32)).view(np.int64) * self.buckets >> 32

    def deal(
        self, entries: np.ndarray, bucket_ids: np.ndarray, kind: int
    ) -> pa.RecordBatch:
        """Pack a matrix of entries into ``PACKED_BLOCK_SCHEMA`` rows, given each entry's target bucket."""
        return _blocks(entries, bucket_ids, kind, self._spans()[0])

    def per_bucket(
        self, blocks: DataFrame, bucket_func: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        """Shuffle entries to their buckets and apply ``bucket_func`` to each bucket's ``PACKED_BLOCK_SCHEMA`` rows."""
        for span in self._spans()[1:]:
            blocks = self._shuffle(
                blocks,
                lambda batches, span=span: _forward_blocks(batches, span),
                PACKED_BLOCK_SCHEMA,
            )
        return self._shuffle(blocks, bucket_func, schema)

    def _spans(self) -> list[int]:
        """Return the block span for each shuffle, decreasing geometrically to 1."""
        n_shuffles = next(n for n in count(1) if self.fan_out**n >= self.buckets)
        factor = math.ceil(self.buckets ** (1 / n_shuffles))
        return [factor**power for power in reversed(range(n_shuffles))]

    def _shuffle(
        self, blocks: DataFrame, bucket_func: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        """Repartition and sort by bucket, then apply ``bucket_func`` with only one bucket in memory at a time."""

        def process_buckets(batches: Batches) -> Batches:
            for _, bucket_batches in groupby(_split_by_bucket(batches), itemgetter(0)):
                yield from bucket_func(batch for _, batch in bucket_batches)

        n_partitions = max(
            math.ceil(self.buckets / _MAX_BUCKETS_PER_TASK),
            get_shuffle_partitions(blocks.sparkSession),
        )
        partitioned_df = blocks.repartitionById(
            n_partitions, blocks.bucket % n_partitions
        ).sortWithinPartitions("bucket")
        return partitioned_df.mapInArrow(process_buckets, schema)


def unpack_entries(batch: pa.RecordBatch | pa.Table, height: int = 3) -> np.ndarray:
    """Unpack ``PACKED_BLOCK_SCHEMA`` rows into a single matrix of entries."""
    return np.hstack(
        [_unpack(packed, height) for packed in (b"", *batch["block"].to_pylist())]
    )


def _blocks(
    entries: np.ndarray, bucket_ids: np.ndarray, kind: int, span: int
) -> pa.RecordBatch:
    """Pack entries into one row per non-empty range of ``span`` buckets."""
    sort_keys = np.sort(bucket_ids // span << 32 | np.arange(len(bucket_ids)))
    order = sort_keys & 0xFFFFFFFF
    offsets = lengths_to_offsets(np.unique(sort_keys >> 32, return_counts=True)[1])
    sorted_entries = (np.vstack([entries, bucket_ids]) if span > 1 else entries).take(
        order, axis=1
    )
    blocks = [
        _pack(sorted_entries[:, start:stop])
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    # Route each block to the bucket of one of its entries, chosen from the entry values to avoid skew at each hop.
    next_hops = bucket_ids[order[offsets[:-1] + entries.sum() % np.diff(offsets)]]
    metadata_columns = (
        np.broadcast_to(values, len(blocks)).astype(np.int32)
        for values in (next_hops, span, kind)
    )
    return pa.record_batch(
        [*metadata_columns, pa.array(blocks, pa.binary())],
        names=["bucket", "span", "kind", "block"],
    )


def _forward_blocks(batches: Batches, span: int) -> Batches:
    """Repartition intermediate blocks to a narrower span. Blocks already in their target bucket pass through."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        is_final = batch["span"].to_numpy() == 1
        yield batch.filter(is_final)
        buffer.append(batch.filter(~is_final))
        if (
            buffered_bytes := buffered_bytes + buffer[-1].nbytes
        ) >= _RELAYED_BYTES_AT_ONCE:
            yield from _repartition_blocks(pa.Table.from_batches(buffer), span)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _repartition_blocks(pa.Table.from_batches(buffer), span)


def _repartition_blocks(blocks: pa.Table, span: int) -> Batches:
    kinds = blocks["kind"].to_numpy()
    for kind in np.unique(kinds):
        entries = unpack_entries(blocks.filter(kinds == kind), height=4)
        yield _blocks(entries[:3], entries[3], kind, span)


def _split_by_bucket(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        unique_buckets = np.unique_all(batch["bucket"].to_numpy())
        for bucket_id, start, n_rows in zip(
            unique_buckets.values,
            unique_buckets.indices,
            unique_buckets.counts,
            strict=True,
        ):
            yield bucket_id, batch.slice(start, n_rows)


def _pack(block: np.ndarray) -> bytes:
    """Serialize a block with its bytes grouped by significance, so near-constant bytes compress well in the shuffle."""
    return np.ascontiguousarray(block, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes, height: int) -> np.ndarray:
    return (
        np.frombuffer(packed, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .reshape(height, -1)
    )
