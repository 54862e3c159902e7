"""Substring deduplication: remove passages that occur more than once in a corpus.

Every sliding window of a fixed number of words gets a Rabin-Karp hash. Windows are hash-partitioned into buckets
and counted, and the duplicates are repartitioned by document and merged into maximal intervals. Windows are shuffled
in packed blocks at about 10 bytes per window, because as rows they would be many times larger than the text.

Windows are also deduplicated map-side, so a passage that makes up a third of the corpus emits one entry per few
megabytes of text, and a bucket never holds more than its distinct hashes. Two windows are considered equal if their
64-bit hashes match and a second hash assigns them to the same bucket. The bucket count scales with the corpus,
so the false positive probability per window stays below 1 in 10^12 at any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from changefold.functions.arrays import let
from changefold.llm.batches import (
    as_lists,
    limit_batch_bytes,
    lengths_to_offsets,
    split_words,
)
from changefold.llm.corpus import (
    WORD,
    Batches,
    map_texts,
    get_shuffle_partitions,
    estimate_task_count,
    select_texts,
)
from changefold.llm.packed_shuffle import (
    PACKED_BLOCK_SCHEMA,
    FAN_OUT,
    BucketPartitioner,
    unpack_entries,
)
from changefold.operators.relational import aggregate
from changefold.operators.skew import lookup_join
from changefold.scratch import stage

# Arbitrary odd bases for the polynomial hashes that identify a window and assign its bucket.
_IDENTITY_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD1342543DE82EF95
_BUCKET_BYTES = 8 << 20
_TEXT_BYTES_PER_BATCH = 4 << 20
_ENTRIES_PER_BATCH = 2 << 20
# Sentinel start for a window that counts as an occurrence but is not reported: it already was, or has no doc_id.
_NO_POSITION = -1
# Entry kinds: windows are (hash, doc_id, start) and intervals are (doc_id, start, end).
_WINDOWS, _INTERVALS = range(2)


def find_repeated_intervals(
    docs: DataFrame,
    window: int = 35,
    *,
    bucket_bytes: int = _BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id`` and ``removed`` for every document containing a window of words that also occurs elsewhere.

    ``removed`` lists the maximal intervals covered by such windows, in order, as word offsets ``start`` (zero-based)
    and ``end`` (exclusive). All occurrences count, including the first one and repeats within a document.

    There is one bucket per ``bucket_bytes`` of text, and counting a bucket takes about twenty times that in memory.
    With more than ``fan_out`` buckets, entries are routed through several shuffles. Neither setting affects the result.

    A text with fewer words than ``window`` has no windows. Duplicate rows count as repeats of each other. Rows with
    the same id share their intervals, and a row with a null id counts as an occurrence but is not reported.
    """
    if window < 1 or fan_out < 2:
        raise ValueError(
            "a window needs at least one word, and fan_out must be at least 2"
        )
    texts = select_texts(docs)
    partitioner = BucketPartitioner(
        max(
            estimate_task_count(texts, bucket_bytes),
            get_shuffle_partitions(docs.sparkSession),
        ),
        fan_out,
    )

    def hash_windows(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches, _TEXT_BYTES_PER_BATCH):
            distinct, intervals = _deduplicate_windows(
                _hash_windows(batch, window, partitioner), window
            )
            yield partitioner.deal(distinct[:3], distinct[3], _WINDOWS)
            yield _partition_intervals(intervals, partitioner)

    def count_windows(batches: Batches) -> Batches:
        buffer = [np.zeros((3, 0), np.int64)]
        n_unmerged = 0
        for batch in batches:
            is_window_block = batch["kind"].to_numpy() == _WINDOWS
            yield batch.filter(~is_window_block)
            buffer.append(unpack_entries(batch.filter(is_window_block)))
            n_unmerged += buffer[-1].shape[1]
            if n_unmerged > max(_ENTRIES_PER_BATCH, buffer[0].shape[1]):
                distinct, intervals = _deduplicate_windows(np.hstack(buffer), window)
                buffer, n_unmerged = [distinct], 0
                yield _partition_intervals(intervals, partitioner)
        yield _partition_intervals(
            _deduplicate_windows(np.hstack(buffer), window)[1], partitioner
        )

    repeats = partitioner.per_bucket(
        map_texts(texts, hash_windows, PACKED_BLOCK_SCHEMA),
        count_windows,
        PACKED_BLOCK_SCHEMA,
    )
    return partitioner.per_bucket(
        repeats,
        _group_intervals_by_doc,
        "doc_id bigint, removed array<struct<start: int, end: int>>",
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 35,
    *,
    bucket_bytes: int = _BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, the ``removed`` intervals and ``n_removed`` words for each input row.

    Each word is removed along with its trailing whitespace, and everything else is preserved. Duplicates are detected
    in the input only, not in the remaining text. Null texts become empty, duplicate rows count as repeats of each
    other, and rows with a null or non-unique id are processed like any other. See ``find_repeated_intervals`` for
    short texts and the sizing parameters.
    """
    texts = _with_surrogate_ids(select_texts(docs))
    intervals = stage(
        find_repeated_intervals(
            texts, window, bucket_bytes=bucket_bytes, fan_out=fan_out
        )
    )
    joined = lookup_join(texts, intervals, ["doc_id"], "left", spread_by=["text"])
    gap_start = "IF(gap = 0, 0, removed[gap - 1].end)"
    gap_words = f"slice(words, {gap_start} + 1, greatest(coalesce(get(removed, gap).start, size(words)) - {gap_start}, 0))"
    remaining_text = let(
        "words",
        rf"regexp_extract_all(text, r'{WORD}\s*', 0)",
        f"array_join(flatten(transform(sequence(0, size(removed)), gap -> {gap_words})), '')",
    )
    return joined.selectExpr(
        "given_id AS doc_id",
        rf"IF(removed IS NULL, text, regexp_extract(text, r'\A\s*', 0) || {remaining_text}) AS text",
        "coalesce(removed, array()) AS removed",
        "coalesce(aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.start), 0) AS n_removed",
    )


def rolling_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the sum of value * base^position modulo 2^64 for every sliding window of ``window`` values.

    The difference of two prefix sums is a window's hash times a power of the base, which can be divided out
    because the base is odd. This is a vectorized form of the Rabin-Karp rolling update.
    """
    n_windows = max(len(values) - window + 1, 0)
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverses = np.cumprod(np.full(n_windows, pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    return (prefix_sums[window:] - prefix_sums[:n_windows]) * inverses


def _with_surrogate_ids(texts: DataFrame) -> DataFrame:
    """Replace each null or non-unique ``doc_id`` with a hash of the row, keeping the original ids in ``given_id``."""
    duplicate_ids = stage(
        aggregate(texts, ["doc_id"], "count(*) > 1 AS is_shared").filter("is_shared")
    )
    return lookup_join(
        texts, duplicate_ids, ["doc_id"], "left", spread_by=["text"]
    ).selectExpr(
        "doc_id AS given_id",
        "IF(doc_id IS NULL OR is_shared, xxhash64(doc_id, text), doc_id) AS doc_id",
        "text",
    )


def _hash_windows(
    batch: pa.RecordBatch, window: int, partitioner: BucketPartitioner
) -> np.ndarray:
    """Return the hash, doc_id, start and bucket of every window. Windows do not cross document boundaries."""
    words, offsets = split_words(batch["text"])
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    starts = np.arange(counts.sum()) - np.repeat(
        lengths_to_offsets(counts)[:-1], counts
    )
    positions = starts + np.repeat(offsets[:-1], counts)
    starts[
        np.repeat(batch["doc_id"].is_null().to_numpy(zero_copy_only=False), counts)
    ] = _NO_POSITION
    hashes, bucket_hashes = (
        rolling_hashes(word_hashes, window, base)[positions]
        for base in (_IDENTITY_BASE, _BUCKET_BASE)
    )
    doc_ids = np.repeat(batch["doc_id"].fill_null(0).to_numpy(), counts)
    return np.stack(
        [hashes.view(np.int64), doc_ids, starts, partitioner.bucket_of(bucket_hashes)]
    )


def _deduplicate_windows(
    windows: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one window per hash, and the merged intervals covered by windows with duplicate hashes."""
    order = np.argsort(windows[0])
    hashes = windows[0][order]
    pairs = np.flatnonzero(hashes[:-1] == hashes[1:])
    is_repeated, drop_mask = np.zeros((2, windows.shape[1]), bool)
    is_repeated[order[pairs]] = is_repeated[order[pairs + 1]] = drop_mask[
        order[pairs + 1]
    ] = True
    doc_ids, starts = windows[1:3].compress(
        is_repeated & (windows[2] != _NO_POSITION), axis=1
    )
    windows[2, is_repeated] = _NO_POSITION
    return windows.compress(~drop_mask, axis=1), _merge(
        np.stack([doc_ids, starts, starts + window])
    )


def _merge(intervals: np.ndarray) -> np.ndarray:
    """Merge each document's overlapping or adjacent intervals and return them sorted."""
    doc_ids, doc_indices = np.unique(intervals[0], return_inverse=True)
    # The high bits keep documents apart. After sorting, there is a gap wherever the n-th end precedes the next start.
    starts, ends = np.sort((doc_indices << 32) + intervals[1:], axis=1)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = ends[:-1] < starts[1:]
    starts = starts[is_new_interval]
    ends = ends[np.roll(is_new_interval, -1)]
    return np.stack([doc_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])


def _group_intervals_by_doc(batches: Batches) -> Batches:
    merged = np.zeros((3, 0), np.int64)
    for batch in batches:
        merged = _merge(np.hstack([merged, unpack_entries(batch)]))
    doc_ids, counts = np.unique(merged[0], return_counts=True)
    intervals = pa.StructArray.from_arrays(
        list(merged[1:].astype(np.int32)), names=["start", "end"]
    )
    yield pa.record_batch(
        {"doc_id": doc_ids, "removed": as_lists(intervals, lengths_to_offsets(counts))}
    )


def _partition_intervals(
    intervals: np.ndarray, partitioner: BucketPartitioner
) -> pa.RecordBatch:
    hashed_ids = intervals[0].view(np.uint64) * np.uint64(_IDENTITY_BASE)
    return partitioner.deal(intervals, partitioner.bucket_of(hashed_ids), _INTERVALS)
