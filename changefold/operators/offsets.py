"""Topic offset tracking: redeliveries, gaps, commits and consumer lag.

A topic has few partitions and each can be huge, so these operators never process a whole partition in one
task. Sets of offsets are stored as bitmap *blocks*: one 64-bit mask per 64 consecutive offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changefold.functions.columns import any_of, quoted
from changefold.operators.relational import aggregate
from changefold.operators.running import with_running_aggregates
from changefold.operators.skew import lookup_join
from changefold.operators.snapshots import latest
from changefold.scratch import stage

PARTITION = ("topic", "partition_no")
POSITION = (*PARTITION, "log_offset")
BLOCK = (*PARTITION, "block")
BLOCKS_SCHEMA = "topic string, partition_no int, block bigint, mask bigint"

_OFFSET_BLOCK = "shiftright(log_offset, 6) AS block"
_OFFSET_BITMASK = "shiftleft(1L, CAST(log_offset & 63 AS INT))"
# Bitwise NOT reverses integer ordering and, unlike negation, cannot overflow.
_EARLIEST = "~seq"
_MAX_PUSHDOWN_POSITIONS = 1000


def find_redeliveries(
    records: DataFrame, seen_blocks: DataFrame | None = None
) -> DataFrame:
    """Return ``topic`` and ``seq`` of records whose position occurs with a lower ``seq`` or is in ``seen_blocks``.

    Only the position columns and ``seq`` are read and shuffled.
    """
    positions = records.select(*POSITION, "seq")
    first_deliveries = aggregate(
        (
            positions
            if seen_blocks is None
            else exclude_seen_offsets(positions, seen_blocks)
        ),
        POSITION,
        "min(seq) AS seq",
    )
    return positions.select("topic", "seq").join(
        first_deliveries, ["topic", "seq"], "left_anti"
    )


def exclude_records(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join records, or rows derived from them, against materialized ``exclusions`` on ``topic`` and ``seq``."""
    return lookup_join(
        df, exclusions, ["topic", "seq"], "left_anti", spread_by=()
    ).select(df.columns)


def offset_blocks(records: DataFrame) -> DataFrame:
    """Encode the records' offsets as bitmap blocks."""
    return aggregate(
        records, [*PARTITION, _OFFSET_BLOCK], f"bit_or({_OFFSET_BITMASK}) AS mask"
    )


def merge_blocks(blocks: DataFrame) -> DataFrame:
    """Union sets of offsets by combining each block's masks with bitwise OR."""
    return aggregate(blocks, BLOCK, "bit_or(mask) AS mask")


def exclude_seen_offsets(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the records whose position is not in ``blocks``."""
    with_block = records.selectExpr("*", _OFFSET_BLOCK)
    return (
        lookup_join(with_block, blocks, BLOCK, "left", spread_by=["seq"])
        .filter(f"coalesce(mask, 0) & {_OFFSET_BITMASK} = 0")
        .selectExpr(*records.columns)
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets between a partition's lowest and highest offset."""

    def build_max_offset_expr(mask: str) -> str:
        return f"shiftleft(block, 6) + (length(bin({mask})) - 1)"

    blocks = stage(offset_blocks(records)).selectExpr(
        "*", f"{build_max_offset_expr('mask')} AS highest"
    )
    run_starts = (
        "filter(sequence(0, 63), bit -> getbit(mask & ~shiftleft(mask, 1), bit) = 1)"
    )
    return (
        with_running_aggregates(blocks, PARTITION, ["block"], {"highest": "max"})
        .selectExpr("*", f"explode({run_starts}) AS bit")
        .selectExpr("*", "mask & ~shiftleft(-1L, bit) AS below")
        .selectExpr(
            *PARTITION,
            f"IF(below = 0, previous_highest, {build_max_offset_expr('below')}) + 1 AS first_missing",
            "shiftleft(block, 6) + bit - 1 AS last_missing",
        )
        .filter("first_missing <= last_missing")
        .selectExpr("*", "last_missing - first_missing + 1 AS missing_count")
    )


def compact(records: DataFrame) -> DataFrame:
    """Keep the latest record per partition and message key unless it is a tombstone, plus all null-key records."""
    latest_per_key = latest(
        records.filter("msg_key IS NOT NULL"),
        [*PARTITION, "msg_key"],
        ["log_offset", _EARLIEST],
    )
    return records.filter("msg_key IS NULL").unionByName(
        latest_per_key.filter("msg_value IS NOT NULL")
    )


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest commit per partition, including rewinds. The highest offset breaks ties."""
    return latest(commits, ["group_name", *PARTITION], ["committed_at", "next_offset"])


def unread_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return records at or after their partition's ``next_offset``, or the whole partition if it has none.

    Up to 1,000 positions are pushed down as a predicate so the scan can skip consumed records.
    """
    start_offsets = positions.selectExpr(*PARTITION, "next_offset")
    collected_offsets = start_offsets.take(_MAX_PUSHDOWN_POSITIONS + 1)
    consumed_predicates = [
        f"topic = {quoted(topic)} AND partition_no = {partition_no} AND log_offset < {offset}L"
        for topic, partition_no, offset in collected_offsets
    ]
    unread = records.filter(f"NOT {any_of(consumed_predicates)}")
    if len(collected_offsets) <= _MAX_PUSHDOWN_POSITIONS:
        return unread
    with_start_offset = lookup_join(
        unread, stage(start_offsets), PARTITION, "left", spread_by=["seq"]
    )
    return with_start_offset.filter(
        "next_offset IS NULL OR log_offset >= next_offset"
    ).select(records.columns)


def consumer_group_lag(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of the topics it reads.

    Records are aggregated to one *span* per block, or one per offset in blocks that contain a committed
    position. A running aggregate from the end of the partition then gives the exact unread count at
    every position, regardless of the number of groups.
    """
    positions = stage(positions.selectExpr("group_name", *PARTITION, "next_offset"))
    commit_blocks = positions.selectExpr(
        *PARTITION, "shiftright(next_offset, 6) AS block", "true AS cut"
    ).distinct()
    flagged = lookup_join(
        records.selectExpr("*", _OFFSET_BLOCK),
        commit_blocks,
        BLOCK,
        "left",
        spread_by=["seq"],
    )
    spans = stage(
        aggregate(
            flagged,
            [*PARTITION, "~IF(cut, log_offset, shiftleft(block, 6)) AS from_end"],
            f"CAST(bit_count(bit_or({_OFFSET_BITMASK})) AS BIGINT) AS offsets",
            "min(logged_at) AS oldest",
            "max(log_offset) AS highest",
        )
    )
    spans_and_commits = spans.unionByName(
        positions.selectExpr("*", "~next_offset AS from_end"), allowMissingColumns=True
    )
    backlog = with_running_aggregates(
        spans_and_commits,
        PARTITION,
        ["from_end", "group_name"],
        {"offsets": "sum", "oldest": "min"},
    ).selectExpr(
        "group_name", *PARTITION, "next_offset", "running_offsets", "running_oldest"
    )
    partition_stats = aggregate(
        spans,
        PARTITION,
        "max(highest) + 1 AS end_offset",
        "sum(offsets) AS offsets",
        "min(oldest) AS oldest",
    )
    return (
        positions.select("group_name", "topic")
        .distinct()
        .join(partition_stats, "topic")
        .join(backlog, ["group_name", *PARTITION], "left")
        .selectExpr(
            *("group_name", *PARTITION, "next_offset", "end_offset"),
            "IF(next_offset IS NULL, offsets, coalesce(running_offsets, 0)) AS unread",
            "unix_millis(IF(next_offset IS NULL, oldest, running_oldest)) AS oldest_unread_ms",
        )
    )


def with_partition(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``partition_no`` by hashing the message key, or the value if the key is null."""
    key_hash = "IF(msg_key IS NULL, hash(msg_value), hash(msg_key))"
    return messages.selectExpr(
        "*", f"pmod({key_hash}, {num_partitions}) AS partition_no"
    )


def with_offsets(messages: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a zero-based ``log_offset`` within each topic partition, in ``order``. Pass a materialized DataFrame."""
    numbered = with_running_aggregates(
        messages.selectExpr("*", "1L AS taken"), PARTITION, order, {"taken": "sum"}
    )
    return numbered.selectExpr(*messages.columns, "running_taken - 1 AS log_offset")


def with_send_order(records: DataFrame) -> DataFrame:
    """Add ``sent_micros``, the running maximum of ``logged_at``, which is non-decreasing within a partition."""
    with_micros = records.selectExpr("*", "unix_micros(logged_at) AS micros")
    with_running_max = with_running_aggregates(
        with_micros, PARTITION, ["log_offset"], {"micros": "max"}
    )
    return with_running_max.selectExpr(
        *records.columns, "running_micros AS sent_micros"
    )


def assign_arrival_seq(records: DataFrame, last_seq: int) -> DataFrame:
    """Assign a global ``seq``, starting at ``last_seq + 1``, to the output of ``with_send_order``.

    Offset order is preserved within each partition, and partitions are interleaved by producer timestamp.
    """
    with_counter = records.selectExpr("*", "1L AS records", "true AS _all")
    numbered = with_running_aggregates(
        with_counter, ["_all"], ["sent_micros", *POSITION], {"records": "sum"}
    )
    return numbered.selectExpr(
        f"{last_seq}L + running_records AS seq", *records.columns
    ).drop("sent_micros")
