"""Feed health monitoring: record counts, offset gaps, consumer lag and load distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import Entity
from changefold.functions.columns import LOG_DATE, listed
from changefold.model import ENTITIES, PAYMENTS
from changefold.operators.changes import is_rekey, is_usable
from changefold.operators.encoding import EFFECTIVE_IMAGE
from changefold.operators.offsets import (
    committed_positions,
    consumer_group_lag,
    find_offset_gaps,
)
from changefold.operators.relational import aggregate
from changefold.sources.exports import read_commits
from changefold.sources.feeds import read_changes, read_decoded
from changefold.sources.tables import resolve_output_dir, write_table
from changefold.sources.topics import union_per_topic, read_topics

_OP_COUNT_COLUMNS = {
    "c": "inserts",
    "r": "snapshot_reads",
    "u": "updates",
    "d": "deletes",
}
# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Items per KLL sketch level, giving a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192
# Per-task sketches are first merged into this many buckets, so that no single task has to merge them all.
_MERGE_BUCKETS = 64
_MERGE_BUCKET_EXPR = f"spark_partition_id() % {_MERGE_BUCKETS} AS lane"


def feed_health_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count records by topic, UTC date and kind to detect outages, spikes in rejected records and no-op updates.

    Tombstones, malformed records, unusable envelopes and the four ops add up to ``records``.
    """

    def classify_records(entity: Entity) -> DataFrame:
        kind_expr = f"""
            CASE WHEN reason = 'tombstone' THEN 'tombstones' WHEN reason IS NOT NULL THEN 'malformed'
                 WHEN {is_usable(entity)} THEN op ELSE 'unusable' END AS kind"""
        return read_decoded(spark, source_dir, entity).selectExpr(
            *("topic", LOG_DATE, kind_expr),
            "op = 'u' AND before = after AS noop",
            f"{is_rekey(entity)} AS rekey",
            f"CASE WHEN {is_usable(entity)} THEN {EFFECTIVE_IMAGE}.client_id END AS client_id",
        )

    return aggregate(
        union_per_topic(spark, ENTITIES, classify_records),
        ["topic", "log_date"],
        "count(*) AS records",
        *(
            f"count_if(kind = '{kind}') AS {kind}"
            for kind in ("tombstones", "malformed", "unusable")
        ),
        *(
            f"count_if(kind = '{op}') AS {name}"
            for op, name in _OP_COUNT_COLUMNS.items()
        ),
        "count_if(noop) AS noop_updates",
        "count_if(rekey) AS rekeys",
        "count(DISTINCT client_id) AS changed_clients",
    )


def offset_gap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find offset ranges that were never received, so that they can be backfilled."""
    return find_offset_gaps(read_topics(spark, source_dir, ENTITIES))


def consumer_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition for the topics it commits offsets to.

    ``unread`` counts distinct offsets actually received, so lost and redelivered records do not inflate it.
    """
    return consumer_group_lag(
        read_topics(spark, source_dir, ENTITIES),
        committed_positions(read_commits(spark, source_dir)),
    )


def approx_changed_clients(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct changed clients per day, per month and overall, to size state and merges.

    One HyperLogLog sketch per topic and day is stored in ``daily_clients``. All estimates, including the
    cross-topic rollups, are computed from these sketches alone.
    """
    partial_sketches = aggregate(
        _read_changed_clients(spark, source_dir),
        ["topic", LOG_DATE, _MERGE_BUCKET_EXPR],
        "count(*) AS changes",
        f"hll_sketch_agg(client_id, {_DISTINCT_SKETCH_BITS}) AS clients",
    )
    daily_sketches = aggregate(
        partial_sketches,
        ["topic", "log_date"],
        "sum(changes) AS changes",
        "hll_union_agg(clients) AS clients",
    )
    stored_sketches = write_table(
        daily_sketches, f"{resolve_output_dir(spark, output_dir)}/daily_clients"
    )
    periods_expr = (
        "array(CAST(log_date AS STRING), date_format(log_date, 'yyyy-MM'), 'all')"
    )
    exploded_sketches = stored_sketches.selectExpr(
        "explode(array(topic, 'all')) AS topic",
        f"explode({periods_expr}) AS period",
        "changes",
        "clients",
    )
    return aggregate(
        exploded_sketches,
        ["topic", "period"],
        "sum(changes) AS changes",
        "hll_sketch_estimate(hll_union_agg(clients)) AS approx_clients",
    )


def approx_hot_clients(
    spark: SparkSession, source_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find each topic's heavy-hitter clients, with memory use independent of the number of clients.

    Clients with at least ``share`` of a topic's changes are always reported; those below half of that never are.
    The frequent-items sketch is sized to keep the frequency error below a quarter of ``share``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, not {share}")
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    partial_sketches = aggregate(
        _read_changed_clients(spark, source_dir),
        ["topic", _MERGE_BUCKET_EXPR],
        "count(*) AS changes",
        f"approx_top_k_accumulate(client_id, {max_items_tracked}) AS sketch",
    )
    topic_sketches = aggregate(
        partial_sketches,
        ["topic"],
        "sum(changes) AS topic_changes",
        f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
    )
    return (
        topic_sketches.selectExpr(
            "topic", "topic_changes", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(f"count >= {0.75 * share}D * topic_changes")
        .selectExpr(
            "topic", "item AS client_id", "count AS approx_changes", "topic_changes"
        )
    )


def approx_payment_delay_quantiles(
    spark: SparkSession, source_dir: str, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the delay between payment time and log time for inserted payments, per UTC date.

    Payments without a positive timestamp are excluded; negative delays and outliers are kept. The KLL sketch
    stores BIGINT values, so each ``delay_ms`` is an exact delay observed on that date.
    """
    delays = (
        read_changes(spark, source_dir, PAYMENTS)
        .filter("op = 'c' AND tm_ms > 0")
        .selectExpr(LOG_DATE, "unix_millis(logged_at) - tm_ms AS delay_ms")
    )
    sketch_expr = f"kll_sketch_agg_bigint(delay_ms, {_QUANTILE_SKETCH_SIZE}) AS sketch"
    merge_expr = f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE}) AS sketch"
    partial_sketches = aggregate(
        delays, ["log_date", _MERGE_BUCKET_EXPR], "count(*) AS payments", sketch_expr
    )
    quantile_exprs = listed(
        f"named_struct('pct', {pct}, 'delay_ms', kll_sketch_get_quantile_bigint(sketch, {pct / 100}D))"
        for pct in percents
    )
    return (
        aggregate(
            partial_sketches, ["log_date"], "sum(payments) AS payments", merge_expr
        )
        .selectExpr("log_date", "payments", f"inline(array({quantile_exprs}))")
        .selectExpr("log_date", "pct", "payments", "delay_ms")
    )


def _read_changed_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ``topic``, ``logged_at`` and ``client_id`` per change, attributing a key change to the new client only."""

    def read_topic_changes(entity: Entity) -> DataFrame:
        changes = read_decoded(spark, source_dir, entity).filter(is_usable(entity))
        return changes.selectExpr(
            "topic", "logged_at", f"{EFFECTIVE_IMAGE}.client_id AS client_id"
        )

    return union_per_topic(spark, ENTITIES, read_topic_changes)
