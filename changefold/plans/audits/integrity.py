"""Integrity checks for events that were lost, duplicated or reordered in transit from the source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import Entity, KeyJoin
from changefold.functions.columns import listed, utc_midnight
from changefold.model import CLIENTS, COMPANIES, ENTITIES, LEDGER
from changefold.operators.changes import SIGNED, as_initial_changes
from changefold.operators.encoding import diff_snapshots
from changefold.operators.key_joins import replay_changes
from changefold.operators.relational import aggregate, union_all
from changefold.operators.running import with_running_aggregates
from changefold.operators.snapshots import latest
from changefold.scratch import stage
from changefold.sources.exports import read_export
from changefold.sources.feeds import read_changes
from changefold.sources.topics import union_per_topic

# Default date on which the company extract was taken.
EXTRACT_DATE = "2024-03-15"


def before_image_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each client and company change against the row stored by the preceding changes in the feed.

    An insert for an existing row is ``already_stored``. An update or delete is ``no_stored_row`` if no row exists
    for its before image, or ``stale_before`` if the stored row differs from it. ``previous_seq`` identifies the
    client's previous change, so the inconsistency arose between ``previous_seq`` and ``seq``.
    """
    finding_expr = """
        CASE WHEN op = 'c' AND old_row IS NOT NULL THEN 'already_stored'
             WHEN op IN ('u', 'd') AND before.client_id = client_id
             THEN CASE WHEN old_row IS NULL THEN 'no_stored_row' WHEN old_row != before THEN 'stale_before' END
        END AS finding"""

    def audit_topic(entity: Entity) -> DataFrame:
        changes = read_changes(spark, source_dir, entity, keep=["before"])
        replayed = replay_changes(
            changes, KeyJoin.of(entity.label, entity), "op", "before"
        )
        return replayed.selectExpr(
            "topic",
            "seq",
            "client_id",
            finding_expr,
            f"previous_{entity.slot}.seq AS previous_seq",
        )

    return union_per_topic(spark, (CLIENTS, COMPANIES), audit_topic).filter(
        "finding IS NOT NULL"
    )


def unmatched_retractions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payments that the feed retracts when no matching row exists, which a keyless table would hide.

    A payment's balance starts at its row count in the dump. An update applies its retraction before its insert.
    """
    changes = read_changes(spark, source_dir, LEDGER, reading=SIGNED).selectExpr(
        *LEDGER.columns, "seq", "_weight"
    )
    initial_counts = aggregate(
        read_export(spark, source_dir, "payment_dump"),
        LEDGER.columns,
        "count(*) AS _weight",
    )
    deltas = stage(union_all([changes, initial_counts]))
    return aggregate(
        with_running_aggregates(
            deltas, LEDGER.columns, ["seq", "_weight"], {"_weight": "sum"}
        ),
        LEDGER.columns,
        "min(seq) FILTER (WHERE running__weight < 0) AS first_seq",
        "min(running__weight) AS lowest_balance",
        "sum(_weight) AS final_balance",
    ).filter("lowest_balance < 0")


def order_sensitive_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find clients whose current row would differ if events were applied in send order instead of arrival order.

    ``partition_count`` shows whether a client's events span multiple partitions, which is the usual cause.
    """

    def audit_topic(entity: Entity) -> DataFrame:
        outcome_expr = (
            f"CASE WHEN _weight > 0 THEN struct({listed(entity.values)}) END AS outcome"
        )
        return (
            aggregate(
                read_changes(spark, source_dir, entity, keep=["partition_no"]),
                ["topic", "client_id"],
                f"max(struct(seq, {outcome_expr})) AS arrived",
                f"max(struct(logged_at, seq, {outcome_expr})) AS sent",
                "count(DISTINCT partition_no) AS partition_count",
            )
            .filter("arrived.outcome IS DISTINCT FROM sent.outcome")
            .selectExpr(
                "topic",
                "client_id",
                "arrived.seq AS arrival_seq",
                "sent.seq AS sent_seq",
                "partition_count",
            )
        )

    return union_per_topic(spark, ENTITIES, audit_topic)


def replica_reconciliation(
    spark: SparkSession, source_dir: str, *, extract_date: str = EXTRACT_DATE
) -> DataFrame:
    """Reconcile the company table rebuilt from the dump and the feed against a later export of the source.

    The export was taken at 00:00 UTC on ``extract_date``, so only changes logged before then are applied.
    """
    cutoff = utc_midnight(date.fromisoformat(extract_date))
    dump = as_initial_changes(read_export(spark, source_dir, "company_dump"), COMPANIES)
    changes = read_changes(spark, source_dir, COMPANIES).filter(f"logged_at < {cutoff}")
    replica = latest(
        union_all([dump, changes]), COMPANIES.key, ["seq", "_weight"]
    ).filter("_weight > 0")
    finding_expr = """
        CASE WHEN before IS NULL THEN 'missing_in_replica' WHEN after IS NULL THEN 'missing_in_source'
             WHEN before.company_id != after.company_id THEN 'company_differs' ELSE 'name_differs' END AS finding"""
    prefix_by_image = {"before": "replica", "after": "source"}
    return diff_snapshots(
        replica, read_export(spark, source_dir, "company_extract"), COMPANIES
    ).selectExpr(
        "client_id",
        finding_expr,
        *(
            f"{image}.{column} AS {prefix}_{column}"
            for image, prefix in prefix_by_image.items()
            for column in COMPANIES.values
        ),
    )
