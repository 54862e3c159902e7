"""Current-state snapshots of tables with a single-column key, a composite key or no key."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import Entity, Field
from changefold.model import CLIENT_COMPANY, CLIENTS, LEDGER, PAYMENTS
from changefold.operators.changes import SIGNED
from changefold.operators.key_joins import join_snapshots
from changefold.operators.snapshots import current_rows, net_row_counts, upsert_rows
from changefold.sources.feeds import read_changes
from changefold.sources.tables import read_table

EVENTS = Entity(
    topic="events",
    fields=(
        Field("user_id", "bigint"),
        Field("event_type", "string"),
        Field("event_id", "bigint"),
        Field("value", "double", required=False),
        Field("props", "string", required=False),
    ),
    key=("user_id", "event_type"),
    order=("event_id", "value", "props"),
    table="events",
)


def upsert_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current row per client from the client topic.

    Upserts replace the entire row, so a cleared patronymic stays null. A deleted client can be reinserted.
    """
    return current_rows(read_changes(spark, source_dir, CLIENTS), CLIENTS).selectExpr(
        *CLIENTS.columns
    )


def composite_key_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each payment, keyed by client and payment time."""
    entity = replace(PAYMENTS, key=("client_id", "tm_ms"))
    rows = current_rows(read_changes(spark, source_dir, entity), entity)
    return rows.selectExpr(*entity.key, "amount", "seq AS last_seq")


def multiset_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the ledger from the payment topic: each non-retracted payment with its count in ``copies``."""
    return net_row_counts(
        read_changes(spark, source_dir, LEDGER, reading=SIGNED), LEDGER.columns
    )


def client_company_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the current client and company snapshots, including clients with no payments."""
    snapshots = [
        current_rows(read_changes(spark, source_dir, entity), entity)
        for entity in CLIENT_COMPANY.entities
    ]
    return join_snapshots(snapshots, CLIENT_COMPANY)


def generic_entity_table(
    spark: SparkSession, source_dir: str, *, entity: Entity = EVENTS
) -> DataFrame:
    """Build a keyed snapshot from upserts stored as plain rows, using only the entity definition."""
    return upsert_rows(
        read_table(spark, source_dir, entity.table, entity.schema), entity
    )
