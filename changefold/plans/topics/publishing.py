"""Publish to topics from table exports, snapshot diffs and other topics."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import Entity
from changefold.files import Location
from changefold.model import COMPANIES, ENTITIES, PAYMENTS
from changefold.operators.changes import is_usable
from changefold.operators.decoding import decode
from changefold.operators.encoding import (
    EFFECTIVE_IMAGE,
    diff_snapshots,
    as_inserts,
    as_updates,
    encode,
)
from changefold.operators.inspection import image_rows
from changefold.operators.offsets import with_offsets, with_partition
from changefold.scratch import staged
from changefold.sources.exports import DUMPS, read_export
from changefold.sources.feeds import read_decoded
from changefold.sources.tables import resolve_output_dir, table_path
from changefold.sources.topic_sinks import DEFAULT_PARTITIONS, Publication, write_topic
from changefold.sources.topics import union_per_topic

_UPDATE_EXPORTS = {"company_extract": COMPANIES, "payment_dump": PAYMENTS}
_COMPANY_EXPORTS = ("company_dump", "company_extract")


def publish_inserts_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    publication: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Bootstrap the three topics by publishing every row of the table dumps as an insert event.

    ``output_dir`` can then serve as any other job's ``source_dir``. Returns the messages read back from the topics.
    Publishing is idempotent per ``publication`` name, which by default is derived from the export files' metadata.
    """
    name = publication or _name("inserts", spark, source_dir, DUMPS)
    publisher = Publication(spark, resolve_output_dir(spark, output_dir), name)
    inserts = build_insert_envelopes(spark, source_dir)
    publisher.send(inserts, partitions)

    def read_published(entity: Entity) -> DataFrame:
        envelopes = decode(publisher.records(entity), entity)
        return envelopes.selectExpr(
            "topic", "op", "before IS NOT NULL AS has_before", "after.*"
        )

    return union_per_topic(spark, inserts, read_published)


def publish_updates_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    publication: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Append the company extract and the payment dump to their topics as update events.

    Each event uses its row as both the before and after image. Returns both images, read back from the topics.
    Publishing is idempotent per ``publication`` name, which by default is derived from the export files' metadata.
    """
    name = publication or _name("updates", spark, source_dir, _UPDATE_EXPORTS)
    publisher = Publication(spark, resolve_output_dir(spark, output_dir), name)
    updates = build_update_envelopes(spark, source_dir)
    publisher.send(updates, partitions)
    return union_per_topic(
        spark,
        updates,
        lambda entity: image_rows(
            decode(publisher.records(entity), entity), ["topic", "op"]
        ),
    )


def snapshot_diff_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    publication: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish the diff between the company dump and the later extract as change events, to backfill a CDC gap.

    Publishing is idempotent per ``publication`` name, which by default is derived from the export files' metadata.
    """
    name = publication or _name("differences", spark, source_dir, _COMPANY_EXPORTS)
    publisher = Publication(spark, resolve_output_dir(spark, output_dir), name)
    old_snapshot, new_snapshot = (
        read_export(spark, source_dir, export) for export in _COMPANY_EXPORTS
    )
    publisher.send(
        {COMPANIES: diff_snapshots(old_snapshot, new_snapshot, COMPANIES)}, partitions
    )
    image_exprs = [
        f"{image}.{column} AS {image}_{column}"
        for image in ("before", "after")
        for column in COMPANIES.values
    ]
    return decode(publisher.records(COMPANIES), COMPANIES).selectExpr(
        f"{EFFECTIVE_IMAGE}.client_id AS client_id", "op", *image_exprs
    )


def republish_clean_topics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Write new topics containing only valid changes, serialised as canonical JSON and keyed by client.

    Records keep their ``seq`` and timestamp, and each key maps to a single partition. Republishing the
    output produces the same records.
    """
    target_dir = resolve_output_dir(spark, output_dir)

    def republish_topic(entity: Entity) -> DataFrame:
        changes = read_decoded(spark, source_dir, entity).filter(is_usable(entity))
        with staged(
            with_partition(
                encode(changes, entity, keep=["seq", "logged_at"]), partitions
            )
        ) as messages:
            return write_topic(with_offsets(messages, ["seq"]), target_dir, entity)

    clean_records = union_per_topic(spark, ENTITIES, republish_topic)
    return clean_records.selectExpr(
        "topic", "seq", "msg_key", "CAST(msg_value AS STRING) AS msg_text"
    )


def build_insert_envelopes(
    spark: SparkSession, source_dir: str
) -> dict[Entity, DataFrame]:
    """Build the insert envelopes that bootstrap the topics from the table dumps."""
    return {
        entity: as_inserts(read_export(spark, source_dir, name), entity)
        for name, entity in DUMPS.items()
    }


def build_update_envelopes(
    spark: SparkSession, source_dir: str
) -> dict[Entity, DataFrame]:
    """Build update envelopes from the company extract and the payment dump."""
    return {
        entity: as_updates(read_export(spark, source_dir, name), entity)
        for name, entity in _UPDATE_EXPORTS.items()
    }


def _name(
    prefix: str, spark: SparkSession, source_dir: str, exports: Iterable[str]
) -> str:
    """Return a deterministic publication name that is stable until one of the exports is replaced."""
    locations = [Location(spark, table_path(source_dir, export)) for export in exports]
    versions = [
        (location.absolute(), location.modified(), sorted(location.names()))
        for location in locations
    ]
    return f"{prefix}-{hashlib.sha256(repr(versions).encode()).hexdigest()[:16]}"
