"""Write reduced copies of the stored topics through log compaction, erasure of deleted clients or client sampling.

The inputs are never modified, and each copy can serve as the ``source_dir`` of other jobs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.concurrency import run_concurrently
from changefold.entity import Entity
from changefold.functions.columns import listed
from changefold.model import CLIENTS, ENTITIES
from changefold.operators.changes import is_rekey, is_usable
from changefold.operators.encoding import EFFECTIVE_IMAGE
from changefold.operators.offsets import compact
from changefold.operators.relational import aggregate, union_all
from changefold.operators.skew import fits_broadcast, lookup_join
from changefold.operators.snapshots import latest
from changefold.scratch import stage
from changefold.sources.exports import EXPORTS, read_export
from changefold.sources.feeds import read_changes, read_decoded
from changefold.sources.tables import resolve_output_dir, table_path, write_table
from changefold.sources.topic_sinks import write_topic
from changefold.sources.topics import RECORD_COLUMNS, union_per_topic, read_topic


def compact_topics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the topics to the latest record per message key and partition, to reduce replay cost.

    As in broker log compaction, values are not parsed: a tombstone removes its key, and all records without
    a key are retained. Compaction is idempotent.
    """
    target_dir = resolve_output_dir(spark, output_dir)

    def compact_topic(entity: Entity) -> DataFrame:
        return write_topic(
            compact(read_topic(spark, source_dir, entity)), target_dir, entity
        )

    return union_per_topic(spark, ENTITIES, compact_topic).selectExpr(
        "topic", "seq", "partition_no", "log_offset", "msg_key"
    )


def erase_deleted_clients(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the topics and exports, excluding clients deleted at the source, and report the erased row counts.

    A client is erased if their latest change is a delete; reinserted and rekeyed clients are kept. A record
    is dropped if either image or its message key references an erased client, which also covers their
    tombstones and malformed records. The erased ids are written to ``erased_clients``.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    latest_changes = latest(read_changes(spark, source_dir, CLIENTS), CLIENTS.key)
    erased_clients = write_table(
        latest_changes.filter("op = 'd'").select("client_id"),
        table_path(target_dir, "erased_clients"),
    )

    def compute_stats(
        name: str, original: DataFrame, retained: DataFrame, value_bytes_expr: str
    ) -> DataFrame:
        retained_stats = retained.selectExpr(
            "count(*) AS kept", f"coalesce(sum({value_bytes_expr}), 0) AS bytes"
        )
        return union_all(
            [original.selectExpr("count(*) AS given"), retained_stats]
        ).selectExpr(f"'{name}' AS table_name", "*")

    def erase_from_topic(entity: Entity) -> DataFrame:
        records = read_topic(spark, source_dir, entity)
        retained = _exclude_clients(
            read_decoded(spark, source_dir, entity), erased_clients
        )
        return compute_stats(
            entity.table,
            records,
            write_topic(retained, target_dir, entity),
            "octet_length(msg_value)",
        )

    def erase_from_export(name: str) -> DataFrame:
        rows = read_export(spark, source_dir, name)
        retained = lookup_join(
            rows, erased_clients, ["client_id"], "left_anti", spread_by=rows.columns
        )
        return compute_stats(
            name, rows, write_table(retained, table_path(target_dir, name)), "0"
        )

    erasure_tasks = [partial(erase_from_topic, entity) for entity in ENTITIES]
    erasure_tasks += [partial(erase_from_export, name) for name in EXPORTS]
    return aggregate(
        union_all(run_concurrently(spark, *erasure_tasks)),
        ["table_name"],
        "sum(given) - sum(kept) AS rows_erased",
        "sum(kept) AS rows_kept",
        "sum(bytes) AS kept_value_bytes",
    )


def sample_clients_across_topics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    share: float = 0.1,
) -> DataFrame:
    """Write a replayable sample of the topics with the full history of a fraction (``share``) of the clients.

    Sampling hashes the client id, so it is deterministic across topics and runs, and a larger sample is a
    superset of a smaller one. Returns each sampled client with the changes that affect them.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    target_dir = resolve_output_dir(spark, output_dir)

    def is_sampled(client_id_expr: str) -> str:
        return f"shiftrightunsigned(xxhash64({client_id_expr}), 32) < {int(share * 2**32)}L"

    def sample_topic(entity: Entity) -> DataFrame:
        sample_filter = f"{is_sampled(f'{EFFECTIVE_IMAGE}.client_id')} OR {is_rekey(entity)} AND {is_sampled('before.client_id')}"
        changes = read_decoded(spark, source_dir, entity).filter(is_usable(entity))
        write_topic(changes.filter(sample_filter), target_dir, entity)
        sampled_changes = read_changes(spark, target_dir, entity)
        return sampled_changes.filter(is_sampled("client_id")).selectExpr(
            "client_id", "topic", "seq", "op"
        )

    return union_per_topic(spark, ENTITIES, sample_topic)


def _exclude_clients(decoded: DataFrame, clients: DataFrame) -> DataFrame:
    """Drop records that reference any of ``clients`` in either image or in a canonically formatted message key."""
    key_client_id_expr = r"""TRY_CAST(nullif(regexp_extract(msg_key, r'\A\{"clientId":(0|-?[1-9][0-9]*)\}\z'), '') AS BIGINT)"""
    client_id_exprs = {
        "in_before": "before.client_id",
        "in_after": "after.client_id",
        "in_key": key_client_id_expr,
    }
    records = decoded.selectExpr(
        "topic",
        *RECORD_COLUMNS,
        *(f"{expr} AS {name}" for name, expr in client_id_exprs.items()),
    )
    if fits_broadcast(clients):
        for name in client_id_exprs:
            records = records.join(F.broadcast(clients.toDF(name)), name, "left_anti")
        return records
    # Shuffle only (seq, client_id) pairs by client. Join the full records on seq to avoid skew from hot clients.
    records = stage(records)
    client_refs = records.selectExpr(
        "seq",
        f"explode(array_compact(array_distinct(array({listed(client_id_exprs)})))) AS client_id",
    )
    return records.join(
        lookup_join(
            client_refs, clients, ["client_id"], "left_semi", spread_by=["seq"]
        ),
        "seq",
        "left_anti",
    )
