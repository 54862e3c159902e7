"""Table change history: row-level changelogs, field-level changes and version histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.concurrency import run_concurrently
from changefold.entity import Entity, KeyJoin
from changefold.model import CLIENTS, COMPANIES, ENTITIES, LEDGER
from changefold.operators.as_of import as_of_join
from changefold.operators.changelogs import field_changes, version_spans
from changefold.operators.changes import SIGNED, is_rekey, skipped, filter_change_rows
from changefold.operators.graphs import resolve_chains
from changefold.operators.key_joins import replay_changes, table_changelog
from changefold.scratch import stage, staged
from changefold.sources.feeds import read_changes, read_decoded, read_interpreted
from changefold.sources.tables import resolve_output_dir, write_table
from changefold.sources.topics import union_per_topic


def normalize_changelog(
    spark: SparkSession, source_dir: str, *, entity: Entity = CLIENTS
) -> DataFrame:
    """Normalize a topic's upserts into a full changelog with accurate old values, dropping no-op updates.

    Old values come from the previously stored row, never from the before image, which can be stale.
    """
    replayed = replay_changes(
        read_changes(spark, source_dir, entity), KeyJoin.of(entity.label, entity)
    )
    return table_changelog(replayed, entity)


def retract_changelog(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand payment events into additions and retractions that sums and joins can apply directly.

    Writes the changelog to ``Payments`` and skipped records to ``quarantine``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    interpreted = read_interpreted(spark, source_dir, LEDGER, reading=SIGNED)
    with staged(
        interpreted.selectExpr(
            "seq", "step_no", "row_kind", "_weight", *LEDGER.columns, "skipped"
        )
    ) as rows:
        changelog, _ = run_concurrently(
            spark,
            lambda: write_table(
                filter_change_rows(rows).withColumnRenamed("_weight", "weight"),
                f"{output_path}/{LEDGER.label}",
            ),
            lambda: write_table(skipped(rows), f"{output_path}/quarantine"),
        )
    return changelog


def field_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the fields changed by each update, with the client and the old and new values."""

    def read_field_changes(entity: Entity) -> DataFrame:
        return field_changes(read_decoded(spark, source_dir, entity), entity)

    return union_per_topic(spark, ENTITIES, read_field_changes)


def company_version_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each client's company, with a ``seq`` validity range per version."""
    replayed = replay_changes(
        read_changes(spark, source_dir, COMPANIES),
        KeyJoin.of(COMPANIES.label, COMPANIES),
    )
    return write_table(
        version_spans(replayed, COMPANIES),
        f"{resolve_output_dir(spark, output_dir)}/CompanyHistory",
    )


def resolve_rekeyed_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each client id change to the client's final id, so old records can be linked to it.

    A rekey's successor is the next rekey whose old id matches its new id. Chains can merge or revisit
    an earlier id, but they always terminate because ``seq`` increases at each step.
    """
    rekeys = stage(
        read_decoded(spark, source_dir, CLIENTS)
        .filter(is_rekey(CLIENTS))
        .selectExpr(
            "seq",
            "before.client_id AS old_client_id",
            "after.client_id AS new_client_id",
        )
    )
    # Reverse the order with ~seq so the backward as-of join finds the next rekey of each id.
    by_new_id = rekeys.selectExpr(
        "new_client_id AS target", "~seq AS countdown", "seq AS link"
    )
    by_old_id = rekeys.selectExpr("old_client_id AS target", "~seq AS countdown", "seq")
    links = as_of_join(by_new_id, by_old_id, ["target"], "countdown", "seq")
    resolved = resolve_chains(
        links.selectExpr("link", "version.seq AS successor", "target")
    )
    return rekeys.join(
        resolved.selectExpr("link AS seq", "target AS final_client_id", "hops"), "seq"
    )
