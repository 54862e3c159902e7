"""End-to-end pipeline from the source tables through the topics to the portfolio changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.model import COMPANIES, PAYMENTS, PORTFOLIO
from changefold.operators.changes import AFTER_FIRST
from changefold.operators.encoding import as_updates
from changefold.operators.key_joins import join_changelog
from changefold.operators.running import with_running_aggregates
from changefold.plans.topics.publishing import build_insert_envelopes
from changefold.sources.exports import read_export
from changefold.sources.tables import resolve_job_dirs
from changefold.sources.topic_sinks import DEFAULT_PARTITIONS, Publication
from changefold.streaming import DRAIN, Pace, StreamJob
from changefold.streaming.joins import changelog_schema, run_key_join


def seed_and_follow_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    topic_dir: str | None = None,
    *,
    partitions: int = DEFAULT_PARTITIONS,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Publish the dumps as inserts and the company extract as updates, consuming the topics after each step.

    Each client's payments are published in ascending order of time and amount. Topics are written to ``topic_dir``
    (by default ``topics`` in the output directory) and the changelog to ``Portfolio``. In the result, ``publication``
    (1 or 2) identifies the step that produced the row, and ``change_no`` numbers each client's changes.

    The job is idempotent: rerunning it after an interrupted or completed run publishes and emits no duplicates.
    It returns once all input is processed, regardless of ``pace``.
    """
    output_dir, state_dir = resolve_job_dirs(spark, output_dir, state_dir)
    job = StreamJob(
        spark,
        topic_dir or f"{output_dir}/topics",
        output_dir,
        state_dir,
        pace.draining(),
    )
    changelog = job.output(PORTFOLIO.label, changelog_schema(PORTFOLIO))

    inserts = build_insert_envelopes(spark, source_dir)
    inserts[PAYMENTS] = inserts[PAYMENTS].selectExpr("*", "after.tm_ms", "after.amount")
    updates = {
        COMPANIES: as_updates(
            read_export(spark, source_dir, "company_extract"), COMPANIES
        )
    }
    insert_pub, update_pub = (
        Publication(spark, job.source_dir, name)
        for name in ("seed-inserts", "seed-updates")
    )
    for publication, envelopes in ((insert_pub, inserts), (update_pub, updates)):
        publication.send(envelopes, partitions)
        run_key_join(job, PORTFOLIO, AFTER_FIRST, {changelog: join_changelog})

    first_update_seq = update_pub.records(COMPANIES).selectExpr("min(seq)").first()[0]
    numbered = with_running_aggregates(
        changelog.read().selectExpr("*", "1L AS changes"),
        PORTFOLIO.key,
        ["seq"],
        {"changes": "sum"},
    )
    return numbered.selectExpr(
        f"{'1' if first_update_seq is None else f'IF(seq < {first_update_seq}L, 1, 2)'} AS publication",
        "running_changes AS change_no",
        "row_kind",
        *PORTFOLIO.key,
        *PORTFOLIO.columns,
    )
