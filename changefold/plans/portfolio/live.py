"""Streaming jobs that incrementally maintain all or part of the portfolio.

Every job can be stopped at any point and restarted with the same directories.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import KeyJoin
from changefold.model import (
    CLIENT_COMPANY,
    CLIENTS,
    COMPANIES,
    ENTITIES,
    LEDGER,
    PAYMENTS,
    PORTFOLIO,
)
from changefold.operators.changes import (
    AFTER_FIRST,
    BEFORE_FIRST,
    EVERY_IMAGE,
    SIGNED,
    Interpretation,
    as_initial_changes,
)
from changefold.operators.key_joins import (
    is_complete,
    join_changelog,
    join_history,
    table_changelog,
)
from changefold.operators.relational import aggregate, union_all
from changefold.operators.snapshots import latest
from changefold.sources.batches import (
    INITIAL_LOAD_BATCH,
    ResultTable,
    open_multiset_table,
)
from changefold.sources.exports import read_export
from changefold.sources.tables import resolve_job_dirs
from changefold.streaming import DRAIN, Pace, StreamJob
from changefold.streaming.joins import (
    changelog_schema,
    stream_key_join_updates,
    run_key_join,
    open_join_state,
    to_full_slots,
)
from changefold.streaming.keyless_joins import KeylessJoin

# Every portfolio has a company, so an update with a null company_id means the client has no portfolio.
_HAS_PORTFOLIO = "company_id IS NOT NULL"


def portfolio_table_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    reading: Interpretation = BEFORE_FIRST,
    strict: bool = False,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Stream the three topics into keyed tables, join them and emit the portfolio's upsert changelog.

    Writes the changelog to ``Portfolio``, each input table's changelog under its label, and skipped
    records to ``quarantine``. By default the before image takes precedence and only ops c, u and d are
    applied; pass ``AFTER_FIRST`` for producers whose before image holds the old values. With ``strict``,
    any other op fails the job.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    changelog = job.output(PORTFOLIO.label, changelog_schema(PORTFOLIO))
    outputs = {changelog: join_changelog}
    for entity in ENTITIES:
        entity_changelog = job.output(
            entity.label, f"seq bigint, row_kind string, {entity.schema}"
        )
        outputs[entity_changelog] = partial(table_changelog, entity=entity)
    run_key_join(job, PORTFOLIO, reading, outputs, strict=strict)
    return changelog.read()


def portfolio_state_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    reading: Interpretation = EVERY_IMAGE,
    strict: bool = False,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Store each client's latest image per topic and append a portfolio on every event once all are present.

    By default ops are ignored, so a delete also stores its image, and the before image takes precedence.
    Writes rows to ``Portfolio`` and skipped records to ``quarantine``. With ``strict``, an envelope
    without images fails the job.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    history = job.output(
        PORTFOLIO.label, f"seq bigint, topic string, {PORTFOLIO.schema}"
    )
    run_key_join(job, PORTFOLIO, reading, {history: join_history}, strict=strict)
    return history.read()


def keyed_state_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Run the state job until it has caught up, then export its state for every client."""
    output_dir, state_dir = resolve_job_dirs(spark, output_dir, state_dir)
    portfolio_state_job(spark, source_dir, output_dir, state_dir, pace=pace)
    return read_portfolio_state(spark, state_dir)


def read_portfolio_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read a portfolio job's saved state, including incomplete portfolios, without modifying it."""
    value_exprs = [
        f"CASE WHEN {entity.slot}._live THEN {entity.slot}.{column} END AS {column}"
        for entity in ENTITIES
        for column in entity.values
    ]
    state = open_join_state(spark, state_dir, PORTFOLIO).read()
    return state.selectExpr(
        "client_id", *value_exprs, f"{is_complete(PORTFOLIO)} AS is_complete"
    )


def portfolio_warm_start_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Bootstrap the portfolio stream from the table dumps, so existing clients join on their first change.

    The first run loads the dumps into state, keeping each client's latest payment. The initial load
    emits no rows.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    state = open_join_state(spark, job.state_dir, PORTFOLIO)
    if not state.has(INITIAL_LOAD_BATCH):
        dumps = {
            CLIENTS: read_export(spark, source_dir, "client_dump"),
            COMPANIES: read_export(spark, source_dir, "company_dump"),
            PAYMENTS: latest(
                read_export(spark, source_dir, "payment_dump"),
                PAYMENTS.key,
                ["tm_ms", "amount"],
            ),
        }
        initial_changes = union_all(
            as_initial_changes(dump, entity) for entity, dump in dumps.items()
        )
        state.apply(INITIAL_LOAD_BATCH, to_full_slots(initial_changes, PORTFOLIO))
    return _run_changelog(job, PORTFOLIO)


def client_company_changelog(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Maintain the join of clients and their companies and emit its upsert changelog."""
    return _run_changelog(
        StreamJob(spark, source_dir, output_dir, state_dir, pace), CLIENT_COMPANY
    )


def company_change_alerts_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Append an alert to ``Alerts`` whenever a client's stored ``company_id`` changes.

    Initial inserts, re-inserts after a delete and company renames raise no alert. The old company comes
    from state, since before images can be stale. The name is null if the client has no row at that point.
    """
    old = f"previous_{COMPANIES.slot}"
    new = f"running_{COMPANIES.slot}"
    client = f"running_{CLIENTS.slot}"

    def detect_company_changes(replayed: DataFrame) -> DataFrame:
        return replayed.filter(
            f"{old}._live AND {new}._live AND {old}.company_id != {new}.company_id"
        ).selectExpr(
            "seq",
            "client_id",
            f"{old}.company_id AS old_company_id",
            f"{new}.company_id AS new_company_id",
            f"{new}.company_name AS new_company_name",
            *(
                f"CASE WHEN {client}._live THEN {client}.{column} END AS {column}"
                for column in ("name", "surname")
            ),
        )

    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    alerts = job.output(
        "Alerts",
        "seq bigint, client_id bigint, old_company_id bigint, new_company_id bigint, new_company_name string,"
        " name string, surname string",
    )
    run_key_join(job, CLIENT_COMPANY, AFTER_FIRST, {alerts: detect_company_changes})
    return alerts.read()


def portfolio_declared_tables_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    strict: bool = False,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Maintain the portfolio over a keyless payment table, with one row per unretracted payment.

    Clients are read as upserts, with the before image taking precedence. Companies (keyed) and payments
    (keyless) are read as additions and retractions. Writes the join's changelog to ``Portfolio`` and
    returns its net result.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    payer_join = KeyJoin(
        PORTFOLIO.label,
        (CLIENTS, COMPANIES),
        ("name", "surname", "company_id", "company_name"),
    )
    interpretations = {CLIENTS: BEFORE_FIRST, COMPANIES: SIGNED, LEDGER: SIGNED}
    join = KeylessJoin(job, payer_join, LEDGER)
    job.run_on_changes(job.interpreted(interpretations, strict=strict), join.apply)
    return join.changelog.total()


def portfolio_upsert_sink_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Upsert portfolios into a table for external readers, tolerating out-of-order batches.

    Each row reflects the change with the highest ``seq``, and ``version_seq`` is the maximum across a
    portfolio's three inputs. Readers open the table with ``get_portfolio_table`` and see only complete batches.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    portfolios = get_portfolio_table(spark, job.output_dir)
    job.run_upserts(
        stream_key_join_updates(job, PORTFOLIO), portfolios, stands=_HAS_PORTFOLIO
    )
    return portfolios.read()


def get_portfolio_table(spark: SparkSession, output_dir: str) -> ResultTable:
    """Return the table that ``portfolio_upsert_sink_stream`` maintains in its output directory."""
    schema = f"{PORTFOLIO.schema}, version_seq bigint"
    return ResultTable(spark, f"{output_dir}/{PORTFOLIO.label}", schema, PORTFOLIO.key)


def company_totals_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Maintain the count, sum and maximum of current portfolio amounts per company in ``CompanyTotals``.

    Each update retracts the client's previous contribution and adds the new one. A maximum cannot be
    retracted, so the state holds portfolio counts per company and amount, and only companies whose counts
    change are re-aggregated.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    contributions = ResultTable(
        spark,
        f"{job.state_dir}/shares",
        "client_id bigint, company_id bigint, amount int",
        ["client_id"],
    )
    amounts = open_multiset_table(
        spark,
        f"{job.state_dir}/amounts",
        "company_id bigint, amount int",
        ["company_id"],
    )
    totals = ResultTable(
        spark,
        f"{job.output_dir}/CompanyTotals",
        "company_id bigint, portfolios bigint, total_amount bigint, max_amount int",
        ["company_id"],
    )

    def update_totals(batch_id: int) -> None:
        batch_updates = contributions.updates_of(batch_id)
        additions = batch_updates.filter(_HAS_PORTFOLIO).selectExpr(
            "company_id", "amount", "1 AS _weight"
        )
        retractions = contributions.read(
            batch_id - 1, matching=batch_updates.select("client_id")
        )
        amounts.apply(
            batch_id,
            additions.union(
                retractions.selectExpr("company_id", "amount", "-1 AS _weight")
            ),
        )
        affected_companies = (
            amounts.changes_of(batch_id).select("company_id").distinct()
        )
        updated_totals = aggregate(
            union_all(
                [
                    amounts.read(batch_id, matching=affected_companies),
                    affected_companies,
                ]
            ),
            ["company_id"],
            "sum(_weight) AS portfolios",
            "sum(_weight * amount) AS total_amount",
            "max(amount) AS max_amount",
        )
        totals.update(batch_id, updated_totals, stands="portfolios IS NOT NULL")

    updates = stream_key_join_updates(
        job, replace(PORTFOLIO, columns=("company_id", "amount"))
    ).drop("version_seq")
    job.run_upserts(updates, contributions, stands=_HAS_PORTFOLIO, then=update_totals)
    return totals.read()


def _run_changelog(job: StreamJob, join: KeyJoin) -> DataFrame:
    changelog = job.output(join.label, changelog_schema(join))
    run_key_join(job, join, AFTER_FIRST, {changelog: join_changelog})
    return changelog.read()
