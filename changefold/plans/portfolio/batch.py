"""Batch jobs that compute portfolios, their changelog and historical snapshots from stored topics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from changefold.concurrency import run_concurrently
from changefold.functions.columns import LOG_DATE, listed, utc_midnight
from changefold.model import CLIENTS, COMPANIES, ENTITIES, PAYMENTS, PORTFOLIO
from changefold.operators.changelogs import upsert_changes
from changefold.operators.changes import (
    Interpretation,
    UpsertInterpretation,
    skipped,
    filter_change_rows,
)
from changefold.operators.key_joins import (
    is_complete,
    join_changelog,
    join_current,
    join_history,
    select_join_inputs,
    last_seq,
    latest_slots,
    replay,
    replay_changes,
    replay_periods,
    to_slots,
)
from changefold.operators.relational import aggregate
from changefold.scratch import staged
from changefold.sources.feeds import read_changes, read_interpreted
from changefold.sources.tables import resolve_output_dir, write_table

# Default snapshot dates: the month ends of Q1 2024.
MONTH_ENDS = ("2024-01-31", "2024-02-29", "2024-03-31")


def portfolio_current(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute every client's current portfolio from the three raw topics in one run.

    A client has a portfolio only if all three tables have a row for them. The portfolio uses the latest
    payment by arrival order. Writes ``Portfolio``, and ``quarantine`` with the reason for each skipped record.
    """
    output_path = resolve_output_dir(spark, output_dir)
    with staged(
        select_join_inputs(
            read_interpreted(spark, source_dir, *ENTITIES), PORTFOLIO, "skipped"
        )
    ) as rows:
        portfolios, _ = run_concurrently(
            spark,
            lambda: write_table(
                join_current(filter_change_rows(rows), PORTFOLIO),
                f"{output_path}/{PORTFOLIO.label}",
            ),
            lambda: write_table(skipped(rows), f"{output_path}/quarantine"),
        )
    return portfolios


def portfolio_changelog_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    image: Literal["after", "before"] = "after",
) -> DataFrame:
    """Replay the stored topics into the portfolio's upsert changelog.

    Emits one row per change and affected portfolio, so applying the rows in ``seq`` and ``topic`` order
    reproduces the current portfolios. ``image`` selects which image of an update is applied.
    """
    return _backfill(
        spark, source_dir, output_dir, UpsertInterpretation(image), join_changelog
    )


def portfolio_history_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    image: Literal["after", "before"] = "after",
    deletes: bool = True,
) -> DataFrame:
    """Replay the stored topics, joining each upserted row to the client's latest rows from the other topics.

    Unlike the changelog, the history includes no-op updates. A delete suppresses output for its client
    until that table has a row for them again, unless ``deletes`` is false.
    """
    return _backfill(
        spark,
        source_dir,
        output_dir,
        UpsertInterpretation(image, deletes=deletes),
        join_history,
    )


def portfolio_daily_net_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one net portfolio change per client and UTC day, for consumers that load daily.

    Changes are grouped by log date, and those that cancel out within a day produce no row.
    The output is partitioned by ``log_date``.
    """
    changes = select_join_inputs(
        read_changes(spark, source_dir, *ENTITIES), PORTFOLIO, LOG_DATE
    )
    daily = upsert_changes(
        replay_periods(to_slots(changes, PORTFOLIO), PORTFOLIO, "log_date"),
        ["log_date"],
    )
    return write_table(
        daily,
        f"{resolve_output_dir(spark, output_dir)}/{PORTFOLIO.label}",
        partition_by=["log_date"],
    )


def portfolio_month_end_snapshots(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    dates: Sequence[str] = MONTH_ENDS,
) -> DataFrame:
    """Build a snapshot of the portfolio table as of the end of each given UTC day.

    A snapshot includes all changes logged by then, however late they arrived. The topics are read once for
    all dates. The output is partitioned by ``as_of``.
    """
    days = sorted({date.fromisoformat(day) for day in dates})
    if not days:
        raise ValueError("give at least one date")
    when_clauses = " ".join(
        f"WHEN logged_at < {utc_midnight(day + timedelta(1))} THEN DATE '{day}'"
        for day in days
    )
    changes = read_changes(spark, source_dir, *ENTITIES).filter(
        f"logged_at < {utc_midnight(days[-1] + timedelta(1))}"
    )
    slots = to_slots(
        select_join_inputs(changes, PORTFOLIO, f"CASE {when_clauses} END AS since"),
        PORTFOLIO,
    )
    date_literals = listed(f"DATE '{day}'" for day in days)
    snapshots = (
        replay_periods(slots, PORTFOLIO, "since")
        .selectExpr("*", f"explode(array({date_literals})) AS as_of")
        .filter(
            "new_row IS NOT NULL AND as_of >= since AND (until IS NULL OR as_of < until)"
        )
        .selectExpr("as_of", "new_row.*")
    )
    return write_table(
        snapshots,
        f"{resolve_output_dir(spark, output_dir)}/{PORTFOLIO.label}",
        partition_by=["as_of"],
    )


def incomplete_portfolios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clients with some rows but no portfolio, showing which rows never arrived or were deleted."""
    status_exprs = [
        f"CASE WHEN {entity.slot} IS NULL THEN 'never' WHEN {entity.slot}._live THEN 'present' ELSE 'removed' END"
        f" AS {name}_status"
        for name, entity in {
            "client": CLIENTS,
            "company": COMPANIES,
            "payment": PAYMENTS,
        }.items()
    ]
    changes = read_changes(spark, source_dir, *ENTITIES).selectExpr(
        "topic", "seq", "_weight", "client_id"
    )
    return (
        latest_slots(to_slots(changes, PORTFOLIO), PORTFOLIO)
        .filter(
            f"NOT {is_complete(PORTFOLIO)} AND ({' OR '.join(f'{entity.slot}._live' for entity in ENTITIES)})"
        )
        .selectExpr("client_id", *status_exprs, f"{last_seq(PORTFOLIO)} AS last_seq")
    )


def portfolio_completion_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the delay until each client's first complete portfolio, and report which topic completed it.

    The delay is measured from the client's first upsert using producer timestamps, so late-arriving
    records can make it negative.
    """
    event_struct = "struct(seq, topic, unix_millis(logged_at) AS millis)"
    key_only_join = replace(PORTFOLIO, columns=())
    upserts = replay_changes(
        read_changes(spark, source_dir, *ENTITIES), key_only_join, "logged_at"
    ).filter("_weight > 0")
    return (
        aggregate(
            upserts,
            ["client_id"],
            f"min({event_struct}) AS began",
            f"min({event_struct}) FILTER (WHERE new_row IS NOT NULL) AS completed",
        )
        .filter("completed IS NOT NULL")
        .selectExpr(
            "client_id",
            "began.seq AS first_seq",
            "completed.seq AS completed_seq",
            "completed.topic AS completed_topic",
            "completed.millis - began.millis AS wait_ms",
        )
    )


def _backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    reading: Interpretation,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    path = f"{resolve_output_dir(spark, output_dir)}/{PORTFOLIO.label}"
    with staged(
        select_join_inputs(
            read_changes(spark, source_dir, *ENTITIES, reading=reading), PORTFOLIO
        )
    ) as changes:
        return write_table(
            transform(replay(to_slots(changes, PORTFOLIO), PORTFOLIO)), path
        )
