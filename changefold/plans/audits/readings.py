"""Compare interpretations of the same topics. Each audit decodes them once for both interpretations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import Entity
from changefold.functions.columns import listed, quoted
from changefold.model import ENTITIES, LEDGER, PAYMENTS, PORTFOLIO
from changefold.operators.changes import (
    AFTER_FIRST,
    BEFORE_FIRST,
    EVERY_IMAGE,
    SIGNED,
    PerRowInterpretation,
    Interpretation,
    UpsertInterpretation,
    change_rows,
)
from changefold.operators.key_joins import (
    select_join_inputs,
    joined_row,
    latest_slots,
    to_slots,
)
from changefold.operators.relational import aggregate
from changefold.operators.snapshots import latest
from changefold.sources.feeds import read_decoded
from changefold.sources.topics import union_per_topic


def image_choice_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find stored rows that are incorrect when before images are preferred, to help plan their repair.

    The two ``seq`` columns identify the change that wrote the final row under each interpretation.
    """
    interpretations = {
        "before_first": UpsertInterpretation(image="before"),
        "after_first": AFTER_FIRST,
    }
    finding_expr = """
        CASE WHEN after_first IS NULL THEN 'before_first_only' WHEN before_first IS NULL THEN 'after_first_only'
             ELSE 'different' END AS finding"""

    def audit_topic(entity: Entity) -> DataFrame:
        row_expr = f"struct(seq, struct({listed(entity.values)}) AS contents)"
        return (
            aggregate(
                _read_latest_changes(spark, source_dir, entity, interpretations).filter(
                    "_weight > 0"
                ),
                ["topic", "client_id"],
                *(
                    f"max({row_expr}) FILTER (WHERE reading = '{name}') AS {name}"
                    for name in interpretations
                ),
            )
            .filter("before_first.contents IS DISTINCT FROM after_first.contents")
            .selectExpr(
                "topic",
                "client_id",
                finding_expr,
                *(f"{name}.seq AS {name}_seq" for name in interpretations),
            )
        )

    return union_per_topic(spark, ENTITIES, audit_topic)


def table_vs_state_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find clients whose final portfolio differs between the table job and the state job.

    The state job never deletes a row and accepts any op, so it covers every client that the table job does.
    """
    interpretations = {"table_job": BEFORE_FIRST, "state_job": EVERY_IMAGE}
    latest_changes = union_per_topic(
        spark,
        ENTITIES,
        lambda entity: _read_latest_changes(spark, source_dir, entity, interpretations),
    )
    slots = latest_slots(
        to_slots(select_join_inputs(latest_changes, PORTFOLIO, "reading"), PORTFOLIO),
        PORTFOLIO,
        "reading",
    )
    mismatch_exprs = listed(
        f"CASE WHEN table_job.{name} != state_job.{name} THEN '{name}' END"
        for name in PORTFOLIO.columns
    )
    return (
        aggregate(
            slots,
            ["client_id"],
            *(
                f"max({joined_row(PORTFOLIO)}) FILTER (WHERE reading = '{name}') AS {name}"
                for name in interpretations
            ),
        )
        .filter("table_job IS DISTINCT FROM state_job")
        .selectExpr(
            "client_id",
            "IF(table_job IS NULL, 'state_only', 'different') AS finding",
            f"CASE WHEN table_job IS NOT NULL THEN concat_ws(',', {mismatch_exprs}) END AS differing",
        )
    )


def stale_payment_overwrites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find clients whose displayed payment (the last to arrive) is older than their newest unretracted payment."""
    payments = aggregate(
        _read_changes_per_reading(
            spark, source_dir, PAYMENTS, {"shown": AFTER_FIRST, "ledger": SIGNED}
        ),
        LEDGER.columns,
        "sum(_weight) FILTER (WHERE reading = 'ledger') AS copies",
        "max(seq) FILTER (WHERE reading = 'shown') AS seq",
        "max_by(_weight, seq) FILTER (WHERE reading = 'shown') AS _weight",
    )
    return (
        aggregate(
            payments,
            ["client_id"],
            "max(struct(seq, _weight, amount, tm_ms)) AS shown",
            "max(struct(tm_ms, amount)) FILTER (WHERE copies > 0) AS newest",
        )
        .filter("shown._weight > 0 AND shown.tm_ms < newest.tm_ms")
        .selectExpr(
            "client_id",
            *(
                f"shown.{column} AS shown_{column}"
                for column in ("amount", "tm_ms", "seq")
            ),
            *(f"newest.{column} AS newest_{column}" for column in ("amount", "tm_ms")),
        )
    )


def _read_changes_per_reading(
    spark: SparkSession,
    source_dir: str,
    entity: Entity,
    interpretations: Mapping[str, Interpretation],
) -> DataFrame:
    """Read a topic's change rows under each interpretation, tagged with its name in the ``reading`` column."""
    explode_expr = f"explode(array({listed(map(quoted, interpretations))})) AS reading"
    decoded = read_decoded(spark, source_dir, entity).selectExpr("*", explode_expr)
    return change_rows(
        decoded,
        entity,
        PerRowInterpretation("reading", interpretations),
        keep=["reading"],
    )


def _read_latest_changes(
    spark: SparkSession,
    source_dir: str,
    entity: Entity,
    interpretations: Mapping[str, Interpretation],
) -> DataFrame:
    return latest(
        _read_changes_per_reading(spark, source_dir, entity, interpretations),
        ["topic", "reading", *entity.key],
    )
