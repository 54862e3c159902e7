"""Flatten CDC envelopes into change rows.

Consumers apply different semantics to the same envelope. An ``Interpretation`` defines which ops are
accepted, which image supplies the row, and when an update also retracts the old row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import DataFrame

from changefold.entity import Entity
from changefold.functions.columns import listed, quoted


class InterpretationRules(NamedTuple):
    """SQL expressions over ``op``, ``before`` and ``after`` that implement an interpretation."""

    skip_reason: str  # why the envelope is skipped, or null
    fatal: str  # whether the envelope fails the job in strict mode
    paired: str  # whether it emits two rows, numbered by ``step_no``
    row_kind: str  # +I, -U, +U or -D; may use ``step_no``
    image: str  # the row's values; may use ``row_kind``


class Interpretation(Protocol):
    """Defines how a topic's envelopes map to change rows."""

    def rules(self, entity: Entity) -> InterpretationRules: ...


def is_rekey(entity: Entity) -> str:
    """Return a SQL predicate matching updates that change the row's key."""
    key_changed = (
        " OR ".join(f"before.{column} != after.{column}" for column in entity.key)
        or "false"
    )
    return f"coalesce(op = 'u' AND ({key_changed}), false)"


@dataclass(frozen=True)
class UpsertInterpretation:
    """Interpret a topic as full-row upserts and deletes by key.

    ``image`` sets which image takes precedence when both are present. With ``after``, deletes still prefer
    ``before``, and an update that changes the key also deletes the old key. With ``before``, updates
    apply their old values, which suits producers that put the new row in both images.

    ``ops`` lists the accepted ops; None accepts any. With ``deletes`` disabled, rows are never removed and
    a delete upserts its image like any other event. Strict mode fails on an op that is not accepted
    or, if ``ops`` is None, on an envelope without images.
    """

    image: Literal["after", "before"] = "after"
    ops: tuple[str, ...] | None = ("c", "r", "u", "d")
    deletes: bool = True

    def __post_init__(self) -> None:
        if self.image not in ("after", "before"):
            raise ValueError(f"image must be 'after' or 'before', not {self.image!r}")

    def rules(self, entity: Entity) -> InterpretationRules:
        missing_images = "(before IS NULL AND after IS NULL)"
        unknown_op = (
            "false"
            if self.ops is None
            else f"op NOT IN ({listed(map(quoted, self.ops))})"
        )
        paired = is_rekey(entity) if self.image == "after" and self.deletes else "false"
        prefer_before = (
            "true" if self.image == "before" else "op = 'd' OR row_kind = '-D'"
        )
        return InterpretationRules(
            skip_reason=f"CASE WHEN {unknown_op} THEN 'unknown_op' WHEN {missing_images} THEN 'missing_image' END",
            fatal=missing_images if self.ops is None else unknown_op,
            paired=paired,
            row_kind=f"""
                CASE WHEN op IN ('c', 'r') THEN '+I'
                     WHEN op = 'd' AND {self.deletes} THEN '-D'
                     WHEN {paired} THEN IF(step_no = 0, '-D', '+I')
                     ELSE '+U' END""",
            image=f"IF({prefer_before}, coalesce(before, after), coalesce(after, before))",
        )


@dataclass(frozen=True)
class RetractInterpretation:
    """Interpret a topic as row additions and retractions. No key is required.

    Inserts and snapshot reads add ``after``, deletes retract ``before``, and updates do both. An
    envelope with an unknown op or a missing required image is skipped, or fails the job in strict mode.
    """

    def rules(self, entity: Entity) -> InterpretationRules:
        skip_reason = """
            CASE WHEN op NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op'
                 WHEN op != 'd' AND after IS NULL OR op IN ('u', 'd') AND before IS NULL THEN 'missing_image' END"""
        return InterpretationRules(
            skip_reason=skip_reason,
            fatal=f"{skip_reason} IS NOT NULL",
            paired="op = 'u'",
            row_kind="CASE op WHEN 'u' THEN IF(step_no = 0, '-U', '+U') WHEN 'd' THEN '-D' ELSE '+I' END",
            image="IF(row_kind IN ('-U', '-D'), before, after)",
        )


@dataclass(frozen=True)
class PerRowInterpretation:
    """Select each row's interpretation by a string column, so that several can be compared in one pass."""

    column: str
    readings: Mapping[str, Interpretation]

    def rules(self, entity: Entity) -> InterpretationRules:
        def build_case_expr(expressions: Sequence[str]) -> str:
            cases = " ".join(
                f"WHEN {quoted(name)} THEN {sql}"
                for name, sql in zip(self.readings, expressions)
            )
            return f"CASE {self.column} {cases} END"

        return InterpretationRules(
            *map(
                build_case_expr,
                zip(
                    *(
                        interpretation.rules(entity)
                        for interpretation in self.readings.values()
                    )
                ),
            )
        )


AFTER_FIRST = UpsertInterpretation()
BEFORE_FIRST = UpsertInterpretation(image="before", ops=("c", "u", "d"))
EVERY_IMAGE = UpsertInterpretation(image="before", ops=None, deletes=False)
SIGNED = RetractInterpretation()


def interpret(
    decoded: DataFrame,
    entity: Entity,
    interpretation: Interpretation,
    *,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten decoded records into change rows, plus one row for each skipped record.

    Every row has ``topic``, ``seq``, ``logged_at`` and ``op``. A change row adds ``step_no``,
    ``row_kind``, ``_weight`` (1 to upsert or add, -1 to delete or retract) and the entity's columns. A
    skipped row instead holds the original record and the reason in the ``skipped`` struct.
    ``keep`` lists additional input columns to pass through.
    """
    rules = interpretation.rules(entity)
    skip_reason = rules.skip_reason
    if strict:
        error_message = f"concat({skip_reason}, ' in topic ', topic, ' at seq ', seq, ' with op \"', op, '\"')"
        skip_reason = f"IF({rules.fatal}, raise_error({error_message}), {skip_reason})"
    skipped_record = "struct(topic, seq, partition_no, log_offset, logged_at, msg_key, msg_value, _reason AS reason)"
    return (
        decoded.selectExpr("*", f"coalesce(reason, {skip_reason}) AS _reason")
        .selectExpr(
            "*",
            f"explode(IF(_reason IS NULL AND {rules.paired}, array(0, 1), array(0))) AS step_no",
        )
        .selectExpr(
            "*", f"CASE WHEN _reason IS NULL THEN {rules.row_kind} END AS row_kind"
        )
        .selectExpr("*", f"CASE WHEN _reason IS NULL THEN {rules.image} END AS _image")
        .selectExpr(
            *("topic", "seq", "logged_at", "op", "step_no", "row_kind"),
            "CASE WHEN _reason IS NULL THEN IF(startswith(row_kind, '+'), 1, -1) END AS _weight",
            "_image.*",
            f"CASE WHEN _reason IS NOT NULL THEN {skipped_record} END AS skipped",
            *keep,
        )
    )


def filter_change_rows(interpreted: DataFrame) -> DataFrame:
    """Return the change rows from the output of ``interpret``."""
    return interpreted.filter("_weight IS NOT NULL").drop("skipped")


def skipped(interpreted: DataFrame) -> DataFrame:
    """Return the skipped records from the output of ``interpret``, unchanged and with their ``reason``."""
    return interpreted.filter("_weight IS NULL").select("skipped.*")


def change_rows(
    decoded: DataFrame,
    entity: Entity,
    interpretation: Interpretation = AFTER_FIRST,
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert decoded records to change rows; see ``interpret`` for the output columns."""
    return filter_change_rows(interpret(decoded, entity, interpretation, keep=keep))


def as_initial_changes(snapshot: DataFrame, entity: Entity) -> DataFrame:
    """Convert a table snapshot to change rows with a null ``seq``, so they sort before all topic records."""
    return snapshot.selectExpr(
        f"'{entity.topic}' AS topic",
        *entity.columns,
        "CAST(NULL AS BIGINT) AS seq",
        "1 AS _weight",
    )


def is_usable(entity: Entity, interpretation: Interpretation = AFTER_FIRST) -> str:
    """Return a SQL predicate matching decoded records that produce at least one change row."""
    return f"(reason IS NULL AND {interpretation.rules(entity).skip_reason} IS NULL)"
