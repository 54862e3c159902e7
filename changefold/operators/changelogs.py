"""Convert transitions between consecutive row versions into changelog rows.

The versions are the struct columns ``old_row`` and ``new_row``, where null means that the key has no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changefold.entity import Entity
from changefold.functions.columns import listed
from changefold.operators.relational import aggregate
from changefold.operators.running import with_running_aggregates
from changefold.scratch import stage


def upsert_changes(versions: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns, ``row_kind`` and the row: new values for ``+I`` and ``+U``, old for ``-D``."""
    return (
        versions.filter("old_row IS DISTINCT FROM new_row")
        .selectExpr(
            *keep,
            "CASE WHEN old_row IS NULL THEN '+I' WHEN new_row IS NULL THEN '-D' ELSE '+U' END AS row_kind",
            "coalesce(new_row, old_row) AS _row",
        )
        .selectExpr(*keep, "row_kind", "_row.*")
    )


def retract_changes(versions: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Like ``upsert_changes``, but an update also emits ``-U`` with the old values."""
    change_pair = """array(named_struct('row_kind', IF(new_row IS NULL, '-D', '-U'), '_row', old_row),
                      named_struct('row_kind', IF(old_row IS NULL, '+I', '+U'), '_row', new_row))"""
    return (
        versions.filter("old_row IS DISTINCT FROM new_row")
        .selectExpr(*keep, f"inline({change_pair})")
        .filter("_row IS NOT NULL")
        .selectExpr(*keep, "row_kind", "_row.*")
    )


def version_spans(versions: DataFrame, entity: Entity) -> DataFrame:
    """Build SCD Type 2 history, one row per key and version, from ``seq``, the key, ``old_row`` and ``new_row``.

    Each change closes the previous version, opens a new one, or both. A running count of opened versions
    assigns the same ``version_no`` to a version's start and end, which is then used to pair them.
    """
    transitions = stage(
        versions.filter("old_row IS DISTINCT FROM new_row").selectExpr(
            *entity.key,
            "seq",
            "new_row",
            "old_row IS NOT NULL AS closes",
            "IF(new_row IS NULL, 0L, 1L) AS opens",
        )
    )
    boundaries = """array(
        IF(closes, named_struct('version_no', previous_opens, 'opening', false), NULL),
        IF(opens = 1, named_struct('version_no', running_opens, 'opening', true), NULL))"""
    numbered = with_running_aggregates(
        transitions, entity.key, ["seq"], {"opens": "sum"}
    )
    return aggregate(
        numbered.selectExpr(
            *entity.key, "seq", "new_row", f"inline({boundaries})"
        ).filter("version_no IS NOT NULL"),
        [*entity.key, "version_no"],
        *(
            f"max(new_row.{column}) FILTER (WHERE opening) AS {column}"
            for column in entity.values
        ),
        "max(seq) FILTER (WHERE opening) AS valid_from_seq",
        "max(seq) FILTER (WHERE NOT opening) AS valid_to_seq",
        "every(opening) AS is_current",
    )


def field_changes(decoded: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per changed field of each update, with the old and new values as strings."""
    field_structs = listed(
        f"named_struct('field_name', '{field.member}', 'old_value', CAST(before.{field.column} AS STRING),"
        f" 'new_value', CAST(after.{field.column} AS STRING))"
        for field in entity.fields
    )
    key_cols = [f"after.{column}" for column in entity.key]
    return (
        decoded.filter("op = 'u' AND before != after")
        .selectExpr("topic", "seq", "after", f"inline(array({field_structs}))")
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr("topic", "seq", "field_name", *key_cols, "old_value", "new_value")
    )
