"""Convert tables to CDC envelopes and serialize envelopes as topic messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changefold.entity import Entity
from changefold.functions.columns import listed
from changefold.functions.messages import envelope_json, key_json

# The row image that identifies the record an envelope applies to.
EFFECTIVE_IMAGE = "IF(op = 'd', coalesce(before, after), coalesce(after, before))"


def as_inserts(df: DataFrame, entity: Entity) -> DataFrame:
    """Wrap each row in an insert envelope."""
    null_image = f"CAST(NULL AS struct<{entity.schema}>)"
    return df.selectExpr(
        f"{null_image} AS before", f"{_image(entity)} AS after", "'c' AS op"
    )


def as_updates(df: DataFrame, entity: Entity) -> DataFrame:
    """Wrap each row in an update envelope, using it as both images because its old values are unknown."""
    return df.selectExpr(
        f"{_image(entity)} AS before", f"{_image(entity)} AS after", "'u' AS op"
    )


def diff_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame, entity: Entity
) -> DataFrame:
    """Return the key and envelope of each insert, update and delete between two snapshots of a keyed table."""
    before = old_snapshot.selectExpr(*entity.key, f"{_image(entity)} AS before")
    after = new_snapshot.selectExpr(*entity.key, f"{_image(entity)} AS after")
    return (
        before.join(after, list(entity.key), "full")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            "*",
            "CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op",
        )
    )


def encode(
    envelopes: DataFrame, entity: Entity, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize envelopes as messages with ``topic``, ``msg_key`` and canonical JSON bytes in ``msg_value``."""
    return envelopes.selectExpr(
        f"'{entity.topic}' AS topic",
        *keep,
        f"{key_json(entity, EFFECTIVE_IMAGE)} AS msg_key",
        f"CAST({envelope_json(entity)} AS BINARY) AS msg_value",
    )


def _image(entity: Entity) -> str:
    return f"CAST(struct({listed(entity.columns)}) AS struct<{entity.schema}>)"
