"""Record-by-record reference implementation of the topic semantics in plain Python."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from typing import NamedTuple

import pyarrow.parquet as pq

from changefold.entity import Entity, Field
from changefold.model import ENTITIES, PAYMENTS


class Event(NamedTuple):
    topic: str
    seq: int
    logged_at: datetime
    op: str
    before: tuple | None
    after: tuple | None

    @property
    def row(self) -> tuple:
        return (
            (self.before or self.after)
            if self.op == "d"
            else (self.after or self.before)
        )

    @property
    def touched(self) -> set[int]:
        return (
            {self.row[0], self.before[0]}
            if self.op == "u" and self.before
            else {self.row[0]}
        )


def read_change_events(source_dir: str) -> list[Event]:
    """Return the change events with a known op and at least one row image, sorted by topic and ``seq``."""
    events = []
    for entity in ENTITIES:
        for record in pq.read_table(f"{source_dir}/{entity.table}.parquet").to_pylist():
            _, op, before, after = reference_decode(record["msg_value"], entity)
            if op in ("c", "r", "u", "d") and (before or after):
                events.append(
                    Event(
                        entity.topic,
                        record["seq"],
                        record["logged_at"],
                        op,
                        before,
                        after,
                    )
                )
    return sorted(events)


def compute_ledger(source_dir: str) -> Counter:
    """Return the net count of each ``(client_id, amount, tm_ms)`` payment, keeping only positive counts."""
    net_counts = Counter()
    for topic, _, _, op, before, after in read_change_events(source_dir):
        deltas = {"u": [(before, -1), (after, 1)], "d": [(before, -1)]}.get(
            op, [(after, 1)]
        )
        if topic == "payments" and all(image for image, _ in deltas):
            for image, weight in deltas:
                net_counts[image] += weight
    return +net_counts


def alerts_in(source_dir: str) -> Counter:
    """Return a ``(client_id, alert_no, seq, events, balance)`` alert each time a client's balance reaches 100,000.

    Each alert resets the client's balance and event count.
    """
    alerts = Counter()
    alert_counts = Counter()
    event_counts = Counter()
    balances = Counter()
    for topic, seq, _, op, before, after in read_change_events(source_dir):
        deltas = {"u": [(before, -1), (after, 1)], "d": [(before, -1)]}.get(
            op, [(after, 1)]
        )
        if topic != "payments" or not all(image for image, _ in deltas):
            continue
        for client_id in {image[0] for image, _ in deltas}:
            event_counts[client_id] += 1
            balances[client_id] += sum(
                sign * image[1] for image, sign in deltas if image[0] == client_id
            )
            if balances[client_id] >= 100_000:
                alert_counts[client_id] += 1
                alerts[
                    client_id,
                    alert_counts[client_id],
                    seq,
                    event_counts.pop(client_id),
                    balances.pop(client_id),
                ] += 1
    return alerts


def upgraded_changelog(source_dir: str) -> Counter:
    """Return the payments upsert changelog, adding ``channel`` to the schema at the first record of 15 March 2024."""
    entity, state, changelog = PAYMENTS, {}, Counter()
    for record in (
        pq.read_table(f"{source_dir}/payment_topic.parquet").sort_by("seq").to_pylist()
    ):
        if record["logged_at"] >= datetime(2024, 3, 15, tzinfo=UTC):
            entity = PAYMENTS.extended(Field("channel", "string", required=False))
        event = Event(
            "payments",
            record["seq"],
            record["logged_at"],
            *reference_decode(record["msg_value"], entity)[1:],
        )
        for client_id in (
            event.touched if event.op in ("c", "r", "u", "d") and event.row else ()
        ):
            old = state.get(client_id)
            is_upsert = event.op != "d" and client_id == event.row[0]
            new = state[client_id] = (*event.row, None)[:4] if is_upsert else None
            if old != new:
                changelog[
                    event.seq, "+I" if not old else "+U" if new else "-D", *(new or old)
                ] += 1
    return changelog


def parse_json(value: bytes) -> object:
    """Parse a single strict JSON value, reading numbers as Decimal. Raise ValueError on invalid input."""

    def reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict[str, object]:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    def reject_constant(name: str) -> None:
        raise ValueError(name)

    return json.loads(
        value.decode(),
        object_pairs_hook=reject_duplicate_keys,
        parse_constant=reject_constant,
        parse_int=Decimal,
        parse_float=Decimal,
    )


def reference_decode(value: bytes | None, entity: Entity) -> tuple:
    """Decode a message value into ``(reason, op, before, after)``."""
    if value is None:
        return "tombstone", None, None, None
    try:
        document = parse_json(value)
    except ValueError:
        return "bad_json", None, None, None
    return parse_envelope(document, entity)


def parse_envelope(document: object, entity: Entity) -> tuple:
    """Extract ``(reason, op, before, after)`` from a parsed JSON value."""
    if not isinstance(document, dict):
        return "not_object", None, None, None
    if not isinstance(document.get("op"), str):
        return "bad_op", None, None, None
    try:
        return (
            None,
            document["op"],
            _image(document.get("before"), entity),
            _image(document.get("after"), entity),
        )
    except ValueError:
        return "bad_image", None, None, None


def _image(image: object, entity: Entity) -> tuple | None:
    if image is None:
        return None
    if not isinstance(image, dict):
        raise ValueError("not an object")
    return tuple(
        _parse_field_value(image.get(field.member), field) for field in entity.fields
    )


def _parse_field_value(value: object, field: Field) -> object:
    if (
        value is None
        and not field.required
        or field.type == "string"
        and isinstance(value, str)
    ):
        return value
    if isinstance(value, str) and re.fullmatch("-?[0-9]+", value):
        value = Decimal(value)
    limit = {"int": 2**31, "bigint": 2**63}.get(field.type, 0)
    if isinstance(value, Decimal) and -limit <= value < limit and value == int(value):
        return int(value)
    raise ValueError(field.member)
