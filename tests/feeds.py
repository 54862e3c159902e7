"""Builders for small source datasets in tests. All people, companies and corrupted messages are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from changefold.entity import Entity
from changefold.model import ENTITIES

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECORD_SCHEMA = {
    "seq": "int64",
    "partition_no": "int32",
    "log_offset": "int64",
    "logged_at": _TIMESTAMP_TYPE,
    "msg_key": "string",
    "msg_value": "binary",
}
_COMPANY_SCHEMA = {
    "client_id": "int64",
    "company_id": "int64",
    "company_name": "string",
}
_OTHER_TABLE_SCHEMAS = {
    "client_dump": {
        "client_id": "int64",
        **dict.fromkeys(["name", "surname", "patronymic", "sex"], "string"),
    },
    "company_dump": _COMPANY_SCHEMA,
    "company_extract": _COMPANY_SCHEMA,
    "payment_dump": {"client_id": "int64", "amount": "int32", "tm_ms": "int64"},
    "offset_commits": {
        "group_name": "string",
        "topic": "string",
        "partition_no": "int32",
        "next_offset": "int64",
        "committed_at": _TIMESTAMP_TYPE,
    },
    "events": {
        "event_id": "int64",
        "user_id": "int64",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
}


class Record(NamedTuple):
    topic: str
    seq: int
    partition_no: int
    log_offset: int
    logged_at: datetime
    msg_key: str | None
    msg_value: bytes | None


def client(client_id: int, name: str = "Ann", patronymic: str | None = None) -> dict:
    return {
        "clientId": client_id,
        "name": name,
        "surname": "Lee",
        "patronymic": patronymic,
        "sex": "F",
    }


def company(client_id: int, company_id: int, name: str | None = None) -> dict:
    name = f"firm {company_id}" if name is None else name
    return {"clientId": client_id, "companyId": company_id, "companyName": name}


def payment(client_id: int, amount: int, tm_ms: int = 1000) -> dict:
    return {"clientId": client_id, "amount": amount, "tmMs": tm_ms}


def envelope(op: str, before: dict | None = None, after: dict | None = None) -> bytes:
    return json.dumps(
        {"before": before, "after": after, "op": op},
        separators=(",", ":"),
        ensure_ascii=False,
    ).encode()


def make_sequential_records(
    messages: Iterable[tuple[str, bytes | None]], first_seq: int = 1
) -> list[Record]:
    """Build records with consecutive sequence numbers from ``(topic, value)`` pairs."""
    return [
        Record(topic, seq, 0, seq, START_TIME + timedelta(seconds=seq), None, value)
        for seq, (topic, value) in enumerate(messages, first_seq)
    ]


def write_source(
    source_dir: Path,
    records: Sequence[Record],
    tables: Mapping[str, list[tuple]] | None = None,
) -> str:
    """Write all source tables as Parquet. Tables that are not provided are written empty."""
    add_records(source_dir, records)
    for name, columns in _OTHER_TABLE_SCHEMAS.items():
        _write(source_dir / f"{name}.parquet", columns, (tables or {}).get(name, []))
    return str(source_dir)


def add_records(
    source_dir: Path, records: Sequence[Record], entities: Iterable[Entity] = ENTITIES
) -> None:
    """Append the records as one new Parquet file per topic."""
    for entity in entities:
        topic_dir = source_dir / f"{entity.table}.parquet"
        topic_dir.mkdir(parents=True, exist_ok=True)
        topic_rows = [record[1:] for record in records if record.topic == entity.topic]
        _write(
            topic_dir / f"part-{len(list(topic_dir.iterdir()))}.parquet",
            _RECORD_SCHEMA,
            topic_rows,
        )


def _write(path: Path, columns: Mapping[str, object], rows: Sequence[tuple]) -> None:
    row_dicts = [dict(zip(columns, row, strict=True)) for row in rows]
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(row_dicts, pa.schema(columns)), temp_path)
    temp_path.rename(path)


# Low cardinality makes duplicate rows, reverted values and key collisions common. Client 7 is a hot key.
_CLIENT_IDS = [7] * 6 + [-(2**63), -3, 0, 1, 2, 3, 4, 5, 6, 8, 9, 2**63 - 1]
_TEXTS = [
    "Ann",
    "Ann",
    "Ann ",
    "ann",
    "",
    "null",
    "Пётр 🌿",
    'a "b"\\n\r\n\t\x01\x1f\x7f /',
    "12",
]
_AMOUNTS = [100, 100, 250, 0, -40, 2**31 - 1, -(2**31)]
_MIDNIGHTS = [START_TIME + timedelta(days) for days in (0, 31, 60, 74, 91)]
_TIMES = [
    midnight + timedelta(microseconds=shift)
    for midnight in _MIDNIGHTS
    for shift in (-1, 0, 400, 900, 10**9)
]
_PAYMENT_TIMES = [
    0,
    -1,
    -(2**63),
    2**63 - 1,
    *(int(midnight.timestamp()) * 1000 for midnight in _MIDNIGHTS[1:4]),
]


def generate_fuzz_records(seed: int = 1, records_per_topic: int = 260) -> list[Record]:
    """Generate shuffled records with ``seq`` ties across topics, boundary values and all kinds of corruption."""
    rng = random.Random(seed)
    records = []
    for entity in ENTITIES:
        offsets = [0, 60, 2**40]
        for seq in sorted(
            rng.sample(
                range(-records_per_topic // 2, records_per_topic), records_per_topic
            )
        ):
            partition = rng.choice([0, 0, 1, 2])
            offsets[partition] += rng.choice([1] * 12 + [2, 3, 70, 200])
            offset = offsets[partition] - rng.choice([0] * 9 + [1, 2, 30])
            client_id = (
                rng.choice(_CLIENT_IDS) if rng.random() < 0.9 else rng.randrange(20, 45)
            )
            key = rng.choice(
                [f'{{"clientId":{client_id}}}'] * 6
                + [None, f'{{"clientId":0{client_id}}}', ""]
            )
            value = _generate_fuzz_value(rng, entity.topic, client_id)
            records.append(
                Record(
                    entity.topic, seq, partition, offset, rng.choice(_TIMES), key, value
                )
            )
    rng.shuffle(records)
    return records


def generate_fuzz_exports(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the non-topic tables that accompany ``generate_fuzz_records``."""
    rng = random.Random(seed)

    def generate_dump_rows(topic: str, client_ids: Iterable[int]) -> list[tuple]:
        return [
            tuple(_generate_fuzz_image(rng, topic, client_id).values())
            for client_id in client_ids
        ]

    def sample_rows(count: int, *columns: Sequence) -> list[tuple]:
        return [tuple(map(rng.choice, columns)) for _ in range(count)]

    known_ids = sorted({*_CLIENT_IDS, *range(20, 50)})
    groups = ["clients-group", "companies-group", "payments-group", "audit-group"]
    topics = ["clients", "companies", "payments", "Clients"]
    return {
        "client_dump": generate_dump_rows("clients", rng.sample(known_ids, 30)),
        "company_dump": generate_dump_rows("companies", rng.sample(known_ids, 30)),
        "company_extract": generate_dump_rows("companies", rng.sample(known_ids, 35)),
        "payment_dump": generate_dump_rows(
            "payments", rng.choices(_CLIENT_IDS + known_ids, k=90)
        ),
        "offset_commits": sample_rows(
            70,
            groups,
            topics,
            range(4),
            [0, 63, 64, 130, 500, 501, 2**40 + 90],
            _TIMES[:3],
        ),
        "events": sample_rows(
            120,
            [1, 2],
            [None, 1, 2, 3],
            [None, "a", "A", "a "],
            [None, 1.5, float("nan")],
            [None, "", "ﬁ", "🌿"],
        ),
    }


def _generate_fuzz_image(rng: random.Random, topic: str, client_id: int) -> dict:
    if topic == "clients":
        return client(client_id, rng.choice(_TEXTS), rng.choice([None, None, "", "Bo"]))
    if topic == "companies":
        return company(
            client_id,
            rng.choice([1, 1, 2, 3, -4, 10 + client_id % 50]),
            rng.choice(_TEXTS),
        )
    return payment(client_id, rng.choice(_AMOUNTS), rng.choice(_PAYMENT_TIMES))


def _generate_fuzz_value(
    rng: random.Random, topic: str, client_id: int
) -> bytes | None:
    row = _generate_fuzz_image(rng, topic, client_id)
    updated = _generate_fuzz_image(rng, topic, client_id)
    other = _generate_fuzz_image(rng, topic, rng.choice(_CLIENT_IDS))
    valid_changes = [("c", None, row)] * 3 + [
        ("r", None, row),
        ("u", row, updated),
        ("u", row, updated),
        ("u", row, row),
    ]
    valid_changes += [("u", other, row), ("d", row, None), ("d", row, None)]
    edge_case = (
        rng.choice(["c", "r", "u", "d", "t", "C", "u ", ""]),
        rng.choice([None, other]),
        rng.choice([None, row]),
    )
    value = envelope(*(rng.choice(valid_changes) if rng.random() < 0.8 else edge_case))
    if rng.random() < 0.75:
        return value
    equivalent_encodings = [
        json.dumps(json.loads(value), indent=2).encode(),
        json.dumps(
            {**json.loads(value), "source": {"ids": [1, True]}, "Op": 1.5, "": []},
            sort_keys=True,
        ).encode(),
        value.replace(b":%d," % client_id, b':"%d",' % client_id),
        value.replace(b":%d," % client_id, b":%d.0," % client_id),
    ]
    malformed = [
        None,
        None,
        b"",
        b"\xff" + value,
        value[:-9],
        value + b" ok",
        value[:-1] + b',"op":"d"}',
        b"null",
    ]
    schema_violations = [
        value.replace(b'"op"', b'"OP"'),
        value.replace(b":%d," % client_id, b":0.5,"),
    ]
    wrapped = [
        b'{"payload":%b}' % value,
        b"[1,%b,%b]" % (value, value),
        json.dumps(value.decode()).encode(),
    ]
    return rng.choice(
        equivalent_encodings * 2 + malformed + schema_violations + wrapped
    )
