"""User-defined tables support the same batch and streaming joins as the built-in tables."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from changefold import Entity, Field, KeyJoin
from changefold.operators.changes import AFTER_FIRST
from changefold.operators.key_joins import join_changelog, replay_changes
from changefold.session import COMPACTION_INTERVAL
from changefold.sources.feeds import read_changes
from changefold.streaming import Pace, StreamJob
from changefold.streaming.foreign_key_joins import ForeignKeyJoin
from changefold.streaming.joins import changelog_schema, run_key_join
from changefold.streaming.keyed_rules import KeyedRule, run_keyed_rule
from tests.feeds import add_records, envelope, make_sequential_records
from tests.support import settings

KEY_FIELDS = (Field("shop", "string"), Field("orderId", "int"))
ORDERS = Entity(
    "shop.orders", (*KEY_FIELDS, Field("total", "double")), key=("shop", "order_id")
)
PARCELS = Entity(
    "shop.parcels",
    (*KEY_FIELDS, Field("from", "string", required=False)),
    key=("shop", "order_id"),
)
SHIPPED_JOIN = KeyJoin.of("Shipped", ORDERS, PARCELS)


def order(shop, total):
    return {"shop": shop, "orderId": 1, "total": total}


def parcel(shop, origin):
    return {"shop": shop, "orderId": 1, "from": origin}


RECORDS = make_sequential_records(
    [
        (ORDERS.topic, envelope("c", after=order("north", 9.5))),
        (PARCELS.topic, envelope("c", after=parcel("south", "depot"))),
        (PARCELS.topic, envelope("c", after=parcel("north", None))),
        (ORDERS.topic, envelope("u", order("north", 9.5), order("north", 12))),
        (ORDERS.topic, envelope("u", order("north", 12), order("south", 12))),
        (PARCELS.topic, envelope("d", parcel("south", "depot"))),
    ]
)
EXPECTED_CHANGELOG = [
    (3, PARCELS.topic, "+I", "north", 1, 9.5, None),
    (4, ORDERS.topic, "+U", "north", 1, 12.0, None),
    (5, ORDERS.topic, "+I", "south", 1, 12.0, "depot"),
    (5, ORDERS.topic, "-D", "north", 1, 12.0, None),
    (6, PARCELS.topic, "-D", "south", 1, 12.0, "depot"),
]


def test_batch_replay_with_composite_key(spark, tmp_path):
    add_records(tmp_path, RECORDS, SHIPPED_JOIN.entities)
    changes_df = read_changes(spark, str(tmp_path), ORDERS, PARCELS)
    assert (
        sorted(join_changelog(replay_changes(changes_df, SHIPPED_JOIN)).collect())
        == EXPECTED_CHANGELOG
    )


def test_long_running_stream_compacts_state_periodically(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    add_records(source, RECORDS[:2], SHIPPED_JOIN.entities)
    job = StreamJob(
        spark, str(source), str(output), pace=Pace(every="200 milliseconds", max_lag=0)
    )
    changelog_sink = job.output(SHIPPED_JOIN.label, changelog_schema(SHIPPED_JOIN))
    with settings(spark, {COMPACTION_INTERVAL.name: "1"}), ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(
            run_key_join,
            job,
            SHIPPED_JOIN,
            AFTER_FIRST,
            {changelog_sink: join_changelog},
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                for record in RECORDS[2:]:
                    add_records(
                        source,
                        [record],
                        [ORDERS if record.topic == ORDERS.topic else PARCELS],
                    )
                    query.processAllAvailable()
            finally:
                query.stop()
        future.result()
    assert sorted(changelog_sink.read().collect()) == EXPECTED_CHANGELOG
    assert len(list(output.glob("_state/slots/*/batch=*"))) == 3


def test_ddl_tables_support_shared_and_internal_column_names(spark, tmp_path):
    shared_ddl = "id INT NOT NULL, status STRING"
    orders = Entity.from_ddl(
        "orders",
        f"{shared_ddl}, live BOOLEAN, op STRING",
        key=["id"],
        rename={"op": "operator"},
    )
    parcels = Entity.from_ddl("parcels", f"{shared_ddl}, weight DOUBLE", key=["id"])
    join = KeyJoin.of("Shipped", orders, parcels.renamed(status="parcel_status"))
    messages = [
        (
            "orders",
            envelope("c", after={"id": 1, "status": "paid", "live": False, "op": "Bo"}),
        ),
        ("parcels", envelope("c", after={"id": 1, "status": "sent", "weight": -2.5})),
    ]
    add_records(tmp_path / "source", make_sequential_records(messages), join.entities)
    job = StreamJob(spark, str(tmp_path / "source"))
    changelog_sink = job.output(join.label, changelog_schema(join))
    run_key_join(job, join, AFTER_FIRST, {changelog_sink: join_changelog})
    assert [row.asDict() for row in changelog_sink.read_numbered().collect()] == [
        {
            "seq": 2,
            "topic": "parcels",
            "row_kind": "+I",
            "id": 1,
            "status": "paid",
            "live": False,
            "operator": "Bo",
        }
        | {"parcel_status": "sent", "weight": -2.5, "batch": 0}
    ]


def test_foreign_key_join_rejects_conflicting_column_names(spark, tmp_path):
    parcels = Entity.from_ddl(
        "parcels", "id INT NOT NULL, depot INT, status STRING", key=["id"]
    )
    depots = Entity.from_ddl(
        "depots", "depot INT NOT NULL, status STRING", key=["depot"]
    )
    with pytest.raises(ValueError, match="status"):
        ForeignKeyJoin(StreamJob(spark, str(tmp_path)), "Stored", parcels, depots)


def test_keyed_rule_retains_state_of_idle_keys_across_runs(spark, tmp_path):
    def update_state(state, event):
        state["totals"].append(event["total"])
        return [state] if event["row_kind"] == "-D" else None

    rule = KeyedRule(
        "shop string, order_id int",
        "totals array<double>",
        {"totals": []},
        "totals array<double>",
        update_state,
    )
    for records in (RECORDS[:3], RECORDS[3:]):
        add_records(tmp_path / "source", records, [ORDERS])
        job = StreamJob(spark, str(tmp_path / "source"), str(tmp_path / "output"))
        closed_orders_df = run_keyed_rule(job, "Closed", rule, {ORDERS: AFTER_FIRST})
    assert closed_orders_df.collect() == [("north", 1, [9.5, 12.0, 12.0])]


def test_readme_example_runs(spark, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = re.search(r"(?s)## Your own tables.*?```python\n(.*?)```", readme)[1]
    messages = [
        ("orders", envelope("c", after={"orderId": 1, "total": 5, "status": "paid"})),
        ("parcels", envelope("c", after={"orderId": 1, "status": "sent"})),
    ]
    add_records(
        tmp_path / "feed",
        make_sequential_records(messages),
        [Entity(topic, KEY_FIELDS) for topic in ("orders", "parcels")],
    )
    namespace = {"spark": spark}
    exec(example.replace("/data", str(tmp_path)), namespace)
    output_df = spark.read.parquet(str(tmp_path / "out/shipped/Shipped")).drop("batch")
    assert (
        namespace["changelog"].collect()
        == output_df.collect()
        == [(2, "parcels", "+I", 1, 5, "paid", "sent")]
    )
