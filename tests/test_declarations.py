"""Tests for entities and joins declared in Python or SQL."""

import pytest

from changefold import Entity, Field, KeyJoin
from changefold.model import CLIENTS, COMPANIES, LEDGER
from changefold.sources.catalog import load_entity_from_catalog
from changefold.sources.topics import RECORD_SCHEMA

ORDER_ID_FIELD = Field("orderId", "bigint")


def test_entity_loaded_from_catalog_matches_python_declaration(spark, tmp_path):
    spark.sql(f"""
        CREATE TABLE orders_feed ({RECORD_SCHEMA}) USING parquet LOCATION '{tmp_path}'
        TBLPROPERTIES ('changefold.topic' = 'orders', 'changefold.primary' = 'order_id',
                       'changefold.columns' = 'orderId BIGINT NOT NULL, note STRING',
                       'changefold.rename.note' = 'order_note')""")
    expected = Entity(
        "orders",
        (ORDER_ID_FIELD, Field("note", "string", False, "order_note")),
        key=("order_id",),
    )
    assert load_entity_from_catalog(spark, "orders_feed") == expected


@pytest.mark.parametrize(
    "declare, complaint",
    [
        (lambda: Field("a b", "int"), "identifier"),
        (lambda: Field("price", "decimal(9,2)"), "type"),
        (lambda: Entity("it's", (ORDER_ID_FIELD,)), "topic name"),
        (lambda: Entity("orders", (ORDER_ID_FIELD, Field("order_id", "int"))), "twice"),
        (
            lambda: Entity("orders", (ORDER_ID_FIELD, Field("seq", "int"))),
            "change rows need",
        ),
        (
            lambda: Entity(
                "orders",
                (ORDER_ID_FIELD, Field("note", "string", False)),
                key=("note",),
            ),
            "required columns",
        ),
        (lambda: KeyJoin.of("Mixed", CLIENTS, LEDGER), "same primary key"),
        (lambda: KeyJoin("Twice", (CLIENTS, CLIENTS), ()), "different topics"),
        (
            lambda: KeyJoin("Unknown", (CLIENTS, COMPANIES), ("amount",)),
            "exactly one table",
        ),
        (lambda: CLIENTS.renamed(nickname="name"), "no columns"),
        (lambda: CLIENTS.extended(Field("age", "int")), "required field"),
    ],
)
def test_invalid_declaration_raises_value_error(declare, complaint):
    with pytest.raises(ValueError, match=complaint):
        declare()
