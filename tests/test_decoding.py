"""Tests for the strict decoder and the canonical encoder. The malformed messages here are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changefold.entity import Entity, Field
from changefold.model import CLIENTS, PAYMENTS
from changefold.operators.decoding import decode
from changefold.operators.encoding import as_inserts, as_updates, encode
from tests.brute_force import reference_decode
from tests.feeds import client, envelope, payment
from tests.support import make_df

few_large_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
INSERT_ENVELOPE = envelope("c", after=payment(1, 5))

ENVELOPE_WITH_METADATA = (
    b'{"id":"1e5f","before":null,"after":{"clientId":1,"amount":5,"tmMs":1000,"n":1,"l":"x"},'
    b'"source":{"n":"a,\\"b","l":-0.5e1,"u":null},"op":"c","n":17,"x":{},"e":true}'
)


def decoded(spark, values, entity):
    records_df = make_df(spark, list(enumerate(values)), "seq bigint, msg_value binary")
    return [tuple(row)[2:] for row in sorted(decode(records_df, entity).collect())]


def with_amount(literal):
    return INSERT_ENVELOPE.replace(b":5,", b":%b," % literal.encode())


def with_time(literal):
    return INSERT_ENVELOPE.replace(b":1000", b":" + literal.encode())


def test_integer_field_accepts_only_in_range_whole_numbers_and_digit_strings(spark):
    valid = {
        "7": 7,
        "7.0": 7,
        '"7"': 7,
        '"-007"': -7,
        "-0": 0,
        "-0.0": 0,
        "7e2": 700,
        "70E-1": 7,
        "0e999999": 0,
    }
    valid |= {
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "7." + "0" * 50: 7,
        '"\\u0037"': 7,
    }
    invalid = [
        "7.5",
        "2147483648",
        "1e-400",
        "1e400",
        "1e-999999999",
        "75e-1",
        "7." + "0" * 50 + "1",
        "9" * 45,
    ]
    invalid += [
        '"7.0"',
        '"+7"',
        '" 7"',
        '"7\\n"',
        '""',
        '"٧"',
        '"7e2"',
        "true",
        "null",
        "[7]",
        "{}",
    ]
    results = decoded(
        spark, [with_amount(literal) for literal in [*valid, *invalid]], PAYMENTS
    )
    assert [after.amount for *_, after in results[: len(valid)]] == list(valid.values())
    assert results[len(valid) :] == [("bad_image", None, None, None)] * len(invalid)


def test_large_integers_keep_precision_in_any_notation(spark):
    literals = [
        "9007199254740993.0",
        "9007199254740993e0",
        "9.223372036854775807e18",
        "9.223372036854775808e18",
    ]
    results = decoded(spark, [with_time(literal) for literal in literals], PAYMENTS)
    assert [after and after.tm_ms for *_, after in results] == [
        2**53 + 1,
        2**53 + 1,
        2**63 - 1,
        None,
    ]


def test_rejected_records_report_first_applicable_reason(spark):
    suffixes = [b" ok", b"}", b"]", b",1]", b"\x00", b"\x0c", b"//", INSERT_ENVELOPE]
    values_by_reason = {
        "tombstone": [None],
        "bad_json": [
            *(
                b"",
                b" ",
                b"\xff",
                b"\xef\xbb\xbf" + INSERT_ENVELOPE,
                INSERT_ENVELOPE[:-1],
                INSERT_ENVELOPE.replace(b'"', b"'"),
                b"1,2",
            ),
            *(INSERT_ENVELOPE + suffix for suffix in suffixes),
            *(
                with_amount(literal)
                for literal in ("NaN", "05", "+5", "5.", "05e0", '"a\tb"', '"\\x"')
            ),
            *(
                INSERT_ENVELOPE[:-1] + suffix
                for suffix in (
                    b",}",
                    b',"op":"c"}',
                    b',"\\u006fp":1}',
                    b',"x":[{"a":1,"a":1}]}',
                )
            ),
            b'{"op":"\xc3"}',
            b"c\x01\x01\x01\x011\x012\x013",
        ],
        "not_object": [b"null", b"5", b"true", b'"c"', b"[%b]" % INSERT_ENVELOPE],
        "bad_op": [
            b"{}",
            b'{"op":null}',
            b'{"op":1,"after":1}',
            b'{"OP":"c"}',
            b'{"payload":%b}' % INSERT_ENVELOPE,
        ],
        "bad_image": [
            *(
                b'{"op":"c","before":%b}' % image
                for image in (b"{}", b'""', b"0", b"false", b"[]")
            ),
            INSERT_ENVELOPE.replace(b"amount", b"Amount"),
            envelope("u", {"clientId": 1}, payment(1, 5)),
        ],
    }
    cases = [
        (value, reason)
        for reason, values in values_by_reason.items()
        for value in values
    ]
    results = decoded(spark, [value for value, _ in cases], PAYMENTS)
    assert [
        (value, result[0]) for (value, _), result in zip(cases, results, strict=True)
    ] == cases


def test_json_formatting_does_not_affect_decoding(spark):
    document = json.loads(INSERT_ENVELOPE)
    variants = [
        INSERT_ENVELOPE,
        b" \r\n\t" + INSERT_ENVELOPE + b"\n",
        json.dumps(document, indent=2, separators=(",", " : ")).encode(),
        json.dumps(
            {"op": "c", "after": {"note": "1e5 " * 20_000, **document["after"]}},
            sort_keys=True,
        ).encode(),
        INSERT_ENVELOPE.replace(b"amount", b"\\u0061mount"),
    ]
    assert decoded(spark, variants, PAYMENTS) == [
        (None, "c", None, (1, 5, 1000))
    ] * len(variants)


def test_metadata_is_ignored_unless_it_duplicates_a_key(spark):
    renames = [
        (b'"l":"x"', b'"n":"x"'),
        (b'"l":"x"', b'"amount":5'),
        (b'"u":', b'"n":'),
        (b'"e":', b'"id":'),
    ]
    renames += [
        (b'"e":', b'"source":'),
        (b'"e":', b'"op":'),
        (b'"id":', b'"after":'),
        (b'b","l":', b'}","n":'),
    ]
    values = [
        ENVELOPE_WITH_METADATA,
        *(ENVELOPE_WITH_METADATA.replace(*rename) for rename in renames),
    ]
    for formatted in (
        values,
        [value.replace(b'":', b'": ').replace(b',"', b', "') for value in values],
    ):
        assert [result[0] for result in decoded(spark, formatted, PAYMENTS)] == [
            None
        ] + ["bad_json"] * len(renames)


def test_parser_depth_and_length_limits_do_not_affect_decoding(spark):
    nested = b'[{"a":' * 600 + b"%b" + b"}]" * 600
    key = b"n" * 60_000
    members = [
        b'"x":' + b"[" * 999 + b"]" * 999,
        b'"x":' + nested % b'"]"',
        b'"x":' + b"1" * 1_100,
        b'"%b":1' % key,
    ]
    members += [
        b'"x":-0.' + b"3" * 1_100,
        b'"%b":1,"%b" :2' % (key, key + b"x"),
        b'"x":[' + b"[]," * 999 + b"0]",
    ]
    malformed = [
        b'"x":' + nested % inner for inner in (b"", b'1,"a":2', b"[}", b"1 [ ]", b"[[]")
    ]
    malformed += [
        b'"x":0' + b"1" * 1_100,
        b'"%b":1,"\\u006e%b":2' % (key, key[1:]),
        b'"%b\t":1' % key,
    ]
    values = [
        INSERT_ENVELOPE[:-1] + b"," + member + b"}" for member in members + malformed
    ]
    values += [with_amount("5." + "0" * 1_100), with_amount("5." + "0" * 1_100 + "1")]
    accepted = (None, "c", None, (1, 5, 1000))
    rejected = ("bad_json", None, None, None)
    expected = (
        [accepted] * len(members)
        + [rejected] * len(malformed)
        + [accepted, ("bad_image", None, None, None)]
    )
    assert decoded(spark, values, PAYMENTS) == expected
    assert (
        decoded(
            spark, [value.replace(b'"op"', b'"\\u006fp"') for value in values], PAYMENTS
        )
        == expected
    )


def test_string_fields_reject_other_types_and_only_patronymic_is_nullable(spark):
    without_patronymic = {
        field: value for field, value in client(1).items() if field != "patronymic"
    }
    images = [
        client(1, ""),
        client(1, patronymic=""),
        without_patronymic,
        client(1, "x" * 200_000),
    ]
    images += [
        client(1, 5),
        client(1, None),
        client(1, patronymic=5),
        client(1, patronymic={}),
    ]
    values = [envelope("c", after=image) for image in images]
    results = decoded(spark, values, CLIENTS)
    assert results == [reference_decode(value, CLIENTS) for value in values]
    assert [result[0] for result in results] == [None] * 4 + ["bad_image"] * 4


@st.composite
def damaged(draw, value):
    start = draw(st.integers(0, len(value)))
    replacement = draw(st.text('{}[]",:\\ \n019.eE-+nulxé', max_size=3)).encode()
    return value[:start] + replacement + value[start + draw(st.integers(0, 3)) :]


@pytest.mark.parametrize(
    "entity, value",
    [
        (PAYMENTS, envelope("u", payment(12, 340), payment(-5, 0))),
        (CLIENTS, envelope("u", client(1), client(2, "", "B"))),
        (PAYMENTS, ENVELOPE_WITH_METADATA),
        (PAYMENTS, json.dumps(json.loads(ENVELOPE_WITH_METADATA)).encode()),
    ],
    ids=["payments", "clients", "metadata", "spaced metadata"],
)
@few_large_examples
@given(data=st.data())
def test_decoding_corrupted_messages_matches_python_reference(
    spark, entity, value, data
):
    values = data.draw(st.lists(damaged(value), min_size=300, max_size=300))
    assert decoded(spark, values, entity) == [
        reference_decode(value, entity) for value in values
    ]


@few_large_examples
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.text(), st.none() | st.text()),
        min_size=40,
    )
)
def test_encode_decode_round_trip(spark, clients):
    rows = [
        (client_id, name, "Lee", patronymic, "F")
        for client_id, name, patronymic in clients
    ]
    messages_df = encode(
        as_updates(make_df(spark, rows, CLIENTS.schema), CLIENTS), CLIENTS
    )
    assert [
        (row.before, row.after) for row in decode(messages_df, CLIENTS).collect()
    ] == [(row, row) for row in rows]


def test_messages_are_compact_with_explicit_nulls_and_keyed_by_client(spark):
    clients_df = make_df(
        spark, [(3, 'é"\\\b\x1f\x7f/', "Lee", None, "F")], CLIENTS.schema
    )
    message = encode(as_inserts(clients_df, CLIENTS), CLIENTS).first()
    image = '{"clientId":3,"name":"é\\"\\\\\\b\\u001F\x7f/","surname":"Lee","patronymic":null,"sex":"F"}'
    assert message.msg_key == '{"clientId":3}'
    assert message.msg_value.decode() == f'{{"before":null,"after":{image},"op":"c"}}'


def test_decodes_custom_entity_from_its_declaration(spark):
    fields = (
        Field("note", "string", False),
        Field("weight", "double", column="kilos"),
        Field("inStock", "boolean"),
    )
    values = [
        b'{"before":null,"after":{"note":null,"weight":2.5,"inStock":true},"op":"c"}',
        b'{"op":"c","after":{"inStock":false,"weight":-25e-2}}',
        b'{"op":"c","after":{"inStock":"true","weight":1}}',
        b'{"op":"c","after":{"inStock":true,"weight":"1"}}',
    ]
    results = decoded(spark, values, Entity("parts", fields))
    assert [after for *_, after in results] == [
        (None, 2.5, True),
        (None, -0.25, False),
        None,
        None,
    ]
