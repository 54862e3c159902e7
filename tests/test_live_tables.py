"""Tests for live tables: side outputs, the read cost of small batches, and schema evolution."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from changefold.model import CLIENTS, COMPANIES, ENTITIES, PAYMENTS, PORTFOLIO
from changefold.operators.changes import EVERY_IMAGE
from changefold.operators.encoding import as_inserts, encode
from changefold.plans.expected import with_shared_ctes
from changefold.sources.feeds import read_changes
from changefold.streaming.joins import open_join_state, to_full_slots
from tests.brute_force import alerts_in, upgraded_changelog
from tests.feeds import (
    START_TIME,
    add_records,
    client,
    company,
    envelope,
    make_sequential_records,
    payment,
    generate_fuzz_records,
    write_source,
)
from tests.support import (
    JOBS,
    assert_matches_expected_sql,
    to_multiset,
    counting_reads,
    run_duckdb,
)

COPIES_PER_CLIENT_SQL = (
    "SELECT client_id, count(*) AS copies FROM payments GROUP BY client_id"
)
SIGNED_SEQS_SQL = "SELECT topic, seq FROM signed_rows WHERE topic != 'clients'"


def unused_records(source_dir, topics, used_records_sql):
    reason_expr = "coalesce(reason, CASE WHEN list_contains(ops, op) THEN 'missing_image' ELSE 'unknown_op' END)"
    ops_expr = "CASE topic WHEN 'clients' THEN ['c', 'u', 'd'] ELSE ['c', 'r', 'u', 'd'] END AS ops"
    sql = f"""SELECT topic, seq, msg_value, {reason_expr} FROM (SELECT *, {ops_expr} FROM decoded)
              ANTI JOIN ({used_records_sql}) USING (topic, seq) WHERE topic IN {topics}"""
    return to_multiset(run_duckdb(source_dir, with_shared_ctes(sql)))


def max_scan_to_input_ratio(spark, source_path, job_name):
    messages = [(CLIENTS.topic, envelope("c", after=client(n))) for n in range(500)]
    messages += [
        (COMPANIES.topic, envelope("c", after=company(n, n % 7))) for n in range(500)
    ]
    messages += [
        (PAYMENTS.topic, envelope("c", after=payment(n % 500, n)))
        for n in range(20_000)
    ]
    source = write_source(source_path, make_sequential_records(messages))
    with counting_reads(spark) as read_metrics:
        assert JOBS[job_name](spark, source).first()
    return read_metrics["most_bytes"] / sum(
        file.stat().st_size for file in source_path.glob("*_topic.parquet/*")
    )


def read_quarantined_records(spark, output):
    return to_multiset(
        spark.read.parquet(str(output / "quarantine")).select(
            "topic", "seq", "msg_value", "reason"
        )
    )


@pytest.mark.parametrize(
    "name, entity",
    [
        ("keyed_company_table_job", COMPANIES),
        ("keyless_payment_table_job", PAYMENTS),
        ("retract_changelog", PAYMENTS),
    ],
)
def test_every_record_is_written_to_changelog_or_quarantine(
    spark, rough_dir, tmp_path, name, entity
):
    JOBS[name](spark, rough_dir, str(tmp_path))
    columns = ["seq", "step_no", "row_kind", *entity.columns]
    expected_sql = with_shared_ctes(
        f"SELECT {', '.join(columns)} FROM signed_rows WHERE topic = '{entity.topic}'"
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / entity.label)).select(columns)
    ) == to_multiset(run_duckdb(rough_dir, expected_sql))
    assert read_quarantined_records(spark, tmp_path) == unused_records(
        rough_dir, [entity.topic], SIGNED_SEQS_SQL
    )


def test_declared_tables_join_quarantines_records_skipped_by_each_read_mode(
    spark, rough_dir, tmp_path
):
    JOBS["portfolio_declared_tables_job"](spark, rough_dir, str(tmp_path))
    used_records_sql = f"{SIGNED_SEQS_SQL} UNION SELECT topic, seq FROM table_touches WHERE topic = 'clients'"
    assert read_quarantined_records(spark, tmp_path) == unused_records(
        rough_dir, ["clients", "companies", "payments"], used_records_sql
    )


def test_keyed_continuous_query_changelog_matches_batch_result_despite_column_name_collision(
    spark, tmp_path
):
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    for offset in range(2):
        add_records(source, generate_fuzz_records()[offset::2])
        changelog_df = JOBS["continuous_sql_changelog"](
            spark, str(source), output, sql=COPIES_PER_CLIENT_SQL, keyed=True
        )
    assert changelog_df.columns == [
        "batch_no",
        "row_kind",
        "_copies",
        "client_id",
        "copies",
    ]
    net_counts = Counter()
    for _, row_kind, multiplicity, *row in changelog_df.collect():
        net_counts[tuple(row)] += multiplicity if row_kind == "+I" else -multiplicity
    assert net_counts == to_multiset(spark.sql(COPIES_PER_CLIENT_SQL))
    assert net_counts == to_multiset(
        JOBS["sql_over_cdc"](spark, str(source), sql=COPIES_PER_CLIENT_SQL)
    )
    with pytest.raises(ValueError, match="another standing_query"):
        JOBS["continuous_sql_changelog"](spark, str(source), output)


@pytest.mark.parametrize(
    "sql, complaint",
    [
        ("SELECT sex, name AS SEX FROM clients", "different names"),
        ("SELECT sex FROM clients", "must return"),
    ],
)
def test_invalid_continuous_query_is_rejected_before_stream_starts(
    spark, rough_dir, sql, complaint
):
    with pytest.raises(ValueError, match=complaint):
        JOBS["continuous_sql_changelog"](spark, rough_dir, sql=sql, keyed=True)


@pytest.mark.parametrize(
    "name, options",
    [
        ("portfolio_state_job", {}),
        ("portfolio_declared_tables_job", {}),
        ("continuous_sql_changelog", {"sql": COPIES_PER_CLIENT_SQL, "keyed": True}),
    ],
)
def test_small_batch_reads_under_ten_percent_of_state(spark, tmp_path, name, options):
    num_keys = 300_000
    source = write_source(tmp_path / "source", [])
    output = str(tmp_path / "output")
    payments_df = spark.range(num_keys).selectExpr(
        "id AS client_id", "1 AS amount", "id AS tm_ms"
    )
    encode(
        as_inserts(payments_df, PAYMENTS), PAYMENTS, keep=["after.client_id AS seq"]
    ).selectExpr(
        "seq",
        "0 AS partition_no",
        "seq AS log_offset",
        "current_timestamp() AS logged_at",
        "msg_key",
        "msg_value",
    ).write.parquet(
        f"{source}/payment_topic.parquet/first"
    )
    JOBS[name](spark, source, output, **options)

    *payment_client_ids, company_client_id = random.Random(5).sample(
        range(num_keys), 10
    )
    messages = [
        (PAYMENTS.topic, envelope("c", after=payment(client_id, 2)))
        for client_id in payment_client_ids
    ]
    messages += [(COMPANIES.topic, envelope("c", after=company(company_client_id, 1)))]
    add_records(
        tmp_path / "source",
        make_sequential_records(messages, first_seq=num_keys),
        [CLIENTS, COMPANIES, PAYMENTS],
    )
    with counting_reads(spark) as read_metrics:
        JOBS[name](spark, source, output, **options)
    assert read_metrics["rows"] < num_keys / 10


@pytest.mark.parametrize("name", ["table_print_sink", "portfolio_table_job"])
def test_join_outputs_have_bounded_read_amplification(spark, tmp_path, name):
    assert max_scan_to_input_ratio(spark, tmp_path, name) < 3


def test_warm_start_handles_nulls_duplicates_and_batch_without_changes(
    spark, tmp_path, as_if_huge
):
    dumps = {
        "client_dump": [(1, None, "Lee", None, "f")] * 2
        + [(None, "Ann", "Lee", None, "f")],
        "company_dump": [(1, 5, ""), (None, 6, "Six")],
        "payment_dump": [(1, 10, 0), (None, 20, 0)],
    }
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    write_source(source, make_sequential_records([(PAYMENTS.topic, None)]), dumps)
    assert JOBS["portfolio_warm_start_stream"](spark, str(source), output).isEmpty()
    messages = [
        (PAYMENTS.topic, envelope("c", after=payment(client_id, 30, 7)))
        for client_id in (1, 2, None)
    ]
    add_records(source, make_sequential_records(messages, first_seq=2) * 4)
    changelog_df = JOBS["portfolio_warm_start_stream"](spark, str(source), output)
    assert changelog_df.collect() == [
        (2, "payments", "+U", 1, None, "Lee", 5, "", 30, 7)
    ]


def test_batch_can_be_replayed_when_state_was_saved_without_key_sizes(
    spark, rough_dir, tmp_path, as_if_huge
):
    name = "portfolio_state_job"
    state_dir = str(tmp_path / "state")
    slots_df = to_full_slots(
        read_changes(spark, rough_dir, *ENTITIES, reading=EVERY_IMAGE), PORTFOLIO
    )
    open_join_state(spark, state_dir, PORTFOLIO).apply(0, slots_df)
    assert_matches_expected_sql(
        JOBS[name](spark, rough_dir, str(tmp_path / "output"), state_dir),
        rough_dir,
        name,
    )


@pytest.mark.parametrize("source", ["sample_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name, plainly",
    [
        ("user_state_alerts_stream", alerts_in),
        ("schema_upgrade_stream", upgraded_changelog),
    ],
)
def test_streams_with_sequential_rules_match_python_reference(
    spark, request, source, name, plainly
):
    source_dir = request.getfixturevalue(source)
    assert to_multiset(JOBS[name](spark, source_dir)) == plainly(source_dir)


def test_new_field_is_decoded_only_after_schema_upgrade_including_late_records(
    spark, tmp_path
):
    channels = ["web", 5, None, "web", 5, "web", "shop"]
    days = [0, 73, 74, 75, 76, 77, 10]
    records = make_sequential_records(
        ("payments", envelope("c", after=payment(1, 5) | {"channel": channel}))
        for channel in channels
    )
    dated_records = [
        record._replace(logged_at=START_TIME + timedelta(day))
        for record, day in zip(records, days, strict=True)
    ]
    changelog_df = JOBS["schema_upgrade_stream"](
        spark, write_source(tmp_path, dated_records)
    )
    assert sorted(changelog_df.select("seq", "row_kind", "channel").collect()) == [
        (1, "+I", None),
        (4, "+U", "web"),
        (7, "+U", "shop"),
    ]
