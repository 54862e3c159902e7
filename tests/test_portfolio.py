"""Test the portfolio jobs on small scenarios with hand-computed expected results."""

import pytest
from pyspark.errors import StreamingQueryException

from changefold.operators.changes import AFTER_FIRST
from changefold.plans.portfolio.batch import (
    portfolio_changelog_backfill,
    portfolio_current,
    portfolio_daily_net_changes,
    portfolio_history_backfill,
    portfolio_month_end_snapshots,
)
from changefold.plans.portfolio.live import portfolio_state_job, portfolio_table_job
from tests.feeds import (
    add_records,
    client,
    company,
    envelope,
    make_sequential_records,
    payment,
    write_source,
)

SCENARIO_MESSAGES = [
    ("clients", envelope("c", after=client(1, "Ann"))),
    ("payments", envelope("c", after=payment(1, 100))),
    ("companies", envelope("c", after=company(1, 2))),
    ("payments", envelope("c", after=payment(1, 250, tm_ms=5))),
    ("companies", envelope("u", company(1, 2), company(1, 3))),
    ("payments", envelope("u", payment(1, 250, tm_ms=5), payment(1, 250, tm_ms=5))),
    ("clients", envelope("d", client(1, "Ann"))),
    ("payments", envelope("u", payment(1, 250, tm_ms=5), payment(1, 400))),
    ("clients", envelope("c", after=client(1, "Anna"))),
]
# Synthetic records that are invalid for some or all jobs.
INVALID_MESSAGES = [
    ("clients", None),
    ("clients", b"{"),
    ("payments", envelope("c")),
    ("companies", envelope("t", company(9, 1))),
]


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("story"),
        make_sequential_records(SCENARIO_MESSAGES + INVALID_MESSAGES),
    )


def format_rows_by_seq(df, *columns):
    selected_columns = columns or [
        name
        for name in ("row_kind", "name", "company_id", "amount")
        if name in df.columns
    ]
    return [
        " ".join(map(str, row))
        for row in sorted(df.select("seq", *selected_columns).collect())
    ]


def test_table_job_prefers_before_images_and_applies_deletes(
    spark, story_dir, tmp_path
):
    changelog_df = portfolio_table_job(spark, story_dir, str(tmp_path))
    assert format_rows_by_seq(changelog_df) == [
        "3 +I Ann 2 100",
        "4 +U Ann 2 250",
        "7 -D Ann 2 250",
        "9 +I Anna 2 250",
    ]

    def read_output(table_name, *columns):
        return format_rows_by_seq(
            spark.read.parquet(str(tmp_path / table_name)), *columns
        )

    assert read_output("Client", "row_kind", "name") == [
        "1 +I Ann",
        "7 -D Ann",
        "9 +I Anna",
    ]
    assert read_output("Companies", "row_kind", "company_id") == ["3 +I 2"]
    assert read_output("Payments", "row_kind", "amount") == [
        "2 +I 100",
        "4 +U 250",
        "4 -U 100",
    ]
    assert read_output("quarantine", "reason") == [
        "10 tombstone",
        "11 bad_json",
        "12 missing_image",
        "13 unknown_op",
    ]


def test_after_images_apply_updates_in_stream_and_backfill(spark, story_dir):
    expected = [
        "3 +I Ann 2 100",
        "4 +U Ann 2 250",
        "5 +U Ann 3 250",
        "7 -D Ann 3 250",
        "9 +I Anna 3 400",
    ]
    assert (
        format_rows_by_seq(portfolio_changelog_backfill(spark, story_dir)) == expected
    )
    assert (
        format_rows_by_seq(portfolio_table_job(spark, story_dir, reading=AFTER_FIRST))
        == expected
    )


def test_state_job_emits_on_every_event_and_ignores_deletes(spark, story_dir):
    expected = [
        "3 Ann 2 100",
        *(f"{seq} Ann 2 250" for seq in range(4, 9)),
        "9 Anna 2 250",
    ]
    assert format_rows_by_seq(portfolio_state_job(spark, story_dir)) == expected
    assert (
        format_rows_by_seq(
            portfolio_history_backfill(spark, story_dir, image="before", deletes=False)
        )
        == expected
    )


def test_history_emits_no_rows_between_client_delete_and_reinsert(spark, story_dir):
    expected = [
        "3 Ann 2 100",
        "4 Ann 2 250",
        "5 Ann 3 250",
        "6 Ann 3 250",
        "9 Anna 3 400",
    ]
    assert format_rows_by_seq(portfolio_history_backfill(spark, story_dir)) == expected


def test_portfolio_includes_only_clients_in_all_three_tables(spark, tmp_path):
    inserts = [("clients", envelope("c", after=client(n))) for n in range(1, 11)]
    inserts += [
        ("companies", envelope("c", after=company(n, 100 + n))) for n in range(1, 11)
    ]
    inserts += [("payments", envelope("c", after=payment(n, n))) for n in range(1, 8)]
    company_updates = [
        ("companies", envelope("u", company(n, 200 + n), company(n, 200 + n)))
        for n in range(1, 11)
    ]
    source_dir = write_source(tmp_path, make_sequential_records(inserts))
    add_records(tmp_path, make_sequential_records(company_updates, first_seq=100))
    rows = sorted(
        portfolio_table_job(spark, source_dir)
        .select("row_kind", "client_id", "company_id")
        .collect()
    )
    assert rows == [
        (kind, n, base + n)
        for kind, base in (("+I", 100), ("+U", 200))
        for n in range(1, 8)
    ]


@pytest.mark.parametrize(
    "job, message",
    [
        (portfolio_table_job, 'unknown_op in topic companies at seq 13 with op "t"'),
        (portfolio_state_job, 'missing_image in topic payments at seq 12 with op "c"'),
    ],
)
def test_strict_mode_fails_before_writing_output(
    spark, story_dir, tmp_path, job, message
):
    with pytest.raises(StreamingQueryException, match=message):
        job(spark, story_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.rglob("batch=*"))


def test_current_portfolio_quarantines_invalid_records(spark, story_dir, tmp_path):
    assert portfolio_current(spark, story_dir, str(tmp_path)).collect() == [
        (1, "Anna", "Lee", 3, "firm 3", 400, 1000)
    ]
    quarantined = (
        spark.read.parquet(str(tmp_path / "quarantine")).orderBy("seq").collect()
    )
    assert [
        (record.topic, record.msg_value) for record in quarantined
    ] == INVALID_MESSAGES


def test_existing_output_is_not_overwritten(spark, story_dir, tmp_path):
    (tmp_path / "Portfolio").mkdir()
    (tmp_path / "Portfolio/precious").write_text("kept")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        portfolio_changelog_backfill(spark, story_dir, str(tmp_path))
    assert (tmp_path / "Portfolio/precious").read_text() == "kept"


def test_daily_and_month_end_exports_are_partitioned_by_date(
    spark, story_dir, tmp_path
):
    portfolio_daily_net_changes(spark, story_dir, str(tmp_path / "daily"))
    dates = ["2023-12-31", "2025-06-30", "2024-01-01"]
    portfolio_month_end_snapshots(spark, story_dir, str(tmp_path / "ends"), dates=dates)
    partition_dirs = sorted(path.name for path in tmp_path.glob("*/Portfolio/*=*"))
    assert partition_dirs == [
        "as_of=2024-01-01",
        "as_of=2025-06-30",
        "log_date=2024-01-01",
    ]
