"""Streams that emit a row per event preserve arrival order regardless of batching, restarts and topic lag."""

import time
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager

import pytest

from changefold.model import CLIENTS, COMPANIES, PAYMENTS
from changefold.plans.tables.maintenance import superseded_state
from changefold.streaming import Pace, StreamJob, ordering
from changefold.streaming.ordering import ReorderBuffer
from tests.feeds import (
    add_records,
    envelope,
    make_sequential_records,
    payment,
    generate_fuzz_exports,
    generate_fuzz_records,
    write_source,
)
from tests.support import (
    JOBS,
    assert_matches_expected_sql,
    counting_reads,
    started_together,
)

ORDERED_JOBS = [
    "portfolio_table_job",
    "portfolio_state_job",
    "portfolio_warm_start_stream",
    "client_company_changelog",
    "company_change_alerts_stream",
    "drop_redeliveries_stream",
    "table_print_sink",
]


def between(start_seq, end_seq):
    return [
        record
        for record in generate_fuzz_records(seed=4)
        if start_seq <= record.seq < end_seq
    ]


@contextmanager
def kept_running(spark, name, *folders, pace):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(JOBS[name], spark, *map(str, folders), pace=pace)
        while not spark.streams.active:
            assert not future.done(), future.exception()
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            yield query
        finally:
            query.stop()
        future.result()


@pytest.fixture(scope="module")
def runs_at_two_paces(request, spark, tmp_path_factory):
    """Fail each job's first micro-batch before it persists anything, then restart with the default pace.

    The later half of one topic is written first, so its files are out of order.
    """
    root = tmp_path_factory.mktemp("paces")
    late_records = [
        record for record in between(-999, 60) if record.topic == "companies"
    ]
    initial_records = [
        record for record in between(-999, 999) if record not in late_records
    ]
    source_dir = write_source(root / "source", initial_records, generate_fuzz_exports())
    time.sleep(0.01)
    add_records(root / "source", late_records, [COMPANIES])

    def run_until_failure(name):
        with pytest.raises(Exception, match="stopped"):
            JOBS[name](spark, source_dir, str(root / name), pace=Pace(max_files=1))

    def restart_and_verify(name):
        assert_matches_expected_sql(
            JOBS[name](spark, source_dir, str(root / name)), source_dir, name
        )

    def inject_failure(*_):
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ReorderBuffer, "release", inject_failure)
        with started_together(request, run_until_failure) as failed_runs:
            for future in failed_runs.values():
                future.result()
    with started_together(request, restart_and_verify) as restarted_runs:
        wait(restarted_runs.values())
    return restarted_runs


def test_running_job_waits_for_lagging_topic_and_reorders_backlog(spark, tmp_path):
    name = "portfolio_state_job"
    source = tmp_path / "source"
    output = tmp_path / "output"
    write_source(source, between(-999, 0))
    add_records(source, between(0, 100), [CLIENTS, PAYMENTS])
    backlog_dir = tmp_path / "backlog"
    for records in (between(180, 999), between(100, 180)):
        add_records(backlog_dir, records)
        time.sleep(0.01)

    with kept_running(
        spark,
        name,
        source,
        output,
        pace=Pace("100 milliseconds", max_files=1, max_lag=3600),
    ) as query:
        query.processAllAvailable()
        add_records(source, between(0, 100), [COMPANIES])
        query.processAllAvailable()
        for topic_dir in list(backlog_dir.iterdir()):
            topic_dir.rename(source / topic_dir.name / "later")
        query.processAllAvailable()
    assert_matches_expected_sql(
        JOBS[name](spark, str(source), str(output)), str(source), name
    )


def test_idle_topic_blocks_other_topics_only_until_max_lag(spark, tmp_path):
    name = "client_company_changelog"
    source = tmp_path / "source"
    output = tmp_path / "output"
    write_source(
        source,
        [
            record
            for record in between(-999, 999)
            if record.topic == "clients" or record.seq < 0
        ],
    )
    with kept_running(
        spark, name, source, output, pace=Pace("100 milliseconds", max_lag=0.5)
    ) as query:
        deadline = time.monotonic() + 120
        while (
            not (output / "ClientCompany/batch=1").exists()
            and time.monotonic() < deadline
        ):
            query.awaitTermination(1)
        query.processAllAvailable()
    changelog_df = spark.read.parquet(str(output / "ClientCompany"))
    assert changelog_df.filter("(batch = 0) != (seq < 0)").isEmpty()
    assert_matches_expected_sql(changelog_df.drop("batch"), str(source), name)


def test_single_file_can_be_split_into_multiple_batches(spark, rough_dir, tmp_path):
    name = "company_change_alerts_stream"
    assert_matches_expected_sql(
        JOBS[name](spark, rough_dir, str(tmp_path), pace=Pace(min_batches=3)),
        rough_dir,
        name,
    )
    assert {
        row.batch for row in spark.read.parquet(str(tmp_path / "Alerts")).collect()
    } == {0, 1, 2}
    assert superseded_state(spark, str(tmp_path / "_state")).isEmpty()


@pytest.mark.parametrize("max_files", [None, 1])
def test_ordering_does_not_rescan_ingested_files_or_backlog(spark, tmp_path, max_files):
    source = tmp_path / "the sender's 100% feed"
    records = make_sequential_records(
        (PAYMENTS.topic, envelope("c", after=payment(n, n))) for n in range(3_000)
    )
    for start in range(0, len(records), 1_000):
        add_records(source, records[start : start + 1_000], [PAYMENTS])
        time.sleep(0.01)
    job = StreamJob(
        spark, str(source), str(tmp_path / "output"), pace=Pace(max_files=max_files)
    )
    with counting_reads(spark) as read_metrics:
        job.run_in_order(job.records(PAYMENTS), lambda *_: None, [PAYMENTS])
    assert read_metrics["rows"] == 2 * len(records)


@pytest.mark.parametrize("most_named_files", [0, 1, 10])
def test_preserves_order_with_duplicates_tombstones_and_empty_files(
    spark, tmp_path, monkeypatch, most_named_files
):
    monkeypatch.setattr(ordering, "_MOST_NAMED_FILES", most_named_files, raising=False)
    records = make_sequential_records(
        (PAYMENTS.topic, envelope("c", after=payment(1, n)) if n % 3 else None)
        for n in range(12)
    )
    files = [records[8:] * 2, [], records[:8:2], records[1:8:2]]
    for file_records in files:
        add_records(tmp_path / "source", file_records, [PAYMENTS])
        time.sleep(0.01)
    job = StreamJob(
        spark,
        str(tmp_path / "source"),
        str(tmp_path / "output"),
        pace=Pace(max_files=1),
    )
    stream_df = job.records(PAYMENTS)
    emitted_batches = []
    job.run_in_order(
        stream_df,
        lambda _, batch_df: emitted_batches.append(batch_df.sort("seq").collect()),
        [PAYMENTS],
    )
    seqs = sorted(record.seq for file_records in files for record in file_records)
    assert [[row.seq for row in batch] for batch in emitted_batches] == [
        [],
        [],
        seqs[:1],
        seqs[1:],
    ]
    assert list(emitted_batches[-1][0].asDict()) == stream_df.columns
