"""What the topic jobs write, and that other jobs can read it."""

import json
from collections import Counter, defaultdict

import pytest

from changefold.files import Location
from changefold.model import ENTITIES
from changefold.plans.portfolio.batch import (
    portfolio_changelog_backfill,
    portfolio_current,
)
from changefold.plans.portfolio.seeding import seed_and_follow_job
from changefold.plans.topics.delivery import (
    archive_topics_stream,
    drop_redeliveries_stream,
    resume_from_commits,
)
from changefold.plans.topics.publishing import (
    publish_inserts_job,
    publish_updates_job,
    republish_clean_topics,
    snapshot_diff_events,
)
from changefold.plans.topics.rewriting import (
    compact_topics,
    erase_deleted_clients,
    sample_clients_across_topics,
)
from changefold.sources.batches import BatchFolder
from changefold.sources.topics import RECORD_COLUMNS, read_topics
from tests.brute_force import read_change_events, parse_json
from tests.feeds import (
    add_records,
    envelope,
    make_sequential_records,
    payment,
    generate_fuzz_exports,
    generate_fuzz_records,
    write_source,
)
from tests.support import assert_matches_expected_sql, to_multiset

ENTITY_BY_TOPIC = {entity.topic: entity for entity in ENTITIES}


def read_topic_records(spark, folder):
    return to_multiset(read_topics(spark, str(folder), ENTITIES))


def assert_valid_topic_layout(records):
    """``seq`` is unique, offsets count from 0 in its order, and a key keeps to one partition."""
    offsets = defaultdict(list)
    partitions = defaultdict(set)
    for topic, _, partition, offset, _, key, _ in sorted(records.elements()):
        offsets[topic, partition].append(offset)
        partitions[topic, key].add(partition)
    assert len({record[:2] for record in records}) == records.total()
    assert all(found == list(range(len(found))) for found in offsets.values())
    assert all(len(found) == 1 for found in partitions.values())


def test_published_updates_follow_the_inserts_and_reach_the_portfolio(
    spark, rough_dir, tmp_path, as_if_huge
):
    publish_inserts_job(spark, rough_dir, str(tmp_path))
    assert_matches_expected_sql(
        publish_updates_job(spark, rough_dir, str(tmp_path)),
        rough_dir,
        "publish_updates_job",
    )
    assert_valid_topic_layout(read_topic_records(spark, tmp_path))
    exports = generate_fuzz_exports()
    companies = {
        row[0]: row for row in exports["company_dump"] + exports["company_extract"]
    }
    complete = (
        {row[0] for row in exports["client_dump"]}
        & {row[0] for row in exports["payment_dump"]}
        & set(companies)
    )
    portfolios = portfolio_current(spark, str(tmp_path)).select(
        "client_id", "company_id", "company_name"
    )
    assert to_multiset(portfolios) == Counter(
        companies[client_id] for client_id in complete
    )


def test_a_publication_comes_after_the_records_of_every_topic(
    spark, rough_dir, tmp_path
):
    publish_inserts_job(spark, rough_dir, str(tmp_path))
    earlier = read_topic_records(spark, tmp_path)
    snapshot_diff_events(spark, rough_dir, str(tmp_path))
    assert min(
        record[1] for record in read_topic_records(spark, tmp_path) - earlier
    ) > max(record[1] for record in earlier)


def test_retrying_a_half_finished_publication_doubles_nothing(
    spark, rough_dir, tmp_path, monkeypatch
):
    rename = Location.rename

    def without_companies(location, path):
        if "company_topic" in path:
            raise OSError("stopped")
        rename(location, path)

    for job in (publish_inserts_job, seed_and_follow_job):
        output = tmp_path / job.__name__
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Location, "rename", without_companies)
            job(spark, rough_dir, str(output))
        for _ in range(2):
            assert_matches_expected_sql(
                job(spark, rough_dir, str(output)), rough_dir, job.__name__
            )
    assert read_topic_records(spark, tmp_path / "publish_inserts_job").total() == 150
    assert_valid_topic_layout(read_topic_records(spark, output / "topics"))
    followed = spark.read.parquet(str(output / "Portfolio")).drop("batch")
    assert to_multiset(
        portfolio_changelog_backfill(spark, str(output / "topics"))
    ) == to_multiset(followed)


def test_republishing_the_clean_topics_changes_nothing(spark, rough_dir, tmp_path):
    republish_clean_topics(spark, rough_dir, str(tmp_path / "once"))
    republish_clean_topics(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    once = read_topic_records(spark, tmp_path / "once")
    assert_valid_topic_layout(once)
    assert read_topic_records(spark, tmp_path / "twice") == once


@pytest.mark.parametrize("job", [compact_topics, drop_redeliveries_stream])
def test_thinning_keeps_records_unchanged_and_is_idempotent(
    spark, rough_dir, tmp_path, job
):
    job(spark, rough_dir, str(tmp_path / "once"))
    job(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    once = read_topic_records(spark, tmp_path / "once")
    assert once < Counter(generate_fuzz_records())
    assert read_topic_records(spark, tmp_path / "twice") == once


def test_the_archive_holds_every_record_unchanged(spark, rough_dir, tmp_path):
    archive_topics_stream(spark, rough_dir, str(tmp_path))
    archived = spark.read.parquet(str(tmp_path / "archive")).select(
        "topic", *RECORD_COLUMNS
    )
    assert to_multiset(archived) == Counter(generate_fuzz_records())
    assert (tmp_path / "archive/topic=payments/log_date=2023-12-31").is_dir()


def test_the_archive_gathers_a_days_records_from_all_tasks(spark, tmp_path):
    for part in range(4):
        add_records(tmp_path / "source", generate_fuzz_records()[part::4])
    archive_topics_stream(spark, str(tmp_path / "source"), str(tmp_path / "output"))
    assert {
        len(list(day.glob("*.parquet")))
        for day in tmp_path.glob("output/archive/topic=*/*")
    } == {1}


def test_erasure_lists_its_clients_and_leaves_other_records_unchanged(
    spark, rough_dir, tmp_path
):
    erase_deleted_clients(spark, rough_dir, str(tmp_path))
    changes = [
        change for change in read_change_events(rough_dir) if change.topic == "clients"
    ]
    last_ops = {
        client_id: change.op for change in changes for client_id in change.touched
    }
    erased = [(client_id,) for client_id, op in last_ops.items() if op == "d"]
    assert erased
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "erased_clients.parquet"))
    ) == Counter(erased)
    assert (
        read_topic_records(spark, tmp_path)
        < read_topic_records(spark, rough_dir)
        == Counter(generate_fuzz_records())
    )


def test_resuming_reads_each_record_once_even_after_a_stop_before_saving(
    spark, tmp_path, monkeypatch
):
    source_dir = write_source(
        tmp_path / "source", make_sequential_records([("payments", None)] * 2)
    )
    output = str(tmp_path / "output")
    write = BatchFolder.write

    def without_positions(folder, batch, rows):
        if folder.path.endswith("positions"):
            raise OSError("stopped")
        write(folder, batch, rows)

    def run():
        return sorted(
            row.seq for row in resume_from_commits(spark, source_dir, output).collect()
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchFolder, "write", without_positions)
        run()
    add_records(
        tmp_path / "source", make_sequential_records([("payments", None)], first_seq=3)
    )
    assert [run(), run(), run()] == [[1, 2], [3], []]


def extract_envelope_candidates(document):
    if isinstance(document, dict) and "payload" in document:
        return "payload", [document["payload"]]
    if isinstance(document, str):
        return "quoted", [parse_json(document.encode())]
    return "array", document if isinstance(document, list) else []


def test_a_sample_has_the_whole_history_of_its_clients(spark, rough_dir, tmp_path):
    sample = to_multiset(
        sample_clients_across_topics(spark, rough_dir, str(tmp_path), share=0.5)
    )
    chosen = {row[0] for row in sample}
    changes = read_change_events(rough_dir)
    touches = [
        (client_id, change.topic, change.seq, change.op)
        for change in changes
        for client_id in change.touched
    ]
    assert sample == Counter(row for row in touches if row[0] in chosen)
    sampled = {row[1:3] for row in sample}
    assert read_topic_records(spark, tmp_path) == Counter(
        record for record in generate_fuzz_records() if record[:2] in sampled
    )
    full = {
        row
        for row in to_multiset(portfolio_current(spark, rough_dir))
        if row[0] in chosen
    }
    assert (
        {
            row
            for row in to_multiset(portfolio_current(spark, str(tmp_path)))
            if row[0] in chosen
        }
        == full
        != set()
    )


def test_a_sample_takes_a_tenth_of_every_range_of_ids(spark, tmp_path):
    messages = [
        ("payments", envelope("c", after=payment(10 * number, 1)))
        for number in range(10_000)
    ]
    sample = sample_clients_across_topics(
        spark, write_source(tmp_path, make_sequential_records(messages))
    )
    per_quarter = Counter(row.client_id // 25_000 for row in sample.collect())
    assert all(
        abs(per_quarter[quarter] - 250) <= 1.5 * 2500**0.5 for quarter in range(4)
    )
