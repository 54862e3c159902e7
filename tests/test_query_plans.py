"""Test the physical plan properties that job performance depends on at scale."""

import pytest

from changefold.model import CLIENTS, ENTITIES, PORTFOLIO
from changefold.operators.key_joins import join_changelog, replay_changes
from changefold.operators.offsets import (
    offset_blocks,
    find_redeliveries,
    unread_records,
)
from changefold.sources.feeds import read_changes
from changefold.sources.topics import read_topic, read_topics
from tests.support import JOBS, make_df, settings

FULL_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, FULL_PLAN_CONF):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_filters_are_pushed_down_and_json_is_parsed_once(spark, sample_dir, plan_of):
    changes_df = read_changes(spark, sample_dir, CLIENTS)
    plan = plan_of(
        changes_df.filter("name = 'Ann' AND op = 'c' AND seq > 5").select("sex")
    )
    assert plan.count("parseJson") == 1
    assert "GreaterThan(seq,5)" in plan
    assert "ReadSchema: struct<seq:bigint,msg_value:binary>" in plan
    assert "Python" not in plan


def test_snapshots_use_partial_aggregation_and_join_without_extra_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["client_company_join"](spark, sample_dir))
    assert "partial_max_by" in plan
    assert plan.count("Exchange") == 2


def test_three_way_changelog_uses_one_shuffle_and_no_join(spark, sample_dir, plan_of):
    plan = plan_of(
        join_changelog(
            replay_changes(read_changes(spark, sample_dir, *ENTITIES), PORTFOLIO)
        )
    )
    assert plan.count("Exchange") == plan.count("Window [") == 1
    assert "Join" not in plan


def test_offset_blocks_prunes_msg_value_column(spark, sample_dir, plan_of):
    assert "msg_value" not in plan_of(
        offset_blocks(read_topic(spark, sample_dir, CLIENTS))
    )


def test_find_redeliveries_prunes_msg_value_column(spark, sample_dir, plan_of):
    assert "msg_value" not in plan_of(
        find_redeliveries(read_topics(spark, sample_dir, ENTITIES))
    )


def test_committed_offset_filter_is_pushed_down(spark, sample_dir, plan_of):
    offsets_df = make_df(
        spark,
        [("clients", 2, 77)],
        "topic string, partition_no int, next_offset bigint",
    )
    plan = plan_of(unread_records(read_topics(spark, sample_dir, ENTITIES), offsets_df))
    assert (
        "PushedFilters: [Or(Not(EqualTo(partition_no,2)),GreaterThanOrEqual(log_offset,77))]"
        in plan
    )


def test_top_clients_per_company_applies_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 3, Partial" in plan_of(
        JOBS["sql_top_clients_per_company"](spark, sample_dir)
    )
