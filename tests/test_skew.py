"""Test the skew-handling operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from changefold.operators.as_of import as_of_join
from changefold.operators.running import KEY_SIZE, with_running_aggregates
from changefold.operators.skew import find_hot_keys, fits_broadcast, lookup_join
from changefold.operators.snapshots import (
    COPIES_PER_CHUNK,
    latest,
    explode_numbered_copies,
    repeat_rows,
)
from changefold.session import MAX_BROADCAST_BYTES
from tests.support import to_multiset, make_df, settings, watching_broadcasts

SIXTEEN_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


def max_rows_per_task(df):
    partition_ids_df = df.selectExpr(
        "spark_partition_id() AS task", "hash(*) AS contents"
    )
    return partition_ids_df.toArrow().to_pandas().task.value_counts().max()


def make_skewed_df(spark):
    return spark.range(20_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key", "IF(id = 0, -1e18, id * id) AS seq", "id AS v"
    )


@pytest.mark.parametrize(
    "how, fold, tasks",
    [("sum", sum, 8), ("max", max, 8), ("min", min, 8), ("sum", sum, 400)],
)
def test_running_aggregates_match_brute_force(spark, as_if_huge, how, fold, tasks):
    rng = random.Random(3)
    seq_values = [None, -(2**63), *range(3000), 2**62, 2**62 + 1, 2**63 - 1]
    amounts = [None] * 200 + list(range(-300, 300))
    rows = [
        (rng.choice([1, 1, 1, 2, None, rng.randrange(99)]), seq, rng.choice(amounts))
        for seq in seq_values
    ]
    values_by_key = defaultdict(list)
    expected = Counter()
    for key, seq, value in rows:
        preceding = list(values_by_key[key])
        values_by_key[key] += [] if value is None else [value]
        expected[
            key,
            seq,
            value,
            *(
                fold(values) if values else None
                for values in (preceding, values_by_key[key])
            ),
        ] += 1
    rng.shuffle(rows)
    with settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        assert (
            to_multiset(
                with_running_aggregates(
                    make_df(spark, rows, "key int, seq bigint, v int"),
                    ["key"],
                    ["seq"],
                    {"v": how},
                )
            )
            == expected
        )


def test_running_aggregates_split_hot_key_with_skewed_seq_values(spark, as_if_huge):
    with settings(spark, SIXTEEN_PARTITIONS_CONF):
        assert (
            max_rows_per_task(
                with_running_aggregates(
                    make_skewed_df(spark), ["key"], ["seq"], {"v": "sum"}
                )
            )
            < 3_000
        )


def test_running_aggregates_split_hot_key_using_precomputed_key_sizes(
    spark, as_if_huge
):
    df = make_skewed_df(spark)
    key_sizes_df = df.groupBy("key").count().toDF("key", KEY_SIZE)
    with settings(spark, SIXTEEN_PARTITIONS_CONF):
        assert find_hot_keys(
            key_sizes_df, ["key"], f"sum({KEY_SIZE})"
        ) == find_hot_keys(df, ["key"])
        assert (
            max_rows_per_task(
                with_running_aggregates(
                    df, ["key"], ["seq"], {"v": "sum"}, key_sizes_df
                )
            )
            < 3_000
        )


def test_lookup_join_splits_hot_key(spark, as_if_huge):
    lookup_df = spark.range(-1, 20_000).selectExpr("id AS key", "id * 2 AS looked_up")
    with settings(spark, SIXTEEN_PARTITIONS_CONF):
        assert (
            max_rows_per_task(
                lookup_join(make_skewed_df(spark), lookup_df, ["key"], spread_by=["v"])
            )
            < 3_000
        )


def test_as_of_join_splits_hot_key_with_identical_timestamps(spark, as_if_huge):
    df = make_skewed_df(spark).selectExpr("key", "1700000000000 AS time", "v")
    versions_df = make_df(spark, [(-1, 5, 1)], "key bigint, time bigint, seq int")
    with settings(spark, SIXTEEN_PARTITIONS_CONF):
        assert (
            max_rows_per_task(as_of_join(df, versions_df, ["key"], "time", "seq"))
            < 3_000
        )


def test_uniform_distribution_has_no_hot_keys(spark, as_if_huge):
    assert (
        find_hot_keys(spark.range(100_000).selectExpr("id % 10000 AS key"), ["key"])
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_huge, how):
    keys = [1] * 60 + [2] * 40 + [None] * 30 + list(range(3, 20))
    df = make_df(spark, list(enumerate(keys)), "seq int, key int")
    lookup_df = make_df(
        spark,
        [(1, "a"), (1, "b"), (5, "c"), (None, "d"), (99, "e")],
        "key bigint, label string",
    )
    assert to_multiset(
        lookup_join(df, lookup_df, ["key"], how, spread_by=["seq"])
    ) == to_multiset(df.join(lookup_df, "key", how))


def test_string_length_counts_toward_broadcast_limit(spark):
    with settings(spark, {MAX_BROADCAST_BYTES[0]: "10000"}):
        assert fits_broadcast(
            spark.range(10).selectExpr("struct(id, 'x' AS text) AS nested")
        )
        assert not fits_broadcast(
            spark.range(10).selectExpr(
                "struct(id, repeat('x', 1000) AS text) AS nested"
            )
        )


@pytest.mark.parametrize("keys, broadcast", [(1_000, [1_000]), (200_000, [])])
def test_narrow_table_with_high_row_count_is_not_broadcast(spark, keys, broadcast):
    with watching_broadcasts(spark) as broadcast_sizes:
        assert (
            lookup_join(
                spark.range(300_000), spark.range(keys), ["id"], spread_by=()
            ).count()
            == keys
        )
    assert broadcast_sizes == broadcast


def test_as_of_join_matches_brute_force(spark, as_if_huge):
    rng = random.Random(5)
    times = [-(2**63), -1, 0, 1, 2, 2**53, 2**53 + 1, 2**53 + 2, 2**63 - 1]
    rows = [
        (rng.choice([1, 1, 2, 3]), rng.choice(times), row_id) for row_id in range(200)
    ]
    versions = [
        (2, None, 0),
        *((rng.choice([1, 1, 2]), rng.choice(times[1:]), seq) for seq in range(1, 20)),
    ]

    def find_version_as_of(key, time):
        key_versions = [
            (-(2**64) if valid_from is None else valid_from, seq)
            for version_key, valid_from, seq in versions
            if version_key == key
        ]
        return max(
            (version for version in key_versions if version[0] <= time),
            default=(None, None),
        )[1]

    joined_df = as_of_join(
        make_df(spark, rows, "key int, time bigint, number int"),
        make_df(spark, versions, "key int, time bigint, seq int"),
        ["key"],
        "time",
        "seq",
    )
    assert to_multiset(joined_df.select("number", "version.seq")) == Counter(
        (row_id, find_version_as_of(key, time)) for key, time, row_id in rows
    )


def test_repeat_rows_distributes_copies_across_tasks(spark):
    counts = [-1, 0, 1, COPIES_PER_CHUNK, COPIES_PER_CHUNK + 1, 30 * COPIES_PER_CHUNK]
    repeated_df = repeat_rows(
        make_df(spark, [(count, count) for count in counts], "id int, copies bigint")
    )
    assert dict(repeated_df.groupBy("id").count().collect()) == {
        count: count for count in counts if count > 0
    }
    assert max_rows_per_task(repeated_df) < 20 * COPIES_PER_CHUNK


def test_copies_are_numbered_without_gaps_across_chunks(spark):
    counts = [0, 2, COPIES_PER_CHUNK, 2 * COPIES_PER_CHUNK + 1]
    copies_df = explode_numbered_copies(
        make_df(spark, [(count, count) for count in counts], "id int, times bigint"),
        "times",
        "no",
    )
    assert to_multiset(copies_df) == Counter(
        (count, i + 1) for count in counts for i in range(count)
    )


def test_fits_broadcast_handles_special_characters_in_column_names(spark):
    df = spark.sql("SELECT named_struct('a. `b', repeat('x', 500)) AS `c d`")
    for limit, should_fit in ((500, False), (600, True)):
        with settings(spark, {MAX_BROADCAST_BYTES.name: str(limit)}):
            assert fits_broadcast(df) == should_fit


def test_latest_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        [(1, 1, "old", "old"), (1, 2, None, "new")],
        "key int, seq int, a string, b string",
    )
    assert latest(df, ["key"]).collect() == [(1, 2, None, "new")]
