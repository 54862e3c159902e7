"""Test append-only tables, state tables, progress tracking and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from changefold.operators import skew
from changefold.plans.tables.maintenance import superseded_state
from changefold.scratch import cleanup_staged_tables, new_scratch_path, stage, staged
from changefold.session import COMPACTION_INTERVAL, MAX_LOOKUP_KEYS
from changefold.sources.batches import (
    BatchFolder,
    open_multiset_table,
    open_keyed_table,
)
from changefold.sources.progress import plan_pending_batches
from tests.support import to_multiset, make_df, settings


def test_batch_write_is_idempotent_and_uncommitted_attempts_are_ignored(
    spark, tmp_path
):
    table = BatchFolder(spark, str(tmp_path), "id bigint")
    table.write(0, spark.range(2))
    table.write(0, spark.range(5))
    spark.range(9).write.parquet(str(tmp_path / "_attempt-unfinished"))
    assert table.batches() == [0]
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 2


def test_compaction_preserves_data_and_deletes_only_batches_from_current_run(
    spark, tmp_path
):
    def open_table():
        with settings(spark, {COMPACTION_INTERVAL.name: "2"}):
            return open_multiset_table(spark, str(tmp_path / "table"), "id bigint")

    single_row_df = spark.range(1).selectExpr("id", "1L AS _weight")
    previous_run_batch_dir = tmp_path / "table/changes/batch=0"
    single_row_df.write.parquet(str(previous_run_batch_dir))
    for batch_id in [1, 2, 3, 4, 5, 6, 1]:
        open_table().apply(batch_id, single_row_df)
    assert open_table().read().collect() == [(0, 7)]
    assert open_table().read(through=5).collect() == [(0, 6)]
    remaining_dirs = sorted(
        str(path.relative_to(tmp_path / "table"))
        for path in tmp_path.glob("table/*/batch=*")
    )
    assert remaining_dirs == [
        "changes/batch=0",
        "changes/batch=5",
        "changes/batch=6",
        "folded/batch=4",
        "folded/batch=6",
    ]
    assert superseded_state(spark, str(tmp_path)).collect() == [
        (str(previous_run_batch_dir),)
    ]


@pytest.mark.parametrize("most_keys", ["0", "1000"])
def test_lookups_return_same_rows_with_and_without_pruning(spark, tmp_path, most_keys):
    table = open_multiset_table(
        spark, str(tmp_path), "owner int, note string", together=["owner"]
    )
    df = spark.range(5_000).selectExpr(
        "INT(id % 1500) AS owner", "STRING(id) AS note", "1L AS _weight"
    )
    table.apply(0, df)
    with settings(spark, {MAX_LOOKUP_KEYS.name: most_keys}):
        assert to_multiset(
            table.read(matching=spark.range(900).toDF("owner"))
        ) == to_multiset(df.filter("owner < 900"))
        assert table.read(
            matching=make_df(spark, [(1, "1501")], "owner int, note string")
        ).collect() == [(1, "1501", 1)]


def test_large_keyed_table_lookup_skips_hot_key_detection(
    spark, tmp_path, as_if_huge, monkeypatch
):
    table = open_keyed_table(spark, str(tmp_path), "id bigint", ["id"])
    table.apply(0, spark.range(3_000).selectExpr("id", "id AS seq", "1 AS _weight"))
    monkeypatch.setattr(
        skew, "find_hot_keys", lambda *_: pytest.fail("searched for hot keys")
    )
    assert table.read(matching=spark.range(2_000)).count() == 2_000


def test_replaying_stale_inserts_does_not_restore_deleted_rows(spark, tmp_path):
    table = open_keyed_table(spark, str(tmp_path), "id int", ["id"])
    inserts_df = make_df(
        spark, [(1, None, 1), (2, 5, 1)], "id int, seq bigint, _weight int"
    )
    table.apply(0, inserts_df)
    table.apply(
        1, make_df(spark, [(1, -9, -1), (2, 6, -1)], "id int, seq bigint, _weight int")
    )
    table.apply(2, inserts_df)
    assert table.read().filter("_weight > 0").isEmpty()


def test_interrupted_batch_resumes_with_same_bounds(spark, tmp_path):
    def make_records(end_seq):
        return spark.range(-10, end_seq).selectExpr("id AS seq")

    planned = plan_pending_batches(make_records(20), str(tmp_path), done=-1, batches=3)
    first, interrupted = next(planned), next(planned)
    resumed = list(
        plan_pending_batches(make_records(90), str(tmp_path), done=0, batches=3)
    )
    assert resumed[0] == interrupted
    assert [batch_id for batch_id, _ in resumed] == [1, 2, 3, 4]
    covered_seqs = [
        row.seq
        for _, condition in [first, *resumed]
        for row in make_records(90).filter(condition).collect()
    ]
    assert covered_seqs == list(range(-10, 90))


def test_single_batch_covers_all_records(spark, tmp_path):
    records_df = spark.range(5).selectExpr("id AS seq")
    assert list(
        plan_pending_batches(records_df, str(tmp_path), done=-1, batches=1)
    ) == [(0, "seq <= 4L")]


def test_staged_tables_remain_in_checkpoint_dir_until_cleanup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", tmp_path.as_uri)
    with staged(spark.range(1)) as scoped_df:
        scoped_path, retained_path = (
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (scoped_df, stage(scoped_df))
        )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert retained_path.is_relative_to(urlparse(checkpoint_dir).path)
    assert retained_path.exists() and not scoped_path.exists()
    cleanup_staged_tables(spark)
    assert not retained_path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")
