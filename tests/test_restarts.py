"""Test that restartable jobs produce the same result with incremental input and interrupted runs."""

import uuid
from bisect import bisect
from concurrent.futures import wait

import pytest
from changefold.sources.batches import BatchFolder
from changefold.streaming import Pace
from tests.brute_force import alerts_in, upgraded_changelog
from tests.feeds import add_records, generate_fuzz_records, write_source
from tests.support import (
    JOBS,
    assert_matches_expected_sql,
    to_multiset,
    started_together,
)

PACE_AFTER_RESTART = {
    "portfolio_table_job": Pace(max_files=1),
    "portfolio_state_job": Pace(),
    "drop_redeliveries_stream": Pace(max_files=1),
}


def make_record_batches():
    records = generate_fuzz_records(seed=2)
    seq_ranges = [range(-999, 90), range(90, 235), range(235, 999)]
    return [
        [record for record in records if record.seq in seq_range]
        for seq_range in seq_ranges
    ]


def check_result(result_df, source_dir, job_name):
    if job_name == "continuous_sql_changelog":
        assert result_df.filter("row_kind = '-D'").count() > 0
        weighted_df = result_df.selectExpr(
            "*", "IF(row_kind = '+I', copies, -copies) AS weight"
        )
        net_df = (
            weighted_df.groupBy(*result_df.columns[3:])
            .sum("weight")
            .filter("`sum(weight)` != 0")
        )
        assert_matches_expected_sql(
            net_df.drop("sum(weight)"), source_dir, "sql_over_cdc"
        )
    elif job_name == "user_state_alerts_stream":
        assert to_multiset(result_df) == alerts_in(source_dir)
    elif job_name == "schema_upgrade_stream":
        assert to_multiset(result_df) == upgraded_changelog(source_dir)
    else:
        assert_matches_expected_sql(
            result_df,
            source_dir,
            "labelled_change_lines" if job_name == "stream_print_sink" else job_name,
        )


@pytest.fixture(scope="module")
def file_by_file_runs(request, spark, tmp_path_factory):
    """Fail and restart jobs on a backlog with different file boundaries per topic and some out-of-order files."""
    root = tmp_path_factory.mktemp("backlog")
    seq_boundaries = {
        "clients": [-60, 200, 250],
        "companies": [-100, -90, 20],
        "payments": [30, 40, 150],
    }
    file_order = {
        "clients": [0, 1, 2, 3],
        "companies": [0, 1, 2, 3],
        "payments": [0, 3, 1, 2],
    }
    records_by_file = [[], [], [], []]
    for record in generate_fuzz_records(seed=3):
        records_by_file[
            file_order[record.topic].index(
                bisect(seq_boundaries[record.topic], record.seq)
            )
        ].append(record)
    source_dir = write_source(root / "source", records_by_file[0])
    for records in records_by_file[1:]:
        add_records(root / "source", records)
    original_write = BatchFolder.write
    failed_paths = set()

    def flaky_write(table, batch_id, df):
        if (
            batch_id == 2
            and table.path.endswith(("Portfolio", "payment_topic.parquet"))
            and table.path not in failed_paths
        ):
            failed_paths.add(table.path)
            raise OSError("stopped")
        original_write(table, batch_id, df)

    def run_with_restart(job_name):
        with pytest.raises(Exception, match="stopped"):
            JOBS[job_name](
                spark, source_dir, str(root / job_name), pace=Pace(max_files=1)
            )
        result_df = JOBS[job_name](
            spark, source_dir, str(root / job_name), pace=PACE_AFTER_RESTART[job_name]
        )
        assert list((root / job_name).glob("_state/held/batch=*"))
        assert_matches_expected_sql(result_df, source_dir, job_name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchFolder, "write", flaky_write)
        with started_together(request, run_with_restart) as futures:
            wait(futures.values())
    return futures


@pytest.mark.parametrize(
    "name", ["client_replica_merge", "company_change_alerts_stream"]
)
def test_rerun_without_new_records_is_noop(spark, rough_dir, tmp_path, name):
    output_dir = tmp_path / "output"
    first_result = to_multiset(
        JOBS[name](spark, rough_dir, str(output_dir), str(tmp_path / "state"))
    )
    files = set(output_dir.rglob("*"))
    assert (
        to_multiset(
            JOBS[name](spark, rough_dir, str(output_dir), str(tmp_path / "state"))
        )
        == first_result
    )
    assert set(output_dir.rglob("*")) == files


@pytest.mark.parametrize(
    "name", ["portfolio_table_job", "payment_ledger_merge", "resume_from_commits"]
)
def test_run_with_new_state_rejects_existing_output(spark, rough_dir, tmp_path, name):
    (tmp_path / "output/earlier/batch=0").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        JOBS[name](spark, rough_dir, str(tmp_path / "output"), str(tmp_path / "state"))
