"""Tests that the CLI passes its options to the jobs."""

import pytest

from changefold import cli
from changefold.operators.changes import AFTER_FIRST
from changefold.sources.broker import Kafka
from changefold.streaming import Pace
from tests.support import JOBS, assert_matches_expected_sql


@pytest.mark.parametrize(
    "command, arguments",
    [
        ("portfolio_current in", {}),
        (
            "portfolio_table_job in --output-dir out --strict",
            {"output_dir": "out", "strict": True},
        ),
        (
            "portfolio_state_job in --reading after-first --max-files 2",
            {"reading": AFTER_FIRST, "pace": Pace(None, 2)},
        ),
        (
            "portfolio_history_backfill in --image before --no-deletes",
            {"image": "before", "deletes": False},
        ),
        ("approx_payment_delay_quantiles in --percents 25 75", {"percents": [25, 75]}),
        ("broker_publish_job in --broker host:1", {"broker": Kafka("host:1")}),
        (
            "broker_portfolio_job in --portfolio-job state",
            {"portfolio_job": JOBS["portfolio_state_job"]},
        ),
        (
            "portfolio_table_job in --max-lag 5 --min-batches 2",
            {"pace": Pace(max_lag=5, min_batches=2)},
        ),
    ],
)
def test_parses_options_into_job_arguments(command, arguments):
    argv = command.split()
    assert cli.parse_command(argv) == (
        JOBS[argv[0]],
        {"source_dir": "in", **arguments},
        None,
    )


def test_save_to_writes_result_as_parquet(
    spark, rough_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "open_session", lambda name: spark)
    cli.main(["upsert_snapshot", rough_dir, "--save-to", str(tmp_path / "result")])
    assert "patronymic" in capsys.readouterr().out
    assert_matches_expected_sql(
        spark.read.parquet(str(tmp_path / "result")), rough_dir, "upsert_snapshot"
    )
