"""Tests for sketch error bounds and ML model quality."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from changefold.plans.reports.models import client_payment_segments, payment_lapse_model
from changefold.plans.topics.monitoring import (
    approx_changed_clients,
    approx_hot_clients,
    approx_payment_delay_quantiles,
)
from tests.brute_force import read_change_events, compute_ledger
from tests.feeds import (
    START_TIME,
    Record,
    envelope,
    make_sequential_records,
    payment,
    generate_fuzz_records,
    write_source,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write a high-cardinality source with more clients and delays than the sketches can represent exactly."""
    rng = random.Random(17)
    records = []
    for seq in range(90_000):
        client_id = rng.choice([7, int(rng.paretovariate(0.5)), rng.randrange(10**12)])
        logged_at = START_TIME + timedelta(days=rng.choice([0, 1, 40]))
        tm_ms = rng.choice(
            [
                0,
                2**63 - 1 - seq,
                2**63 - 1 - seq,
                millis(logged_at) - rng.randrange(10**6),
            ]
        )
        value = envelope("c", after=payment(client_id, 1, tm_ms))
        records.append(Record("payments", seq, 0, seq, logged_at, None, value))
    return write_source(tmp_path_factory.mktemp("crowd"), records)


@pytest.fixture(scope="module", params=["crowd_dir", "rough_dir", "empty_dir"])
def known(request):
    """Return a source directory and its ground truth: ``(topic, day, client_id, delay_ms)`` for each change.

    The delay is ``None`` except for payment inserts with a positive event time.
    """

    def get_delay_ms(change):
        has_event_time = (
            change.topic == "payments" and change.op == "c" and change.row[2] > 0
        )
        return millis(change.logged_at) - change.row[2] if has_event_time else None

    source_dir = request.getfixturevalue(request.param)
    changes = read_change_events(source_dir)
    return source_dir, [
        (change.topic, change.logged_at.date(), change.row[0], get_delay_ms(change))
        for change in changes
    ]


def millis(timestamp):
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def test_distinct_client_estimates_are_within_five_percent(spark, known):
    source_dir, changes = known
    clients_by_group = defaultdict(list)
    for topic, day, client_id, _ in changes:
        for period in (str(day), str(day)[:7], "all"):
            clients_by_group[topic, period].append(client_id)
            clients_by_group["all", period].append(client_id)
    rows = approx_changed_clients(spark, source_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, len(ids)) for group, ids in clients_by_group.items()
    )
    for topic, period, _, estimate in rows:
        exact = len(set(clients_by_group[topic, period]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_hot_clients_include_all_heavy_hitters_and_no_infrequent_clients(spark, known):
    source_dir, changes = known
    counts = Counter((topic, client_id) for topic, _, client_id, _ in changes)
    totals = Counter(topic for topic, *_ in changes)
    rows = approx_hot_clients(spark, source_dir).collect()
    assert {
        key for key, count in counts.items() if count >= 0.002 * totals[key[0]]
    } <= {row[:2] for row in rows}
    for topic, client_id, estimate, total in rows:
        assert total == totals[topic]
        assert counts[topic, client_id] >= 0.001 * total
        assert abs(estimate - counts[topic, client_id]) <= 0.001 * total


def test_delay_quantiles_are_observed_values_within_rank_error_bound(spark, known):
    source_dir, changes = known
    delays_by_day = defaultdict(list)
    for _, day, _, delay in changes:
        if delay is not None:
            delays_by_day[day].append(delay)
    rows = approx_payment_delay_quantiles(spark, source_dir).collect()
    expected = [
        (day, pct, len(delays_by_day[day]))
        for day in delays_by_day
        for pct in (50, 90, 99)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for day, pct, count, delay in rows:
        sorted_delays = sorted(delays_by_day[day])
        ranks = range(
            bisect_left(sorted_delays, delay) + 1,
            bisect_right(sorted_delays, delay) + 1,
        )
        assert any(abs(rank - count * pct / 100) <= 0.002 * count + 1 for rank in ranks)


@pytest.mark.parametrize("source", ["sample_dir", "rough_dir"])
def test_segments_are_compact_clusters_ordered_by_mean_payment(spark, request, source):
    source_dir = request.getfixturevalue(source)
    pdf = (
        client_payment_segments(spark, source_dir)
        .toArrow()
        .to_pandas()
        .sort_values("client_id")
    )
    amounts = defaultdict(list)
    for client_id, amount, _ in compute_ledger(source_dir).elements():
        if amount > 0:
            amounts[client_id].append(amount)
    expected = sorted(
        (client_id, math.log(len(values)), math.log(np.mean(values)))
        for client_id, values in amounts.items()
    )
    points = pdf[["log_count", "log_mean"]].to_numpy()
    assigned_centroids = pdf[["centre_log_count", "centre_log_mean"]].to_numpy()
    assert list(pdf.client_id) == [row[0] for row in expected]
    assert np.allclose(points, [row[1:] for row in expected])

    segments = pdf.groupby("segment").mean()
    centroids = segments[["centre_log_count", "centre_log_mean"]].to_numpy()
    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert (
        set(segments.index) <= {0, 1, 2, 3}
        and segments.centre_log_mean.is_monotonic_increasing
    )
    assert np.allclose(
        squared_distances, ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (
        np.linalg.norm(
            centroids - segments[["log_count", "log_mean"]].to_numpy(), axis=1
        ).max()
        <= 0.1
    )
    assert squared_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_lapse_model_beats_payment_count_baseline_on_holdout_month(spark, data_dir):
    source_dir = f"{data_dir}/sf0.01"
    predictions = payment_lapse_model(spark, source_dir).toArrow()
    months_by_client = defaultdict(list)
    for change in read_change_events(source_dir):
        if (change.topic, change.op) == ("payments", "c"):
            months_by_client[change.row[0]].append(f"{change.logged_at:%Y-%m}")
    outcomes = [
        (client_id, sum(month < "2024-03" for month in months), "2024-03" not in months)
        for client_id, months in months_by_client.items()
    ]
    assert to_multiset(predictions.drop(["lapse_score"])) == Counter(
        outcome for outcome in outcomes if outcome[1] > 0
    )
    pdf = predictions.to_pandas()
    assert pdf.lapse_score.between(0, 1).all()
    assert (
        area_under_roc(pdf.lapse_score, pdf.lapsed)
        > area_under_roc(-pdf.prior_payments, pdf.lapsed) + 0.05
    )


def test_lapse_scores_do_not_leak_future_data(spark, tmp_path):
    def compute_scores(dir_name, records):
        predictions_df = payment_lapse_model(
            spark, write_source(tmp_path / dir_name, records)
        )
        return dict(predictions_df.select("client_id", "lapse_score").collect())

    full_history_scores = compute_scores("all", generate_fuzz_records())
    assert len(set(full_history_scores.values())) > 1
    before_cutoff = [
        record
        for record in generate_fuzz_records()
        if record.logged_at < START_TIME + timedelta(days=60)
    ]
    assert compute_scores("earlier", before_cutoff) == pytest.approx(
        full_history_scores, abs=1e-6
    )


def test_models_handle_empty_and_single_client_input(spark, empty_dir, tmp_path):
    assert client_payment_segments(spark, empty_dir).isEmpty()
    assert payment_lapse_model(spark, empty_dir).isEmpty()
    source_dir = write_source(
        tmp_path,
        make_sequential_records([("payments", envelope("c", after=payment(1, 5)))]),
    )
    assert client_payment_segments(spark, source_dir).first() == pytest.approx(
        (1, 0, math.log(5), 0, 0, math.log(5))
    )
    assert tuple(payment_lapse_model(spark, source_dir).first()) == (
        1,
        1,
        pytest.approx(2 / 3),
        True,
    )
