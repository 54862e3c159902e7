"""Test substring and near-duplicate deduplication against brute force, with large groups and oversized buckets."""

import random

import numpy as np
import pytest

from changefold.llm import packed_shuffle, substring_dedup
from changefold.llm.packed_shuffle import BucketPartitioner
from changefold.llm.simhash import hamming_components
from changefold.llm.substring_dedup import rolling_hashes
from tests.llm import brute_force
from tests.support import make_df


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(0, 1 << 64, 50, np.uint64)
    expected = [
        sum(int(value) * 7**power for power, value in enumerate(values[i : i + 9]))
        for i in range(42)
    ]
    assert rolling_hashes(values, 9, 7).tolist() == [
        polynomial % (1 << 64) for polynomial in expected
    ]
    assert rolling_hashes(values[:5], 9, 7).size == 0


def test_shuffle_blocks_stay_large_and_evenly_distributed_at_100_tb_scale():
    partitioner = BucketPartitioner(buckets=12_500_000)
    rng = np.random.default_rng(0)
    relay_buckets = []
    for _ in range(3):
        entries = rng.integers(0, 1 << 64, (3, 500_000), np.uint64)
        blocks = partitioner.deal(
            entries.view(np.int64), partitioner.bucket_of(entries[0]), kind=0
        )
        assert entries.shape[1] / len(blocks) > 100
        relay_buckets += blocks["bucket"].to_pylist()
    assert len(set(relay_buckets)) > 0.99 * len(relay_buckets)


@pytest.mark.parametrize("bytes_at_once", [1, 1 << 30])
def test_relay_forwards_every_entry_to_its_bucket_and_preserves_kind(
    monkeypatch, bytes_at_once
):
    monkeypatch.setattr(packed_shuffle, "_RELAYED_BYTES_AT_ONCE", bytes_at_once)
    partitioner = BucketPartitioner(buckets=30, fan_out=6)
    ids = np.arange(200)
    sent = [np.stack([ids % 30, np.full(200, kind), -ids]) for kind in (0, 1)]
    relayed = packed_shuffle._forward_blocks(
        (
            partitioner.deal(entries, entries[0], kind)
            for kind, entries in enumerate(sent)
        ),
        1,
    )
    received = []
    for block in (
        batch.slice(row, 1) for batch in relayed for row in range(len(batch))
    ):
        entries = packed_shuffle.unpack_entries(block).T.tolist()
        assert all(
            entry[:2] == [block[column][0].as_py() for column in ("bucket", "kind")]
            for entry in entries
        )
        received += entries
    assert sorted(received) == sorted(np.hstack(sent).T.tolist())


@pytest.mark.parametrize("max_distance, bucket_size", [(3, 2), (4, 40)])
def test_hamming_components_match_brute_force_with_oversized_buckets(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    values = set()
    for bits in (
        range(64),
        range(12),
        range(20, 40),
        range(58, 64),
        [0, 1, 17, 18, 31, 32, 33, 47, 48, 63],
    ):
        for cluster_size in (6, 12, 60):
            centre = rng.getrandbits(64)
            values |= {
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(7)))
                for _ in range(cluster_size)
            }
    signed_values = [value - (1 << 63) for value in values]
    fingerprints_df = make_df(
        spark, [(value,) for value in signed_values], "fingerprint bigint"
    )
    expected = brute_force.connected_components(
        {value: value for value in signed_values}, max_distance
    )
    actual = hamming_components(fingerprints_df, max_distance, bucket_size).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
