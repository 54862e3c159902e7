"""Test that ball tree pruning keeps top-k results exact, within a shard and across shards, blocks and waves."""

import numpy as np

from changefold.llm.ball_tree import MIN_SCORE, TopKSearch, build_tree
from changefold.llm.top_k_search import quantize, top_k_inner_products
from tests.llm import brute_force


def search(spark, embeddings, every, k, **options):
    vectors_df = quantize(
        spark.createDataFrame(
            embeddings.items(), "vec_id bigint, embedding array<double>"
        ),
        1024,
    )
    return sorted(
        top_k_inner_products(
            vectors_df, vectors_df.filter(f"vec_id % {every} = 0"), k, **options
        ).collect()
    )


def test_prunes_most_of_clustered_shard_and_more_with_shared_score_threshold():
    rng = np.random.default_rng(0)
    points = rng.integers(-1_000, 1_000, (64, 8))[
        rng.integers(0, 64, 8_000)
    ] + rng.integers(-30, 30, (8_000, 8))
    ids = np.arange(len(points))
    tree = build_tree(points, leaf_size=32)
    scores = points[:100] @ points.T
    np.fill_diagonal(scores, MIN_SCORE + 1)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]

    thresholds = np.full(100, MIN_SCORE)
    comparison_counts = []
    for _ in range(2):
        top_k = TopKSearch(ids, points, ids[:100], points[:100], thresholds, k=5)
        top_k.visit(tree, np.arange(100))
        assert top_k.ids.tolist() == expected.tolist()
        thresholds = top_k.scores[:, -1]
        comparison_counts.append(top_k.compared)
    assert comparison_counts[1] < comparison_counts[0] < scores.size / 4


def test_matches_brute_force_across_shards_and_blocks_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    embeddings = {
        n: [1.0, 1.0, 0.5] if n % 3 == 0 else rng.normal(size=3).round(1).tolist()
        for n in range(600)
    }
    actual = search(
        spark, embeddings, every=20, k=7, shard_rows=15, block_rows=12, leaf_size=2
    )
    assert actual == brute_force.nearest(embeddings, every=20, k=7)


def test_keeps_large_scores_exact_and_returns_all_candidates_when_fewer_than_k(spark):
    embeddings = {
        0: [2.0**20, 1 / 1024],
        1: [2.0**20, 0.0],
        2: [2.0**20, 1 / 1024],
        3: [-1e30, 0.0],
    }
    assert search(spark, embeddings, every=100, k=10) == [
        (0, 1, 2, 2**60 + 1),
        (0, 2, 1, 2**60),
        (0, 3, 3, -(2**63)),
    ]
