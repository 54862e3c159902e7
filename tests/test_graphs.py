"""Tests for connected components and chain resolution across many partitions, checked against brute force."""

import random
from itertools import pairwise

from changefold.operators.graphs import resolve_chains, connected_components
from tests.support import make_df, settings


def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = random.Random(11)
    path = rng.sample(range(-1000, 1000), 600)
    star_edges = [(2**63 - 1, leaf) for leaf in range(2000, 2300)]
    random_edges = [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    edges = [*pairwise(path), *star_edges, *star_edges, *random_edges, (5000, 5000)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = connected_components(
            make_df(spark, [*edges, (None, 1)], "one bigint, other bigint")
        ).collect()
    assert sorted(actual) == sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


def test_resolves_chains_of_any_length_to_final_target(spark):
    rng = random.Random(13)
    successors = {link: link + 1 for link in range(300)} | {300: None, 301: None}
    successors |= {
        link: rng.choice([17, 17, 301, None, rng.randrange(300)])
        for link in range(400, 600)
    }

    def traverse_chain(link):
        hops = 1
        while successors[link] is not None:
            link, hops = successors[link], hops + 1
        return -link, hops

    links = [(link, successor, -link) for link, successor in successors.items()]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = resolve_chains(
            make_df(spark, links, "link bigint, successor bigint, target bigint")
        ).collect()
    assert sorted(actual) == sorted(
        (link, *traverse_chain(link)) for link in successors
    )
