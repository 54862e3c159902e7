"""Iterative graph algorithms: connected components and chain resolution.

Both converge in a logarithmic number of iterations. Each iteration is checkpointed to the shared scratch
directory until the next is written, which truncates lineage and allows recovery after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changefold.operators.relational import aggregate
from changefold.operators.skew import lookup_join
from changefold.scratch import IterationCheckpointer, staged

_EDGES_PER_BATCH = 2_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of an edge list with two BIGINT columns. Return each non-root
    ``node`` with the lowest id in its component as ``root``.

    Each iteration co-locates a node's edges to lower ids, contracts each partition's edges into stars
    centered on their lowest node, and then points every node at its root's root.
    """
    src_col, dst_col = links.columns
    edges = links.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    ).filter("node > root")
    checkpointer = IterationCheckpointer()
    stars = checkpointer.advance(_shuffle_and_contract(edges))
    while True:
        root_assignments = stars.selectExpr("node", "root").union(
            stars.selectExpr("root", "root")
        )
        if (
            aggregate(root_assignments, ["node"], "min(root) < max(root) AS torn")
            .filter("torn")
            .isEmpty()
        ):
            return stars.distinct()
        with staged(
            aggregate(stars, ["node"], "min(root) AS parent").selectExpr(
                "node AS root", "parent"
            )
        ) as parents:
            with_parents = lookup_join(
                stars, parents, ["root"], "left", spread_by=["node"]
            )
            stars = checkpointer.advance(
                _shuffle_and_contract(
                    with_parents.selectExpr("node", "coalesce(parent, root) AS root")
                )
            )


def spanning_stars(
    edges: Iterable[np.ndarray], batch_size: int = _EDGES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``node`` and ``root`` with the same connectivity as the given 2 x n edge matrices.

    Edges are buffered in batches of about ``batch_size``. Each batch is replaced by one edge from every
    non-root node to the lowest node reachable within that batch.
    """
    buffer, edge_count = [], 0
    for chunk in edges:
        buffer.append(chunk)
        edge_count += chunk.shape[1]
        if edge_count >= batch_size:
            yield _build_stars(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _build_stars(np.hstack(buffer))


def resolve_chains(links: DataFrame) -> DataFrame:
    """Return each ``link`` with the ``target`` of its chain's last link and ``hops``, the inclusive link count
    between them. The input has ``link``, ``successor`` (another link or null) and ``target``, and must be acyclic.

    Uses pointer jumping: each iteration doubles the distance covered by an unresolved link.
    """
    checkpointer = IterationCheckpointer()
    paths = checkpointer.advance(
        links.selectExpr("link", "successor", "target", "1L AS hops")
    )
    while not (unresolved := paths.filter("successor IS NOT NULL")).isEmpty():
        successors = paths.selectExpr(
            "link AS successor", "struct(successor, target, hops) AS ahead"
        )
        extended = lookup_join(
            unresolved, successors, ["successor"], spread_by=["link"]
        ).selectExpr(
            "link", "ahead.successor", "ahead.target", "hops + ahead.hops AS hops"
        )
        paths = checkpointer.advance(
            paths.filter("successor IS NULL").unionByName(extended)
        )
    return paths.drop("successor")


def _shuffle_and_contract(edges: DataFrame) -> DataFrame:
    # Map-side contraction leaves few edges per node in each task, so high-degree nodes cannot skew the shuffle.
    return _contract(_contract(edges).repartition("node").sortWithinPartitions("node"))


def _contract(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return spanning_stars(
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )

    return edges.mapInArrow(contract_partition, "node bigint, root bigint")


def _build_stars(edges: np.ndarray) -> pa.RecordBatch:
    node_ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = root != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[non_root_mask], "root": node_ids[root[non_root_mask]]}
    )
