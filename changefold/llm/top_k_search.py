"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are hash-partitioned by id into bounded-size shards, and queries into blocks, so duplicate vectors do not
cause skew. Each task searches one shard for one block. Shards are searched in rounds of increasing size. Each round
uses the k-th best scores so far as lower bounds, so later shards prune more and return fewer candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changefold.llm.ball_tree import MIN_SCORE, TopKSearch, build_tree
from changefold.llm.corpus import get_shuffle_partitions
from changefold.scratch import IterationCheckpointer, staged
from changefold.sources.tables import empty_table

_WAVE_GROWTH = 16
_MIN_SHARD_ROWS = 256


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each component x of ``embedding`` to floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Components outside
    the BIGINT range are clamped to it.
    """
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(DOUBLE(x)) < DOUBLE('Infinity'))"
    )
    return embeddings.filter(f"vec_id IS NOT NULL AND {all_finite}").selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"transform(embedding, x -> floor({scale} * DOUBLE(x))) AS vector",
    )


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
    leaf_size: int = 128,
) -> DataFrame:
    """Find up to ``k`` vectors with the highest inner product for each query, excluding the query's own id.

    Both inputs use the schema from ``quantize``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``,
    with ties broken by the smaller id. The size parameters bound task memory without affecting results; lower
    them for high-dimensional vectors.

    Input rows are deduplicated. Shorter vectors are zero-padded, and scores are clamped to the BIGINT range.
    Different queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, leaf_size)

    top_k = empty_table(spark, "query_id bigint, rank int, vec_id bigint, score bigint")
    checkpointer = IterationCheckpointer()
    columns = ["vec_id", "vector"]
    with staged(vectors.select(columns).distinct()) as unique_vectors, staged(
        queries.select(columns).distinct()
    ) as unique_queries:
        n_vectors = unique_vectors.count()
        n_blocks = math.ceil(unique_queries.count() / block_rows)
        n_shards = max(
            math.ceil(n_vectors / shard_rows),
            min(get_shuffle_partitions(spark), n_vectors // _MIN_SHARD_ROWS),
        )
        vector_shards = unique_vectors.selectExpr(
            "*", f"pmod(xxhash64(vec_id), {n_shards}) AS shard"
        )
        query_blocks = unique_queries.selectExpr(
            "*", f"pmod(xxhash64(vec_id, 0), {n_blocks}) AS block"
        )
        first_shard = 0
        while n_blocks and first_shard < n_shards:
            last_shard = min(first_shard * _WAVE_GROWTH + 1, n_shards - 1)
            replicated_vectors = _copies(
                vector_shards.filter(f"shard BETWEEN {first_shard} AND {last_shard}"),
                "block",
                0,
                n_blocks - 1,
            )
            lower_bounds = top_k.filter(f"rank = {k}").selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            queries_with_bounds = query_blocks.join(
                lower_bounds, "vec_id", "left"
            ).fillna({"floor": MIN_SCORE})
            replicated_queries = _copies(
                queries_with_bounds, "shard", first_shard, last_shard
            )
            cogrouped = replicated_vectors.groupBy("shard", "block").cogroup(
                replicated_queries.groupBy("shard", "block")
            )
            candidates = cogrouped.applyInArrow(
                search, "query_id bigint, vec_id bigint, score bigint"
            )
            top_k = checkpointer.advance(
                _keep_top_k(candidates.unionByName(top_k.drop("rank")), k)
            )
            first_shard = last_shard + 1
    return top_k


def _copies(df: DataFrame, column: str, first: int, last: int) -> DataFrame:
    return df.selectExpr("*", f"explode(sequence({first}L, {last}L)) AS {column}")


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int, leaf_size: int) -> pa.Table:
    all_vectors = pa.chunked_array(shard["vector"].chunks + block["vector"].chunks)
    points, queries = np.split(_as_matrix(all_vectors), [len(shard)])
    query_ids = block["vec_id"].to_numpy()
    search = TopKSearch(
        shard["vec_id"].to_numpy(),
        points,
        query_ids,
        queries,
        block["floor"].to_numpy(),
        k,
    )
    if len(points):
        search.visit(build_tree(points, leaf_size), np.arange(len(queries)))
    result_query_ids = np.repeat(query_ids, search.filled.sum(axis=1))
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": search.ids[search.filled],
            "score": search.scores[search.filled],
        }
    )


def _as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix
