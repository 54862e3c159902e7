"""Spark helpers shared by the operators: word splitting, row keys and task counts."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changefold.operators.skew import lookup_join

# A word is a run of non-whitespace characters. Spark's regexes treat only ASCII whitespace as whitespace.
WORD = r"\S+"
WORDS = f"regexp_extract_all(text, r'{WORD}', 0)"
# Join key that distinguishes documents even with duplicate or null ids: in joins, nulls inside a struct are equal.
ROW_KEY = "named_struct('doc_id', CAST(doc_id AS BIGINT), 'digest', xxhash64(coalesce(text, '')))"

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3800k"


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and ``extra_exprs``."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text", *extra_exprs
    )


def map_texts(
    texts: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` over rows with a ``text`` column, keeping JVM and Python worker memory usage low.

    Spark's batches of up to 64 MB are copied several times in transit. The batch size is a session config read at
    execution time, so it is lowered for the rest of the session unless the user has already set it.
    """
    if texts.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        texts.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    def map_and_release_memory(batches: Batches) -> Batches:
        for result in func(batches):
            yield result
            _release_freed_memory()
        # The worker is reused across tasks and would otherwise retain encoders with reference cycles.
        gc.collect()
        _release_freed_memory()

    return texts.mapInArrow(map_and_release_memory, schema)


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str, key: str = ROW_KEY
) -> DataFrame:
    """Pack each document into a ``doc`` struct and join it to a materialized table with one row per ``row_key``."""
    keyed_docs = docs.selectExpr("struct(*) AS doc", f"{key} AS row_key")
    return lookup_join(keyed_docs, results, ["row_key"], how, spread_by=())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count or its default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(texts: DataFrame, bytes_per_task: int) -> int:
    """Return a task count that uses every core and limits each task to about ``bytes_per_task`` of text."""
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    return max(
        math.ceil(total_bytes / bytes_per_task),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def _release_freed_memory() -> None:
    """Release unused memory held by Arrow's allocator and by the system allocator, which NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
