"""Test helpers for running jobs and comparing their results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from changefold.cli import find_jobs
from changefold.plans.expected import load_expected_sql
from changefold.plans.tables import declared
from changefold.session import MAX_BROADCAST_BYTES, MIN_HOT_ROWS

JOBS = find_jobs()
# Treat keys with only a few rows as hot keys and disable broadcast joins.
LARGE_DATA_CONF = {
    MIN_HOT_ROWS.name: "3",
    MAX_BROADCAST_BYTES.name: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_MAX_COUNTED_STAGES = 300


@contextmanager
def started_together(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Run ``work`` concurrently for the ``name`` parameter of every selected test that uses the requesting fixture.

    Query planning dominates job runtime on small datasets, so running jobs concurrently speeds up the suite.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {name: pool.submit(work, name) for name in dict.fromkeys(names)}
    finally:
        pool.shutdown(cancel_futures=True)


def get_job_session(spark: SparkSession, job_name: str) -> SparkSession:
    """Return an isolated session if the job registers SQL names, to avoid collisions between concurrent jobs."""
    if JOBS[job_name].__module__ != declared.__name__:
        return spark
    session = spark.newSession()
    for key in LARGE_DATA_CONF:
        if (value := spark.conf.get(key, None)) is not None:
            session.conf.set(key, value)
    return session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, normalizing NaN values so that they compare equal."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = (
        [value if value == value else "NaN" for value in column.to_pylist()]
        for column in table.columns
    )
    return Counter(zip(*columns, strict=True))


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows via Arrow to avoid starting a Python worker."""
    names = [column.split()[0] for column in schema.split(",")]
    return spark.createDataFrame(
        pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)}),
        schema,
    )


def run_duckdb(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the source tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                path.stem
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_expected_sql(
    result_df: DataFrame, source_dir: str, query_name: str
) -> None:
    """Assert that the result has the same column names, types and rows as the named SQL query."""
    actual = result_df.toArrow()
    expected = run_duckdb(source_dir, load_expected_sql()[query_name])
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)


@contextmanager
def watching_broadcasts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of every table broadcast inside the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    row_counts = []
    baseline_id = get_latest_execution_id()
    yield row_counts
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        if store.execution(execution_id).isEmpty():
            continue
        for node in as_java(store.planGraph(execution_id).allNodes()):
            if node.name() == "BroadcastExchange":
                counts = re.findall(
                    r"number of output rows: ([\d,]+)",
                    node.makeDotNode(store.executionMetrics(execution_id)),
                )
                row_counts += [int(count.replace(",", "")) for count in counts]


@contextmanager
def counting_reads(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with read metrics for the stages run inside the block.

    ``rows`` is the total number of rows read from files, ``most_bytes`` is the maximum number of bytes that any one
    stage read from files or the cache, and ``shuffled_bytes`` is the total shuffle read size across all stages.
    """
    sc = spark.sparkContext._jsc.sc()

    def get_stage_metrics() -> dict[int, tuple[int, int, int]]:
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        recent_stages = (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(_MAX_COUNTED_STAGES)
        )
        stages = map(recent_stages.apply, range(recent_stages.size()))
        return {
            s.stageId(): (s.inputRecords(), s.inputBytes(), s.shuffleReadBytes())
            for s in stages
        }

    read_metrics = Counter()
    baseline_id = max(get_stage_metrics(), default=-1)
    yield read_metrics
    stage_metrics = [
        metrics
        for stage_id, metrics in get_stage_metrics().items()
        if stage_id > baseline_id
    ]
    assert 0 < len(stage_metrics) < _MAX_COUNTED_STAGES
    read_metrics["rows"] = sum(rows for rows, _, _ in stage_metrics)
    read_metrics["most_bytes"] = max(size for _, size, _ in stage_metrics)
    read_metrics["shuffled_bytes"] = sum(size for _, _, size in stage_metrics)
