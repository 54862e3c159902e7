"""Portfolio and publishing jobs that run against a live message broker."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changefold.model import ENTITIES
from changefold.operators.encoding import encode
from changefold.operators.relational import aggregate, union_all
from changefold.plans.portfolio.live import portfolio_table_job
from changefold.plans.topics.publishing import (
    build_update_envelopes,
    build_insert_envelopes,
)
from changefold.sources.broker import Broker, Kafka, to_broker_schema
from changefold.sources.tables import resolve_job_dirs
from changefold.streaming import DRAIN, Pace, StreamJob
from changefold.streaming.landing import ingest_topics

LOCAL_KAFKA = Kafka()


def broker_portfolio_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    broker: Broker = LOCAL_KAFKA,
    portfolio_job: Callable[
        [SparkSession, str, str, str], DataFrame
    ] = portfolio_table_job,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Run a streaming portfolio job on a broker's topics.

    The topics are read from their earliest offsets and landed in ``source_dir``, which must be empty on
    the first run. ``portfolio_job`` catches up after every landed batch, so it never sees one topic ahead
    of another. Backfills and audits can read ``source_dir`` too.
    """
    catch_up = partial(
        portfolio_job,
        spark,
        source_dir,
        *resolve_job_dirs(spark, output_dir, state_dir),
    )
    ingest_topics(
        StreamJob(spark, source_dir, output_dir=source_dir, pace=pace),
        broker,
        ENTITIES,
        then=catch_up,
    )
    return catch_up()


def broker_publish_job(
    spark: SparkSession,
    source_dir: str,
    *,
    broker: Broker = LOCAL_KAFKA,
    updates: bool = False,
) -> DataFrame:
    """Publish the table dumps to a broker as inserts or, with ``updates``, the changed rows as updates.

    Messages are keyed by client to preserve per-client ordering. Delivery is at-least-once: a retried
    task can send duplicates. Returns the message count per topic.
    """
    events = (
        build_update_envelopes(spark, source_dir)
        if updates
        else build_insert_envelopes(spark, source_dir)
    )
    messages = union_all(
        encode(envelopes, entity) for entity, envelopes in events.items()
    )
    broker.send(to_broker_schema(messages))
    return aggregate(messages, ["topic"], "count(*) AS messages")
