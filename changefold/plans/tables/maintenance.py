"""Maintenance of streaming tables: schema evolution and detection of obsolete state."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from changefold.entity import Entity, Field, KeyJoin
from changefold.files import Location
from changefold.functions.columns import utc_midnight
from changefold.model import PAYMENTS
from changefold.operators.changelogs import upsert_changes
from changefold.operators.changes import AFTER_FIRST, interpret
from changefold.operators.decoding import decode
from changefold.scratch import staged
from changefold.sources.batches import BatchFolder, find_superseded_batches
from changefold.sources.topics import read_topic
from changefold.streaming import DRAIN, Pace, StreamJob
from changefold.streaming.joins import make_key_join_handler
from changefold.streaming.ordering import find_released_batches


def schema_upgrade_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    field: str = "channel",
    since: str = "2024-03-15",
    pace: Pace = DRAIN,
) -> DataFrame:
    """Maintain the latest payment per client and add a nullable string column without replaying the topic.

    The stream stops just before the first record logged on or after the UTC date ``since``, then resumes from its
    state with ``field`` added to the schema. The column is null in existing rows, and the upgrade itself emits no
    changes. Returns the upsert changelog of both runs, written to ``Payments``. Only the second run can be
    continuous. If the topic has no record on or after ``since`` yet, that run is deferred to a later call.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace.draining())
    upgraded_entity = PAYMENTS.extended(Field(field, "string", required=False))
    upgrade_marker = Location(spark, f"{job.state_dir}/declares-{field}")
    if not upgrade_marker.exists():
        post_cutover = read_topic(spark, source_dir, PAYMENTS).filter(
            f"logged_at >= {utc_midnight(date.fromisoformat(since))}"
        )
        cutover_seq = post_cutover.selectExpr("min(seq)").first()[0]
        _consume_topic(job, PAYMENTS, until=cutover_seq)
        if cutover_seq is not None:
            upgrade_marker.make_folder()
    if upgrade_marker.exists():
        _consume_topic(
            StreamJob(spark, source_dir, job.output_dir, job.state_dir, pace),
            upgraded_entity,
        )
    return _get_changelog_output(job, upgraded_entity).read()


def superseded_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ``path`` of each obsolete directory under a job's state or output directory.

    A run only cleans up directories that it wrote itself. If each run is a new process, for example under a
    scheduler, pass this list to your retention job.
    """
    paths = []
    for name in Location(spark, source_dir).names():
        tables = [
            BatchFolder(spark, f"{source_dir}/{name}/{subdir}", schema="")
            for subdir in ("changes", "folded")
        ]
        paths += [
            table.path_of(batch_id)
            for table, batch_ids in find_superseded_batches(*tables).items()
            for batch_id in batch_ids
        ]
    paths += find_released_batches(spark, source_dir)
    return spark.createDataFrame(
        pa.table({"path": pa.array(sorted(paths), pa.string())})
    )


def _get_changelog_output(job: StreamJob, entity: Entity) -> BatchFolder:
    return job.output(entity.label, f"seq bigint, row_kind string, {entity.schema}")


def _consume_topic(job: StreamJob, entity: Entity, until: int | None = None) -> None:
    """Consume the topic in order. Records are buffered undecoded, so any left at shutdown use the next run's schema."""
    outputs = {
        _get_changelog_output(job, entity): lambda replayed: upsert_changes(
            replayed, ["seq"]
        )
    }
    handler = job.quarantining(
        make_key_join_handler(job, KeyJoin.of(entity.label, entity), outputs)
    )

    def process_batch(batch_id: int, records: DataFrame) -> None:
        with staged(
            interpret(decode(records, entity), entity, AFTER_FIRST)
        ) as interpreted:
            handler(batch_id, interpreted)

    job.run_in_order(job.records(entity), process_batch, [entity], until=until)
