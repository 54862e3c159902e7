"""Tables materialized from change streams, and continuous SQL queries over them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changefold.concurrency import run_concurrently
from changefold.entity import Entity
from changefold.functions.columns import unique_name
from changefold.operators.changes import Interpretation
from changefold.operators.snapshots import repeat_rows
from changefold.scratch import staged
from changefold.sources.batches import open_multiset_table, open_keyed_table
from changefold.streaming.jobs import StreamJob


class LiveTable:
    """An entity's materialized table, exposed to SQL as a temp view named after its topic.

    A keyed table holds the latest row per key. A keyless table is a multiset that preserves duplicate rows,
    and supports lookups by the ``together`` columns without a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        entity: Entity,
        together: Sequence[str] = (),
    ) -> None:
        self.entity = entity
        path = f"{state_dir}/{entity.topic}"
        if entity.key:
            self._stored = open_keyed_table(spark, path, entity.schema, entity.key)
        else:
            self._stored = open_multiset_table(spark, path, entity.schema, together)

    def apply(self, batch_id: int, changes_df: DataFrame) -> None:
        """Apply the batch's change rows for this table's topic and refresh the temp view."""
        metadata_columns = ["seq", "_weight"] if self.entity.key else ["_weight"]
        topic_changes_df = changes_df.filter(
            f"topic = '{self.entity.topic}'"
        ).selectExpr(*self.entity.columns, *metadata_columns)
        self._stored.apply(batch_id, topic_changes_df)
        self.register(batch_id)

    def register(
        self, as_of_batch: int | None = None, keys_df: DataFrame | None = None
    ) -> None:
        """Register a temp view of the table's rows after batch ``as_of_batch``; see ``MergeOnReadTable.read``."""
        active_df = self._stored.read(as_of_batch, matching=keys_df).filter(
            "_weight > 0"
        )
        weighted_df = active_df.selectExpr(*self.entity.columns, "_weight")
        snapshot_df = (
            weighted_df.drop("_weight")
            if self.entity.key
            else repeat_rows(weighted_df, "_weight")
        )
        snapshot_df.createOrReplaceTempView(f"`{self.entity.topic}`")


def run_live_table(job: StreamJob, entity: Entity, interpreted_df: DataFrame) -> None:
    """Maintain an entity's table and temp view, and write its changelog under the entity's label."""
    table = LiveTable(job.spark, job.state_dir, entity)
    changelog = job.output(
        entity.label, f"seq bigint, step_no int, row_kind string, {entity.schema}"
    )

    def process_batch(batch_id: int, changes_df: DataFrame) -> None:
        changelog_df = changes_df.selectExpr(
            "seq", "step_no", "row_kind", *entity.columns
        )
        run_concurrently(
            job.spark,
            lambda: table.apply(batch_id, changes_df),
            lambda: changelog.write(batch_id, changelog_df),
        )

    table.register()
    job.run_on_changes(interpreted_df, process_batch)


def run_continuous_query(
    job: StreamJob,
    sql: str,
    interpretations: Mapping[Entity, Interpretation],
    key: Sequence[str] = (),
) -> DataFrame:
    """Evaluate ``sql`` over the live tables after every micro-batch and return the result's changelog.

    Each row has the ``batch_no``, a ``row_kind`` of ``+I`` or ``-D``, the number of ``copies`` inserted or
    deleted, and the query's columns. A metadata column whose name collides with a query column is prefixed with
    an underscore. Only the topics whose tables the query reads are consumed.

    Any deterministic query works, because its result is recomputed and diffed against the stored result. With a
    ``key``, only the keys affected by a batch are recomputed. The result must then include the key columns, and
    its rows for a key must depend only on that key's input rows. The stored state is tied to one query and key.
    """
    spark = job.spark
    tables = [
        LiveTable(spark, job.state_dir, entity, key) for entity in interpretations
    ]
    for table in tables:
        table.register()
    result_schema = spark.sql(sql).schema.toNullable()
    plan = spark.sql(f"EXPLAIN EXTENDED {sql}").first()[0]
    tables = [
        table for table in tables if f"View (`{table.entity.topic}`" in plan
    ] or tables
    _validate_continuous_query(result_schema, [table.entity for table in tables], key)
    job.pin("standing_query", f"{' '.join(sql.split())} by {list(key)}")

    batch_no_column, row_kind_column, copies_column = (
        unique_name(name, result_schema.names)
        for name in ("batch_no", "row_kind", "copies")
    )
    stored_schema = (
        StructType([result_schema[column] for column in key])
        .add("_answer", result_schema)
        .toDDL()
    )
    result_table = open_multiset_table(
        spark, f"{job.state_dir}/standing_answer", stored_schema, key
    )
    changelog = job.output(
        "Result",
        f"{batch_no_column} bigint, {row_kind_column} string, {copies_column} bigint, {result_schema.toDDL()}",
    )

    def evaluate_query(batch_id: int, affected_keys_df: DataFrame | None) -> DataFrame:
        if affected_keys_df is None:
            return spark.sql(sql)
        try:
            run_concurrently(
                spark,
                *(
                    partial(table.register, batch_id, affected_keys_df)
                    for table in tables
                ),
            )
            return spark.sql(sql)
        finally:
            for table in tables:
                table.register(batch_id)

    def process_batch(batch_id: int, changes_df: DataFrame) -> None:
        run_concurrently(
            spark, *(partial(table.apply, batch_id, changes_df) for table in tables)
        )
        with (
            staged(changes_df.select(*key).distinct())
            if key and batch_id
            else nullcontext()
        ) as affected_keys_df:
            current_df = evaluate_query(batch_id, affected_keys_df).selectExpr(
                *key, "struct(*) AS _answer", "1L AS _weight"
            )
            retractions_df = result_table.read(
                batch_id - 1, matching=affected_keys_df
            ).selectExpr(*key, "_answer", "-_weight AS _weight")
            result_table.apply(batch_id, current_df.union(retractions_df))
        delta_df = result_table.changes_of(batch_id).selectExpr(
            f"{batch_id}L AS {batch_no_column}",
            f"IF(_weight > 0, '+I', '-D') AS {row_kind_column}",
            f"abs(_weight) AS {copies_column}",
            "_answer.*",
        )
        changelog.write(batch_id, delta_df)

    job.run_on_changes(
        job.interpreted(
            {table.entity: interpretations[table.entity] for table in tables}
        ),
        process_batch,
    )
    return changelog.read()


def _validate_continuous_query(
    result_schema: StructType, entities: Sequence[Entity], key: Sequence[str]
) -> None:
    if len({name.lower() for name in result_schema.names}) < len(result_schema):
        raise ValueError(
            f"the query's columns need different names: {result_schema.names}"
        )
    if not set(key) <= set(result_schema.names):
        raise ValueError(
            f"a query that is answered by {list(key)} must return those columns"
        )
    for entity in entities if key else ():
        required_columns = {field.column for field in entity.fields if field.required}
        if set(entity.key or key) != set(key) or not required_columns.issuperset(key):
            raise ValueError(f"{entity.topic} cannot be looked up by {list(key)}")
