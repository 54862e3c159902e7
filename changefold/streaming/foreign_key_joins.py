"""Incremental maintenance of a many-to-one join between two keyed tables.

The join delta for a batch is (changed child rows x current parent rows) plus (previous child rows x changed
parent rows). Child rows are also stored in a secondary index on the foreign key, so a changed parent row
reads only the child rows that reference it.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from changefold.concurrency import run_concurrently
from changefold.entity import Entity
from changefold.functions.columns import listed
from changefold.operators.changelogs import retract_changes
from changefold.operators.relational import aggregate, union_all
from changefold.operators.skew import lookup_join
from changefold.operators.snapshots import net_weights
from changefold.scratch import staged
from changefold.sources.batches import (
    MergeOnReadTable,
    open_multiset_table,
    open_keyed_table,
)
from changefold.streaming.jobs import StreamJob
from changefold.streaming.signed_logs import WeightedChangelog


class ForeignKeyJoin:
    """Maintains the state and changelog of the inner join of ``child`` and ``parent`` on the parent's primary key.

    The foreign key columns of ``child`` must have the same names as that key, and the tables must share no other
    columns. Use ``Entity.renamed`` to meet either requirement.
    """

    def __init__(
        self, job: StreamJob, label: str, child: Entity, parent: Entity
    ) -> None:
        shared = set(child.columns) & set(parent.columns)
        if not (child.key and parent.key) or shared != set(parent.key):
            raise ValueError(
                f"{label} needs two keyed tables that share only {list(parent.key)}, not {sorted(shared)}"
            )
        self._spark = job.spark
        self._many, self._one = child, parent
        self._referring = open_keyed_table(
            job.spark, f"{job.state_dir}/referring", child.schema, child.key
        )
        self._referenced = open_keyed_table(
            job.spark, f"{job.state_dir}/referenced", parent.schema, parent.key
        )
        self._by_reference = open_multiset_table(
            job.spark, f"{job.state_dir}/by_reference", child.schema, parent.key
        )
        parent_fields = [
            f"{field.column} {field.type}"
            for field in parent.fields
            if field.column not in parent.key
        ]
        self.changelog = WeightedChangelog(
            job, label, listed([child.schema, *parent_fields])
        )

    def apply(
        self, batch_id: int, child_changes_df: DataFrame, parent_changes_df: DataFrame
    ) -> None:
        """Apply a batch of change rows from both tables and write the join delta to the changelog."""
        foreign_key = list(self._one.key)
        with ExitStack() as stack:
            child_delta_df, parent_delta_df = run_concurrently(
                self._spark,
                lambda: stack.enter_context(
                    staged(
                        _apply_changes(
                            self._referring, self._many, batch_id, child_changes_df
                        )
                    )
                ),
                lambda: stack.enter_context(
                    staged(
                        _apply_changes(
                            self._referenced, self._one, batch_id, parent_changes_df
                        )
                    )
                ),
            )
            current_parent_df, previous_child_df, _ = run_concurrently(
                self._spark,
                lambda: self._referenced.read(
                    batch_id, matching=child_delta_df.select(foreign_key).distinct()
                ),
                lambda: self._by_reference.read(
                    batch_id - 1,
                    matching=parent_delta_df.select(foreign_key).distinct(),
                ),
                lambda: self._by_reference.apply(batch_id, child_delta_df),
            )
            join_deltas = run_concurrently(
                self._spark,
                lambda: self._join(
                    child_delta_df, current_parent_df.filter("_weight > 0")
                ),
                lambda: self._join(previous_child_df, parent_delta_df),
            )
            self.changelog.write(
                batch_id, net_weights(union_all(join_deltas), self.changelog.columns)
            )

    def _join(self, child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        signed_parent_df = parent_df.selectExpr(*self._one.columns, "_weight AS _sign")
        joined_df = lookup_join(
            child_df, signed_parent_df, self._one.key, spread_by=self._many.key
        )
        return joined_df.selectExpr(
            *self.changelog.columns, "_weight * _sign AS _weight"
        )


def _apply_changes(
    table: MergeOnReadTable, entity: Entity, batch_id: int, changes_df: DataFrame
) -> DataFrame:
    """Apply change rows to a keyed table and return the added (``_weight`` 1) and retracted (``_weight`` -1) rows."""
    table.apply(batch_id, changes_df.selectExpr(*entity.columns, "seq", "_weight"))
    incoming_df = table.changes_of(batch_id)
    existing_df = table.read(
        batch_id - 1, matching=incoming_df.select(*entity.key)
    ).selectExpr("*", "true AS _stored")
    latest_expr = f"max(struct(seq, _weight, IF(_weight > 0, struct({listed(entity.columns)}), NULL) AS _row))"
    versions_df = aggregate(
        union_all([incoming_df, existing_df]),
        entity.key,
        f"{latest_expr} FILTER (WHERE _stored) AS _old",
        f"{latest_expr} AS _new",
    ).selectExpr("_old._row AS old_row", "_new._row AS new_row")
    weight_expr = "IF(startswith(row_kind, '+'), 1, -1) AS _weight"
    return retract_changes(versions_df, []).selectExpr(*entity.columns, weight_expr)
