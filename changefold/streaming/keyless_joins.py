"""Incrementally maintained joins between keyed tables and a keyless table with many rows per join key.

A batch changes such a join in two ways. When a keyed row is replaced, the joined rows for all existing keyless
matches are retracted and re-emitted with the new row. Inserted or deleted keyless rows are joined to the new
row. A key's full set of stored rows, however large, is therefore only reread when its keyed row actually changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from changefold.concurrency import run_concurrently
from changefold.entity import Entity, KeyJoin
from changefold.functions.columns import listed
from changefold.operators.changelogs import retract_changes
from changefold.operators.key_joins import joined_row
from changefold.operators.relational import aggregate, union_all
from changefold.operators.skew import lookup_join
from changefold.operators.snapshots import net_weights
from changefold.scratch import staged
from changefold.sources.batches import open_multiset_table
from changefold.streaming.jobs import StreamJob
from changefold.streaming.joins import open_join_state, to_full_slots
from changefold.streaming.signed_logs import WeightedChangelog


class KeylessJoin:
    """Maintains the state and changelog of a join between a key join and a keyless table.

    The changelog is written under the key join's label. Its rows have a ``row_kind`` and a signed ``weight``, the
    number of copies inserted or retracted. If the join already has a ``weight`` column, ``_weight`` is used instead.
    """

    def __init__(self, job: StreamJob, keyed: KeyJoin, keyless: Entity) -> None:
        value_fields = [
            field for field in keyless.fields if field.column not in keyed.key
        ]
        value_schema = listed(f"{field.column} {field.type}" for field in value_fields)
        self._spark = job.spark
        self._keyed = keyed
        self._keyless = keyless
        self._slots = open_join_state(job.spark, job.state_dir, keyed)
        self._balances = open_multiset_table(
            job.spark, f"{job.state_dir}/{keyless.topic}", keyless.schema, keyed.key
        )
        self.changelog = WeightedChangelog(
            job, keyed.label, f"{keyed.schema}, {value_schema}"
        )

    def apply(self, batch_id: int, changes_df: DataFrame) -> None:
        """Apply a batch of the tables' unioned change rows and write the join's delta to the changelog."""
        is_keyless = f"topic = '{self._keyless.topic}'"
        keyless_df = changes_df.filter(is_keyless).selectExpr(
            *self._keyless.columns, "_weight"
        )
        run_concurrently(
            self._spark,
            lambda: self._slots.apply(
                batch_id,
                to_full_slots(changes_df.filter(f"NOT {is_keyless}"), self._keyed),
            ),
            lambda: self._balances.apply(batch_id, keyless_df),
        )
        with staged(self._keyed_versions(batch_id)) as versions_df:
            current_df = versions_df.filter("new_row IS NOT NULL").select("new_row.*")
            if self._balances.is_empty(batch_id - 1):
                inserts_df = self._balances.changes_of(batch_id).filter("_weight > 0")
                self.changelog.write(batch_id, self._beside(inserts_df, current_df))
                return
            with staged(self._changed_copies(batch_id)) as keyless_delta_df:
                join_delta_df = self._beside(keyless_delta_df, current_df).unionByName(
                    self._moved_copies(batch_id, versions_df)
                )
                self.changelog.write(
                    batch_id, net_weights(join_delta_df, self.changelog.columns)
                )

    def _keyed_versions(self, batch_id: int) -> DataFrame:
        """Return the key join's ``old_row`` and ``new_row`` for every key that the batch affects in any table."""
        join_key = list(self._keyed.key)
        slot_columns = [entity.slot for entity in self._keyed.entities]
        slot_updates_df = self._slots.changes_of(batch_id)
        affected_keys_df = (
            slot_updates_df.select(join_key)
            .union(self._balances.changes_of(batch_id).select(join_key))
            .distinct()
        )
        return (
            self._slots.read(batch_id - 1, matching=affected_keys_df)
            .withColumnsRenamed({name: f"previous_{name}" for name in slot_columns})
            .join(slot_updates_df, join_key, "full")
            .selectExpr(
                "*",
                *(
                    f"greatest(previous_{name}, {name}) AS running_{name}"
                    for name in slot_columns
                ),
            )
            .selectExpr(
                f"{joined_row(self._keyed, 'previous_')} AS old_row",
                f"{joined_row(self._keyed, 'running_')} AS new_row",
            )
        )

    def _changed_copies(self, batch_id: int) -> DataFrame:
        """Return the change in each keyless row's multiplicity. A negative net weight counts as zero copies."""
        incoming_df = self._balances.changes_of(batch_id)
        join_key = self._keyed.key
        lookup_columns = [
            field.column
            for field in self._keyless.fields
            if field.required or field.column in join_key
        ]
        stored_df = self._balances.read(
            batch_id - 1, matching=incoming_df.select(lookup_columns).distinct()
        )
        combined_df = union_all(
            [incoming_df, stored_df.withColumnRenamed("_weight", "_stored")]
        )
        delta_expr = "greatest(coalesce(sum(_stored), 0) + coalesce(sum(_weight), 0), 0) - greatest(sum(_stored), 0)"
        return aggregate(
            combined_df, self._keyless.columns, f"{delta_expr} AS _weight"
        ).filter("_weight != 0")

    def _moved_copies(self, batch_id: int, versions_df: DataFrame) -> DataFrame:
        keyed_changes_df = retract_changes(versions_df, [])
        existing_df = self._balances.read(
            batch_id - 1, matching=keyed_changes_df.select(*self._keyed.key).distinct()
        ).filter("_weight > 0")
        signed_weight_expr = (
            "IF(startswith(row_kind, '+'), _weight, -_weight) AS _weight"
        )
        return self._beside(existing_df, keyed_changes_df).selectExpr(
            *self.changelog.columns, signed_weight_expr
        )

    def _beside(self, keyless_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
        return lookup_join(
            keyless_df, keyed_df, self._keyed.key, spread_by=self._keyless.columns
        )
