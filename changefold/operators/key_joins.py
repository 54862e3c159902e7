"""Join the change streams of keyed tables on a shared key.

The tables' change rows are unioned instead of joined. Each row populates one *slot*: a struct of its
``seq``, a ``_live`` flag for whether the key exists after the change, and its values. The maximum slot
so far is the table's current row, and the join has a row while all slots are live. This takes one
shuffle regardless of the number of tables and avoids a many-to-many join between row versions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from changefold.entity import Entity, KeyJoin
from changefold.functions.columns import listed
from changefold.operators.changelogs import retract_changes, upsert_changes
from changefold.operators.relational import aggregate
from changefold.operators.running import with_running_aggregates
from changefold.scratch import stage

ARRIVAL_ORDER = ("seq", "topic", "_weight")


def join_snapshots(tables: Iterable[DataFrame], join: KeyJoin) -> DataFrame:
    """Join the tables' current rows. Snapshots are already partitioned by key, so this adds no shuffle."""
    projected = [
        table.selectExpr(
            *join.key, *(column for column in entity.values if column in join.columns)
        )
        for table, entity in zip(tables, join.entities, strict=True)
    ]
    return reduce(
        lambda left, right: left.join(right, list(join.key)), projected
    ).selectExpr(*join.key, *join.columns)


def select_join_inputs(changes: DataFrame, join: KeyJoin, *keep: str) -> DataFrame:
    """Select the columns the join needs from unioned change rows. Use this to prune columns before staging."""
    return changes.selectExpr(*ARRIVAL_ORDER, *join.key, *join.columns, *keep)


def to_slots(changes: DataFrame, join: KeyJoin) -> DataFrame:
    """Pack each unioned change row's values into its table's slot column, leaving the other slots null."""
    input_cols = changes.columns
    value_cols_by_entity = {
        entity: [column for column in entity.values if column in input_cols]
        for entity in join.entities
    }
    slot_exprs = [
        f"CASE WHEN topic = '{entity.topic}' THEN struct({listed(['seq', '_weight > 0 AS _live', *columns])}) END"
        f" AS {entity.slot}"
        for entity, columns in value_cols_by_entity.items()
    ]
    packed_cols = {
        column for columns in value_cols_by_entity.values() for column in columns
    }
    return changes.selectExpr(
        *(column for column in input_cols if column not in packed_cols), *slot_exprs
    )


def slots_schema(join: KeyJoin) -> str:
    """Return the DDL schema of ``latest_slots`` when the slots hold all value columns."""
    key_fields = [
        f"{field.column} {field.type}"
        for field in join.entities[0].fields
        if field.column in join.key
    ]
    slot_fields = []
    for entity in join.entities:
        value_fields = [
            f"{field.column} {field.type}"
            for field in entity.fields
            if field.column not in join.key
        ]
        slot_fields.append(
            f"{entity.slot} struct<{listed(['seq bigint', '_live boolean', *value_fields])}>"
        )
    return listed(key_fields + slot_fields)


def latest_slots(
    slots: DataFrame, join: KeyJoin, *by: str, counters: Sequence[str] = ()
) -> DataFrame:
    """Return each table's latest slot, grouped by the join key and ``by``. Supports streaming DataFrames.

    The columns in ``counters`` are summed in the same aggregation.
    """
    latest_exprs = [f"max({entity.slot}) AS {entity.slot}" for entity in join.entities]
    return aggregate(
        slots,
        [*join.key, *by],
        *latest_exprs,
        *(f"sum({column}) AS {column}" for column in counters),
    )


def is_complete(join: KeyJoin, prefix: str = "") -> str:
    """Build a SQL predicate that checks every table has a live row in the slot columns starting with ``prefix``."""
    return f"coalesce({' AND '.join(f'{prefix}{entity.slot}._live' for entity in join.entities)}, false)"


def last_seq(join: KeyJoin) -> str:
    """Build a SQL expression for the highest ``seq`` across the slots."""
    return (
        f"array_max(array({listed(f'{entity.slot}.seq' for entity in join.entities)}))"
    )


def joined_row(join: KeyJoin, prefix: str = "") -> str:
    """Build a SQL struct expression for the joined row, key first. It is null unless every table has a row."""
    entity_by_col = {
        column: entity for entity in join.entities for column in entity.values
    }
    value_exprs = [
        f"{prefix}{entity_by_col[column].slot}.{column} AS {column}"
        for column in join.columns
    ]
    return f"CASE WHEN {is_complete(join, prefix)} THEN struct({listed([*join.key, *value_exprs])}) END"


def join_current(changes: DataFrame, join: KeyJoin) -> DataFrame:
    """Return the joined rows after applying all unioned change rows."""
    complete = latest_slots(to_slots(changes, join), join).filter(is_complete(join))
    return complete.selectExpr(f"{joined_row(join)} AS _row").select("_row.*")


def replay(
    slots: DataFrame,
    join: KeyJoin,
    initial_state: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Apply changes in arrival order and return each with the state before and after it.

    Adds ``previous_`` and ``running_`` versions of each slot, plus the join's ``old_row`` and ``new_row``.
    ``initial_state`` holds the ``latest_slots`` of earlier changes; an older change does not overwrite
    those slots. For ``key_counts``, see ``with_running_aggregates``. Pass materialized DataFrames.
    """
    if initial_state is not None:
        slots = slots.unionByName(initial_state, allowMissingColumns=True)
    return (
        with_running_aggregates(
            slots,
            join.key,
            ARRIVAL_ORDER,
            {entity.slot: "max" for entity in join.entities},
            key_counts,
        )
        .filter("seq IS NOT NULL")
        .selectExpr(
            "*",
            f"{joined_row(join, 'previous_')} AS old_row",
            f"{joined_row(join, 'running_')} AS new_row",
        )
    )


def replay_changes(changes: DataFrame, join: KeyJoin, *keep: str) -> DataFrame:
    """Stage unioned change rows in a scratch table so they are computed only once, then ``replay`` them."""
    return replay(to_slots(stage(select_join_inputs(changes, join, *keep)), join), join)


def join_changelog(replayed: DataFrame) -> DataFrame:
    """Return one upsert row per replayed change that alters the join result."""
    return upsert_changes(replayed, ["seq", "topic"])


def join_history(replayed: DataFrame) -> DataFrame:
    """Return the joined row, if one exists, after each replayed change, including no-op changes."""
    return replayed.filter("new_row IS NOT NULL").selectExpr(
        "seq", "topic", "new_row.*"
    )


def table_changelog(replayed: DataFrame, entity: Entity) -> DataFrame:
    """Return one replayed table's full changelog, with old values taken from state and no-op updates dropped."""
    single_table_join = KeyJoin.of(entity.label, entity)
    versions = replayed.filter(f"topic = '{entity.topic}'").selectExpr(
        "seq",
        f"{joined_row(single_table_join, 'previous_')} AS old_row",
        f"{joined_row(single_table_join, 'running_')} AS new_row",
    )
    return retract_changes(versions, ["seq"])


def replay_periods(slots: DataFrame, join: KeyJoin, period_col: str) -> DataFrame:
    """Return the join's ``old_row`` and ``new_row`` for each period in which a key has changes.

    A period's state includes all changes from that and earlier periods, including late-arriving ones.
    Changes are pre-aggregated to one row per key and period, so the number of periods bounds the window size.
    ``until`` is the key's next period with changes.
    """
    window_spec = f"PARTITION BY {listed(join.key)} ORDER BY {period_col}"
    running_slot_exprs = [
        f"max({entity.slot}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS running_{entity.slot}"
        for entity in join.entities
    ]
    return (
        latest_slots(slots, join, period_col)
        .selectExpr(*join.key, period_col, *running_slot_exprs)
        .selectExpr(*join.key, period_col, f"{joined_row(join, 'running_')} AS new_row")
        .selectExpr(
            "*",
            f"lag(new_row) OVER ({window_spec}) AS old_row",
            f"lead({period_col}) OVER ({window_spec}) AS until",
        )
    )
