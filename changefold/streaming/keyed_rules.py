"""User-defined stateful processing of an event stream, with state per key.

A rule may depend on a key's full history, so each key's events are processed sequentially in a single task. Spark sorts
them, spilling if necessary, and the task holds one key's state and one Arrow batch at a time. For sums, minima and
maxima, use ``changefold.operators.running`` instead, which also splits hot keys across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from copy import deepcopy
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changefold.concurrency import run_concurrently
from changefold.entity import Entity
from changefold.functions.columns import listed
from changefold.operators.changes import Interpretation
from changefold.operators.relational import union_all
from changefold.scratch import staged
from changefold.sources.batches import ResultTable
from changefold.streaming.jobs import StreamJob

Values = dict[str, Any]

_ROWS_PER_CHUNK = 10_000


@dataclass(frozen=True)
class KeyedRule:
    """A stateful per-key rule. ``key``, ``state`` and ``output`` are DDL schemas such as ``"client_id bigint"``.

    ``start`` is each key's initial state. ``step`` is called with the state and each event in order, mutates the state
    in place, and returns or yields any output rows. The key columns are prepended to the ``output`` columns.
    """

    key: str
    state: str
    start: Mapping[str, Any]
    output: str
    step: Callable[[Values, Values], Iterable[Values] | None]


def run_keyed_rule(
    job: StreamJob,
    label: str,
    rule: KeyedRule,
    interpretations: Mapping[Entity, Interpretation],
    to_events: Callable[[DataFrame], DataFrame] = lambda changes_df: changes_df,
) -> DataFrame:
    """Apply the rule to the topics in arrival order, append its rows to the ``label`` output, and return that output.

    ``to_events`` converts a micro-batch's change rows to events, which must have the key columns and ``seq``. Ties
    are broken by ``topic`` and ``step_no`` if present. Events with a null in any key column are dropped.
    """
    key_columns = StructType.fromDDL(rule.key).names
    state_table = ResultTable(
        job.spark,
        f"{job.state_dir}/rule",
        f"{rule.key}, _state struct<{rule.state}>",
        key_columns,
    )
    output_table = job.output(label, f"{rule.key}, {rule.output}")

    def process_batch(batch_id: int, changes_df: DataFrame) -> None:
        events_df = to_events(changes_df).dropna(subset=key_columns)
        previous_state_df = state_table.read(
            batch_id - 1, matching=events_df.select(key_columns).distinct()
        )
        with staged(apply_rule(events_df, rule, previous_state_df)) as results_df:
            output_df = results_df.where("_state IS NULL").select("_key.*", "_output.*")
            new_state_df = results_df.where("_state IS NOT NULL").select(
                "_key.*", "_state"
            )
            run_concurrently(
                job.spark,
                lambda: output_table.write(batch_id, output_df),
                lambda: state_table.update(batch_id, new_state_df, stands="true"),
            )

    job.run_on_changes(
        job.interpreted(interpretations), process_batch, ordered=list(interpretations)
    )
    return output_table.read()


def apply_rule(events_df: DataFrame, rule: KeyedRule, state_df: DataFrame) -> DataFrame:
    """Apply the rule starting from ``state_df``, returning rows of ``_key`` with an ``_output`` or its final ``_state``."""
    key_struct = f"struct({listed(StructType.fromDDL(rule.key).names)})"
    sort_columns = [
        column for column in ("seq", "topic", "step_no") if column in events_df.columns
    ]
    schema = StructType.fromDDL(
        f"_key struct<{rule.key}>, _state struct<{rule.state}>, _output struct<{rule.output}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = _process_keyed_rows(
            chain.from_iterable(batch.to_pylist() for batch in batches), rule
        )
        for rows in batched(results, _ROWS_PER_CHUNK):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    key_expr = f"CAST({key_struct} AS struct<{rule.key}>) AS _key"
    input_df = union_all(
        [
            state_df.selectExpr(key_expr, "_state"),
            events_df.selectExpr(key_expr, "struct(*) AS _event"),
        ]
    )
    sorted_df = input_df.repartition("_key").sortWithinPartitions(
        "_key", *(f"_event.{column}" for column in sort_columns)
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _process_keyed_rows(rows: Iterable[Values], rule: KeyedRule) -> Iterator[Values]:
    """Yield each key's outputs and final state. A stored state row has no ``seq``, so it sorts before the key's events."""
    for key, key_rows in groupby(rows, itemgetter("_key")):
        state = deepcopy(dict(rule.start))
        for row in key_rows:
            if row["_event"] is None:
                state = row["_state"]
            else:
                yield from (
                    {"_key": key, "_output": dict(output)}
                    for output in rule.step(state, row["_event"]) or ()
                )
        yield {"_key": key, "_state": state}
