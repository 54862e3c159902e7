"""Changelog output for joins that emit inserts and retractions of whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changefold.functions.columns import unique_name
from changefold.operators.snapshots import net_weights, repeat_rows
from changefold.sources.tables import empty_table
from changefold.streaming.jobs import StreamJob


class WeightedChangelog:
    """A labelled output with ``row_kind``, the data columns, and a signed ``weight`` counting inserted or retracted copies."""

    def __init__(self, job: StreamJob, label: str, schema: str) -> None:
        self.columns = empty_table(job.spark, schema).columns
        self._weight = unique_name("weight", self.columns)
        self._output = job.output(
            label, f"row_kind string, {schema}, {self._weight} bigint"
        )

    def write(self, batch_id: int, delta_df: DataFrame) -> None:
        """Append a batch's distinct rows with their net ``_weight``."""
        row_kind_expr = "IF(_weight > 0, '+I', '-D') AS row_kind"
        self._output.write(
            batch_id,
            delta_df.selectExpr(
                row_kind_expr, *self.columns, f"BIGINT(_weight) AS {self._weight}"
            ),
        )

    def total(self) -> DataFrame:
        """Aggregate the changelog into a snapshot, repeating each row according to its net weight."""
        changelog_df = self._output.read().withColumnRenamed(self._weight, "_weight")
        return repeat_rows(net_weights(changelog_df, self.columns), "_weight")
