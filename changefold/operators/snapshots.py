"""Build table snapshots from changes: the latest row per key, or the net count of each distinct row.

Both use partial aggregation before the shuffle, so a hot key shuffles only one row per input task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changefold.entity import Entity
from changefold.functions.columns import listed
from changefold.operators.relational import aggregate

COPIES_PER_CHUNK = 10_000


def latest(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate by key, keeping the entire row that sorts last by ``order``.

    Multiple order expressions compare lexicographically with nulls first; a single one must not be null. Columns
    are aggregated individually, which allows column pruning, and hash aggregation when none is a string.
    """
    order_expr = order[0] if len(order) == 1 else f"struct({listed(order)})"
    latest_exprs = [
        f"max_by({column}, {order_expr}) AS {column}"
        for column in rows.columns
        if column not in key
    ]
    return aggregate(rows, key, *latest_exprs)


def current_rows(changes: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest change row per key, excluding keys whose latest change is a delete."""
    return latest(changes, entity.key, entity.order).filter("_weight > 0")


def upsert_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate plain table rows to the latest per key, dropping rows with a null in any key column."""
    return latest(
        rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in entity.key)),
        entity.key,
        entity.order,
    )


def net_weights(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum ``_weight`` per distinct row and drop rows that net to 0.

    Negative sums are kept so that an out-of-order retraction still cancels the insert that arrives later.
    """
    return aggregate(changes, columns, "sum(_weight) AS _weight").filter("_weight != 0")


def net_row_counts(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a keyless table's distinct rows where ``copies``, inserts minus retractions, is positive."""
    return aggregate(changes, columns, "sum(_weight) AS copies").filter("copies > 0")


def repeat_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column."""
    return explode_numbered_copies(df, count_col, "_copy").drop("_copy")


def explode_numbered_copies(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, replacing that column with a 1-based ``index_col``.

    Large counts are split into chunks and repartitioned first, so no single task generates all the copies.
    """
    columns = [column for column in df.columns if column != count_col]
    single_chunk_rows = df.filter(
        f"{count_col} BETWEEN 1 AND {COPIES_PER_CHUNK}"
    ).selectExpr(*columns, f"{count_col} AS _last")
    multi_chunk_rows = (
        df.filter(f"{count_col} > {COPIES_PER_CHUNK}")
        .selectExpr(
            *columns, f"explode(sequence({count_col}, 1, -{COPIES_PER_CHUNK})) AS _last"
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *columns, "_last")
    )
    indices_expr = f"sequence(greatest(_last - {COPIES_PER_CHUNK}, 0) + 1, _last)"
    return single_chunk_rows.union(multi_chunk_rows).selectExpr(
        *columns, f"explode({indices_expr}) AS {index_col}"
    )
