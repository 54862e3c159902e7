"""Data skew handling: hot key detection, salted joins and broadcasting based on measured size.

These functions trigger small Spark jobs to measure their inputs, so pass materialized DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from changefold.functions.columns import identifier, listed
from changefold.operators.relational import aggregate
from changefold.session import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, MIN_HOT_ROWS

_SLICES_PER_TASK = 4
_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 8


class HotKeys(NamedTuple):
    """A SQL predicate matching hot-key rows, and the slice and salt counts needed to split them."""

    condition: str
    slices: int  # Total slices across all hot keys
    salts: int  # Salt buckets needed for the largest key


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], size: str = "count(*)"
) -> HotKeys | None:
    """Find keys with more than a quarter of the average rows per task. Return None if there are none.

    At most four keys per shuffle task can be that large, which bounds what is collected to the driver.
    For pre-aggregated input, ``size`` is the aggregate expression that gives the underlying row count.
    """
    spark = rows.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    max_slices = _SLICES_PER_TASK * num_tasks
    min_hot_rows = MIN_HOT_ROWS.of(spark)
    # The casts keep the predicate valid for a table whose key has a narrower or wider type.
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({listed(f'TRY_CAST({column} AS {dtypes[column]})' for column in key)})"
    largest_keys = (
        aggregate(rows, [f"{key_hash} AS key_hash"], f"{size} AS size")
        .filter(f"size > {min_hot_rows}")
        .orderBy("size", ascending=False)
        .take(max_slices)
    )
    if not largest_keys:
        return None
    rows_per_slice = max(min_hot_rows, rows.selectExpr(size).first()[0] // max_slices)
    hot_keys = [row for row in largest_keys if row.size > rows_per_slice]
    if not hot_keys:
        return None
    return HotKeys(
        condition=f"{key_hash} IN ({listed(f'{row.key_hash}L' for row in hot_keys)})",
        slices=math.ceil(sum(row.size for row in hot_keys) / rows_per_slice),
        salts=math.ceil(hot_keys[0].size / rows_per_slice),
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table's row count and measured size, including strings, are within the broadcast limits."""
    col_size_exprs = (
        _estimate_bytes(identifier(field.name), field.dataType)
        for field in table.schema
    )
    row_size_expr = " + ".join([f"{_BYTES_PER_ROW}L", *col_size_exprs])
    total_bytes, row_count = table.selectExpr(
        f"coalesce(sum({row_size_expr}), 0)", "count(*)"
    ).first()
    return total_bytes <= MAX_BROADCAST_BYTES.of(
        table.sparkSession
    ) and row_count <= MAX_BROADCAST_ROWS.of(table.sparkSession)


def shuffle_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast.

    By default, Spark decides from compressed file sizes, but the in-memory hash table can be many times larger.
    """
    return rows.join(table.hint("merge"), list(key), how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    A small table is broadcast. Otherwise, hot-key rows are salted by ``spread_by``, columns that vary
    within a key, and only the lookup rows for those keys are replicated across the salt buckets.
    An empty ``spread_by`` declares that the rows cannot be skewed and skips hot key detection.
    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(key), how)
    hot_keys = find_hot_keys(rows, key) if spread_by else None
    if hot_keys is None:
        return shuffle_join(rows, table, key, how)
    salt_expr = f"pmod(hash({listed(spread_by)}), {hot_keys.salts})"
    salted = rows.selectExpr("*", f"IF({hot_keys.condition}, {salt_expr}, 0) AS _salt")
    replicated = table.selectExpr(
        "*",
        f"explode(IF({hot_keys.condition}, sequence(0, {hot_keys.salts - 1}), array(0))) AS _salt",
    )
    return shuffle_join(salted, replicated, [*key, "_salt"], how).drop("_salt")


def _estimate_bytes(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimate_bytes(f"{value}.{identifier(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_BYTES_PER_VALUE} + coalesce(octet_length({value}), 0)"
    if data_type.typeName() in ("array", "map", "variant"):
        return f"{_BYTES_PER_VALUE}L * coalesce(octet_length(to_json({value})), 1)"
    return str(_BYTES_PER_VALUE)
