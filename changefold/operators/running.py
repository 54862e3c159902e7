"""Skew-resistant running aggregates per key.

A standard window sorts all rows for a key in one task. Here, rows with hot keys are range-partitioned
into slices along the sort order. Each slice is pre-aggregated to one row before the shuffle, then seeded
with the aggregate of the preceding slices. The result is identical to that of a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from changefold.functions.columns import listed
from changefold.operators.relational import aggregate
from changefold.operators.skew import HotKeys, find_hot_keys

KEY_SIZE = "_key_size"

_MAX_QUANTILES = 512
# SQL templates that merge one more value into each aggregate. Like the aggregates themselves, they ignore nulls.
_COMBINE = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over each key's rows in ascending ``order``, nulls first.

    ``aggs`` maps a column to ``sum``, ``max`` or ``min``. Each entry adds ``previous_<column>``, the
    aggregate of the preceding rows, and ``running_<column>``, which includes the current row. The running
    maximum of a struct whose first field is ``seq`` forward-fills the latest such struct.

    The first order column must be numeric with few ties per key, because slices are ranges of it.
    The input is scanned several times, so pass a materialized DataFrame. Optional ``key_counts`` holds each
    key's row count in the ``KEY_SIZE`` column. It is used to detect hot keys and does not affect the result.
    """
    hot_keys = (
        find_hot_keys(df, key)
        if key_counts is None
        else find_hot_keys(key_counts, key, f"sum({KEY_SIZE})")
    )
    if hot_keys is None:
        return _aggregate_over_window(df, key, order, aggs)
    sliced = _slice(df, hot_keys, order[0])
    slice_key = [*key, "_slice"]
    slice_totals = aggregate(
        sliced.filter(hot_keys.condition),
        slice_key,
        *(f"{func}({c}) AS {c}" for c, func in aggs.items()),
    )
    seed_rows = _aggregate_over_window(slice_totals, key, ["_slice"], aggs).selectExpr(
        *slice_key, *(f"previous_{c} AS {c}" for c in aggs)
    )
    seeded = sliced.selectExpr("*", "true AS _given").unionByName(
        seed_rows, allowMissingColumns=True
    )
    return (
        _aggregate_over_window(seeded, slice_key, ["_given", *order], aggs)
        .filter("_given")
        .drop("_slice", "_given")
    )


def _aggregate_over_window(
    df: DataFrame, key: Sequence[str], order: Sequence[str], aggs: Mapping[str, str]
) -> DataFrame:
    window_spec = f"PARTITION BY {listed(key)} ORDER BY {listed(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return df.selectExpr(
        "*",
        *(
            f"{func}({c}) OVER ({window_spec}) AS previous_{c}"
            for c, func in aggs.items()
        ),
    ).selectExpr(
        "*",
        *(
            f"{_COMBINE[func].format(f'previous_{c}', c)} AS running_{c}"
            for c, func in aggs.items()
        ),
    )


def _slice(df: DataFrame, hot_keys: HotKeys, order_col: str) -> DataFrame:
    """Add ``_slice``, a bucket id that increases with ``order_col`` for hot keys and is 0 for all other rows.

    Approximate quantiles of ``order_col`` give ranges with equal numbers of hot-key rows. If more slices are
    needed than a small quantile sketch can resolve, each range is subdivided into equal-width buckets.
    """
    with_position = df.selectExpr(
        "*",
        f"CASE WHEN {hot_keys.condition} THEN CAST({order_col} AS DOUBLE) END AS _position",
    )
    num_ranges = min(hot_keys.slices, _MAX_QUANTILES)
    buckets_per_range = math.ceil(hot_keys.slices / num_ranges)
    probabilities = [step / num_ranges for step in range(num_ranges + 1)]
    bounds = sorted(
        set(with_position.approxQuantile("_position", probabilities, 0.1 / num_ranges))
    )
    if len(bounds) < 2:
        return df.selectExpr("*", "0 AS _slice")
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds[1:], math.inf],
        inputCol="_position",
        outputCol="_range",
    )
    bounds_expr = f"array({listed(f'{bound}D' for bound in bounds)})"
    bucket_expr = f"coalesce(width_bucket(_position, get({bounds_expr}, INT(_range)), get({bounds_expr}, INT(_range) + 1), {buckets_per_range}), 0)"
    return bucketizer.transform(with_position).selectExpr(
        *df.columns,
        f"nvl(INT(_range) * {buckets_per_range + 2} + {bucket_expr}, 0) AS _slice",
    )
