"""As-of (point-in-time) join between rows and a versioned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changefold.functions.columns import listed
from changefold.operators.running import with_running_aggregates
from changefold.scratch import stage


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    time_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Add a ``version`` struct with the latest version of each row's key at or before its integer ``time_col``.

    Ties on time go to the greatest ``tiebreak_col``, and a version with a null time is valid from the start.
    Unmatched rows get null. Both sides are sorted together and the version is forward-filled,
    so the work is linear even when one key has many rows and many versions.
    """
    row_value_cols = [column for column in df.columns if column not in (*key, time_col)]
    version_value_cols = [
        column
        for column in versions.columns
        if column not in (*key, time_col, tiebreak_col)
    ]
    unioned = stage(
        df.unionByName(
            versions.selectExpr(
                *key,
                time_col,
                f"struct({listed([time_col, tiebreak_col, *version_value_cols])}) AS version",
            ),
            allowMissingColumns=True,
        )
    )
    # Salt rows within their time unit, so that many rows with the same key and time can be split across partitions.
    salt = f"IF(version IS NULL, pmod(hash({listed([time_col, *row_value_cols])}), 1024) / 2048, 0)"
    salted = unioned.selectExpr(
        "*",
        f"CAST({time_col} AS DOUBLE) + {salt} AS _moment",
        "version IS NULL AS _asks",
    )
    return (
        with_running_aggregates(
            salted, key, ["_moment", time_col, "_asks"], {"version": "max"}
        )
        .filter("_asks")
        .selectExpr(*df.columns, "running_version AS version")
    )
