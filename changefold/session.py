"""Spark session configuration. These settings tune performance and do not affect job results."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer library setting, read from the Spark configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Minimum row count for a hot key to be split across tasks.
MIN_HOT_ROWS = IntSetting("spark.changefold.minHotRows", 50_000)
# Maximum measured size of a broadcast table.
MAX_BROADCAST_BYTES = IntSetting("spark.changefold.maxBroadcastBytes", 64 << 20)
# Maximum row count of a broadcast table: in a hash table, narrow rows take several times their measured size.
MAX_BROADCAST_ROWS = IntSetting("spark.changefold.maxBroadcastRows", 100_000)
# Number of batches a merge-on-read table accumulates before compacting them into a new snapshot.
COMPACTION_INTERVAL = IntSetting("spark.changefold.foldEvery", 16)
# Maximum number of lookup keys for which a merge-on-read table uses Parquet page skipping.
MAX_LOOKUP_KEYS = IntSetting("spark.changefold.maxLookupKeys", 1000)

_SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Avoid recompilation: a micro-batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Decoding costs far more per byte than scanning, so small inputs benefit from more tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Jobs that share a session must not undo each other's temporary settings.
_DEFAULTS_LOCK = threading.Lock()


def open_session(
    app_name: str = "changefold", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or from ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SPARK_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Intended for short calls that copy the configuration."""
    with _DEFAULTS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
