"""Change feeds declared in SQL.

A feed is an external table over a stored topic. Its table properties describe the message payload::

    CREATE TABLE orders_feed (<the record columns>) USING parquet LOCATION '...'
    TBLPROPERTIES ('changefold.topic' = 'orders',
                   'changefold.columns' = 'orderId BIGINT NOT NULL, note STRING',
                   'changefold.primary' = 'order_id',
                   'changefold.rename.note' = 'order_note')

Without ``changefold.primary`` the table has no primary key. Each ``changefold.rename.`` property renames a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import Entity
from changefold.sources.topics import with_topic_column

_RENAME_PROPERTY_PREFIX = "changefold.rename."


def load_entity_from_catalog(spark: SparkSession, feed: str) -> Entity:
    """Build an entity from a feed's table properties."""
    properties = dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:feed)", {"feed": feed}).collect()
    )
    if missing := {"changefold.topic", "changefold.columns"} - properties.keys():
        raise ValueError(f"table {feed} lacks the properties {sorted(missing)}")
    key = properties.get("changefold.primary", "").replace(",", " ").split()
    renames = {
        name.removeprefix(_RENAME_PROPERTY_PREFIX): value
        for name, value in properties.items()
        if name.startswith(_RENAME_PROPERTY_PREFIX)
    }
    return Entity.from_ddl(
        properties["changefold.topic"],
        properties["changefold.columns"],
        key=key,
        rename=renames,
    )


def stream_feed(
    spark: SparkSession, feed: str, entity: Entity, **options: str
) -> DataFrame:
    """Stream a feed from its earliest record. ``options`` are passed to Spark's file source."""
    return with_topic_column(
        spark.readStream.options(recursiveFileLookup="true", **options).table(feed),
        entity,
    )
