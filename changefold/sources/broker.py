"""Kafka transport for topics. The session requires the ``spark-sql-kafka`` connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import Entity


class Broker(Protocol):
    """A message broker interface that uses the schema of Spark's Kafka connector."""

    def stream(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Stream an entity's topic from the earliest offset."""

    def send(self, messages_df: DataFrame) -> None:
        """Publish each ``key`` and ``value`` to its ``topic``."""


@dataclass(frozen=True)
class Kafka:
    """A Kafka cluster. ``options`` are passed to the connector, e.g. security settings or ``maxOffsetsPerTrigger``."""

    servers: str = "localhost:9092"
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, entity: Entity) -> dict[str, str]:
        """Return options to read a topic from the earliest offset, in a consumer group named after the topic."""
        defaults = {
            "subscribe": entity.topic,
            "startingOffsets": "earliest",
            "kafka.group.id": f"{entity.topic}-group",
        }
        return {**defaults, **self.connection_options()}

    def connection_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def stream(self, spark: SparkSession, entity: Entity) -> DataFrame:
        return (
            spark.readStream.format("kafka")
            .options(**self.source_options(entity))
            .load()
        )

    def send(self, messages_df: DataFrame) -> None:
        messages_df.write.format("kafka").options(**self.connection_options()).save()


def to_broker_schema(messages_df: DataFrame) -> DataFrame:
    """Convert encoded messages to the broker's write schema."""
    return messages_df.selectExpr(
        "topic", "CAST(msg_key AS BINARY) AS key", "msg_value AS value"
    )


def from_broker_schema(records_df: DataFrame) -> DataFrame:
    """Convert broker records to the stored topic schema, except for ``seq``, which is assigned on arrival."""
    return records_df.selectExpr(
        "topic",
        "`partition` AS partition_no",
        "`offset` AS log_offset",
        "`timestamp` AS logged_at",
        "CAST(key AS STRING) AS msg_key",
        "value AS msg_value",
    )
