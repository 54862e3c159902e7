"""Readers that parse stored topics into decoded records, envelopes or change rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import Entity
from changefold.operators.changes import (
    AFTER_FIRST,
    Interpretation,
    interpret,
    filter_change_rows,
)
from changefold.operators.decoding import decode
from changefold.sources.topics import union_per_topic, read_topic


def read_decoded(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """Read all records of a topic, with the columns added by ``decode``."""
    return decode(read_topic(spark, base_dir, entity), entity)


def read_envelopes(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """Read the records of a topic that decode successfully, regardless of op."""
    return read_decoded(spark, base_dir, entity).filter("reason IS NULL").drop("reason")


def read_interpreted(
    spark: SparkSession,
    base_dir: str,
    *entities: Entity,
    reading: Interpretation = AFTER_FIRST,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Union the topics' change rows and skipped records, filling other entities' columns with null."""

    def interpret_topic(entity: Entity) -> DataFrame:
        return interpret(
            read_decoded(spark, base_dir, entity), entity, reading, keep=keep
        )

    return union_per_topic(spark, entities, interpret_topic)


def read_changes(
    spark: SparkSession,
    base_dir: str,
    *entities: Entity,
    reading: Interpretation = AFTER_FIRST,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read the topics' change rows, dropping records that produce none."""
    return filter_change_rows(
        read_interpreted(spark, base_dir, *entities, reading=reading, keep=keep)
    )
