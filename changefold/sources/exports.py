"""Readers for the tables stored alongside the topics: source database exports and consumer offset commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.model import CLIENTS, COMPANIES, PAYMENTS
from changefold.sources.tables import read_table

# The dumps are snapshots of the source tables as of the start of the topics; the extract is a later export.
DUMPS = {"client_dump": CLIENTS, "company_dump": COMPANIES, "payment_dump": PAYMENTS}
EXPORTS = {**DUMPS, "company_extract": COMPANIES}
COMMIT_SCHEMA = "group_name string, topic string, partition_no int, next_offset bigint, committed_at timestamp_ltz"


def read_export(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of ``EXPORTS`` using its entity's schema."""
    return read_table(spark, base_dir, name, EXPORTS[name].schema)


def read_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read all consumer group offset commits."""
    return read_table(spark, base_dir, "offset_commits", COMMIT_SCHEMA)
