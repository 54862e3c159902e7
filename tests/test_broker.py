"""Tests for the broker jobs using a file-based fake of Kafka. The connector itself is not exercised."""

from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from changefold.model import COMPANIES, ENTITIES
from changefold.plans.portfolio.brokered import broker_portfolio_job, broker_publish_job
from changefold.plans.portfolio.live import portfolio_state_job, portfolio_table_job
from changefold.sources.broker import Kafka
from changefold.sources.topics import read_topics
from tests.feeds import START_TIME, generate_fuzz_exports

BROKER_SCHEMA = "topic string, key binary, value binary, `partition` bigint, `offset` bigint, `timestamp` timestamp"


class FolderBroker:
    """Fake broker backed by Parquet files, with two partitions per topic and non-monotonic timestamps."""

    def __init__(self, folder):
        self.folder = folder
        self.offsets = Counter()
        folder.mkdir()

    def send(self, messages_df):
        rows = messages_df.toArrow().to_pylist()
        for row in rows:
            row["partition"] = sum(row["key"]) % 2
            row["offset"] = self.offsets[row["topic"], row["partition"]]
            row["timestamp"] = START_TIME + timedelta(seconds=row["offset"] % 5)
            self.offsets[row["topic"], row["partition"]] += 1
        pq.write_table(
            pa.Table.from_pylist(rows), self.folder / f"{self.offsets.total()}.parquet"
        )

    def stream(self, spark, entity):
        topic_df = (
            spark.readStream.schema(BROKER_SCHEMA)
            .parquet(str(self.folder))
            .filter(f"topic = '{entity.topic}'")
        )
        return topic_df.withColumn("partition", topic_df["partition"].cast("int"))


def test_topic_is_read_from_earliest_offset_in_its_own_consumer_group():
    assert Kafka("host:1", {"maxOffsetsPerTrigger": "5"}).source_options(COMPANIES) == {
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "companies",
        "startingOffsets": "earliest",
        "kafka.group.id": "companies-group",
        "maxOffsetsPerTrigger": "5",
    }


@pytest.mark.parametrize("job", [portfolio_table_job, portfolio_state_job])
def test_published_rows_reach_portfolio_through_broker(spark, rough_dir, tmp_path, job):
    broker = FolderBroker(tmp_path / "broker")
    landing_dir = str(tmp_path / "landing")
    exports = generate_fuzz_exports()
    published_counts_df = broker_publish_job(spark, rough_dir, broker=broker)
    assert dict(published_counts_df.collect()) == {
        "clients": 30,
        "companies": 30,
        "payments": 90,
    }
    broker_portfolio_job(
        spark, landing_dir, str(tmp_path / "output"), broker=broker, portfolio_job=job
    )
    broker_publish_job(spark, rough_dir, broker=broker, updates=True)
    changelog_df = broker_portfolio_job(
        spark, landing_dir, str(tmp_path / "output"), broker=broker, portfolio_job=job
    )

    ingested = read_topics(spark, landing_dir, ENTITIES).orderBy("seq").collect()
    assert [record.seq for record in ingested] == list(
        range(1, broker.offsets.total() + 1)
    )
    for partition, count in broker.offsets.items():
        assert [
            row.log_offset
            for row in ingested
            if (row.topic, row.partition_no) == partition
        ] == list(range(count))
    company_ids = {
        row[0]: row[1] for row in exports["company_dump"] + exports["company_extract"]
    }
    matched_ids = (
        {row[0] for row in exports["client_dump"]}
        & {row[0] for row in exports["payment_dump"]}
        & set(company_ids)
    )
    latest_company_ids = {
        row.client_id: row.company_id for row in changelog_df.orderBy("seq").collect()
    }
    assert latest_company_ids == {
        client_id: company_ids[client_id] for client_id in matched_ids
    }
