"""Expose CDC topics as named tables that can be queried with SQL."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changefold.concurrency import run_concurrently
from changefold.entity import Entity
from changefold.functions.columns import quoted
from changefold.model import CLIENTS, COMPANIES, LEDGER
from changefold.operators.changes import AFTER_FIRST, SIGNED, interpret
from changefold.operators.decoding import decode
from changefold.operators.snapshots import current_rows, repeat_rows, net_row_counts
from changefold.sources.catalog import load_entity_from_catalog, stream_feed
from changefold.sources.feeds import read_changes
from changefold.sources.topics import RECORD_SCHEMA, stream_path
from changefold.streaming import DRAIN, IN_STEPS, Pace, StreamJob
from changefold.streaming.foreign_key_joins import ForeignKeyJoin
from changefold.streaming.tables import run_live_table, run_continuous_query

# Tables exposed to analysts: the current client and company row per client, and all non-retracted payments.
SQL_TABLE_READINGS = {CLIENTS: AFTER_FIRST, COMPANIES: AFTER_FIRST, LEDGER: SIGNED}

PAYMENT_FEED_DDL = """
    CREATE TABLE IF NOT EXISTS {feed} ({record_schema}) USING parquet LOCATION {location}
    TBLPROPERTIES ('changefold.topic' = 'payments',
                   'changefold.columns' = 'clientId BIGINT NOT NULL, amount INT NOT NULL, tmMs BIGINT NOT NULL')
"""

MEMBER_COLUMNS = (
    "clientId BIGINT NOT NULL, companyId BIGINT NOT NULL, companyName STRING NOT NULL"
)
DIRECTORY_COLUMNS = "companyId BIGINT NOT NULL, companyName STRING NOT NULL"

TOP_PAYERS_SQL = """
    WITH paid AS (
        SELECT client_id, count(*) AS payments, sum(amount) AS total_amount FROM payments GROUP BY client_id
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY total_amount DESC, client_id) AS place
        FROM paid JOIN clients USING (client_id) JOIN companies USING (client_id)
    )
    SELECT company_id, place, client_id, name, surname, payments, total_amount FROM ranked WHERE place <= :places
"""

COMPANY_TURNOVER_SQL = """
    WITH paid AS (SELECT client_id, sum(amount) AS amount FROM payments GROUP BY client_id)
    SELECT company_id, count(*) AS paying_clients, sum(amount) AS turnover
    FROM paid JOIN clients USING (client_id) JOIN companies USING (client_id)
    GROUP BY company_id
"""


def keyed_company_table_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    strict: bool = False,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Maintain the SQL table ``companies``, keyed by client, from its topic.

    An addition upserts the client's row and a retraction deletes it. The changelog is written to ``Companies``.
    Records missing an image required by their op are written to ``quarantine``, or fail the job in strict mode.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    run_live_table(job, COMPANIES, job.interpreted({COMPANIES: SIGNED}, strict=strict))
    return spark.sql("SELECT * FROM companies")


def keyless_payment_table_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    strict: bool = False,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Declare a keyless payment feed with SQL DDL and maintain the SQL table ``payments`` from it.

    All of a client's payments are retained, including identical ones as duplicate rows. The changelog is
    written to ``Payments`` and rejected records to ``quarantine``.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    location = stream_path(spark, source_dir, LEDGER)
    feed_table = f"payment_feed_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    spark.sql(
        PAYMENT_FEED_DDL.format(
            feed=feed_table, record_schema=RECORD_SCHEMA, location=quoted(location)
        )
    )
    entity = load_entity_from_catalog(spark, feed_table)
    records = stream_feed(spark, feed_table, entity, **pace.source_options)
    run_live_table(
        job, entity, interpret(decode(records, entity), entity, SIGNED, strict=strict)
    )
    return spark.sql("SELECT * FROM payments")


def foreign_key_join_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    member_name: str = "member_company_name",
    directory_name: str = "directory_company_name",
    pace: Pace = IN_STEPS,
) -> DataFrame:
    """Join each client's company row to the company's latest name, propagating renames to all its clients.

    Both tables are derived from the company topic. ``members`` holds the current row per client. ``directory`` holds
    each company's name from the row most recently upserted for any client. Their ``company_name`` columns are aliased
    to ``member_name`` and ``directory_name``. Writes the changelog to ``Membership`` and returns its net result.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    members = Entity.from_ddl(
        COMPANIES.topic, MEMBER_COLUMNS, key=["client_id"], table=COMPANIES.table
    )
    directory = Entity.from_ddl("directory", DIRECTORY_COLUMNS, key=["company_id"])
    members = members.renamed(company_name=member_name)
    directory = directory.renamed(company_name=directory_name)
    join = ForeignKeyJoin(job, "Membership", members, directory)

    def process_batch(batch_id: int, changes: DataFrame) -> None:
        join.apply(
            batch_id,
            changes,
            changes.filter("_weight > 0").withColumnRenamed(
                member_name, directory_name
            ),
        )

    job.run_on_changes(
        job.interpreted({members: AFTER_FIRST}), process_batch, ordered=[members]
    )
    return join.changelog.total()


def register_tables(spark: SparkSession, source_dir: str) -> None:
    """Register ``clients``, ``companies`` and ``payments`` as temporary views over the stored topics."""

    def register_view(entity: Entity) -> None:
        changes = read_changes(
            spark, source_dir, entity, reading=SQL_TABLE_READINGS[entity]
        )
        rows = (
            current_rows(changes, entity)
            if entity.key
            else repeat_rows(net_row_counts(changes, entity.columns))
        )
        rows.selectExpr(*entity.columns).createOrReplaceTempView(entity.topic)

    run_concurrently(
        spark, *(partial(register_view, entity) for entity in SQL_TABLE_READINGS)
    )


def sql_over_cdc(
    spark: SparkSession, source_dir: str, *, sql: str = COMPANY_TURNOVER_SQL
) -> DataFrame:
    """Run a SQL query against the registered CDC tables. The default query computes turnover per company."""
    register_tables(spark, source_dir)
    return spark.sql(sql)


def sql_top_clients_per_company(
    spark: SparkSession, source_dir: str, *, places: int = 3
) -> DataFrame:
    """Query each company's top clients by total payment amount, breaking ties by lowest client id.

    Spark applies the limit on ``place`` before the shuffle, so a large company does not cause a skewed task.
    """
    register_tables(spark, source_dir)
    return spark.sql(TOP_PAYERS_SQL, {"places": places})


def continuous_sql_changelog(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    sql: str = COMPANY_TURNOVER_SQL,
    keyed: bool = False,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Run ``sql`` as a continuous query over ``clients``, ``companies`` and ``payments``.

    After each micro-batch, rows added to or removed from the result are appended to the ``Result`` changelog.
    Set ``keyed`` only if the result has a ``client_id`` column and each client's output depends solely on that
    client's input rows. Each micro-batch then recomputes the query only for the affected clients.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    return run_continuous_query(
        job, sql, SQL_TABLE_READINGS, CLIENTS.key if keyed else ()
    )
