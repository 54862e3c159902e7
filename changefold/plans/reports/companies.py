"""Reports about companies, which appear only as an attribute of their clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import KeyJoin
from changefold.functions.columns import LOG_DATE
from changefold.model import COMPANIES
from changefold.operators.changelogs import retract_changes
from changefold.operators.changes import as_initial_changes, is_usable
from changefold.operators.graphs import connected_components
from changefold.operators.key_joins import replay_changes
from changefold.operators.relational import aggregate, union_all
from changefold.operators.skew import lookup_join
from changefold.operators.snapshots import current_rows
from changefold.scratch import stage
from changefold.sources.exports import read_export
from changefold.sources.feeds import read_changes, read_decoded


def company_headcount_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute client arrivals, departures and headcount per company for each day its membership changed.

    The dump provides the initial headcount. Changes are grouped by log date, so a late-arriving record
    can make an earlier day's headcount negative.
    """
    membership = KeyJoin("Membership", (COMPANIES,), ("company_id",))
    dump = read_export(spark, source_dir, "company_dump")
    changes = union_all(
        [
            as_initial_changes(dump, COMPANIES),
            read_changes(spark, source_dir, COMPANIES),
        ]
    )
    replayed = replay_changes(changes, membership, LOG_DATE)
    daily_counts = aggregate(
        union_all(
            [
                retract_changes(replayed, ["log_date"]),
                dump.selectExpr("company_id", "'+I' AS row_kind"),
            ]
        ),
        ["company_id", "log_date"],
        "count_if(startswith(row_kind, '+')) AS arrivals",
        "count_if(startswith(row_kind, '-')) AS departures",
    )
    headcount = "sum(arrivals - departures) OVER (PARTITION BY company_id ORDER BY log_date NULLS FIRST) AS headcount"
    return daily_counts.selectExpr("*", headcount).filter("log_date IS NOT NULL")


def company_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find companies whose current rows have conflicting names, e.g. after a partially applied rename.

    ``main_name`` is the most frequent name, with ties broken by the highest ``seq``.
    """
    snapshot = current_rows(read_changes(spark, source_dir, COMPANIES), COMPANIES)
    name_counts = aggregate(
        snapshot,
        ["company_id", "company_name"],
        "count(*) AS holders",
        "max(seq) AS last_seq",
    )
    return aggregate(
        name_counts,
        ["company_id"],
        "count(*) AS name_count",
        "sum(holders) AS clients",
        "max_by(company_name, struct(holders, last_seq)) AS main_name",
        "sum(holders) - max(holders) AS clients_off",
    ).filter("name_count > 1")


def company_transfer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group companies into connected components, using client transfers as edges.

    ``group_id`` is the lowest company id in the component. A company with no transfers forms its own group.
    """
    company_pairs = stage(
        read_decoded(spark, source_dir, COMPANIES)
        .filter(is_usable(COMPANIES))
        .selectExpr(
            "before.company_id AS origin",
            "after.company_id AS destination",
            "op = 'u' AS moved",
        )
        .distinct()
    )
    components = connected_components(company_pairs.filter("moved").drop("moved"))
    nodes = company_pairs.selectExpr(
        "explode(array(origin, destination)) AS node"
    ).selectExpr("node", "node AS root")
    members = stage(
        aggregate(
            components.union(nodes).filter("node IS NOT NULL"),
            ["node AS company_id"],
            "min(root) AS group_id",
        )
    )
    group_sizes = aggregate(members, ["group_id"], "count(*) AS group_size")
    return lookup_join(
        members, group_sizes, ["group_id"], spread_by=["company_id"]
    ).selectExpr("company_id", "group_id", "group_size")
