"""Reports over all payments, unlike the portfolio, which has only each client's latest payment."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from changefold.functions.columns import MILLIS_PER_HOUR, floor_div
from changefold.model import COMPANIES, LEDGER
from changefold.operators.as_of import as_of_join
from changefold.operators.changes import SIGNED, filter_change_rows
from changefold.operators.relational import aggregate, union_all
from changefold.operators.running import with_running_aggregates
from changefold.operators.snapshots import net_row_counts
from changefold.scratch import stage
from changefold.sources.batches import ResultTable
from changefold.sources.exports import read_export
from changefold.sources.feeds import read_changes
from changefold.streaming import DRAIN, IN_STEPS, Pace, StreamJob
from changefold.streaming.keyed_rules import KeyedRule, Values, run_keyed_rule

# Cast to BIGINT first, because negating the minimum INT overflows.
_SIGNED_AMOUNT = "_weight * CAST(amount AS BIGINT)"


def client_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each client's running net payment count and sum after every event that affects them."""
    is_mid_update = "row_kind = '-U' AND after.client_id = client_id AS halfway"
    deltas = stage(
        read_changes(
            spark, source_dir, LEDGER, reading=SIGNED, keep=["after"]
        ).selectExpr(
            "seq", "client_id", "_weight", f"{_SIGNED_AMOUNT} AS amount", is_mid_update
        )
    )
    return (
        with_running_aggregates(
            deltas,
            ["client_id"],
            ["seq", "_weight"],
            {"_weight": "sum", "amount": "sum"},
        )
        .filter("NOT halfway")
        .selectExpr(
            "seq",
            "client_id",
            "running__weight AS net_payments",
            "running_amount AS net_amount",
        )
    )


def payments_with_company_at_payment_time(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Join each unretracted payment to its client's company as of the payment time.

    Company changes take effect at their log time, and the dump provides the initial state. The company
    is null if the client had none at that time.
    """
    payments = net_row_counts(
        read_changes(spark, source_dir, LEDGER, reading=SIGNED), LEDGER.columns
    )
    changes = read_changes(spark, source_dir, COMPANIES).selectExpr(
        "client_id",
        "unix_millis(logged_at) AS tm_ms",
        "struct(logged_at, seq) AS sent",
        *(
            f"CASE WHEN _weight > 0 THEN {column} END AS {column}"
            for column in COMPANIES.values
        ),
    )
    memberships = union_all([changes, read_export(spark, source_dir, "company_dump")])
    return as_of_join(payments, memberships, ["client_id"], "tm_ms", "sent").selectExpr(
        *LEDGER.columns, "copies", *(f"version.{column}" for column in COMPANIES.values)
    )


def hourly_payment_volume_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Maintain the net payment count and sum per hour of payment time in ``HourlyVolume``.

    There is no watermark: a late payment, an update or a reversal corrects its hourly bucket regardless of age.
    """
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    schema = "epoch_hour bigint, net_payments bigint, net_amount bigint"
    volume_table = ResultTable(
        spark, f"{job.output_dir}/HourlyVolume", schema, ["epoch_hour"]
    )
    hourly_volume = aggregate(
        filter_change_rows(job.interpreted({LEDGER: SIGNED})),
        [f"{floor_div('tm_ms', MILLIS_PER_HOUR)} AS epoch_hour"],
        "sum(_weight) AS net_payments",
        f"sum({_SIGNED_AMOUNT}) AS net_amount",
    )
    job.run_upserts(
        hourly_volume, volume_table, stands="net_payments != 0 OR net_amount != 0"
    )
    return volume_table.read()


def user_state_alerts_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    threshold: int = 100_000,
    pace: Pace = IN_STEPS,
) -> DataFrame:
    """Append an alert to ``Alerts`` whenever a client's net payments since their last alert reach the threshold.

    A record's additions and retractions are netted into one event per client. Each alert has its ``alert_no``, the
    record's ``seq``, and the ``events`` and ``balance`` since the previous alert. Custom rules can be passed to
    ``run_keyed_rule`` in the same way.
    """

    def compute_net_amounts(changes: DataFrame) -> DataFrame:
        return aggregate(
            changes, ["client_id", "seq"], f"sum({_SIGNED_AMOUNT}) AS amount"
        )

    def process_event(state: Values, event: Values) -> Iterator[Values]:
        state.update(
            events=state["events"] + 1, balance=state["balance"] + event["amount"]
        )
        if state["balance"] >= threshold:
            state["alert_no"] += 1
            yield state | {"seq": event["seq"]}
            state.update(events=0, balance=0)

    rule = KeyedRule(
        key="client_id bigint",
        state="alert_no bigint, events bigint, balance bigint",
        start={"alert_no": 0, "events": 0, "balance": 0},
        output="alert_no bigint, seq bigint, events bigint, balance bigint",
        step=process_event,
    )
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    return run_keyed_rule(job, "Alerts", rule, {LEDGER: SIGNED}, compute_net_amounts)
