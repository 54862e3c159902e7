"""Models of client behaviour, trained with Spark ML on all clients."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from changefold.functions.columns import MILLIS_PER_DAY, listed, utc_midnight
from changefold.model import ENTITIES, LEDGER
from changefold.operators.changes import SIGNED
from changefold.operators.relational import aggregate
from changefold.operators.snapshots import net_row_counts
from changefold.scratch import stage
from changefold.sources.feeds import read_changes

# Default month to score.
FORECAST_MONTH = "2024-03"
_SEED = 7


def client_payment_segments(
    spark: SparkSession, source_dir: str, *, segments: int = 4
) -> DataFrame:
    """Segment clients by payment frequency and amount using k-means.

    The features are the log count and log mean amount of each client's unretracted, positive payments.
    Segments are numbered in ascending order of their centroid's mean amount.
    """
    payments = net_row_counts(
        read_changes(spark, source_dir, LEDGER, reading=SIGNED), LEDGER.columns
    )
    client_stats = stage(
        aggregate(
            payments.filter("amount > 0"),
            ["client_id"],
            "ln(sum(copies)) AS log_count",
            "ln(sum(copies * CAST(amount AS DOUBLE)) / sum(copies)) AS log_mean",
        )
    )
    # If there are no more distinct points than segments, use each point as a centroid.
    centroids = client_stats.select("log_count", "log_mean").distinct().take(
        segments + 1
    ) or [(0.0, 0.0)]
    if len(centroids) > segments:
        points = VectorAssembler(
            inputCols=["log_count", "log_mean"], outputCol="features"
        ).transform(client_stats)
        centroids = (
            KMeans(k=segments, maxIter=100, tol=0.01, seed=_SEED)
            .fit(points)
            .clusterCenters()
        )
    centroid_structs = listed(
        f"named_struct('distance', hypot(log_count - {count}D, log_mean - {mean}D), 'segment', {segment_id},"
        f" 'centre_log_count', {count}D, 'centre_log_mean', {mean}D)"
        for segment_id, (count, mean) in enumerate(
            sorted(centroids, key=lambda centroid: centroid[1])
        )
    )
    assignments = client_stats.selectExpr(
        "*", f"array_min(array({centroid_structs})) AS nearest"
    )
    return assignments.selectExpr(*client_stats.columns, "nearest.*").drop("distance")


def payment_lapse_model(
    spark: SparkSession, source_dir: str, *, month: str = FORECAST_MONTH
) -> DataFrame:
    """Score each paying client's probability of making no payment in ``month``, leaving their portfolio stale.

    Trains a logistic regression on the previous month, with features as of its start and labels from its
    payments, then scores features as of the start of ``month``. Later records are used only for ``lapsed``,
    the ground-truth label for evaluating the score.
    """
    start = date.fromisoformat(f"{month}-01")
    changes = read_changes(spark, source_dir, *ENTITIES)
    histories = stage(
        _build_lapse_features(changes, [_month_start(start - timedelta(1)), start])
    )
    feature_exprs = {
        # Exponentially decayed payment count (30-day time constant), divided by tenure with the same decay.
        "log_rate": "ln((recent_payments + 0.05) / (1 - exp(-known_days / 30) + 0.1))",
        "log_payments": "ln(prior_payments)",
        "log_idle_days": "ln(1 + idle_days)",
        # Expected number of payments since the last one, at the client's historical payment rate.
        "missed_payments": "ln(1 + idle_days * prior_payments / (1 + paying_days))",
        "client_removed": "IF(client_weight < 0, 1, 0)",
        "client_unknown": "IF(client_weight IS NULL, 1, 0)",
        "company_removed": "IF(company_weight < 0, 1, 0)",
    }
    features = histories.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    )
    examples = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(features)
    training = examples.filter(f"month_start < {utc_midnight(start)}").selectExpr(
        "features", "DOUBLE(lapsed) AS label"
    )
    scoring = examples.filter(f"month_start = {utc_midnight(start)}")
    training_count, lapse_count = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < lapse_count < training_count:
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(training)
        scored = model.transform(scoring).withColumn(
            "lapse_score", vector_to_array("probability")[1]
        )
    else:
        # Training a classifier needs both classes; fall back to the Laplace-smoothed lapse rate.
        scored = scoring.selectExpr(
            "*", f"{(lapse_count + 1) / (training_count + 2)}D AS lapse_score"
        )
    return scored.selectExpr("client_id", "prior_payments", "lapse_score", "lapsed")


def _build_lapse_features(changes: DataFrame, months: list[date]) -> DataFrame:
    """Build features as of each month's start, and the ``lapsed`` label, for clients with a prior payment."""
    month_ends = {start: _month_start(start + timedelta(31)) for start in months}
    month_ranges = listed(
        f"named_struct('month_start', {utc_midnight(start)}, 'month_end', {utc_midnight(end)})"
        for start, end in month_ends.items()
    )
    events = changes.selectExpr("*", f"inline(array({month_ranges}))").selectExpr(
        *("month_start", "client_id", "topic", "seq", "_weight"),
        "logged_at < month_start AS known",
        "topic = 'payments' AND op = 'c' AND logged_at < month_end AS pays",
        f"(unix_millis(month_start) - unix_millis(logged_at)) / {MILLIS_PER_DAY} AS age",
    )
    return aggregate(
        events,
        ["month_start", "client_id"],
        "count_if(known AND pays) AS prior_payments",
        "sum(exp(-age / 30)) FILTER (WHERE known AND pays) AS recent_payments",
        "min(age) FILTER (WHERE known AND pays) AS idle_days",
        "max(age) FILTER (WHERE known AND pays) AS paying_days",
        "max(age) FILTER (WHERE known) AS known_days",
        "max_by(_weight, seq) FILTER (WHERE known AND topic = 'clients') AS client_weight",
        "max_by(_weight, seq) FILTER (WHERE known AND topic = 'companies') AS company_weight",
        "count_if(pays AND NOT known) = 0 AS lapsed",
    ).filter("prior_payments > 0")


def _month_start(day: date) -> date:
    return day.replace(day=1)
