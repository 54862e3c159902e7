"""Incremental processing of a stored topic in ``seq`` ranges, with progress checkpointed across restarts."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame

from changefold.files import Location


def plan_pending_batches(
    df: DataFrame, checkpoint_dir: str, done: int, batches: int
) -> Iterator[tuple[int, str]]:
    """Yield the batch ID and ``seq`` predicate of every batch after batch ``done``.

    Records after the last checkpointed batch are split into ``batches`` ranges of similar size. Each upper
    bound is saved to ``checkpoint_dir`` before its batch is yielded, so an interrupted batch is replayed
    with the same records even if the topic has grown.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    spark = df.sparkSession
    checkpoints = sorted(
        tuple(map(int, name.split("-through-")))
        for name in Location(spark, checkpoint_dir).names()
    )
    upper_bounds = [bound for _, bound in checkpoints]
    new_df = df.filter(f"seq > {upper_bounds[-1]}L") if upper_bounds else df
    max_seq = new_df.selectExpr("max(seq)").first()[0]
    if max_seq is not None:
        quantiles = new_df.approxQuantile(
            "seq", [i / batches for i in range(batches)], 0.05 / batches
        )[1:]
        lower_bound = upper_bounds[-1] if upper_bounds else -math.inf
        upper_bounds += sorted(
            {
                int(quantile)
                for quantile in quantiles
                if lower_bound < quantile < max_seq
            }
            | {max_seq}
        )
    for batch_id in range(done + 1, len(upper_bounds)):
        if batch_id >= len(checkpoints):
            Location(
                spark, f"{checkpoint_dir}/{batch_id}-through-{upper_bounds[batch_id]}"
            ).make_folder()
        lower_predicate = (
            f"seq > {upper_bounds[batch_id - 1]}L AND " if batch_id else ""
        )
        yield batch_id, f"{lower_predicate}seq <= {upper_bounds[batch_id]}L"
