"""Mix data sources using weights that change over the course of training.

The integral of a source's weight schedule is its demand: the number of its words consumed by a given time in
training. Each source's documents are read in a seeded random order, once per epoch. Inverting the demand at a
document's word offset in that order gives its scheduled time, and the total demand of all sources at that time
is its position in the training stream. Range-sorting all document occurrences by position produces the stream.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from changefold.functions.arrays import let
from changefold.functions.columns import listed
from changefold.llm.corpus import (
    WORDS,
    get_shuffle_partitions,
    select_texts,
    join_doc_results,
)
from changefold.operators.relational import aggregate
from changefold.operators.running import with_running_aggregates
from changefold.operators.skew import fits_broadcast, lookup_join, shuffle_join
from changefold.operators.snapshots import explode_numbered_copies
from changefold.scratch import stage, staged

# Maps a source's rank (0-based, by code point, nulls last) and name to its weights at evenly spaced times
# from the start of training to the end. Weights are linearly interpolated between those times.
Schedule = Callable[[int, str | None], Sequence[float]]

_ROW_KEY = "named_struct('doc_id', BIGINT(doc_id), 'source', STRING(source), 'digest', xxhash64(coalesce(text, '')))"
_SLICES_PER_TASK = 8
_RANDOM_KEY_RANGE = 1 << 40
# Seeded random key that orders the documents within a source.
_RANDOM_SORT_KEY = f"pmod(xxhash64(row_key, twin, seed), {_RANDOM_KEY_RANGE})"
_RANGES_PER_CELL = 16


def plan_curriculum(
    docs: DataFrame,
    schedule: Schedule,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_sources: int = 100_000,
) -> DataFrame:
    """Plan how often and where each document of each ``source`` appears in the training stream.

    The mix contains ``budget`` times the corpus word count, allocated to sources by integrated weight. Each source
    is capped at ``max_epochs`` times its size, and the excess is redistributed by weight. Documents are never
    split, so a source misses its target by at most half a document. The plan is deterministic for a given seed.

    Returns per row ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words, including
    repeats), ``positions`` (the word offset of each occurrence's midpoint), ``row_key``, ``twin`` and ``seed``.

    A null source is treated as a separate source, a null text has size 0, and a null id is a valid id.
    Duplicates on id, source and text get a 1-based index in ``twin`` and are scheduled independently. One row
    per source is collected and broadcast, so exceeding ``max_sources`` raises ``ValueError``.
    """
    doc_sizes = select_texts(docs, "source").selectExpr(
        f"{_ROW_KEY} AS row_key", f"BIGINT(size({WORDS})) AS size"
    )
    doc_stats = stage(aggregate(doc_sizes, ["row_key", "size"], "count(*) AS twins"))
    sources = _measure_sources(doc_stats, max_sources)
    weights = _resample_schedules(
        [schedule(rank, source.name) for rank, source in enumerate(sources)]
    )
    integrals = _integrate(weights)[:, -1]
    sizes = np.array([source.size for source in sources], np.int64)
    targets = allocate_capped_shares(
        budget * float(sizes.sum()), integrals, max_epochs * sizes.astype(float)
    )
    rates = (
        weights
        * np.divide(
            targets, integrals, out=np.zeros_like(targets), where=integrals > 0
        )[:, None]
    )

    rows_per_slice = sum(source.rows for source in sources) / (
        _SLICES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    )
    source_lookup = pa.table(
        {
            "source": pa.array([source.name for source in sources], pa.string()),
            "source_no": np.arange(len(sources)),
            "slices": np.array(
                [math.ceil(source.rows / rows_per_slice) for source in sources],
                np.int64,
            ),
            "source_size": sizes,
            "target": targets,
            "rates": pa.array(rates.tolist(), pa.list_(pa.float64())),
            "demand": pa.array(_integrate(rates).tolist(), pa.list_(pa.float64())),
        }
    )
    plan_rows = explode_numbered_copies(doc_stats, "twins", "twin").join(
        F.broadcast(docs.sparkSession.createDataFrame(source_lookup)),
        F.expr("row_key.source <=> source"),
    )
    midpoints = f"transform(sequence(0, {max_epochs - 1}), epoch -> epoch * source_size + ahead + size / 2D)"
    positions = f"transform(filter({midpoints}, place -> place < target), place -> {_position(rates.sum(axis=0))})"
    return (
        _with_shuffled_word_offsets(plan_rows, seed)
        .selectExpr("*", f"{positions} AS positions")
        .selectExpr(
            "row_key.doc_id",
            *("source", "size", "source_size", "target"),
            "size * size(positions) AS taken",
            *("positions", "row_key", "twin", "seed"),
        )
    )


def build_training_stream(
    docs: DataFrame,
    plan: DataFrame,
    *,
    words_per_task: int = 12_000_000,
    use_column: str | None = None,
) -> DataFrame:
    """Build the training stream: each row of ``docs`` once per planned position, range-sorted by position.

    Positions are word offsets, so equal-width ranges hold similar amounts of text. Each spans at most
    ``words_per_task``, with no need for the sampling pass of a regular sort. Texts are shuffled once, directly to
    their partitions, if a table of about one row per source and range can be broadcast, and twice otherwise.

    Duplicates on id, source and text all take their other columns from an arbitrary one of them. ``use_column``
    names an extra struct column with the ``row_key``, ``twin`` and ``position`` of each occurrence.
    """
    # A row with twin = 2 marks its document as duplicated, so keep it even if it was not sampled.
    sampled = stage(
        plan.where("size(positions) > 0 OR twin = 2").select(
            "row_key", "twin", "seed", "positions"
        )
    )
    n_words, seed = sampled.selectExpr(
        "coalesce(max(array_max(positions)), 0D) + 1", "coalesce(max(seed), 0L)"
    ).first()
    n_tasks = max(
        math.ceil(n_words / words_per_task),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    occurrences = sampled.selectExpr(
        "row_key", "twin", "posexplode(positions) AS (epoch, position)"
    ).selectExpr(
        "*", f"least(INT(position / {n_words / n_tasks}D), {n_tasks - 1}) AS task"
    )
    partitioned_docs = _join_docs_by_range(
        _number_duplicate_documents(docs, sampled), occurrences, n_tasks, seed
    )
    extra_columns = (
        [F.struct("row_key", "twin", "position").alias(use_column)]
        if use_column
        else []
    )
    return partitioned_docs.sortWithinPartitions("position", "row_key", "twin").select(
        "doc.*", *extra_columns
    )


def summarize_stream(stream: DataFrame, plan: DataFrame, use_column: str) -> DataFrame:
    """Return each plan row with its actual usage in a stream from ``build_training_stream``.

    ``taken`` is the total word count of the row's occurrences. ``places`` holds their 0-based row indices in the
    stream, and ``positions`` is in the same order. Rows missing from the stream get 0 and empty arrays.
    """
    stream_rows = stream.select("text", F.col(use_column).alias("use")).selectExpr(
        "use.*",
        f"size({WORDS}) AS words",
        "spark_partition_id() AS task",
        "monotonically_increasing_id() AS serial",
    )
    occurrences = stage(stream_rows)
    partition_stats = aggregate(
        occurrences, ["task"], "count(*) AS rows", "min(serial) AS lowest"
    )
    with staged(partition_stats.selectExpr("*", "'all' AS stream")) as partitions:
        running_counts = with_running_aggregates(
            partitions, ["stream"], ["task"], {"rows": "sum"}
        )
        partition_offsets = stage(
            running_counts.selectExpr("task", "running_rows - rows - lowest AS shift")
        )
    actual_usage = aggregate(
        lookup_join(occurrences, partition_offsets, ["task"], spread_by=["serial"]),
        ["row_key", "twin"],
        "sum(words) AS words",
        "sort_array(collect_list(struct(serial + shift AS place, position))) AS uses",
    )
    return shuffle_join(plan, actual_usage, ["row_key", "twin"], "left").selectExpr(
        *("doc_id", "source", "size", "source_size", "target"),
        "coalesce(words, 0L) AS taken",
        "coalesce(uses.position, array()) AS positions",
        "coalesce(uses.place, array()) AS places",
        *("row_key", "twin"),
    )


def with_stream_positions(stream: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the 0-based row index ``place`` for a stream read back from Parquet.

    Spark does not guarantee file read order, so downstream outputs need this index to preserve the
    training order. It is null for rows that were not read from a file.
    """
    try:
        metadata = stream.metadataColumn("_metadata")
    except AnalysisException:
        return select_texts(stream, "CAST(NULL AS BIGINT) AS place")
    rows = stream.select(
        "doc_id",
        "text",
        metadata["file_name"].alias("file"),
        metadata["row_index"].alias("row"),
    )
    task_expr = "TRY_CAST(regexp_extract(file, '[0-9]+', 0) AS BIGINT) AS task"
    with staged(
        aggregate(rows, ["file"], "count(*) AS rows").selectExpr(
            "*", task_expr, "'all' AS stream"
        )
    ) as files:
        running_counts = with_running_aggregates(
            files, ["stream"], ["task", "file"], {"rows": "sum"}
        )
        offsets = stage(
            running_counts.selectExpr("file", "running_rows - rows AS first")
        )
    return lookup_join(rows, offsets, ["file"], spread_by=["row"]).selectExpr(
        "doc_id", "text", "first + row AS place"
    )


def allocate_capped_shares(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, capping shares at ``limits`` and redistributing the excess."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum() or 1.0
        shares = np.where(
            is_capped,
            limits,
            (total - limits[is_capped].sum()) * weights / uncapped_weight,
        )
        if not (shares > limits).any():
            return shares
        is_capped |= shares > limits


def _number_duplicate_documents(docs: DataFrame, sampled: DataFrame) -> DataFrame:
    """Return one ``doc`` per ``row_key`` and ``twin``, deduplicating documents first to avoid a many-to-many join."""
    duplicate_keys = sampled.where("twin = 2").select("row_key")
    if duplicate_keys.isEmpty():
        return docs.selectExpr(
            "struct(*) AS doc", f"{_ROW_KEY} AS row_key", "1L AS twin"
        )
    deduplicated = stage(
        join_doc_results(docs, duplicate_keys, "left_semi", _ROW_KEY).dropDuplicates(
            ["row_key"]
        )
    )
    copies = lookup_join(
        sampled.select("row_key", "twin"), deduplicated, ["row_key"], spread_by=["twin"]
    )
    return (
        join_doc_results(docs, duplicate_keys, "left_anti", _ROW_KEY)
        .selectExpr("*", "1L AS twin")
        .unionByName(copies)
    )


def _join_docs_by_range(
    numbered_docs: DataFrame, occurrences: DataFrame, n_tasks: int, seed: int
) -> DataFrame:
    """Join each occurrence to its ``doc``, in the partition given by its ``task``.

    For each source and epoch, a partition covers one contiguous interval of random sort keys. The key can be computed
    from the document, so the interval bounds route it to its partition, where it is joined to its exact position.
    Intervals are bucketed by sort key, so each document is compared with only a few regardless of stream length.
    """

    def add_sort_key(df: DataFrame) -> DataFrame:
        bucket = f"struct(row_key.source, draw * {math.ceil(n_tasks / _RANGES_PER_CELL)} DIV {_RANDOM_KEY_RANGE} AS part) AS cell"
        return (
            df.selectExpr("*", f"{seed}L AS seed")
            .selectExpr("*", f"{_RANDOM_SORT_KEY} AS draw")
            .selectExpr("*", bucket)
        )

    bounds = stage(
        aggregate(
            add_sort_key(occurrences),
            ["cell", "epoch", "task"],
            "min(draw) AS lowest",
            "max(draw) AS highest",
        )
    )
    if not fits_broadcast(bounds):
        return shuffle_join(
            numbered_docs, occurrences, ["row_key", "twin"]
        ).repartitionById(n_tasks, "task")
    routed = (
        add_sort_key(numbered_docs)
        .join(F.broadcast(bounds), "cell")
        .where("draw BETWEEN lowest AND highest")
    )
    join_keys = ["task", "epoch", "row_key", "twin"]
    # Both sides are co-partitioned on a subset of the join keys, so the join needs no extra shuffle.
    return shuffle_join(
        *(
            df.repartitionById(n_tasks, "task")
            for df in (routed.select(*join_keys, "doc"), occurrences)
        ),
        join_keys,
    )


def _measure_sources(doc_stats: DataFrame, max_sources: int) -> list[Row]:
    totals = aggregate(
        doc_stats,
        ["row_key.source AS name"],
        "sum(size * twins) AS size",
        "sum(twins) AS rows",
    )
    sources = totals.orderBy(F.asc_nulls_last("name")).take(max_sources + 1)
    if len(sources) > max_sources:
        raise ValueError(
            f"there are more than {max_sources} sources; group them or raise max_sources"
        )
    return sources


def _resample_schedules(schedules: Sequence[Sequence[float]]) -> np.ndarray:
    """Resample the schedules onto a uniform grid that includes all their time points, one row per schedule."""
    if not all(
        len(weights) and all(0 <= weight < math.inf for weight in weights)
        for weights in schedules
    ):
        raise ValueError(
            "a schedule needs at least one weight, and weights must be finite and not negative"
        )
    times = np.linspace(
        0, 1, math.lcm(*(max(len(weights) - 1, 1) for weights in schedules)) + 1
    )
    resampled = [
        np.interp(times, np.linspace(0, 1, len(weights)), weights)
        for weights in schedules
    ]
    return np.array(resampled).reshape(len(schedules), len(times))


def _integrate(rates: np.ndarray) -> np.ndarray:
    """Return the cumulative trapezoidal integral of piecewise linear rates sampled at unit intervals."""
    return np.cumsum(rates, axis=-1) - (rates + rates[..., :1]) / 2


def _with_shuffled_word_offsets(plan_rows: DataFrame, seed: int) -> DataFrame:
    """Add ``ahead``, the document's word offset within its source in a seeded random order.

    Each source is split into sort key ranges (slices) in proportion to its row count, so no task sorts a whole source.
    Only one total per slice is collected and broadcast: eight per task, plus one per source.
    """
    with_sort_key = plan_rows.selectExpr("*", f"{seed}L AS seed").selectExpr(
        "*", f"{_RANDOM_SORT_KEY} AS draw"
    )
    sliced = with_sort_key.selectExpr(
        "*", f"draw * slices DIV {_RANDOM_KEY_RANGE} AS slice"
    )
    keys = ["source_no", "slice"]
    totals = (
        aggregate(sliced, keys, "sum(size) AS words")
        .toArrow()
        .to_pandas()
        .sort_values(keys)
    )
    totals["opening"] = totals.groupby("source_no")["words"].cumsum() - totals.pop(
        "words"
    )
    slice_offsets = plan_rows.sparkSession.createDataFrame(
        pa.Table.from_pandas(totals, preserve_index=False)
    )
    running_sum = f"sum(size) OVER (PARTITION BY {listed(keys)} ORDER BY draw, row_key, twin ROWS UNBOUNDED PRECEDING)"
    return sliced.join(F.broadcast(slice_offsets), keys).selectExpr(
        "*", f"opening + {running_sum} - size AS ahead"
    )


def _position(total_rates: np.ndarray) -> str:
    """Build a SQL expression for the total demand at the time this source's ``demand`` reaches ``place``.

    Demand is quadratic within each time step. It is inverted with the form of the quadratic formula that is
    also valid for a constant rate.
    """
    rates, demand = (
        f"array({listed(f'{value}D' for value in row)})"
        for row in (total_rates, _integrate(total_rates))
    )
    step = (
        "least(size(filter(demand, reached -> reached <= place)), size(demand) - 1) - 1"
    )
    remaining = "(place - demand[step])"
    sqrt_discriminant = f"sqrt(greatest(pow(rates[step], 2) + 2 * (rates[step + 1] - rates[step]) * {remaining}, 0D))"
    step_fraction = (
        f"coalesce(try_divide(2 * {remaining}, rates[step] + {sqrt_discriminant}), 0D)"
    )
    position = f"{demand}[step] + part * ({rates}[step] + part * ({rates}[step + 1] - {rates}[step]) / 2)"
    return let("step", step, let("part", step_fraction, position))
