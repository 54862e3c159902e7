"""Output and state tables with exactly-once batch writes.

Each batch is written to a hidden directory and committed by renaming it to ``batch=<id>``. Commits are atomic
and rewriting a batch ID is a no-op, so a job can safely retry an interrupted batch. Like streaming
checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changefold.files import Location
from changefold.functions.columns import any_of, listed
from changefold.operators.skew import lookup_join
from changefold.operators.snapshots import latest, net_weights
from changefold.session import COMPACTION_INTERVAL, MAX_LOOKUP_KEYS
from changefold.sources.tables import empty_table

# Batch ID of a table's initial load, which precedes all change batches.
INITIAL_LOAD_BATCH = -1
# Lookups read whole Parquet pages, so merge-on-read tables use small pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


class BatchFolder:
    """An append-only table of plain files that any reader can open, partitioned by batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._format = file_format
        self._options = options
        self._folder = Location(spark, path)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(int(name.removeprefix("batch=")) for name in self._folder.names())

    def path_of(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        return (self._folder / f"batch={batch_id}").exists()

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, unless its ID has already been committed."""
        if self.has(batch_id):
            return
        attempt_dir = f"_attempt-{uuid.uuid4().hex}"
        df.write.save(f"{self.path}/{attempt_dir}", self._format, **self._options)
        (self._folder / attempt_dir).rename(self.path_of(batch_id))
        (self._folder / f"batch={batch_id}").claim()

    def read(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, or all committed batches if none are given."""
        if not self._folder.exists():
            return empty_table(self.spark, self.schema)
        paths = [self.path_of(batch_id) for batch_id in batch_ids] or [self.path]
        return self.spark.read.load(
            paths, self._format, self.schema, recursiveFileLookup="true"
        )

    def read_numbered(self) -> DataFrame:
        """Read all rows with their ``batch`` column. Changelogs are ordered by ``batch``, then ``seq``."""
        schema = f"{self.schema}, batch bigint"
        if not self.batches():
            return empty_table(self.spark, schema)
        return self.spark.read.load(self.path, self._format, schema)

    def discard_own(self, batch_ids: Iterable[int]) -> None:
        """Delete the given batches, skipping any that this run did not write."""
        for batch_id in batch_ids:
            (self._folder / f"batch={batch_id}").remove_if_own()


class MergeOnReadTable:
    """A table that supports updates and deletes without a full rewrite per batch.

    Each batch appends a delta, reduced by ``merge_fn`` to one row per ``key``. Reads apply ``merge_fn`` to the
    latest snapshot and the deltas after it. Every ``COMPACTION_INTERVAL`` batches that result is written as
    a new snapshot, and data from this run that the previous snapshot supersedes is deleted.

    Rows are sorted by key hash, so lookups can skip pages using Parquet statistics. ``together`` is a subset
    of the key to cluster by: rows that share those values are colocated and can be fetched in one lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
        together: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._merge = merge_fn
        self._key = key
        self._together = together or key
        self._fold_every = COMPACTION_INTERVAL.of(spark)
        self._changes = BatchFolder(
            spark, f"{path}/changes", schema, **_SMALL_PAGE_OPTIONS
        )
        self._folded = BatchFolder(
            spark, f"{path}/folded", schema, **_SMALL_PAGE_OPTIONS
        )

    def last_batch(self) -> int | None:
        """Return the highest batch ID applied so far."""
        return max(self._changes.batches() + self._folded.batches(), default=None)

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been applied."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def is_empty(self, through: int | None = None) -> bool:
        """Return True if no batch up to and including ``through`` has been applied."""
        return not self._parts(through)

    def apply(self, batch_id: int, df: DataFrame, *, reduced: bool = False) -> None:
        """Merge ``df``, which must have the table's columns, unless the batch has already been applied.

        Set ``reduced`` only if no two rows would merge with each other. The input is then evaluated only once
        and not shuffled.
        """
        if self.has(batch_id):
            return
        delta_df = self._located(df if reduced else self._merge(df))
        self._changes.write(
            batch_id,
            (
                delta_df.sortWithinPartitions("_place")
                if reduced
                else delta_df.sort("_place")
            ),
        )
        if len(self._parts(batch_id)) > self._fold_every:
            self._folded.write(
                batch_id, self._located(self.read(batch_id)).sort("_place")
            )
            for table, batch_ids in find_superseded_batches(
                self._changes, self._folded
            ).items():
                table.discard_own(batch_ids)

    def changes_of(self, batch_id: int) -> DataFrame:
        """Read the reduced delta of the most recently applied batch."""
        return self._changes.read(batch_id)

    def read(
        self, through: int | None = None, *, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``through``, which defaults to the latest.

        ``matching`` holds distinct values of the key or of the clustering columns. Only matching rows are
        merged, and for up to ``MAX_LOOKUP_KEYS`` values only the pages containing them are read.
        """
        paths = self._parts(through)
        if not paths:
            return empty_table(self.spark, self.schema)
        df = self.spark.read.schema(f"{self.schema}, _place bigint").parquet(*paths)
        columns = df.columns[:-1]
        if matching is not None:
            remaining_key_columns = [
                column for column in self._key if column not in matching.columns
            ]
            candidates_df = df.filter(
                self._places_of(matching, whole_key=not remaining_key_columns)
            )
            df = lookup_join(
                candidates_df,
                matching,
                matching.columns,
                "left_semi",
                spread_by=remaining_key_columns,
            )
        df = df.selectExpr(*columns)
        return (self._merge(df) if len(paths) > 1 else df).selectExpr(*columns)

    def _located(self, df: DataFrame, whole_key: bool = True) -> DataFrame:
        """Add the ``_place`` sort key: clustering column hash in the high 32 bits, key hash in the low 32 bits."""
        dtypes = dict(df.dtypes)

        def build_hash_expr(columns: Sequence[str]) -> str:
            # Widen int to bigint so that equal values hash the same in either type.
            widened = (
                f"BIGINT({column})" if dtypes[column] == "int" else column
                for column in columns
            )
            return f"BIGINT(hash({listed(widened)}))"

        low_bits = (
            f"pmod({build_hash_expr(self._key)}, {1 << 32})" if whole_key else "0"
        )
        return df.selectExpr(
            "*",
            f"shiftleft({build_hash_expr(self._together)}, 32) + {low_bits} AS _place",
        )

    def _places_of(self, matching: DataFrame, whole_key: bool) -> str:
        """Build a pushdown predicate that keeps all matching rows, possibly with false positives."""
        max_keys = MAX_LOOKUP_KEYS.of(self.spark)
        key_hashes = (
            self._located(matching, whole_key)
            .select("_place")
            .sort("_place")
            .take(max_keys + 1)
        )
        if len(key_hashes) > max_keys:
            return "true"
        if whole_key:
            return any_of([f"_place = {key_hash}L" for (key_hash,) in key_hashes])
        return any_of(
            [
                f"_place >= {key_hash}L AND _place <= {key_hash + (1 << 32) - 1}L"
                for (key_hash,) in key_hashes
            ]
        )

    def _parts(self, through: int | None) -> list[str]:
        snapshot_ids, delta_ids = (
            [
                batch_id
                for batch_id in table.batches()
                if through is None or batch_id <= through
            ]
            for table in (self._folded, self._changes)
        )
        if not snapshot_ids:
            return [self._changes.path_of(batch_id) for batch_id in delta_ids]
        delta_paths = [
            self._changes.path_of(batch_id)
            for batch_id in delta_ids
            if batch_id > snapshot_ids[-1]
        ]
        return [self._folded.path_of(snapshot_ids[-1]), *delta_paths]


def find_superseded_batches(
    deltas: BatchFolder, snapshots: BatchFolder
) -> dict[BatchFolder, list[int]]:
    """Return the delta and snapshot batch IDs that readers and retried batches no longer need."""
    snapshot_ids = snapshots.batches()
    if len(snapshot_ids) < 2:
        return {}
    return {
        deltas: [
            batch_id for batch_id in deltas.batches() if batch_id <= snapshot_ids[-2]
        ],
        snapshots: snapshot_ids[:-2],
    }


def open_keyed_table(
    spark: SparkSession, path: str, schema: str, key: Sequence[str]
) -> MergeOnReadTable:
    """Open a merge-on-read table that keeps the row with the highest ``seq`` per key. Nulls sort lowest.

    Deletes are retained as tombstones (``_weight`` -1), so a late-arriving older change cannot restore a key.
    """
    merge_fn = partial(latest, key=key, order=("seq", "_weight"))
    return MergeOnReadTable(
        spark, path, f"{schema}, seq bigint, _weight int", merge_fn, key
    )


def open_multiset_table(
    spark: SparkSession, path: str, schema: str, together: Sequence[str] = ()
) -> MergeOnReadTable:
    """Open a merge-on-read table with no primary key that sums the ``_weight`` of identical rows."""
    columns = empty_table(spark, schema).columns
    merge_fn = partial(net_weights, columns=columns)
    return MergeOnReadTable(
        spark, path, f"{schema}, _weight bigint", merge_fn, columns, together
    )


class ResultTable:
    """A materialized query result in which each batch upserts and deletes rows by key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self._table = open_keyed_table(spark, path, schema, key)

    def has(self, batch_id: int) -> bool:
        return self._table.has(batch_id)

    def update(self, batch_id: int, df: DataFrame, *, stands: str) -> None:
        """Upsert rows that satisfy the ``stands`` predicate and delete the rest. Expects one row per key."""
        versioned_df = df.selectExpr(
            "*", f"{batch_id}L AS seq", f"IF({stands}, 1, -1) AS _weight"
        )
        self._table.apply(batch_id, versioned_df, reduced=True)

    def updates_of(self, batch_id: int) -> DataFrame:
        """Return the rows last passed to ``update``, including deletes."""
        return self._table.changes_of(batch_id).drop("seq", "_weight")

    def read(
        self, through: int | None = None, *, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the non-deleted rows as of batch ``through``; see ``MergeOnReadTable.read``."""
        return (
            self._table.read(through, matching=matching)
            .filter("_weight > 0")
            .drop("seq", "_weight")
        )
