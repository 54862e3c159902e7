"""Store token ids in flat binary files that a trainer can memory-map, with Elias-Fano document boundaries.

The output directory contains the shards and a Parquet table, ``manifest``, that lists them in order.

* ``shards/NAME.bin``: the concatenated token ids of consecutive documents, little-endian, 2 bytes each if the
  vocabulary fits and 4 otherwise.
* ``shards/NAME.idx``: a header followed by the document offsets and doc_ids, both Elias-Fano encoded.
  An offset takes about 12 bits for documents of a thousand tokens.

Each task attempt writes uniquely named shards, and Spark commits the manifest from successful attempts
only. Orphaned files from a lost executor are therefore never listed or read.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.files import Location
from changefold.llm.batches import (
    as_lists,
    limit_batch_bytes,
    bounded_ranges,
    lengths_to_offsets,
)
from changefold.llm.corpus import (
    Batches,
    map_texts,
    get_shuffle_partitions,
    estimate_task_count,
    select_texts,
)
from changefold.llm.elias_fano import EliasFano
from changefold.llm.tokenizing import TextEncoder
from changefold.llm.vocabularies import broadcast_vocabulary
from changefold.operators.running import with_running_aggregates
from changefold.scratch import staged

# Magic bytes, bytes per token id, and the first doc_id (the others are stored relative to it).
_INDEX_HEADER = "<4sBq"
_MAGIC_BYTES = b"EFT1"
_TEXT_BYTES_PER_BATCH = 8 << 20
_TOKENS_PER_BATCH = 1 << 20

# A batch's doc_ids, per-document token counts, and concatenated token ids.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    *,
    text_bytes_per_task: int = 96 << 20,
    docs_per_shard: int = 500_000,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Returns the manifest: ``shard_no`` (increasing, with gaps), ``name``, ``n_docs``, ``n_tokens`` and ``start``,
    the token count of all preceding shards. ``output_dir`` must not already contain a manifest, and must be on
    a file system accessible to both Spark and PyArrow, such as HDFS, S3 or a shared mount.

    A null or empty text is stored as just ``end_id``. No rows are dropped: duplicate doc_ids are ordered by
    text hash, and null doc_ids sort last. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    output_location = Location(spark, output_dir)
    if (output_location / "manifest").exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} is not a token id")
    (output_location / "shards").make_folder()
    shard_dir = (output_location / "shards").absolute()
    tokenizer_broadcast = broadcast_vocabulary(spark, tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        encoded_batches = _encode(
            batches, TextEncoder(tokenizer_broadcast.value), end_id
        )
        for shard_no, first_batch in enumerate(
            encoded_batches, TaskContext.get().partitionId() << 24
        ):
            name = f"{shard_no:012x}-{uuid.uuid4().hex}"
            n_docs, n_tokens = _write_shard(
                f"{shard_dir}/{name}",
                chain([first_batch], encoded_batches),
                docs_per_shard,
            )
            yield pa.record_batch(
                {
                    "shard_no": [shard_no],
                    "name": [name],
                    "n_docs": [n_docs],
                    "n_tokens": [n_tokens],
                }
            )

    texts = select_texts(docs)
    sort_keys = F.asc_nulls_last("doc_id"), "digest"
    # Range boundaries can split rows that share a doc_id, and identical rows from different input partitions.
    sorted_texts = (
        texts.selectExpr(
            "*", "xxhash64(text) AS digest", "spark_partition_id() AS origin"
        )
        .repartitionByRange(
            estimate_task_count(texts, text_bytes_per_task), *sort_keys, "origin"
        )
        .sortWithinPartitions(*sort_keys)
        .select(texts.columns)
    )
    with staged(
        map_texts(
            sorted_texts,
            write_partition,
            "shard_no bigint, name string, n_docs bigint, n_tokens bigint",
        )
    ) as shards:
        running_totals = with_running_aggregates(
            shards.selectExpr("*", "'all' AS corpus"),
            ["corpus"],
            ["shard_no"],
            {"n_tokens": "sum"},
        )
        manifest = running_totals.selectExpr(
            *shards.columns, "coalesce(previous_n_tokens, 0) AS start"
        )
        manifest.write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, *, packed: bool = False
) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``packed`` is set.
    """
    shard_dir = (Location(spark, input_dir) / "shards").absolute()

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{shard_dir}/{entry['name']}")
            offsets = shard.offsets(0, len(shard))
            doc_ids = shard.doc_ids()
            for start, stop in bounded_ranges(offsets, _TOKENS_PER_BATCH):
                batch_offsets = offsets[start : stop + 1] - offsets[start]
                ids = (_as_bytes if packed else as_lists)(
                    shard.ids(start, stop).astype("<i4"), batch_offsets
                )
                columns = [
                    doc_ids[start:stop],
                    entry["start"] + offsets[start:stop],
                    np.diff(batch_offsets),
                    ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )

    manifest = (
        spark.read.parquet(f"{input_dir}/manifest")
        .select("name", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    ids_type = "binary" if packed else "array<int>"
    return manifest.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


class TokenShard:
    """Random-access reader for one shard, given its path without the extension. Does not need a Spark session."""

    def __init__(self, uri: str) -> None:
        self._files, self._path = _resolve_file_system(uri)
        with self._files.open_input_stream(f"{self._path}.idx") as stream:
            index = io.BytesIO(stream.read())
        magic, self._width, self._first_id = struct.unpack(
            _INDEX_HEADER, index.read(struct.calcsize(_INDEX_HEADER))
        )
        if magic != _MAGIC_BYTES:
            raise ValueError(f"{uri}.idx is not a token index")
        self._offsets = EliasFano.read(index)
        self._id_steps = EliasFano.read(index)

    def __len__(self) -> int:
        return self._offsets.size - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the shard-relative token offsets of documents ``[start, stop)``, followed by the end offset."""
        return self._offsets.select(start, stop + 1).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of documents ``[start, stop)``."""
        token_start, token_end = (
            int(self._offsets.select(doc_idx, doc_idx + 1)[0])
            for doc_idx in (start, stop)
        )
        with self._files.open_input_file(f"{self._path}.bin") as file:
            data = file.read_at(
                (token_end - token_start) * self._width, token_start * self._width
            )
        return np.frombuffer(data, f"<u{self._width}", token_end - token_start)

    def doc_ids(self) -> pa.Array:
        """Return the doc_id of every document, in storage order."""
        non_null_ids = (
            self._id_steps.select(0, self._id_steps.size).view(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )


def _encode(
    batches: Batches, encoder: TextEncoder, end_id: int
) -> Iterator[EncodedBatch]:
    id_type = "<u2" if max(encoder.highest_id, end_id) < 1 << 16 else "<u4"
    for batch in limit_batch_bytes(batches, _TEXT_BYTES_PER_BATCH):
        ids = encoder.encode(batch["text"])
        lengths = ids.value_lengths().to_numpy()
        terminated_ids = np.insert(
            ids.flatten().to_numpy().astype(id_type),
            lengths_to_offsets(lengths)[1:],
            end_id,
        )
        # Copy the doc_ids, because a slice would keep the whole batch, including its texts, in memory.
        yield pa.concat_arrays([batch["doc_id"]]), lengths + 1, terminated_ids


def _write_shard(
    uri: str, encoded_batches: Iterator[EncodedBatch], target_docs: int
) -> tuple[int, int]:
    """Write batches until the shard reaches ``target_docs`` documents, and return its document and token counts."""
    fs, path = _resolve_file_system(uri)
    doc_ids, lengths, bytes_per_id = [], [], 0
    with fs.open_output_stream(f"{path}.bin") as stream:
        for batch_doc_ids, batch_lengths, ids in encoded_batches:
            stream.write(ids.data)
            bytes_per_id = ids.itemsize
            doc_ids.append(batch_doc_ids.drop_null().to_numpy())
            lengths.append(batch_lengths)
            if sum(map(len, lengths)) >= target_docs:
                break
    non_null_ids = np.concatenate(doc_ids)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    first_id = int(non_null_ids[0]) if non_null_ids.size else 0
    with fs.open_output_stream(f"{path}.idx") as stream:
        stream.write(struct.pack(_INDEX_HEADER, _MAGIC_BYTES, bytes_per_id, first_id))
        stream.write(EliasFano.of(offsets).to_bytes())
        stream.write(EliasFano.of((non_null_ids - first_id).view(np.uint64)).to_bytes())
    return len(offsets) - 1, int(offsets[-1])


def _as_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(offsets * ids.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(ids)]
    )


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
