"""Tests for Elias-Fano encoding, the tokenization cache and token shard files."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changefold.llm.batches import PieceCache
from changefold.llm.elias_fano import EliasFano
from changefold.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER
from changefold.llm.token_files import write_token_files
from changefold.llm.vocabularies import vocabulary_path


@settings(deadline=None, derandomize=True)
@given(st.integers(0, 1_500), st.integers(0, 64), st.data())
def test_elias_fano_serialization_round_trips_any_slice(size, bits, data):
    values = np.sort(
        np.random.default_rng(size).integers(0, 1 << bits, size, np.uint64)
    )
    start, stop = sorted(data.draw(st.integers(0, size)) for _ in range(2))
    deserialized = EliasFano.read(pa.BufferReader(EliasFano.of(values).to_bytes()))
    assert deserialized.select(start, stop).tolist() == values[start:stop].tolist()


def test_elias_fano_overhead_is_about_two_bits_per_offset():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2_000, 100_000))
    bits_per_offset = 8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets)
    assert bits_per_offset < math.log2(offsets[-1] / len(offsets)) + 2.2


@pytest.mark.parametrize(
    "most_bytes, asked_for", [(0, "a bb bb ccc"), (1_000, "a bb ccc")]
)
def test_piece_cache_is_cleared_when_full(most_bytes, asked_for):
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    cache = PieceCache(encode, most_bytes)
    assert cache.ids(pa.array(["a", "bb", "a"]), np.array([0, 3, 3])).to_pylist() == [
        [1, 2, 1],
        [],
    ]
    assert cache.ids(pa.array(["bb", "ccc"]), np.array([0, 2])).to_pylist() == [[2, 3]]
    assert cache_misses == asked_for.split()


@pytest.mark.parametrize(
    "doc_id, text", [("NULL", "'text ' || id"), ("7", "'the same'")]
)
def test_rows_with_duplicate_ids_are_distributed_across_shards(
    spark, tmp_path, doc_id, text
):
    docs_df = spark.range(400, numPartitions=8).selectExpr(
        f"{doc_id} AS doc_id", f"{text} AS text"
    )
    manifest_df = write_token_files(
        docs_df,
        str(tmp_path),
        vocabulary_path(BYTE_TOKENIZER),
        0,
        text_bytes_per_task=400,
    )
    shard_sizes = [shard.n_docs for shard in manifest_df.collect()]
    assert sum(shard_sizes) == 400 and max(shard_sizes) <= 100
