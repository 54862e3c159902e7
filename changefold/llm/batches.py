"""Shared executor-side helpers for limiting Arrow batch sizes and splitting words without creating Python strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Transform = Callable[[pa.Array], pa.Array]


def bounded_ranges(offsets: np.ndarray, max_span: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose ``offsets`` span at most ``max_span``. A larger item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, int(offsets[start]) + max_span, side="right"))
            - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``text``. A larger row gets its own batch."""
    for batch in batches:
        for start, stop in bounded_ranges(
            lengths_to_offsets(pc.binary_length(batch["text"]).fill_null(0)), max_bytes
        ):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: pa.Array | np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's offsets into them."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words and each text's offsets into it."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    offsets = lengths_to_offsets(parts.value_lengths())
    # Leading or trailing whitespace produces an empty string.
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def as_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list of values per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def apply_by_mask(
    items: pa.Array, mask: pa.Array, if_true: Transform, if_false: Transform
) -> pa.Array:
    """Apply ``if_true`` to the items selected by ``mask`` and ``if_false`` to the rest, preserving input order."""
    if not mask.true_count:
        return if_false(items)
    np_mask = mask.to_numpy(zero_copy_only=False)
    results = pa.concat_arrays(
        [if_true(items.filter(np_mask)), if_false(items.filter(~np_mask))]
    )
    return results.take(
        np.where(np_mask, np.cumsum(np_mask), mask.true_count + np.cumsum(~np_mask)) - 1
    )


class PieceCache:
    """A cache of token ids for text pieces that calls ``encode`` only on cache misses.

    ``encode`` maps each distinct string to a list of 32-bit ids. The cache is cleared when it exceeds
    ``max_bytes``, which affects performance but not results.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 48 << 20
    ) -> None:
        self._encode = encode
        self._most_bytes = max_bytes
        self._forget()

    def ids(self, pieces: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the concatenated token ids for each group of pieces delimited by ``offsets``."""
        if self._pieces.nbytes + self._ids.nbytes > self._most_bytes:
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.cast(pa.string())
        # Arrow builds a hash table from the second argument on every call, so pass the smaller array there.
        distinct_indices = pc.index_in(self._pieces, distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[distinct_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            distinct_indices.is_valid()
        ).to_numpy()
        if (misses := np.flatnonzero(cache_indices < 0)).size:
            cache_indices[misses] = len(self._pieces) + np.arange(misses.size)
            uncached_pieces = distinct_pieces.take(misses)
            self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
            self._ids = pa.concat_arrays([self._ids, self._encode(uncached_pieces)])
        ids_by_piece = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return as_lists(ids_by_piece.values, ids_by_piece.offsets.to_numpy()[offsets])

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
