"""Language-agnostic surface features for text quality classification."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changefold.llm.batches import lengths_to_offsets, split_words, utf8_bytes

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_~\\",
    "markup": b"|<>{}[]/",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "letterless_words",
    "stutters",
    "repeated_triples",
)
# Smoothing terms added to the denominators so that very short texts do not produce extreme ratios.
_PADDING_BYTES = 60
_PADDING_WORDS = 10


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one byte or word ratio per entry in ``FEATURES``."""
    data, offsets = utf8_bytes(texts)
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    classes = byte_to_class[data]
    byte_counts = [
        _count_per_segment(classes == class_id, offsets)
        for class_id in range(len(_BYTE_CLASSES))
    ]
    byte_ratios = np.array(byte_counts) / (np.diff(offsets) + _PADDING_BYTES)
    return np.concatenate([byte_ratios, _word_shares(texts)]).T.astype(np.float32)


def _word_shares(texts: pa.Array) -> np.ndarray:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[word_ids]
    has_letter = pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )[word_ids]
    equals_next = (word_ids[:-1] == word_ids[1:]) & (text_idx[:-1] == text_idx[1:])
    counts = [
        _count_per_segment(mask, offsets)
        for mask in (lengths <= 3, lengths > 20, ~has_letter, equals_next)
    ]
    return np.array(
        [*counts, _count_repeated_trigrams(word_ids, text_idx, len(texts))]
    ) / (np.diff(offsets) + _PADDING_WORDS)


def _count_repeated_trigrams(
    word_ids: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the word trigrams in each text that duplicate an earlier trigram in the same text."""
    same_text = text_idx[:-2] == text_idx[2:]
    base = word_ids.max(initial=0) + 1
    trigrams = ((word_ids[:-2] * base + word_ids[1:-1]) * base + word_ids[2:])[
        same_text
    ]
    text_idx = text_idx[:-2][same_text]
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=n_texts))
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        trigrams[start:stop].sort()
    return _count_per_segment(
        (trigrams[:-1] == trigrams[1:]) & (text_idx[:-1] == text_idx[1:]), offsets
    )


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
