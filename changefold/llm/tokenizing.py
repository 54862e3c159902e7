"""Batch text encoding with the tokenizers library, cached so that each distinct piece of text is encoded once."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from changefold.llm.batches import (
    PieceCache,
    as_lists,
    bounded_ranges,
    lengths_to_offsets,
    utf8_bytes,
)

# Limit the input per call, because the library uses hundreds of bytes of working memory per token.
_BYTES_PER_CALL = 1 << 14


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level BPE tokenizer never merges across certain byte pairs, so texts are split at those
    boundaries and the pieces are cached. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._cache = (
            PieceCache(self._encode_pieces)
            if _is_plain_byte_level(json.loads(tokenizer_json))
            else None
        )
        # Byte-level token strings use one character per byte.
        self._token_bytes = np.zeros(self.highest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._cache is None:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return pa.array(ids, pa.list_(pa.int32()))
        data, offsets = utf8_bytes(texts)
        is_boundary = _find_guaranteed_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return self._cache.ids(pieces, np.searchsorted(boundaries, offsets))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        _, offsets = utf8_bytes(pieces)
        id_chunks = []
        for start, stop in bounded_ranges(offsets, _BYTES_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [pieces[start:stop].to_numpy(zero_copy_only=False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        return as_lists(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether text reaches the byte-level pre-tokenizer unchanged and each token maps exactly to its bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(_is_single_piece(token) for token in config["added_tokens"])
    )


def _is_single_piece(added_token: dict) -> bool:
    token_bytes = added_token["content"].encode()
    return (
        token_bytes.isascii()
        and token_bytes.split() == [token_bytes]
        and token_bytes.startswith((b"<", b"["))
        and token_bytes.endswith((b">", b"]"))
        and not _find_guaranteed_boundaries(np.frombuffer(token_bytes, np.uint8)).any()
        and not any(
            added_token[option] for option in ("single_word", "lstrip", "rstrip")
        )
    )


def _find_guaranteed_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking where the pre-tokenizer always splits.

    A split is guaranteed where a space or newline follows a visible ASCII character or a two-byte character
    above U+00BF, and where a period or comma follows a lowercase ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    follows_visible = (previous > 0x20) & (previous < 0x7F)
    follows_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    follows_lowercase = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = follows_visible & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_boundary[1:-1] |= follows_lowercase & (
        (current == ord(".")) | (current == ord(","))
    )
    return is_boundary
