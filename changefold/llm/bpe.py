"""BPE encoding and decoding of a corpus, with the same results as the tokenizers library.

No shuffle is needed. Each task deduplicates the words in its texts, encodes the uncached ones with a trie
traversal, and reassembles the token ids in text order. The tokenizer file's own normalizer and pre-tokenizer
handle everything outside the plain-word fast path; its merges are applied only by the trie traversal.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from changefold.llm.batches import (
    PieceCache,
    as_lists,
    limit_batch_bytes,
    bounded_ranges,
    apply_by_mask,
    lengths_to_offsets,
    split_words,
    utf8_bytes,
)
from changefold.llm.bpe_lockstep import LockstepEncoder
from changefold.llm.bpe_trie import TrieEncoder
from changefold.llm.corpus import Batches, map_texts, select_texts
from changefold.llm.vocabularies import broadcast_vocabulary

_TEXT_BYTES_PER_BATCH = 1 << 20
# Sized for frequent words. Rare words would fill a cache of any size, and the cache is copied whenever it grows.
_CACHE_BYTES = 6 << 20
_TOKENS_PER_BATCH = 1 << 19
# The split pattern of word-level tokenizers. It drops all whitespace, so words can be pre-tokenized independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# A plain piece contains only Latin-1 letters and visible ASCII characters other than the apostrophe.
_PLAIN_PIECE = "^[!-&(-~À-ÖØ-öø-ÿ]+$"
# A byte-level vocabulary maps visible Latin-1 characters to themselves, and other bytes to code points from U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_CODE_POINT = np.array(
    [
        (
            0x100 + _NON_PRINTABLE_BYTES.index(byte)
            if byte in _NON_PRINTABLE_BYTES
            else byte
        )
        for byte in range(256)
    ],
    "<u2",
)


def bpe_encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    round_trip: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode each row's text, returning ``doc_id``, the ``keep`` columns and the token ``ids`` in input order.

    No special tokens are added, but any that appear in the text get their ids. Truncation and padding are ignored.
    ``round_trip`` adds the ``decoded`` column of ``bpe_decode`` in the same pass. A null or empty text has no
    token ids. Duplicate rows and null document ids are preserved.
    """
    tokenizer_broadcast = _validate_and_broadcast_tokenizer(
        docs.sparkSession, tokenizer_path
    )

    def encode_batches(batches: Batches) -> Batches:
        codec = BpeCodec(tokenizer_broadcast.value)
        for batch in limit_batch_bytes(batches, _TEXT_BYTES_PER_BATCH):
            encoded = batch.drop_columns("text").append_column(
                "ids", codec.encode(batch["text"])
            )
            for chunk in _limit_batch_tokens(encoded):
                yield (
                    chunk.append_column("decoded", codec.decode(chunk["ids"]))
                    if round_trip
                    else chunk
                )

    texts = select_texts(docs, *keep)
    added_fields = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_texts(
        texts,
        encode_batches,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {added_fields}",
    )


def bpe_decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` text, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are skipped,
    and a null or empty array decodes to an empty string.
    """
    tokenizer_broadcast = _validate_and_broadcast_tokenizer(
        encoded.sparkSession, tokenizer_path
    )

    def decode_batches(batches: Batches) -> Batches:
        codec = BpeCodec(tokenizer_broadcast.value)
        for batch in batches:
            for chunk in _limit_batch_tokens(batch):
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "decoded": codec.decode(chunk["ids"])}
                )

    ids_df = encoded.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "CAST(coalesce(ids, array()) AS array<int>) AS ids",
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded string")


class BpeCodec:
    """Per-task encoder and decoder built from the JSON definition of a BPE tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._trie = LockstepEncoder(
            TrieEncoder(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        )
        self._steps = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._by_word = _ignores_white_space(config)
        self._has_plain_pieces = self._by_word and _only_lowers_plain_pieces(config)
        self._pieces = PieceCache(self._encode_pieces, _CACHE_BYTES)
        self._words = PieceCache(self._encode_words, _CACHE_BYTES)
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special_ids).items()
        }
        self._spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces, offsets = (
            split_words(texts) if self._by_word else (texts, np.arange(len(texts) + 1))
        )
        return self._pieces.ids(pieces, offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        indices = np.minimum(
            ids.flatten().fill_null(-1).to_numpy().view(np.uint32),
            len(self._spellings) - 1,
        )
        tokens = self._spellings.take(indices)
        offsets = lengths_to_offsets(ids.value_lengths())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid())[offsets],
            )
        token_lists = as_lists(tokens, offsets)
        if (decoder := self._steps.decoder) is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [decoder.decode(token_list.as_py()) for token_list in token_lists],
            pa.string(),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_plain = pc.and_(
            pc.match_substring_regex(pieces, _PLAIN_PIECE), self._has_plain_pieces
        )
        for special_token in self._special_ids:
            is_plain = pc.and_not(is_plain, pc.match_substring(pieces, special_token))
        words = apply_by_mask(pieces, is_plain, _split_plain_pieces, self._split_pieces)
        return self._words.ids(
            words.flatten(), lengths_to_offsets(words.value_lengths())
        )

    def _split_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Normalize and pre-tokenize pieces of raw text. Special tokens are marked with a leading space, which no
        other word has after byte-level encoding.
        """
        normalizer = self._steps.normalizer
        pre_tokenizer = self._steps.pre_tokenizer
        words, offsets = [], [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            for index, part in enumerate(self._specials.split(piece)):
                if index % 2:
                    words.append(f" {part}")
                elif part:
                    normalized = (
                        normalizer.normalize_str(part)
                        if normalizer is not None
                        else part
                    )
                    words += [
                        word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    ]
            offsets.append(len(words))
        return as_lists(pa.array(words, pa.string()), np.array(offsets))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return apply_by_mask(
            words, pc.starts_with(words, " "), self._encode_specials, self._trie.encode
        )

    def _encode_specials(self, words: pa.Array) -> pa.ListArray:
        return pa.array(
            [[self._special_ids[word[1:]]] for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )


def _validate_and_broadcast_tokenizer(
    spark: SparkSession, tokenizer_path: str
) -> Broadcast[str]:
    tokenizer_broadcast = broadcast_vocabulary(spark, tokenizer_path)
    _check_supported(json.loads(tokenizer_broadcast.value))
    return tokenizer_broadcast


def _split_plain_pieces(pieces: pa.Array) -> pa.ListArray:
    """Lowercase plain pieces and split them like ``_WORD_PATTERN``: letter runs, single digits and punctuation runs."""
    data, offsets = utf8_bytes(pc.utf8_lower(pieces))
    is_letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_letter[1:] != is_letter[:-1]) | is_digit[1:] | is_digit[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = _BYTE_TO_CODE_POINT[data].tobytes().decode("utf-16-le").encode()
    # Each non-ASCII byte takes two bytes after byte-level encoding.
    encoded_offsets = boundaries + np.searchsorted(
        np.flatnonzero(data >= 0x80), boundaries
    )
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(encoded_offsets), pa.py_buffer(encoded)
    )
    return as_lists(words.cast(pa.string()), np.searchsorted(boundaries, offsets))


def _limit_batch_tokens(batch: pa.RecordBatch) -> Batches:
    for start, stop in bounded_ranges(
        lengths_to_offsets(batch["ids"].value_lengths()), _TOKENS_PER_BATCH
    ):
        yield batch.slice(start, stop - start)


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    if component is None:
        return []
    return component[steps_key] if component["type"] == "Sequence" else [component]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    if (
        model.get("type") != "BPE"
        or not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
    ):
        raise ValueError("the tokenizer must be a BPE model over byte-level characters")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
        unsupported += ["normalized"] * (
            token["normalized"] and config["normalizer"] is not None
        )
    if unsupported:
        raise ValueError(
            f"these options of the tokenizer are not supported: {sorted(set(unsupported))}"
        )


def _ignores_white_space(config: dict) -> bool:
    """Return whether encoding a text equals concatenating the encodings of its whitespace-separated pieces."""
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        all(
            step["type"] in ("NFC", "NFD", "Lowercase") or step == collapse_whitespace
            for step in _get_component_steps(config["normalizer"], "normalizers")
        )
        and _get_component_steps(config["pre_tokenizer"], "pretokenizers")[0]
        == word_split
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _only_lowers_plain_pieces(config: dict) -> bool:
    """Return whether a tokenizer that ignores whitespace only lowercases, splits and byte-encodes plain pieces."""
    normalizers = {
        step["type"]
        for step in _get_component_steps(config["normalizer"], "normalizers")
    }
    _, *extra_steps, byte_level = _get_component_steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    changes_words = (
        extra_steps
        or byte_level.get("use_regex", True)
        or byte_level.get("add_prefix_space", True)
    )
    return "Lowercase" in normalizers and "NFD" not in normalizers and not changes_words
