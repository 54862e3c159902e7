"""Vectorized version of the ``bpe_trie`` traversal that processes thousands of subtrees at once.

Sorting the words yields their trie nodes in depth-first order. Each small subtree gets a cursor that visits its nodes
in that order and propagates the last token of each prefix. All cursors advance in lockstep, in a single array
operation. Each prefix in a trie is encoded once, regardless of how many words share it.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from changefold.llm.batches import (
    as_lists,
    apply_by_mask,
    lengths_to_offsets,
    utf8_bytes,
)
from changefold.llm.bpe_trie import NO_TOKEN, TrieEncoder

# Longer words would be stragglers in the lockstep traversal, so they fall back to the scalar encoder.
_MAX_WORD_LENGTH = 28
_MAX_NODES_PER_WALKER = 32
_WORDS_AT_ONCE = 1 << 15
_ROOT = 0
_INT32_MAX = np.iinfo(np.int32).max


class _Trie(NamedTuple):
    """Array-backed trie: each node's symbol, parent and depth in depth-first order, plus each word's node path."""

    symbols: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    paths: np.ndarray


class LockstepEncoder:
    """Vectorized encoder for Arrow arrays of words that produces the same token ids as ``model``."""

    def __init__(self, model: TrieEncoder) -> None:
        self._model = model
        self._size = np.int64(max(model.lengths) + 1)
        self._lengths, self._made_at = self._by_token(model.lengths), self._by_token(
            model.made_at
        )
        self._left_parts, self._right_parts = (
            self._by_token(
                {token_id: parts[side] for token_id, parts in model.parts.items()}
            )
            for side in (0, 1)
        )
        self._merges = pd.Index(
            np.array([*model.ranks], np.int64).reshape(-1, 2) @ [self._size, 1]
        )
        self._ranks = np.array([*model.ranks.values(), _INT32_MAX], np.int32)

        chars = [
            token
            for token in model.tokens
            if len(token) == 1 and token + model.end_of_word in model.tokens
        ]
        char_class = "".join(rf"\x{{{ord(char):x}}}" for char in chars)
        self._ordinary = f"^[{char_class}]{{1,{_MAX_WORD_LENGTH}}}$"
        alphabet = [chr(code_point) for code_point in range(ord(max(chars)) + 1)]
        self._inner_symbols, self._final_symbols = (
            np.array(
                [model.tokens.get(char + suffix, NO_TOKEN) for char in alphabet],
                np.int32,
            )
            for suffix in ("", model.end_of_word)
        )
        self._suffixes, self._suffix_tokens = _build_suffix_table(
            model, int(self._size)
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        return apply_by_mask(
            words,
            pc.match_substring_regex(words, self._ordinary),
            self._together,
            self._one_by_one,
        )

    def _one_by_one(self, words: pa.Array) -> pa.ListArray:
        return pa.array(self._model.encode(words.to_pylist()), pa.list_(pa.int32()))

    def _together(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        batches = (
            words.take(order[start : start + _WORDS_AT_ONCE])
            for start in range(0, len(words), _WORDS_AT_ONCE)
        )
        encodings = [
            self._read_back(trie, self._walk(trie))
            for trie in map(self._build_trie, batches)
        ]
        return pa.concat_arrays(encodings).take(np.argsort(order))

    def _build_trie(self, words: pa.Array) -> _Trie:
        """Build a trie from sorted words, adding a node per symbol after the prefix shared with the previous word."""
        code_points = np.frombuffer(
            utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(words).to_numpy()
        in_word = np.arange(lengths.max()) < lengths[:, None]
        symbols = np.full(in_word.shape, NO_TOKEN, np.int32)
        symbols[in_word] = self._inner_symbols[code_points]
        symbols[np.arange(len(words)), lengths - 1] = self._final_symbols[
            code_points[np.cumsum(lengths) - 1]
        ]
        is_new = in_word.copy()
        is_new[1:] &= np.logical_or.accumulate(symbols[1:] != symbols[:-1], axis=1)
        rows, columns = np.nonzero(is_new)
        paths = np.zeros_like(symbols)
        paths[is_new] = np.arange(1, len(rows) + 1)
        paths = np.maximum.accumulate(paths, axis=0) * in_word
        parents = np.where(columns > 0, paths[rows, columns - 1], _ROOT)
        return _Trie(
            *(
                np.insert(values, _ROOT, 0)
                for values in (symbols[is_new], parents, columns + 1)
            ),
            paths,
        )

    def _walk(self, trie: _Trie) -> np.ndarray:
        """Find each node's last token: the candidate ending there that can follow the preceding prefix's last token."""
        candidates = self._tokens_on_paths(trie)
        visit_steps = _schedule_node_visits(trie)[candidates[0]]
        candidates = candidates.take(np.argsort(visit_steps, kind="stable"), axis=1)
        last_tokens = np.full(len(trie.symbols), NO_TOKEN)
        for start, stop in pairwise(lengths_to_offsets(np.bincount(visit_steps))):
            end_nodes, token_ids, prefix_nodes = candidates[:, start:stop]
            is_compatible = self._stay_apart(last_tokens[prefix_nodes], token_ids)
            last_tokens[end_nodes[is_compatible]] = token_ids[is_compatible]
        return last_tokens

    def _tokens_on_paths(self, trie: _Trie) -> np.ndarray:
        """Return candidate tokens as three rows: end node, token id, and the parent of the token's first node."""
        end_nodes = ancestors = np.arange(1, len(trie.symbols))
        suffix_ids = np.zeros_like(end_nodes)
        candidates = []
        while end_nodes.size:
            suffix_ids = (
                self._suffixes.get_indexer(
                    suffix_ids * self._size + trie.symbols[ancestors]
                )
                + 1
            )
            token_ids = self._suffix_tokens[suffix_ids]
            ancestors = trie.parents[ancestors]
            candidates.append(
                np.stack([end_nodes, token_ids, ancestors]).compress(
                    token_ids != NO_TOKEN, axis=1
                )
            )
            active = np.flatnonzero((suffix_ids > 0) & (ancestors != _ROOT))
            end_nodes = end_nodes[active]
            ancestors = ancestors[active]
            suffix_ids = suffix_ids[active]
        return np.hstack(candidates)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE leaves each token pair unmerged, by undoing their merges as ``TrieEncoder`` does."""
        is_compatible = left == NO_TOKEN
        pairs = np.flatnonzero(~is_compatible)
        left, right, min_ranks = left[pairs], right[pairs], _INT32_MAX
        while pairs.size:
            is_compatible[pairs] = valid = (
                self._ranks[self._merges.get_indexer(left * self._size + right)]
                >= min_ranks
            )
            left_rank, right_rank = self._made_at[left], self._made_at[right]
            active = np.flatnonzero(valid & (np.maximum(left_rank, right_rank) >= 0))
            pairs, left, right, left_rank, right_rank = (
                x[active] for x in (pairs, left, right, left_rank, right_rank)
            )
            left_is_later = left_rank > right_rank
            min_ranks = np.maximum(left_rank, right_rank + 1)
            left = np.where(left_is_later, self._right_parts[left], left)
            right = np.where(left_is_later, right, self._left_parts[right])
        return is_compatible

    def _read_back(self, trie: _Trie, last_tokens: np.ndarray) -> pa.ListArray:
        ids = np.full_like(trie.paths, NO_TOKEN)
        rows = np.arange(len(ids))
        columns = np.count_nonzero(trie.paths, axis=1) - 1
        while rows.size:
            ids[rows, columns] = token_ids = last_tokens[trie.paths[rows, columns]]
            columns = columns - self._lengths[token_ids]
            rows = rows[columns >= 0]
            columns = columns[columns >= 0]
        has_token = ids != NO_TOKEN
        return as_lists(ids[has_token], lengths_to_offsets(has_token.sum(axis=1)))

    def _by_token(self, values: dict[int, int]) -> np.ndarray:
        table = np.zeros(self._size, np.int32)
        table[list(values)] = list(values.values())
        return table


def _build_suffix_table(model: TrieEncoder, size: int) -> tuple[pd.Index, np.ndarray]:
    """Build an index of all token suffixes and a lookup from 1-based suffix id to the matching token id, if any.

    A suffix's key is the id of the next shorter suffix times ``size``, plus its first symbol.
    """
    suffix_ids: dict[int, int] = {}
    full_suffix_ids = []
    for token, token_id in model.tokens.items():
        suffix_id = 0
        last_index = model.lengths[token_id] - 1
        for symbol in (token[last_index:], *reversed(token[:last_index])):
            suffix_id = suffix_ids.setdefault(
                suffix_id * size + model.tokens[symbol], len(suffix_ids) + 1
            )
        full_suffix_ids.append(suffix_id)
    token_ids = np.full(len(suffix_ids) + 1, NO_TOKEN, np.int32)
    token_ids[full_suffix_ids] = list(model.tokens.values())
    return pd.Index(list(suffix_ids)), token_ids


def _schedule_node_visits(trie: _Trie) -> np.ndarray:
    """Return the step at which each node is visited. Each child of a node with a large subtree gets its own cursor."""
    levels = [
        np.flatnonzero(trie.depths == depth)
        for depth in range(1, trie.paths.shape[1] + 1)
    ]
    subtree_sizes = np.ones_like(trie.parents)
    steps = np.zeros(len(trie.parents), np.int16)
    for nodes in reversed(levels):
        np.add.at(subtree_sizes, trie.parents[nodes], subtree_sizes[nodes])
    for nodes in levels:
        parents = trie.parents[nodes]
        steps[nodes] = steps[parents] + np.where(
            subtree_sizes[parents] > _MAX_NODES_PER_WALKER, 1, nodes - parents
        )
    return steps
