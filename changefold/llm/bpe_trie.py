"""Byte-pair encoding of a batch of words in a single trie traversal.

Dropping the last token of an encoding gives the encoding of the remaining prefix. Each prefix therefore only
needs to store its last token: the unique suffix token that BPE would leave unmerged next to the last token of
the preceding text (Berglund and van der Merwe, 2023). A depth-first traversal propagates this state down the
trie, so a shared prefix is encoded only once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

NO_TOKEN = -1
_MAX_CACHED_PAIRS = 500_000


class TrieEncoder:
    """Trie-based BPE encoder. ``vocabulary`` maps tokens to ids, ``merges`` are in priority order, and
    ``end_of_word`` is appended to the last character of each word.

    Each merge must produce a new token from tokens that already exist, as is the case in a trained model.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word: str = "",
    ) -> None:
        self.end_of_word = end_of_word
        self.tokens = {
            token: token_id
            for token, token_id in vocabulary.items()
            if len(token) == 1 or len(token.removesuffix(end_of_word)) == 1
        }
        self.lengths = dict.fromkeys(self.tokens.values(), 1)
        self.made_at = dict.fromkeys(self.tokens.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.ranks: dict[tuple[int, int], int] = {}
        self._verdicts: dict[int, bool] = {}
        for rank, (left, right) in enumerate(merges):
            token_id, pair = vocabulary[left + right], (
                vocabulary[left],
                vocabulary[right],
            )
            if token_id in self.made_at or not all(
                part in self.made_at for part in pair
            ):
                raise ValueError(
                    f"merge {rank} makes {left + right!r} again or from a token that is made later"
                )
            self.lengths[token_id] = self.lengths[pair[0]] + self.lengths[pair[1]]
            self.made_at[token_id], self.parts[token_id] = rank, pair
            # A token is unreachable if an earlier merge always applies across the boundary between its parts.
            if left in self.tokens and right in self.tokens and self._stay_apart(*pair):
                self.tokens[left + right] = token_id
            self.ranks[pair] = rank

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each of the distinct words, skipping out-of-vocabulary characters."""
        encodings: list[list[int]] = [[]] * len(words)
        # The last token of each prefix of the current path, indexed by prefix length.
        last_tokens = [NO_TOKEN]
        path: list[str] = []
        stack = [(0, *edge) for edge in self._build_trie(words).items()]
        while stack:
            depth, symbol, child = stack.pop()
            del last_tokens[depth + 1 :], path[depth:]
            if symbol is None:
                for word_index in child:
                    encodings[word_index] = self._read_back(last_tokens)
            else:
                path.append(symbol)
                last_tokens.append(self._last_token(path, last_tokens))
                for edge in child.items():
                    stack.append((depth + 1, *edge))
        return encodings

    def _build_trie(self, words: Sequence[str]) -> dict:
        """Build a trie of nested dicts keyed by symbol. The None key holds the indices of words ending at a node."""
        root: dict = {}
        for word_index, word in enumerate(words):
            node = root
            for symbol in (*word[:-1], word[-1:] + self.end_of_word):
                if (child := node.get(symbol)) is None:
                    if symbol not in self.tokens:
                        continue
                    child = node[symbol] = {}
                node = child
            node[None] = (*node.get(None, ()), word_index)
        return root

    def _last_token(self, path: list[str], last_tokens: list[int]) -> int:
        """Return the suffix token of the path that can follow the encoding of the preceding prefix."""
        if len(self._verdicts) > _MAX_CACHED_PAIRS:
            self._verdicts.clear()
        suffix = ""
        for start in range(len(path) - 1, 0, -1):
            suffix = path[start] + suffix
            if (token_id := self.tokens.get(suffix)) is not None:
                cache_key = last_tokens[start] << 32 | token_id
                if (is_compatible := self._verdicts.get(cache_key)) is None:
                    is_compatible = self._verdicts[cache_key] = self._stay_apart(
                        last_tokens[start], token_id
                    )
                if is_compatible:
                    return token_id
        return self.tokens[path[0] + suffix]

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        ids, length = [], len(last_tokens) - 1
        while length:
            ids.append(last_tokens[length])
            length -= self.lengths[last_tokens[length]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenation of two tokens as those same two tokens.

        Undoes their merges in reverse rank order and checks each adjacent pair across the boundary: no such
        pair may be due to merge before either side is consumed by another merge. Ties between equal pairs go
        to the leftmost.
        """
        min_rank = math.inf
        while self.ranks.get((left, right), math.inf) >= min_rank:
            left_rank = self.made_at[left]
            right_rank = self.made_at[right]
            if left_rank > right_rank:
                min_rank, left = left_rank, self.parts[left][1]
            elif right_rank >= 0:
                min_rank = right_rank + 1
                right = self.parts[right][0]
            else:
                return True
        return False
