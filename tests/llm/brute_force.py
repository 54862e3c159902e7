"""Unoptimized reference implementations of the corpus operators in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import struct
import zlib
from collections import Counter
from functools import cache

import xxhash
from tokenizers import Tokenizer

from changefold.llm.vocabularies import vocabulary_path

Texts = dict[int, str | None]
Spans = list[tuple[str, int, int]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def expected_stored_documents(texts: Texts, name: str) -> list[tuple]:
    rows, offset = [], 0
    for doc_id in sorted(texts):
        ids = [*reference_token_ids(name, texts[doc_id]), 0]
        rows.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return rows


def tokenizer_round_trip(text: str | None, name: str) -> tuple:
    ids = reference_token_ids(name, text)
    return (
        len(ids),
        sha256(" ".join(map(str, ids))),
        sha256(tokenizer(name).decode(ids, skip_special_tokens=False)),
    )


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets: dict[str | None, float] = {}
    while weights:
        unit_share = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * unit_share > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(weights.pop(source) * unit_share, 3 * sizes[source])
    return targets


def find_repeated_positions(docs: list[list[str]], window_size: int) -> list[set[int]]:
    """Return each document's word positions covered by an n-gram that occurs more than once in the corpus."""
    doc_ngrams = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in docs
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window_size)
        }
        for ngrams in doc_ngrams
    ]


def remove_repeated_spans(texts: Texts, window_size: int) -> dict[int, list[str]]:
    docs = [split_words(text) for text in texts.values()]
    return {
        doc_id: [
            word for position, word in enumerate(words) if position not in repeated
        ]
        for doc_id, words, repeated in zip(
            texts, docs, find_repeated_positions(docs, window_size), strict=True
        )
    }


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each key to the smallest key in its connected component.

    Two keys share an edge if the Hamming distance between their fingerprints is at most ``max_distance``.
    """
    components: dict[int, int] = {}
    for root in sorted(fingerprints):
        frontier = [root] if root not in components else []
        components.setdefault(root, root)
        while frontier:
            bits = fingerprints[frontier.pop()]
            for other, other_bits in fingerprints.items():
                if (
                    other not in components
                    and ((bits ^ other_bits) % (1 << 64)).bit_count() <= max_distance
                ):
                    components[other] = root
                    frontier.append(other)
    return components


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_pii_spans(text: str | None) -> Spans:
    def get_digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    return _spans(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ip=(
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(float, m[0].split("."))) <= 255,
        ),
        card=(
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(get_digits(m)) <= 19 and passes_luhn(get_digits(m)),
        ),
        phone=(r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(get_digits(m)) <= 15),
    )


def find_secret_spans(text: str | None) -> Spans:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return _spans(
        text,
        assign=(assignment_pattern, lambda m: len(m[2]) >= 12),
        access=("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        hex=("[0-9a-f]+", lambda m: len(m[0]) >= 16),
    )


def span_report(spans: Spans, kinds: tuple[str, ...]) -> tuple:
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind in kinds), sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    )


def text_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_word_count = len(find_repeated_positions([words], 3)[0])
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def nearest(embeddings: dict[int, list | None], every: int, k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in embeddings.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % every == 0):
        scores = {
            vec_id: sum(map(int.__mul__, vector, vectors[query_id]))
            for vec_id, vector in vectors.items()
        }
        ranked_ids = sorted(
            scores.keys() - {query_id},
            key=lambda vec_id, scores=scores: (-scores[vec_id], vec_id),
        )
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return rows


def _spans(text: str | None, **detectors: tuple) -> Spans:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
