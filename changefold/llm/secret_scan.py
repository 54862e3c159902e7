"""Secret detection using known credential formats and a token efficiency test for random strings.

A BPE vocabulary is trained to encode natural language and code in few tokens, about three or more characters each.
A random key lacks those patterns and splits into tokens of one or two characters. Digests, UUIDs and plain numbers
are just as random but not sensitive, so they are excluded before the test.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from changefold.llm.corpus import Batches, map_texts, select_texts
from changefold.llm.spans import SPANS_TYPE
from changefold.llm.vocabularies import broadcast_vocabulary

_KEY_NAMES = "password|passwd|secret|token|api_?key"
# Known formats as (pattern, capture group to check, minimum length of that group).
_FORMATS = {
    "assign": (
        re.compile(
            rf"""(?ai)({_KEY_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        12,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16),
}
BASE_KINDS = tuple(_FORMATS)
RANDOM_KIND = "random"

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# Random-looking strings that are not secrets.
_ALLOWLIST_PATTERN = re.compile(r"""(?ax)
      (?:0x)?(?:[0-9a-f]+|[0-9A-F]+)                                        # a hexadecimal digest
    | .*[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}.*              # a UUID, also in a name or path
    | (?:[A-Za-z0-9_-]*/)+[0-9a-f]{32,}(?:/.*)?                             # a path with a digest
    | (?:md5|sha1|sha256|sha384|sha512)-.*                                  # a subresource integrity value
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                                            # a content identifier
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                           # a ULID
    | [0-9TZ+/_-]+                                                          # numbers, dates and times
    | [A-Z]+(?:_[A-Z]+|_[0-9]+)* | [A-Z]?[a-z]+(?:[_/-](?:[a-z]+|[0-9]+))*  # a word, or a name made of words
    """)
_DIGEST_LABEL = re.compile(
    r"""(?ai)(?:md5|sha-?[0-9]+|hash|digest|checksum|etag|commit)["']?[\x20:=]+["']?\Z"""
)
_LABEL_CHARS = 24
# Tokenizing an unbroken string takes superlinear time, so very long ones are tokenized in chunks.
_CHARS_PER_CHUNK = 1_000


class Span(NamedTuple):
    """A detected secret, from ``start`` to ``end`` (exclusive) in code points."""

    kind: str
    start: int
    end: int


class TokenEfficiencyTest(NamedTuple):
    """Settings for the randomness test, which tokenizes with a tiktoken rank file.

    A string of at least ``min_length`` characters is considered random if it averages below ``max_chars_per_token``.
    """

    ranks_path: str
    split_pattern: str = (
        r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    )
    min_length: int = 20
    max_chars_per_token: float = 1.9


def find_secrets(docs: DataFrame, config: TokenEfficiencyTest) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each input row, with spans ordered by start and then by kind.

    Spans of ``BASE_KINDS`` are the full leftmost matches of each format that meet its minimum length. A ``random``
    span is a string that fails the token efficiency test and is not contained in a base span. A null or empty text
    has no spans, and duplicate rows and null ids pass through. No shuffle is required.
    """
    create_scanner = _scanner_factory(docs, config)

    def scan(batches: Batches) -> Batches:
        scanner = create_scanner()
        spans_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        )
        for batch in batches:
            spans_by_row = {
                index: spans for index, _, spans in scanner.scan_all(batch["text"])
            }
            spans = pa.array(
                [spans_by_row.get(index, []) for index in range(len(batch))], spans_type
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return map_texts(select_texts(docs), scan, f"doc_id bigint, spans {SPANS_TYPE}")


def redact_secrets(
    docs: DataFrame,
    config: TokenEfficiencyTest,
    mask: str = "[REDACTED]",
    *,
    length_column: str | None = None,
) -> DataFrame:
    """Return ``docs`` with each region of ``text`` detected by ``find_secrets`` replaced by ``mask``.

    For redacted rows, ``length_column`` is set to the new text length. All other rows are unchanged, including nulls.
    """
    create_scanner = _scanner_factory(docs, config)

    def redact(batches: Batches) -> Batches:
        scanner = create_scanner()
        for batch in batches:
            masked = {
                index: _mask(text, spans, mask)
                for index, text, spans in scanner.scan_all(batch["text"])
            }
            redacted = _replace(batch, "text", masked)
            lengths = {index: len(text) for index, text in masked.items()}
            yield (
                _replace(redacted, length_column, lengths)
                if length_column
                else redacted
            )

    return map_texts(docs, redact, docs.schema)


class SecretScanner:
    """Per-task secret scanner. The vocabulary is loaded lazily, when a candidate first needs tokenizing."""

    def __init__(self, ranks: str, config: TokenEfficiencyTest) -> None:
        self._ranks = ranks
        self._test = config
        key_pattern = f"{_KEY_CHARACTER}{{{config.min_length},}}"
        self._candidate = re.compile(f"(?<!{_KEY_CHARACTER}){key_pattern}={{0,2}}")
        self._sign = (
            rf"""(?i:{_KEY_NAMES})["']?\x20*[:=]|AKIA|[0-9a-f]{{16}}|{key_pattern}"""
        )

    def scan_all(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield the index, text and spans of each text with secrets. A linear-time prefilter skips most texts."""
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._sign)
        ).to_pylist():
            text = texts[index].as_py()
            if spans := self.scan(text):
                yield index, text, spans

    def scan(self, text: str) -> list[Span]:
        """Return the spans of the secrets detected in ``text``."""
        spans = [
            Span(kind, *match.span())
            for kind, (pattern, group, min_length) in _FORMATS.items()
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        ]
        spans += [
            Span(RANDOM_KIND, *match.span())
            for match in self._candidate.finditer(text)
            if self._is_key(match)
        ]
        filtered_spans, max_end = [], 0
        for span in sorted(spans, key=lambda span: span.start):
            if span.kind != RANDOM_KIND or span.end > max_end:
                filtered_spans.append(span)
                max_end = max(max_end, span.end)
        return filtered_spans

    def _is_key(self, match: re.Match[str]) -> bool:
        candidate = match[0].rstrip("=")
        start = match.start()
        if _ALLOWLIST_PATTERN.fullmatch(candidate) or _DIGEST_LABEL.search(
            match.string[max(start - _LABEL_CHARS, 0) : start]
        ):
            return False
        chunks = (
            candidate[i : i + _CHARS_PER_CHUNK]
            for i in range(0, len(candidate), _CHARS_PER_CHUNK)
        )
        n_tokens = sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)
        return len(candidate) < self._test.max_chars_per_token * n_tokens

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, self._ranks.splitlines())
        }
        return tiktoken.Encoding(
            "scan",
            pat_str=self._test.split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def _scanner_factory(
    docs: DataFrame, config: TokenEfficiencyTest
) -> Callable[[], SecretScanner]:
    ranks = broadcast_vocabulary(docs.sparkSession, config.ranks_path)
    return lambda: SecretScanner(ranks.value, config)


def _mask(text: str, spans: list[Span], mask: str) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], mask]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def _replace(
    batch: pa.RecordBatch, column: str, replacements: dict[int, object]
) -> pa.RecordBatch:
    """Return the batch with ``replacements`` applied to ``column``. Keys are row indices and must be ascending."""
    field = batch.schema.field(column)
    row_mask = pa.array(
        [index in replacements for index in range(len(batch))], pa.bool_()
    )
    replaced = pc.replace_with_mask(
        batch[column], row_mask, pa.array(replacements.values(), field.type)
    )
    return batch.set_column(batch.schema.get_field_index(column), field, replaced)
