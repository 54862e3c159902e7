"""SQL expression builders for the text spans detected by a scan.

A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from changefold.functions.arrays import let, prefix_sums
from changefold.functions.columns import listed, quoted

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def transform_matches(pattern: str, body: str) -> str:
    """Build an array by evaluating ``body`` for each leftmost, non-overlapping match of ``pattern`` in ``text``.

    ``body`` can reference ``found`` (the matched text) and ``end``, as well as ``gaps[at]`` and ``gaps[at + 1]``,
    the text since the previous match and up to the next one.
    """
    strides = "transform(matches, (found, at) -> length(gaps[at]) + length(found))"
    results = f"transform({prefix_sums(strides)}, (end, at) -> {let('found', 'matches[at]', body)})"
    gaps = f"IF(size(matches) = 0, array(), split(text, {quoted(pattern)}, -1))"
    return let(
        "matches",
        f"regexp_extract_all(text, {quoted(pattern)}, 0)",
        let("gaps", gaps, results),
    )


def filter_spans_by_kind(spans: str, kinds: Sequence[str]) -> str:
    """Keep only the spans whose kind is in ``kinds``."""
    return f"filter({spans}, span -> span.kind IN ({listed(map(quoted, kinds))}))"


def mask_spans(text: str, spans: str) -> str:
    """Replace each span in the text with a tag such as ``[EMAIL]``. The spans must be ordered by start.

    Overlapping spans are merged under the tag of the first. The ends are sorted independently, and a span begins a
    new masked region if the number of spans that have ended by its start equals the number that precede it.
    """

    # Slicing a string by code point scans it from the beginning, which would be quadratic with many spans.
    def slice_chars(start: str, end: str) -> str:
        return f"IF({start} < {end}, array_join(transform(sequence({start}, {end} - 1), no -> chars[no]), ''), '')"

    tagged = (
        f"{slice_chars('ends[at]', 'span.start')} || '[' || upper(span.kind) || ']'"
    )
    segments = f"array_join(transform({spans}, (span, at) -> IF(ends[at] <= span.start, {tagged}, '')), '')"
    masked_text = f"{segments} || {slice_chars('array_max(ends)', 'size(chars)')}"
    return let(
        "chars",
        f"split({text}, '')",
        let("ends", f"sort_array(array(0) || {spans}.end)", masked_text),
    )


def format_spans(spans: str) -> str:
    """Format the spans as a string such as ``email:4:20,ip:31:38``."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
