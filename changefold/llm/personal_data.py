"""Detect personal data (PII) using format validation followed by context-based bootstrapping.

Emails, IP addresses, card and phone numbers are matched by format. They also seed a bootstrapping loop based on
Snowball (Agichtein and Gravano, 2000): the words around candidate identifiers form context patterns, each pattern
is scored by the known identifiers it matches, and the other candidates of high-confidence patterns are accepted,
which can raise the confidence of further patterns. For example, ``call me on`` can identify phone numbers without
a country code, and ``write to`` can identify handles that are not email addresses.

All processing uses native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions.arrays import let, prefix_sums
from changefold.functions.columns import listed, quoted
from changefold.llm.corpus import ROW_KEY, select_texts, join_doc_results
from changefold.llm.spans import SPANS_TYPE, transform_matches, mask_spans
from changefold.operators.relational import aggregate
from changefold.operators.skew import lookup_join
from changefold.scratch import IterationCheckpointer, stage, staged


class _Format(NamedTuple):
    """A personal data format: a required character class for prefiltering, a regex, and a SQL validator for matches."""

    needs: str
    pattern: str
    is_valid: Callable[[str], str]


def _extract_digits(found: str) -> str:
    return f"regexp_replace({found}, '[^0-9]+', '')"


def _is_card_number(found: str) -> str:
    # Luhn checksum: every second digit from the right is doubled and reduced to its digit sum.
    term = (
        "IF(place % 2 = 0, INT(digit), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[INT(digit)])"
    )
    terms = f"transform(split(reverse(digits), ''), (digit, place) -> {term})"
    passes_luhn = f"aggregate({terms}, 0, (checksum, term) -> checksum + term) % 10 = 0"
    return let(
        "digits",
        _extract_digits(found),
        f"IF(length(digits) >= 12 AND length(digits) <= 19, {passes_luhn}, false)",
    )


# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic backtracking and
# stack overflows on long character runs.
_FORMATS = {
    "email": _Format(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: "true",
    ),
    "ip": _Format(
        "[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda found: f"forall(split({found}, '[.]'), part -> DOUBLE(part) <= 255)",
    ),
    "card": _Format("[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": _Format(
        "[+]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: f"length({_extract_digits(found)}) >= 9 AND length({_extract_digits(found)}) <= 15",
    ),
}
BASE_KINDS = tuple(_FORMATS)
DISCOVERED_KIND = "contextual"

# Candidate identifiers: groups of digits, or a token containing a digit, an at sign or an underscore.
_TOKEN_CHAR = r"[\p{L}\p{N}_@%+./-]"
_CANDIDATE = (
    rf"(?<!{_TOKEN_CHAR})(?:[+(]?[0-9]++(?:(?:[ .-]|\) ?| \()[0-9]++(?![\p{{L}}@_]))++"
    rf"|(?=[\p{{L}}%+./-]*+[0-9@_]){_TOKEN_CHAR}*[\p{{L}}\p{{N}}])"
)
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARS = 80
_CUE_FILTER_SLOTS = 1 << 21


class BootstrapSettings(NamedTuple):
    """Thresholds for accepting context patterns.

    A pattern must match at least ``min_support`` distinct known identifiers, and at least ``min_specificity`` of its
    occurrences in distinct texts must be next to a candidate identifier, which excludes words such as ``the``.
    Its confidence is e / (e + ``doubt`` * u + 1), where e is the total confidence of its known identifiers and u is
    the number of its other candidates. Those candidates are accepted once the pattern reaches ``min_confidence``.
    This repeats for at most ``iterations`` rounds.
    """

    iterations: int = 3
    min_support: int = 3
    min_specificity: float = 0.1
    min_confidence: float = 0.7
    doubt: float = 0.25


_DEFAULT_SETTINGS = BootstrapSettings()


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = _DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and ``spans`` for each input row, with spans sorted by start and then by kind.

    Spans of ``BASE_KINDS`` are the valid leftmost matches of each format. Spans of kind ``contextual`` mark every
    mention of a discovered identifier, regardless of context, unless it starts inside a base span. ``seeds`` can
    supply known identifiers of other formats in an ``identifier`` column; their mentions are marked the same way.

    Null or empty texts have no spans. Duplicate documents do not affect pattern scores, because each distinct
    identifier and text is counted once. Rows with duplicate or null ids each get the spans of their own text.
    """
    scanned_df = stage(
        select_texts(docs).selectExpr(
            f"{ROW_KEY} AS row_key",
            f"{_base_spans()} AS spans",
            f"IF(text RLIKE '[0-9@_]', {_extract_mentions()}, array()) AS mentions",
        )
    )
    mentions = scanned_df.selectExpr("row_key", "inline(mentions)")
    known_identifiers = (
        mentions.select("identifier").distinct().filter(_has_valid_format("identifier"))
    )
    if seeds is not None:
        known_identifiers = known_identifiers.union(
            seeds.select("identifier").dropna()
        ).distinct()
    duplicate_counts = aggregate(
        scanned_df, ["row_key.digest AS digest"], "count(*) AS copies"
    ).filter("copies > 1")
    with staged(
        _build_pattern_graph(docs, duplicate_counts, mentions, settings)
    ) as graph:
        identifiers = bootstrap(graph, known_identifiers, settings).select("identifier")

    matched_mentions = lookup_join(
        mentions,
        identifiers,
        ["identifier"],
        "left_semi",
        spread_by=["row_key", "start"],
    )
    discovered_spans = stage(
        aggregate(
            matched_mentions,
            ["row_key"],
            f"collect_set({_span(DISCOVERED_KIND, 'start')}) AS discovered",
        )
    )
    return lookup_join(
        scanned_df.drop("mentions"), discovered_spans, ["row_key"], "left", spread_by=()
    ).selectExpr(
        "row_key.doc_id",
        "row_key",
        f"{_merge_spans('spans', 'coalesce(discovered, array())')} AS spans",
    )


def redact_personal_data(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Return all rows and columns of ``docs``, replacing each detected span in ``text`` with a tag such as ``[EMAIL]``.

    ``found`` is the output of ``find_personal_data`` for these documents. Overlapping spans share the first span's tag.
    Rows without spans are unchanged, including nulls, and duplicate rows are preserved.
    """
    spans_df = stage(
        found.filter("size(spans) > 0").select("row_key", "spans").distinct()
    )
    redacted_text = F.expr(
        f"IF(spans IS NULL, doc.text, {mask_spans('doc.text', 'spans')})"
    )
    redacted_df = join_doc_results(docs, spans_df, "left").select(
        F.col("doc").withField("text", redacted_text).alias("doc")
    )
    return redacted_df.select("doc.*")


def bootstrap(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return every seed or discovered ``identifier`` with its ``confidence``.

    ``graph`` holds the materialized ``pattern``-``identifier`` edges. Confidences are decimals so that sums do not
    depend on row order.
    """
    checkpointer = IterationCheckpointer()
    known_identifiers = checkpointer.advance(
        seeds.selectExpr("identifier", "CAST(1 AS DECIMAL(7, 6)) AS confidence")
    )
    for _ in range(0 if graph.isEmpty() else settings.iterations):
        with staged(
            lookup_join(
                graph, known_identifiers, ["identifier"], "left", spread_by=["pattern"]
            )
        ) as edges:
            confidence_sum = "DOUBLE(sum(confidence))"
            scored_patterns = aggregate(
                edges,
                ["pattern"],
                "count(confidence) AS support",
                f"{confidence_sum} / ({confidence_sum} + {settings.doubt}D * count_if(confidence IS NULL) + 1) AS trust",
            ).filter(
                f"support >= {settings.min_support} AND trust >= {settings.min_confidence}D"
            )
            with staged(scored_patterns) as accepted_patterns:
                candidate_edges = edges.filter("confidence IS NULL")
                accepted_edges = lookup_join(
                    candidate_edges,
                    accepted_patterns,
                    ["pattern"],
                    spread_by=["identifier"],
                )
                if accepted_edges.isEmpty():
                    break
                new_identifiers = aggregate(
                    accepted_edges,
                    ["identifier"],
                    "CAST(max(trust) AS DECIMAL(7, 6)) AS confidence",
                )
                known_identifiers = checkpointer.advance(
                    known_identifiers.unionByName(new_identifiers)
                )
    return known_identifiers


def _span(kind: str, start: str) -> str:
    """Build SQL for a span struct whose field order defines the sort order."""
    rank = (*BASE_KINDS, DISCOVERED_KIND).index(kind)
    return (
        f"named_struct('start', {start}, 'rank', {rank}, 'end', end, 'kind', '{kind}')"
    )


def _base_spans() -> str:
    def extract_spans(kind: str, fmt: _Format) -> str:
        matches = transform_matches(
            fmt.pattern,
            f"IF({fmt.is_valid('found')}, {_span(kind, 'end - length(found)')}, NULL)",
        )
        return f"IF(text RLIKE '{fmt.needs}', filter({matches}, span -> span IS NOT NULL), array())"

    return f"IF(text RLIKE '[0-9@]', concat({listed(extract_spans(*item) for item in _FORMATS.items())}), array())"


def _has_valid_format(identifier: str) -> str:
    anchored_formats = {rf"\A(?:{fmt.pattern})\z": fmt for fmt in _FORMATS.values()}
    return " OR ".join(
        f"IF({identifier} RLIKE {quoted(pattern)}, {fmt.is_valid(identifier)}, false)"
        for pattern, fmt in anchored_formats.items()
    )


def _extract_cue_words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), r'\p{{L}}+', 0)"


def _extract_mentions() -> str:
    """Build SQL to extract each candidate with its offsets and context patterns (one or two words on either side)."""
    cues = {
        "before": (
            "get(ahead, size(ahead) - 1)",
            "get(ahead, size(ahead) - 2) || ' ' || get(ahead, size(ahead) - 1)",
        ),
        "after": ("get(behind, 0)", "get(behind, 0) || ' ' || get(behind, 1)"),
    }
    patterns = listed(
        f"named_struct('side', '{side}', 'cue', {cue})"
        for side in cues
        for cue in cues[side]
    )
    mention = f"""
        named_struct('identifier', found, 'start', end - length(found), 'end', end,
                     'patterns', filter(array({patterns}), pattern -> pattern.cue IS NOT NULL))"""
    mention = let(
        "behind",
        _extract_cue_words(f"substr(gaps[at + 1], 1, {_CONTEXT_CHARS})"),
        mention,
    )
    mention = let(
        "ahead", _extract_cue_words(f"substr(gaps[at], -{_CONTEXT_CHARS})"), mention
    )
    mentions = transform_matches(
        _CANDIDATE, f"IF(length(found) >= {_MIN_IDENTIFIER_LENGTH}, {mention}, NULL)"
    )
    return f"filter({mentions}, mention -> mention IS NOT NULL)"


def _build_pattern_graph(
    docs: DataFrame,
    duplicate_counts: DataFrame,
    mentions: DataFrame,
    settings: BootstrapSettings,
) -> DataFrame:
    """Return distinct ``pattern``-``identifier`` edges for patterns with enough candidates and specificity."""
    pattern_mentions = mentions.selectExpr(
        "row_key.digest", "start", "identifier", "explode(patterns) AS pattern"
    )
    edges = stage(
        aggregate(
            pattern_mentions,
            ["pattern", "identifier"],
            "count(DISTINCT digest, start) AS uses",
        )
    )
    pattern_counts = aggregate(
        edges, ["pattern"], "count(*) AS fillers", "sum(uses) AS uses"
    )
    with staged(
        pattern_counts.filter(f"fillers >= {settings.min_support}").selectExpr(
            "*", "pattern.cue"
        )
    ) as patterns:
        if patterns.isEmpty():
            return edges.limit(0)
        pattern_stats = patterns.join(
            _count_cues(docs, stage(duplicate_counts), patterns.select("cue")), "cue"
        )
        # Count each identifier once so that a repeated identifier cannot inflate a common word's specificity.
        is_specific = (
            f"fillers >= {settings.min_specificity}D * (occurrences - uses + fillers)"
        )
        specific_patterns = stage(pattern_stats.filter(is_specific).select("pattern"))
    return lookup_join(
        edges, specific_patterns, ["pattern"], "left_semi", spread_by=["identifier"]
    )


def _count_cues(
    docs: DataFrame, duplicate_counts: DataFrame, cues: DataFrame
) -> DataFrame:
    """Count the ``occurrences`` of each ``cue`` (a unigram or bigram) across all distinct texts.

    The number of cues grows with the corpus, so a fixed-size Bloom filter is broadcast instead. Its false positives
    can add a few extra cues to the result. ``duplicate_counts`` holds the ``digest`` and number of ``copies`` of each
    duplicated text. Dividing by that number counts the text once, and no text is shuffled as long as that table can
    be broadcast.
    """
    slot = f"pmod(shiftright(xxhash64(cue), 6), {_CUE_FILTER_SLOTS}) AS slot"
    bit_mask = "shiftleft(1L, INT(xxhash64(cue) & 63))"
    bloom_filter = aggregate(cues, [slot], f"bit_or({bit_mask}) AS bits")
    bigrams = "zip_with(words, slice(words, 2, size(words)), (one, other) -> one || ' ' || other)"
    ngrams = let("words", _extract_cue_words("text"), f"words || {bigrams}")
    texts = lookup_join(
        select_texts(docs, f"{ROW_KEY}.digest AS digest"),
        duplicate_counts,
        ["digest"],
        "left",
        spread_by=["doc_id"],
    )
    ngrams_df = texts.selectExpr(
        "coalesce(copies, 1) AS copies", f"explode_outer({ngrams}) AS cue"
    )
    filtered_df = (
        ngrams_df.selectExpr("*", slot)
        .join(F.broadcast(bloom_filter), "slot")
        .filter(f"bits & {bit_mask} != 0")
    )
    cue_counts = aggregate(filtered_df, ["cue", "copies"], "count(*) AS in_all_copies")
    return aggregate(
        cue_counts, ["cue"], "sum(in_all_copies DIV copies) AS occurrences"
    )


def _merge_spans(base_spans: str, discovered_spans: str) -> str:
    """Build SQL to merge and sort spans, dropping discovered spans that start inside a base span.

    Uses a sweep line: a running sum over start and end events gives the number of base spans open at each offset.
    """
    start_events = f"transform({base_spans}, span -> struct(span.start AS place, 1 AS turn, span, 1 AS change))"
    end_events = f"transform({base_spans}, span -> struct(span.end AS place, 0 AS turn, span, -1 AS change))"
    discovered_events = f"transform({discovered_spans}, span -> struct(span.start AS place, 2 AS turn, span, 0 AS change))"
    retained_events = "filter(events, (event, at) -> event.change = 1 OR event.change = 0 AND depths[at] = 0)"
    spans = f"transform({retained_events}, event -> struct(event.span.kind, event.span.start, event.span.end))"
    spans = let(
        "depths", prefix_sums("transform(events, event -> event.change)"), spans
    )
    return f"CAST({let('events', f'sort_array(concat({start_events}, {end_events}, {discovered_events}))', spans)} AS {SPANS_TYPE})"
