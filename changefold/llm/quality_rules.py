"""Unsupervised quality rules that compare a text's character and word distributions with those of its language.

A reference for each language is built from the corpus itself: the median proportion of every character class, and
the frequencies of the most common words. Documents are compared with it by Jensen-Shannon distance, which ranges
from 0 for identical distributions to 1 for disjoint ones. Short texts have noisy histograms, so each comparison
requires a minimum length.

Everything runs as native Spark expressions, and only word counts are shuffled. The references are broadcast, at
about a kilobyte per language.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions.arrays import let
from changefold.functions.columns import listed, quoted
from changefold.llm.corpus import WORD, WORDS, select_texts
from changefold.operators.relational import aggregate
from changefold.operators.skew import lookup_join
from changefold.scratch import stage

# Character classes counted in addition to spaces, other letters, and symbols (the catch-all class).
_CHAR_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "line_breaks": r"\s\p{Z}",
    "punctuation": r""".,;:?'"()、。，\p{Pd}\p{Pi}\p{Pf}""",
}
_OTHER_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Java tests a list of Latin-1 characters with one table lookup, several times faster than Unicode properties.
_LATIN_LOWER_CASE = "".join(filter(str.islower, map(chr, range(256))))
_REFERENCES_TYPE = "array<struct<lang: string, characters: array<double>, words: array<string>, shares: array<double>>>"
# Null-safe join key: nulls inside a struct compare equal.
_LANGUAGE_KEY = "struct(lang) AS language"
# One row per word. Words that contain non-letters become empty strings.
_EXPLODE_WORDS = (
    rf"explode(regexp_extract_all(text, r'(\pL++)(?!\S)|{WORD}', 1)) AS word"
)
# Common words tend to be short, while most distinct words are long. Both settings affect performance only.
_SHORT_WORD_LETTERS = 5
_LONG_WORD_BUCKETS = 1024


class LanguageReference(NamedTuple):
    """A language's character class distribution, its most common words, and their relative frequencies."""

    lang: str | None
    characters: Sequence[float]
    words: Sequence[str]
    shares: Sequence[float]


class QualityRules(NamedTuple):
    """Quality thresholds. A text fails the base rules below ``min_words``, or if over ``max_repeat_percent`` of its
    words are in repeated trigrams. It diverges if a distance exceeds its maximum and it is long enough to compare.

    The lower the coverage of a language's common words, the smaller the distance of a text with none of them. So the
    word distance is also capped at ``max_relative_word_distance`` times that of such a text, once a text is long enough
    to expect ``min_expected_common_words``. In a shorter text they may be missing by chance.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.21
    min_chars_to_compare: int = 200
    max_word_distance: float = 0.33
    min_words_to_compare: int = 100
    max_relative_word_distance: float = 0.8
    min_expected_common_words: int = 16


_DEFAULT_RULES = QualityRules()


def build_reference_table(
    docs: DataFrame,
    *,
    common_words: int = 16,
    min_documents: int = 10,
    min_words: int = 2_000,
) -> DataFrame:
    """Build a staged table with one ``LanguageReference`` per ``lang`` that has enough text, including null.

    A language needs ``min_documents`` non-empty documents and ``min_words`` in total, regardless of other languages.
    Each reference uses all of the language's documents. Medians make it robust to a minority of low-quality ones.
    """
    texts = select_texts(docs, "STRING(lang) AS lang").filter("text != ''")
    # Rounded proportions have at most 1,001 distinct values, which bounds the memory needed for exact medians.
    char_shares = texts.selectExpr(
        "lang", f"{_bind_char_variables(_character_shares())} AS shares"
    )
    medians = listed(
        f"median(round(shares[{i}], 3))" for i in range(len(_CHAR_CLASSES) + 3)
    )
    normalized = let(
        "total",
        _sum("medians"),
        "transform(medians, share -> share / IF(total > 0, total, 1D))",
    )
    languages = (
        aggregate(
            char_shares, ["lang"], "count(*) AS size", f"array({medians}) AS medians"
        )
        .filter(f"size >= {min_documents}")
        .selectExpr(_LANGUAGE_KEY, "lang", f"{normalized} AS characters")
    )
    top_words = _most_frequent_words(texts, common_words, min_words)
    joined = languages.join(
        top_words.selectExpr(_LANGUAGE_KEY, "words", "shares"), "language"
    )
    return stage(joined.select(*LanguageReference._fields))


def collect_language_references(
    docs: DataFrame, **kwargs: int
) -> list[LanguageReference]:
    """Collect the result of ``build_reference_table`` into a list for inspection or editing."""
    return [
        LanguageReference(*row)
        for row in build_reference_table(docs, **kwargs).sort("lang").collect()
    ]


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame | Sequence[LanguageReference],
    rules: QualityRules = _DEFAULT_RULES,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, both distances, and ``kept`` for each input row.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier one) and ``n_repeat_words`` (words in repeated trigrams). Distances are measured against the reference
    for the row's ``lang``. If it is missing or the text diverges from it, the nearest non-null language is a fallback,
    so that a wrong or missing label does not drop the document. ``reference`` names the language used.

    For a non-null language without a reference only the base rules apply, as good text may be far from all others.
    A null or empty text has zero counts and null distances, and fails. Without references only the base rules
    apply. Duplicate rows and null ids pass through.
    """
    if not isinstance(references, DataFrame):
        json_literal = quoted(
            json.dumps([reference._asdict() for reference in references])
        )
        references = docs.sparkSession.range(1).selectExpr(
            f"inline(from_json({json_literal}, '{_REFERENCES_TYPE}'))"
        )
    reference_struct = f"struct({listed(LanguageReference._fields)})"
    references_by_lang = references.selectExpr(
        _LANGUAGE_KEY, f"{reference_struct} AS own_reference"
    )
    fallback_references = (
        references.filter("lang IS NOT NULL")
        .selectExpr(f"collect_list({reference_struct}) AS candidates")
        .selectExpr(
            "candidates", "array_distinct(flatten(candidates.words)) AS candidate_words"
        )
    )
    lines = f"filter(split(text, '\\n'), line -> line RLIKE r'{WORD}')"
    statistics = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "length(regexp_replace(rest, '[^#*$%&|<>]+', ''))",
        "n_dup_lines": let("lines", lines, "size(lines) - size(array_distinct(lines))"),
        "n_repeat_words": _count_words_in_repeated_trigrams(),
    }
    fields = listed(f"'{name}', BIGINT({expr})" for name, expr in statistics.items())
    # Retain the words only for texts that still need the nearest-language fallback.
    metrics = f"""
        named_struct({fields}, 'own', own, 'n_chars', n_chars, 'character_shares', character_shares,
                     'words', IF(size(words) > 0 AND own.diverges IS NOT FALSE, words, NULL))"""
    own_comparison = f"IF(size(words) > 0 AND own_reference IS NOT NULL, {_compare_to_own_language(rules)}, NULL)"
    metrics = let("own", own_comparison, metrics)
    metrics = _bind_char_variables(
        let(
            "character_shares",
            f"IF(size(words) > 0, {_character_shares()}, NULL)",
            metrics,
        )
    )
    nearest = f"IF(words IS NULL, own, {_compare_to_nearest_language(rules)})"
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return (
        select_texts(docs, "STRING(lang) AS lang")
        .selectExpr("*", _LANGUAGE_KEY)
        .join(F.broadcast(references_by_lang), "language", "left")
        # Generators stop the caller's filters from being pushed down and recomputing the metrics.
        .selectExpr(
            "doc_id", "lang", f"inline(transform(array({WORDS}), words -> {metrics}))"
        )
        .join(F.broadcast(fallback_references), F.expr("words IS NOT NULL"), "left")
        .selectExpr("*", f"explode(array({nearest})) AS nearest")
        .selectExpr(
            "doc_id",
            *statistics,
            f"{base_failed} AS base_failed",
            f"NOT ({base_failed}) AND (nearest.diverges IS NOT TRUE OR lang IS NOT NULL AND own IS NULL) AS kept",
            *(
                f"nearest.{name}"
                for name in ("reference", "character_distance", "word_distance")
            ),
        )
    )


def jensen_shannon_distance(left: str, right: str) -> str:
    """Return SQL for the square root of the base-2 Jensen-Shannon divergence between two probability arrays."""
    term = "IF(p > 0, p * log2(2 * p / (p + q)), 0D) + IF(q > 0, q * log2(2 * q / (p + q)), 0D)"
    divergence = f"aggregate(zip_with({left}, {right}, (p, q) -> {term}), 0D, (bits, term) -> bits + term) / 2"
    return f"sqrt(greatest({divergence}, 0D))"


def _sum(shares: str) -> str:
    return f"aggregate({shares}, 0D, (so_far, share) -> so_far + share)"


def _bind_char_variables(body: str) -> str:
    """Bind ``n_chars`` (length of ``text``) and ``rest`` (``text`` minus spaces and other letters) in ``body``."""
    rest = f"regexp_replace(regexp_replace(text, '[ {_LATIN_LOWER_CASE}]+', ''), r'[{_OTHER_LETTERS}]+', '')"
    return let("n_chars", "length(text)", let("rest", rest, body))


def _character_shares() -> str:
    """Return SQL for the proportions of spaces, each of ``_CHAR_CLASSES``, symbols, and other letters."""
    remainders = ["rest", *(f"without_{name}" for name in _CHAR_CLASSES)]
    class_counts = listed(
        f"length({before}) - length({after})" for before, after in pairwise(remainders)
    )
    counts = f"array(spaces, {class_counts}, length({remainders[-1]}), n_chars - length(rest) - spaces)"
    for (before, after), char_class in reversed(
        list(zip(pairwise(remainders), _CHAR_CLASSES.values(), strict=True))
    ):
        counts = let(
            after, f"regexp_replace({before}, {quoted(f'[{char_class}]+')}, '')", counts
        )
    spaces = "octet_length(text) - octet_length(replace(text, ' '))"
    return f"transform({let('spaces', spaces, counts)}, count -> count / n_chars)"


def _most_frequent_words(texts: DataFrame, top_k: int, min_words: int) -> DataFrame:
    """Return the top alphabetic ``words`` and their ``shares`` of all words per ``lang`` with ``min_words`` or more."""
    # A language's total is its largest count, so it ranks first.
    ranked = _count_candidate_words(texts, top_k, min_words).selectExpr(
        "*", "row_number() OVER (PARTITION BY lang ORDER BY uses DESC, word) AS rank"
    )
    top_expr = (
        f"slice(sort_array(collect_list(struct(rank, word, uses))), 2, {top_k}) AS top"
    )
    return aggregate(
        ranked.filter(f"rank <= {top_k + 1}"), ["lang"], "max(uses) AS total", top_expr
    ).selectExpr(
        "lang",
        "total",
        "top.word AS words",
        "transform(top.uses, uses -> uses / total) AS shares",
    )


def _count_candidate_words(texts: DataFrame, top_k: int, min_words: int) -> DataFrame:
    """Count the ``uses`` of each ``word`` that could be in the ``top_k`` of its ``lang``. A null word holds the total.

    This avoids shuffling the long tail of the vocabulary. Short words are counted individually, and long words per
    hash bucket. A bucket's count is an upper bound for its words, so only buckets that reach the count of the k-th
    most frequent short word are recounted word by word, using only the texts of the affected languages.
    """
    is_long = f"length(word) > {_SHORT_WORD_LETTERS}"
    bucket = f"IF({is_long}, pmod(hash(word), {_LONG_WORD_BUCKETS}), NULL)"
    words = texts.selectExpr("lang", _EXPLODE_WORDS)
    entries = words.selectExpr(
        "lang", f"IF({is_long}, NULL, word) AS word", f"{bucket} AS bucket"
    )
    # Bucket and total rows have a null word. They tie for rank 1, so they all pass the rank filter.
    rank = "dense_rank() OVER (PARTITION BY lang ORDER BY IF(word IS NULL, NULL, uses) DESC NULLS FIRST, word) AS rank"
    threshold = (
        f"max(IF(rank = {top_k + 1}, uses, 0)) OVER (PARTITION BY lang) AS needed"
    )
    counts = stage(
        aggregate(entries, entries.columns, "count(*) AS uses")
        .groupingSets([entries.columns, ["lang"]], *entries.columns)
        .agg(F.sum("uses").alias("uses"))
        .filter("word IS DISTINCT FROM ''")
        .selectExpr("*", rank)
        .filter(f"rank <= {top_k + 1}")
        .selectExpr("*", threshold, "max(uses) OVER (PARTITION BY lang) AS total")
        .filter(f"total >= {min_words}")
    )
    exact_counts = counts.filter("bucket IS NULL").select("lang", "word", "uses")
    frequent_buckets = counts.filter("bucket IS NOT NULL AND uses >= needed")
    recount_buckets = stage(
        aggregate(frequent_buckets, [_LANGUAGE_KEY], "collect_list(bucket) AS buckets")
    )
    if recount_buckets.isEmpty():
        return exact_counts
    long_words = (
        lookup_join(
            texts.selectExpr("*", _LANGUAGE_KEY),
            recount_buckets,
            ["language"],
            spread_by=["doc_id", "text"],
        )
        .selectExpr("lang", "buckets", _EXPLODE_WORDS)
        .filter(f"array_contains(buckets, {bucket})")
    )
    return exact_counts.union(
        aggregate(long_words, ["lang", "word"], "count(*) AS uses")
    )


def _count_words_in_repeated_trigrams() -> str:
    """Return SQL that counts the ``words`` covered by a trigram that occurs more than once.

    Sorting integers is much faster than sorting strings, so each trigram's hash and position are first packed into
    an integer. Only trigrams with matching hashes are compared as strings.
    """

    def duplicate_positions(sorted_items: str, key: str, pos: str) -> str:
        current, *neighbours = map(
            key.format, ("item", "get(items, at - 1)", "get(items, at + 1)")
        )
        is_dup = " OR ".join(f"{current} = {neighbour}" for neighbour in neighbours)
        return let(
            "items",
            sorted_items,
            f"transform(filter(items, (item, at) -> {is_dup}), item -> {pos.format('item')})",
        )

    trigram = "words[at], words[at + 1], words[at + 2]"
    packed = f"sort_array(transform(sequence(0, size(words) - 3), at -> shiftleft(BIGINT(hash({trigram})), 32) + at))"
    candidates = duplicate_positions(
        packed, "shiftright({}, 32)", "INT({} & 4294967295L)"
    )
    trigrams = f"sort_array(transform({candidates}, at -> named_struct('run', concat_ws(' ', {trigram}), 'place', at)))"
    repeated = f"sort_array({duplicate_positions(trigrams, '{}.run', '{}.place')})"
    newly_covered = (
        "transform(places, (place, at) -> least(place - get(places, at - 1), 3))"
    )
    covered = let(
        "places",
        repeated,
        f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
    )
    return f"IF(size(words) < 4, 0, {covered})"


def _compare_to_own_language(rules: QualityRules) -> str:
    """Return SQL that compares ``words`` with ``own_reference``."""
    comparison = let(
        "common_words",
        _filter_words("reference.words"),
        _compare_to_reference(rules, must_match="false"),
    )
    return let("reference", "own_reference", comparison)


def _compare_to_nearest_language(rules: QualityRules) -> str:
    """Return SQL that selects the best match among ``own`` and the comparisons with all ``candidates``.

    A text that diverges from its own language only on word distance must contain another language's common words.
    Otherwise any language whose common words are too rare to be required would accept gibberish from all others.
    """
    comparison = _compare_to_reference(
        rules, must_match=f"own.character_distance <= {rules.max_character_distance}D"
    )
    nearest = (
        f"array_min(array(own) || transform(candidates, reference -> {comparison}))"
    )
    return let(
        "common_words",
        _filter_words("array_intersect(candidate_words, words)"),
        nearest,
    )


def _filter_words(vocabulary: str) -> str:
    return let(
        "wanted", vocabulary, "filter(words, word -> array_contains(wanted, word))"
    )


def _compare_to_reference(rules: QualityRules, must_match: str) -> str:
    """Return SQL that compares a text with ``reference``.

    Where ``must_match`` is true, the relative word distance limit applies even if few common words are expected.
    """
    word_count = "size(common_words) - size(array_remove(common_words, common))"

    def append_remainder(shares: str) -> str:
        return let(
            "listed",
            shares,
            "listed || array(greatest(aggregate(listed, 1D, (left, s) -> left - s), 0D))",
        )

    word_shares = append_remainder(
        f"transform(reference.words, common -> ({word_count}) / size(words))"
    )
    expected_shares = append_remainder("reference.shares")
    baseline = jensen_shannon_distance(
        append_remainder("transform(reference.shares, share -> 0D)"), expected_shares
    )
    has_enough_words = (
        f"size(words) * {_sum('reference.shares')} >= {rules.min_expected_common_words}"
    )
    relative_limit = f"{rules.max_relative_word_distance}D * {baseline}"
    limit = f"least({rules.max_word_distance}D, IF({has_enough_words} OR {must_match}, {relative_limit}, 1D))"
    diverges = f"""
        n_chars >= {rules.min_chars_to_compare} AND by_characters > {rules.max_character_distance}D
        OR size(words) >= {rules.min_words_to_compare} AND by_words > {limit}"""
    comparison = f"""
        named_struct('diverges', {diverges}, 'total', by_characters + by_words, 'reference', reference.lang,
                     'character_distance', by_characters, 'word_distance', by_words)"""
    comparison = let(
        "by_words", jensen_shannon_distance(word_shares, expected_shares), comparison
    )
    return let(
        "by_characters",
        jensen_shannon_distance("character_shares", "reference.characters"),
        comparison,
    )
