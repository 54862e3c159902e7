"""Tests for the quality classifier (trained only on trusted documents) and the quality rules (which need none)."""

import math
import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase

import pyarrow as pa
import pytest
from changefold.llm.quality_rules import jensen_shannon_distance


def is_prose(doc_id):
    return doc_id % 5 > 1


def most_common_words(rows, limit):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for word in re.findall(r"\S+", text or "", re.ASCII):
            counts[lang][word] += 1
    ranked = {
        lang: sorted((-n, word) for word, n in freqs.items() if word.isalpha())
        for lang, freqs in counts.items()
    }
    return {
        lang: [(word, -n / counts[lang].total()) for n, word in top[:limit]]
        for lang, top in ranked.items()
    }


def reference_word_shares(references):
    return {
        reference.lang: list(zip(reference.words, reference.shares, strict=True))
        for reference in references
    }


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    pairs = [
        ("0.5D, 0.5D", "0.5D, 0.5D"),
        ("1D, 0D", "0D, 1D"),
        ("1D, 0D", "0.5D, 0.5D"),
    ]
    actual_df = spark.range(1).selectExpr(
        *(jensen_shannon_distance(f"array({p})", f"array({q})") for p, q in pairs)
    )
    assert list(actual_df.first()) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )
