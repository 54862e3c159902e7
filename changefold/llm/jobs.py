"""Jobs that run each operator on a corpus directory and return a compact report for comparing results.

Texts, ids and spans are summarised as counts and hashes. Call the operators directly for the full output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changefold.llm import personal_data, secret_scan, tables
from changefold.llm.bpe import bpe_encode
from changefold.llm.corpus import WORDS
from changefold.llm.curriculum import (
    build_training_stream,
    plan_curriculum,
    summarize_stream,
)
from changefold.llm.quality_classifier import (
    fit_quality_model,
    build_quality_examples,
    score_quality,
)
from changefold.llm.quality_rules import apply_quality_rules, build_reference_table
from changefold.llm.simhash import near_duplicate_groups
from changefold.llm.spans import filter_spans_by_kind, format_spans
from changefold.llm.substring_dedup import remove_duplicate_substrings
from changefold.llm.tables import read_corpus_table
from changefold.llm.token_files import read_token_files, write_token_files
from changefold.llm.top_k_search import quantize, top_k_inner_products
from changefold.llm.vocabularies import vocabulary_path
from changefold.scratch import stage
from changefold.sources.tables import resolve_output_dir


def token_files(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files, then read them back and summarise each document.

    Each document ends with token id 0. ``start`` is its token offset, ``n_tokens`` is its token count, and
    ``ids_crc32`` is the checksum of its token ids encoded as little-endian 32-bit integers.
    """
    token_dir = resolve_output_dir(spark, output_dir)
    write_token_files(
        read_corpus_table(spark, corpus_dir),
        token_dir,
        vocabulary_path(tables.BYTE_TOKENIZER),
        end_id=0,
    )
    tokens_df = read_token_files(spark, token_dir, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def curriculum_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build a training mix with the corpus's word count, using rotating source weights and at most three epochs.

    Documents are repeated and sorted to form the training stream. Reports each document's ``size``, its source's
    size and ``target``, the number of words ``taken`` from it, and its offsets in the stream: ``positions`` in
    words and ``places`` in rows.
    """
    docs = read_corpus_table(spark, corpus_dir).select("doc_id", "text", "source")
    plan = stage(plan_curriculum(docs, tables.rotating_schedule))
    summary_df = summarize_stream(
        build_training_stream(docs, plan, use_column="use"), plan, "use"
    )
    return summary_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
        "places",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a quality classifier on trusted and unlabelled documents, and score every document.

    ``held_out`` flags documents whose labels were excluded from training. ``predicted`` is 1 for scores of 0.3 or more.
    """
    examples = build_quality_examples(
        read_corpus_table(spark, corpus_dir), tables.trusted_ids(spark, corpus_dir)
    )
    return score_quality(examples, fit_quality_model(examples)).selectExpr(
        "doc_id",
        f"{tables.HELD_OUT} AS held_out",
        "score",
        f"INT(score >= {tables.QUALITY_THRESHOLD}D) AS predicted",
    )


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove every passage of 35 or more words that occurs more than once.

    Reports each document's ``n_words``, ``n_removed``, and the hash of its remaining words joined by single spaces.
    """
    deduped_df = remove_duplicate_substrings(
        read_corpus_table(spark, corpus_dir), window=35
    )
    return deduped_df.selectExpr("doc_id", "n_removed", f"{WORDS} AS kept").selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles are within a Hamming distance of three.

    Reports each document's ``fingerprint`` in hexadecimal, and the smallest id in its group as ``component_id``.
    """
    groups = near_duplicate_groups(
        read_corpus_table(spark, corpus_dir), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect emails, IP addresses, card and phone numbers, and other identifiers that appear in the same contexts."""
    spans_df = personal_data.find_personal_data(read_corpus_table(spark, corpus_dir))
    return _build_span_report(spans_df, personal_data.BASE_KINDS)


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode every document with the word-level BPE tokenizer and decode it again.

    Reports ``n_tokens``, a hash of the space-separated decimal token ids, and a hash of the decoded text.
    """
    encoded_df = bpe_encode(
        read_corpus_table(spark, corpus_dir),
        vocabulary_path(tables.WORD_TOKENIZER),
        round_trip=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "BIGINT(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect credential assignments, access keys, long hex strings, and other strings that tokenize like random data."""
    efficiency_test = secret_scan.TokenEfficiencyTest(
        vocabulary_path(tables.BYTE_RANKS)
    )
    return _build_span_report(
        secret_scan.find_secrets(read_corpus_table(spark, corpus_dir), efficiency_test),
        secret_scan.BASE_KINDS,
    )


def quality_rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition, and distance from its language's reference distributions."""
    docs = read_corpus_table(spark, corpus_dir)
    return apply_quality_rules(docs, build_reference_table(docs))


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top ten neighbours by inner product for every hundredth embedding, quantizing to steps of 1/1024."""
    vectors = quantize(read_corpus_table(spark, corpus_dir, "embeddings"), scale=1024)
    return top_k_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count per base kind, a hash of those spans, and all ``spans`` formatted as text."""
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"BIGINT(size({filter_spans_by_kind('spans', [kind])})) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({format_spans(filter_spans_by_kind('spans', base_kinds))}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
