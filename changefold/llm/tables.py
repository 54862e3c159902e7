"""Corpus table readers and settings shared by the built-in jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
# Hold out the labels of 20% of the documents from training to evaluate the classifier.
HELD_OUT = "coalesce(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0, false)"
# Weights at the start, middle and end of training. They average 1, 2 and 3; low weights decay, high ones ramp up.
_ROTATING_WEIGHTS = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.0, 3.0, 4.0))


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) or ``embeddings``
    (vec_id, embedding), including any additional columns.
    """
    return spark.read.parquet(table_path(corpus_dir, name))


def trusted_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality, excluding the holdout set."""
    return (
        read_corpus_table(spark, corpus_dir, "labels")
        .filter(f"quality = 1 AND NOT {HELD_OUT}")
        .select("doc_id")
    )


def rotating_schedule(rank: int, source: str | None) -> tuple[float, ...]:
    """Return a source's weight schedule, assigned round-robin in name order with mean weights 1, 2 and 3."""
    return _ROTATING_WEIGHTS[rank % len(_ROTATING_WEIGHTS)]
