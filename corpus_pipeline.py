"""From raw documents to token ids in training order: filter, deduplicate, redact, mix and encode.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from changefold.llm import tables
from changefold.llm.bpe import bpe_encode
from changefold.llm.curriculum import (
    build_training_stream,
    plan_curriculum,
    with_stream_positions,
)
from changefold.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    build_quality_examples,
)
from changefold.llm.secret_scan import TokenEfficiencyTest, redact_secrets
from changefold.llm.simhash import drop_near_duplicates
from changefold.llm.vocabularies import vocabulary_path
from changefold.scratch import IterationCheckpointer, cleanup_staged_tables
from changefold.session import open_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier using the trusted documents in ``docs``, and drop low-scoring documents."""
    model = fit_quality_model(
        build_quality_examples(docs, tables.trusted_ids(spark, sf_dir))
    )
    return drop_low_quality(docs, model, tables.QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` if present."""
    efficiency_test = TokenEfficiencyTest(vocabulary_path(tables.BYTE_RANKS))
    return redact_secrets(
        docs,
        efficiency_test,
        length_column="n_chars" if "n_chars" in docs.columns else None,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, and sort them into training order."""
    return build_training_stream(docs, plan_curriculum(docs, tables.rotating_schedule))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's position in training order (``place``), its token ``ids``, and a hash of the decoded text."""
    tokenizer_path = vocabulary_path(tables.WORD_TOKENIZER)
    return bpe_encode(
        with_stream_positions(docs), tokenizer_path, round_trip=True, keep=["place"]
    ).selectExpr(
        "doc_id",
        "place",
        "BIGINT(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared scratch directory, so losing an executor only
    reruns that executor's tasks. Each checkpoint is deleted once the next one is written.
    """
    docs = tables.read_corpus_table(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, apply_stage in STAGES:
        docs = checkpointer.advance(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args()
    spark = open_session("corpus-pipeline")
    try:
        run(spark, args.corpus_dir).write.parquet(args.output_dir)
    finally:
        cleanup_staged_tables(spark)


if __name__ == "__main__":
    main()
