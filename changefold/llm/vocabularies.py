"""Locate tokenizer files and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from changefold.session import MAX_BROADCAST_BYTES


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the contents of a tokenizer file, so the file only needs to exist on the driver."""
    file = Path(path)
    if file.stat().st_size > (
        limit := max(MAX_BROADCAST_BYTES.of(spark), MAX_BROADCAST_BYTES.default)
    ):
        raise ValueError(
            f"{path} is larger than {limit} bytes; raise {MAX_BROADCAST_BYTES.name}"
        )
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))
