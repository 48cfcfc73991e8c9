"""Loaders for the tables in a corpus directory and the tokenizer used by the built-in queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flockwise.llm.pretokens import BytePairTokenizer
from flockwise.session import ensure_parallelism

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``documents.parquet``: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return ensure_parallelism(spark.read.parquet(f"{corpus_dir}/documents.parquet"))


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``labels.parquet``: ``doc_id`` and ``quality`` for the labeled subset of documents."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``benchmark.parquet``: ``item_id`` and ``text`` of the test items to exclude from training data."""
    return spark.read.parquet(f"{corpus_dir}/benchmark.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return BytePairTokenizer(os.path.join(tokenizer_dir, TOKENIZER_FILE))
