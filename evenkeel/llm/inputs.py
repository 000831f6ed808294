"""Reads the corpus tables with explicit schemas and loads tokenizer files."""

from __future__ import annotations

import os
from contextlib import AbstractContextManager
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from evenkeel.plans.shuffle import estimate_initial_partitions
from evenkeel.plans.tuning import initial_partitions, tuned
from evenkeel.sources.inputs import input_path
from evenkeel.sources.storage import Storage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(input_dir, name))


def corpus_shuffle_settings(
    spark: SparkSession, input_dir: str
) -> AbstractContextManager:
    """Temporarily scale the initial shuffle partition count to the corpus size. Spark coalesces small partitions."""
    storage = Storage(spark, input_dir)
    files = [f"{name}.parquet" for name in SCHEMAS]
    stored_bytes = sum(
        storage.total_bytes(file) for file in files if storage.exists(file)
    )
    return tuned(
        spark, initial_partitions(estimate_initial_partitions(spark, stored_bytes))
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir, name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` file as JSON, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast(tokenizer.to_str())
