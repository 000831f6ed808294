"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the previous stage's output and the directory containing the other input tables. Every stage except
the last preserves its input columns, including any extra ones. All stages accept empty input. Duplicate rows are
kept or dropped together until near-duplicate removal retains one, breaking ties by lowest ``doc_id``. Nulls in
columns other than ``text`` pass through unchanged.

    python corpus_pipeline.py --input <input directory> --output <new directory>
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.decontamination import find_contamination
from evenkeel.llm.grouping import join_to_documents
from evenkeel.llm.inputs import read_table, corpus_shuffle_settings
from evenkeel.llm.jaccard import Similarity, drop_near_duplicates
from evenkeel.llm.jobs import packing_manifest
from evenkeel.llm.line_dedup import remove_repeated_lines
from evenkeel.llm.quality import apply_rules, learn_rules
from evenkeel.session import build_session
from evenkeel.sources.storage import join_path
from evenkeel.sources.workspace import new_checkpoint_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from ``labels``, including null and empty texts."""
    rules = learn_rules(docs, read_table(spark, sf_dir, "labels"))
    return apply_rules(docs, rules).filter("kept").select("row.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and update ``n_chars``. Drop documents that the removal leaves blank."""
    has_removed_lines = F.col("n_removed_lines") > 0
    cleaned = remove_repeated_lines(docs).filter(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(has_removed_lines, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(updated.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark``. Null texts are kept."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return join_to_documents(
        docs, contamination.filter("contaminated").select("document"), "left_anti"
    ).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence. A null text yields only the EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results to ``work_dir`` (default: a checkpoint path)."""
    work_dir = work_dir or new_checkpoint_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    for name, stage in filters:
        filtered_docs = stage(spark, docs, sf_dir)
        filtered_docs.write.parquet(join_path(work_dir, name))
        docs = spark.read.schema(filtered_docs.schema).parquet(
            join_path(work_dir, name)
        )
    return last_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the result of each stage, as Parquet",
    )
    options = parser.parse_args(argv)
    spark = build_session()
    with corpus_shuffle_settings(spark, options.input):
        run(spark, options.input, options.output).write.parquet(
            join_path(options.output, "packing")
        )


if __name__ == "__main__":
    main()
