"""Jobs that run each operator on its full input table with production parameters and report counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.chat import audit_conversations, format_conversations
from evenkeel.llm.decontamination import find_contamination
from evenkeel.llm.inputs import read_table, tokenizer_file
from evenkeel.llm.jaccard import Similarity, near_duplicate_components
from evenkeel.llm.language import identify_language, learn_profiles
from evenkeel.llm.line_dedup import remove_repeated_lines
from evenkeel.llm.packing import pack_documents
from evenkeel.llm.quality import BASE_STATISTICS, apply_rules, learn_rules
from evenkeel.llm.secret_scan import (
    BASE_PATTERNS,
    LEARNED_KIND,
    find_secrets,
    train_tagger,
)
from evenkeel.llm.sharding import assign_shards
from evenkeel.llm.token_counts import count_tokens

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def token_counts(
    spark: SparkSession,
    input_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those with more than ``limit`` tokens."""
    docs = read_table(spark, input_dir, "documents")
    counts = count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def chat_formatting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation, then audit it by parsing the formatted text and its loss mask."""
    return audit_conversations(
        format_conversations(read_table(spark, input_dir, "conversations"))
    )


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Learn quality rules from the labels, and return each document's statistics and filter decision."""
    docs = read_table(spark, input_dir, "documents")
    evaluated = apply_rules(
        docs, learn_rules(docs, read_table(spark, input_dir, "labels"))
    )
    return evaluated.select(
        "row.doc_id", *BASE_STATISTICS, "base_failed", "kept", "rejected_by"
    )


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's base-pattern secrets as counts by kind and a digest, and all spans as ``kind:start:end``."""
    docs = read_table(spark, input_dir, "documents")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(docs, train_tagger(docs)).select(
        "doc_id",
        *map(count_spans, BASE_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != LEARNED_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(LEARNED_KIND),
    )


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove from each document the three-line passages that already occur earlier in the corpus."""
    deduplicated = remove_repeated_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("row.doc_id", "text", "n_lines", "n_removed_lines")


def benchmark_decontamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, the items it matches, and whether it is contaminated."""
    overlap = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sequence_packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return the position of each chunk."""
    return packing_manifest(read_table(spark, input_dir, "documents"), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    packed = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), END_ID, digest=F.crc32
    )
    return packed.withColumnRenamed("ids", "ids_crc32")


def language_identification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language using profiles trained on two thirds of them; the rest are ``held_out``."""
    docs = read_table(spark, input_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_language(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def ngram_jaccard_join(
    spark: SparkSession, input_dir: str, shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """Return each document's shingle count and the minimum ``doc_id`` in its near-duplicate component."""
    components = near_duplicate_components(
        read_table(spark, input_dir, "documents"), Similarity(shingle_words, percent)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def document_sharding(
    spark: SparkSession, input_dir: str, shards: int = 16
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts in the same shard."""
    text = F.coalesce("text", F.lit(""))
    doc_stats = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(
        doc_stats,
        F.struct("size", "text_crc32", "text_hash"),
        F.col("size"),
        shards=shards,
    )
    return sharded.select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
