"""Count tokens without materializing token IDs: tokenize each distinct pre-token once and weight it by frequency.

Per-document frequencies are joined to token counts in two parts. A bounded lookup of the most frequent pre-tokens is
broadcast and applied map-side. All other pre-tokens go through a shuffle join, with salting for remaining hot keys.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evenkeel.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    apply_text_udf,
    set_default_arrow_batch_size,
)
from evenkeel.llm.grouping import BROADCAST_LIMIT
from evenkeel.llm.inputs import broadcast_tokenizer
from evenkeel.llm.tokenizing import PreTokenizer
from evenkeel.operators.joins import skew_join
from evenkeel.sources.workspace import materialize

COMMON_PRE_TOKENS = 400_000

# Approximate sample size for finding the most frequent pre-tokens. Affects join performance only, never the result.
_SAMPLE_DOCUMENTS = 20_000
_MAX_COMMON_PRE_TOKEN_BYTES = 48


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common_pre_tokens: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the exact ``n_tokens`` of each row for a byte-level ``tokenizers`` file.

    No special tokens are added, and a special token in the text counts as one token. Null or empty text has 0 bytes
    and 0 tokens. Duplicate rows and IDs are counted independently, and other columns are ignored.
    """
    spark = docs.sparkSession
    set_default_arrow_batch_size(spark)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    PreTokenizer(tokenizer_bc.value)
    common_bc = spark.sparkContext.broadcast(
        _common_pre_token_counts(docs, tokenizer_bc, max_common_pre_tokens)
    )

    doc_counts = docs.select(
        "doc_id", _pre_token_frequencies(tokenizer_bc, common_bc).alias("counted")
    ).select("doc_id", "counted.*")
    doc_counts = materialize(
        doc_counts.withColumn("row", F.monotonically_increasing_id())
    )
    rare_df = doc_counts.select("row", F.inline(F.arrays_zip("pre_token", "frequency")))
    token_counts = materialize(
        _with_token_counts(rare_df.select("pre_token").distinct(), tokenizer_bc)
    )
    rare_totals = (
        skew_join(
            rare_df,
            token_counts,
            ["pre_token"],
            "inner",
            right_unique=True,
            broadcast_limit=BROADCAST_LIMIT,
        )
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = F.expr("common_tokens + coalesce(rare_tokens, 0) AS n_tokens")
    return doc_counts.join(rare_totals.hint("merge"), "row", "left").select(
        "doc_id", "n_bytes", n_tokens
    )


def _pre_token_frequencies(
    tokenizer_bc: Broadcast, common_bc: Broadcast | None
) -> Column:
    """Compute each text's byte size, token total for common pre-tokens, and frequencies of all other pre-tokens."""

    def make_counter():
        pre_tokenizer = PreTokenizer(tokenizer_bc.value)
        get_token_count = (common_bc.value if common_bc else {}).get

        def count_batch(texts: pa.Array) -> list:
            byte_sizes = []
            common_totals = []
            n_rare = []
            rare_pre_tokens = []
            frequencies = []
            for text in texts.to_pylist():
                common_total, rare_start = 0, len(rare_pre_tokens)
                for pre_token, frequency in Counter(pre_tokenizer.split(text)).items():
                    if token_count := get_token_count(pre_token):
                        common_total += token_count * frequency
                    else:
                        rare_pre_tokens.append(pre_token)
                        frequencies.append(frequency)
                byte_sizes.append(len(text.encode()))
                common_totals.append(common_total)
                n_rare.append(len(rare_pre_tokens) - rare_start)
            offsets = lengths_to_offsets(n_rare)
            rare_pre_tokens = pa.array(rare_pre_tokens, pa.string())
            frequencies = pa.array(frequencies, pa.int32())
            return [
                byte_sizes,
                common_totals,
                to_list_array(offsets, rare_pre_tokens),
                to_list_array(offsets, frequencies),
            ]

        return count_batch

    schema = "n_bytes long, common_tokens long, pre_token array<string>, frequency array<int>"
    return apply_text_udf("text", schema, make_counter)


def _with_token_counts(pre_tokens: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_bc.value)
        for batch in batches:
            token_counts = [
                len(tokenizer.encode(pre_token, add_special_tokens=False))
                for pre_token in batch.to_pylist()
            ]
            yield pa.array(token_counts, pa.int64())

    return pre_tokens.withColumn("pieces", F.arrow_udf(count, "long")("pre_token"))


def _common_pre_token_counts(
    docs: DataFrame, tokenizer_bc: Broadcast, limit: int
) -> dict[str, int]:
    """Return token counts for up to ``limit`` short pre-tokens with the highest document frequency in a sample."""
    sample_df = docs.select("text").sample(
        min(1.0, _SAMPLE_DOCUMENTS / max(docs.count(), 1)), seed=0
    )
    pre_tokens = sample_df.select(
        F.explode(_pre_token_frequencies(tokenizer_bc, None)["pre_token"]).alias(
            "pre_token"
        )
    )
    counts = (
        pre_tokens.filter(F.octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES)
        .groupBy("pre_token")
        .count()
    )
    ranked = _with_token_counts(counts, tokenizer_bc).orderBy(
        F.desc("count"), "pieces", "pre_token"
    )
    table = ranked.limit(limit).select("pre_token", "pieces").toArrow()
    return dict(zip(table["pre_token"].to_pylist(), table["pieces"].to_pylist()))
