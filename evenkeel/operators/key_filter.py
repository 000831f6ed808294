"""A blocked Bloom filter stored as a table, for key sets too large to list.

Each key sets a few bits within one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters", WEA 2007). Building the filter is therefore an aggregation and probing it is an equi-join, so it can
be persisted, reused, and scaled beyond the memory of one machine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.joins import join
from evenkeel.plans.sizes import Size

# Four keys per word and five bits per key give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
# With very few words, a single word saturated by chance would cause too many false positives.
_MIN_WORDS = 64
_ROW_BYTES = 24


def build_key_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null keys, with columns ``word_no``, ``bits`` and ``words`` (filter length)."""
    keys_df = df.select(key).dropna()
    (distinct_count,) = keys_df.agg(F.approx_count_distinct(key)).first()
    num_words = max(_MIN_WORDS, math.ceil(distinct_count / _KEYS_PER_WORD))
    words_df = keys_df.groupBy(_word_index(key, num_words).alias("word_no")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )
    return words_df.withColumn("words", F.lit(num_words).cast("bigint"))


def apply_key_filter(df: DataFrame, key: str, key_filter: DataFrame) -> DataFrame:
    """Return all rows whose key is in the Bloom filter, plus a few false positives.

    The key must have the same data type that the filter was built from.
    """
    num_words, num_populated = key_filter.agg(F.max("words"), F.count("bits")).first()
    probe_df = df.filter(F.col(key).isNotNull()).withColumn(
        "_word_no", _word_index(key, num_words or 1)
    )
    words_df = key_filter.selectExpr("word_no AS _word_no", "bits AS _bits")
    joined = join(
        probe_df,
        words_df,
        ["_word_no"],
        "inner",
        right_size=Size(num_populated, num_populated * _ROW_BYTES),
    )
    return joined.filter(F.bitwise_not("_bits").bitwiseAND(_bit_mask(key)) == 0).select(
        *df.columns
    )


def _word_index(key: str, num_words: int) -> Column:
    return F.expr(f"pmod(xxhash64('word', `{key}`), {num_words})")


def _bit_mask(key: str) -> Column:
    """Return the key's bit mask within its word, taking each bit position from a separate 6-bit slice of one hash."""
    positions = (
        f"int(shiftright(xxhash64('bits', `{key}`), {6 * bit}) & 63)"
        for bit in range(_BITS_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
