"""Filter low-quality documents with two fixed rules and an interpretable decision list learned from labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.batches import (
    count_flags_per_segment,
    apply_text_udf,
    set_default_arrow_batch_size,
    text_bytes,
)
from evenkeel.llm.decision_list import DecisionList, learn_decision_list
from evenkeel.llm.grouping import bounded_sample
from evenkeel.llm.words import Words, byte_class

TRAINING_ROWS = 30_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Statistics that count bytes of one class. A code point is counted by its first byte.
_BYTE_COUNTS = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_punctuation": byte_class(rb"[!-/:-@\[-`{-~]"),
}
_STATISTICS = (
    *_BYTE_COUNTS,
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text. Words are split on ASCII whitespace; a null text has none.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a trigram that occurs more than once in the text, including its first occurrence.
    """
    return apply_text_udf(
        text,
        ", ".join(f"{name} long" for name in _STATISTICS),
        lambda: _compute_statistics,
    )


def features(statistics: Column) -> dict[str, Column]:
    """Return the feature columns that rules can test. All are 0 for a text without words."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": statistics["n_words"].cast("double"),
    }


def fails_base_rules(statistics: Column) -> Column:
    """Return whether a text is too short or has more than half of its words in repeated trigrams."""
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def learn_rules(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> DecisionList:
    """Learn rules that reject documents with ``quality`` 0 among those that pass the base rules.

    Trains on at most ``training_rows`` labelled documents, sampled by a hash of their id. Null labels are ignored,
    and a document with several labels takes the lowest. No rules are learned without low-quality examples.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("junk"))
    )
    sampled_labels = F.broadcast(bounded_sample(doc_labels, ["doc_id"], training_rows))
    doc_stats = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("statistics", text_statistics("text"))
    )

    statistics = F.col("statistics")
    columns = {
        **features(statistics),
        "junk": F.col("junk"),
        "base_failed": fails_base_rules(statistics),
    }
    doc_features = doc_stats.select(
        "doc_id", *(column.alias(name) for name, column in columns.items())
    )
    table = (
        doc_features.orderBy(F.xxhash64("doc_id"), *columns)
        .limit(training_rows)
        .toArrow()
    )
    passes_base_rules = ~table["base_failed"].to_numpy()
    examples = {
        name: table[name].to_numpy()[passes_base_rules] for name in features(statistics)
    }
    return learn_decision_list(examples, table["junk"].to_numpy()[passes_base_rules])


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Evaluate the rules on each row independently, without a shuffle. A null or empty text fails the base rules.

    Returns ``row`` (the input row as a struct), the ``BASE_STATISTICS``, ``base_failed``, ``kept``, and
    ``rejected_by``: the rule that rejected the document, or null.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    statistics = F.col("statistics")
    base_failed = fails_base_rules(statistics)
    rejected_by = F.when(base_failed, "base rules").otherwise(
        rules.first_match(features(statistics))
    )
    # Wrap the statistics in a generator so that a downstream filter does not recompute them.
    doc_stats = docs.select(
        F.struct("*").alias("row"),
        F.explode(F.array(text_statistics("text"))).alias("statistics"),
    )
    return doc_stats.select(
        "row",
        *(statistics[name].alias(name) for name in BASE_STATISTICS),
        base_failed.alias("base_failed"),
        rejected_by.isNull().alias("kept"),
        rejected_by.alias("rejected_by"),
    )


def _compute_statistics(texts: pa.LargeStringArray) -> list[np.ndarray]:
    data, bounds = text_bytes(texts)
    counts = {
        name: count_flags_per_segment(byte_mask.take(data), bounds)
        for name, byte_mask in _BYTE_COUNTS.items()
    }

    words = Words(texts)
    doc_word_ids = _factorize_pairs(words.owner, words.codes)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(doc_word_ids, np.roll(words.codes, -1)),
        np.roll(words.codes, -2),
    )
    is_full_trigram = words.remaining >= 3
    is_repeated = is_full_trigram & (
        np.bincount(trigram_ids, is_full_trigram)[trigram_ids] > 1
    )
    is_first_occurrence = np.diff(np.maximum.accumulate(doc_word_ids), prepend=-1) > 0
    counts["n_words"] = words.counts
    counts["n_distinct_words"] = count_flags_per_segment(
        is_first_occurrence, words.bounds
    )
    counts["n_repeat_words"] = count_flags_per_segment(
        is_repeated | np.roll(is_repeated, 1) | np.roll(is_repeated, 2), words.bounds
    )

    lines_by_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts["n_lines"] = [len(lines) for lines in lines_by_text]
    counts["n_dup_lines"] = [len(lines) - len(set(lines)) for lines in lines_by_text]
    return [counts[name] for name in _STATISTICS]


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair, in order of first occurrence."""
    return (
        pa.array(first << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
