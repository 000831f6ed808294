"""Deduplicates passages across the corpus with sliding windows of lines, using only native Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.grouping import (
    document_key,
    join_to_documents,
    evaluate_once,
    with_group_aggregates,
)
from evenkeel.sources.workspace import materialize

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Keep the first occurrence of each window of consecutive lines, and remove all lines in later occurrences.

    Lines are split on ``\\n`` and compared exactly. Occurrences are ordered by ``doc_id`` (nulls first) and position,
    so duplicates within a document are removed too. Entirely blank windows are ignored, and a text with fewer than
    ``window_lines`` lines is unchanged. A null text stays null and has zero lines. Duplicate rows are treated as one
    document and get the same result.

    Returns ``row`` (the input row as a struct), the deduplicated ``text``, ``n_lines`` and ``n_removed_lines``.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    # Compute the key before exploding; otherwise every window row would carry the full text just to hash it.
    keyed = docs.select(document_key(), "text")
    windows = materialize(
        keyed.select(
            "document", F.inline(_hash_line_windows(F.col("text"), window_lines))
        )
    )
    position = F.struct("document", "start")
    repeated_windows = with_group_aggregates(
        windows,
        ["high", "low"],
        [F.min(position).alias("first"), F.count("*").alias("occurrences")],
        spread=["document", "start"],
        having=F.col("occurrences") > 1,
    )
    line_indices = F.flatten(
        F.transform(
            F.collect_set("start"),
            lambda start: F.sequence(start, start + window_lines - 1),
        )
    )
    duplicates = repeated_windows.filter(position > F.col("first"))
    removals = duplicates.groupBy("document").agg(
        F.array_distinct(line_indices).alias("removed")
    )

    text = F.col("row.text")
    removed_indices = F.col("removed")
    return join_to_documents(docs, removals, "left").select(
        "row",
        F.when(removed_indices.isNull(), text)
        .otherwise(_remove_lines(text, removed_indices))
        .alias("text"),
        F.coalesce(F.array_size(_lines(text)), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(removed_indices), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
    )


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return the start index and a 128-bit hash of each window that is not entirely blank."""

    def hash_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            line_cols = [lines[start + offset] for offset in range(window_lines)]
            high, low = (F.xxhash64(F.lit(seed), *line_cols) for seed in (1, 2))
            return F.when(
                F.exists(
                    F.array(*line_cols),
                    lambda line: F.btrim(line, F.lit(" \t\r\v\f")) != "",
                ),
                F.struct(start.alias("start"), high.alias("high"), low.alias("low")),
            )

        starts = F.when(
            F.size(lines) >= window_lines,
            F.sequence(F.lit(0), F.size(lines) - window_lines),
        )
        return F.array_compact(F.transform(starts, hash_window))

    return evaluate_once(_lines(text), hash_windows)


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return evaluate_once(_lines(text), join_remaining_lines)
