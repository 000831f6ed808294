"""Finds benchmark passages in documents using a prefix-filtered containment join.

Each window of a benchmark item is represented by its set of three-word shingles. A document that contains the whole
window must contain the shingle that is rarest in the corpus, so only that shingle (the prefix) is used as the join key.
Its position determines where the window would start and end, and the words in that range are compared exactly.

Documents are prefiltered with a fixed-size Bloom filter before the join, so neither the corpus nor the benchmark has
to be small, and the document text column is never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    apply_text_udf,
    set_default_arrow_batch_size,
    concat_ranges,
)
from evenkeel.llm.grouping import BROADCAST_LIMIT, document_key
from evenkeel.llm.words import Words, byte_class
from evenkeel.operators.joins import join
from evenkeel.plans.sizes import materialize_with_size
from evenkeel.sources.workspace import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SHINGLE_WORDS = 3
# Number of 64-bit blocks in the Bloom filter (32 MiB total). Each shingle sets two bits in one block.
_BLOOM_FILTER_BLOCKS = 2**22


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """For each row of ``docs_df``, find the words covered by an exact match with a window of a benchmark item.

    A to Z are lowercased, and words are runs of ASCII letters, digits and non-ASCII characters. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. Null and empty texts have no
    words and never match. Duplicate documents are each reported and duplicate items count once. An item with a null
    ``item_id`` can match but is omitted from ``item_ids``. Other columns are ignored.

    Returns ``doc_id``, ``document`` (its ``document_key``), ``n_words``, ``n_hit``, ``hit_words`` (matched positions),
    ``item_ids`` (as sorted strings) and ``contaminated``: whether at least ``contaminated_percent`` of the words match.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    set_default_arrow_batch_size(docs_df.sparkSession)
    items_df = _shingle_benchmark_items(benchmark_df, window_words)
    prefixes = materialize_with_size(
        _rarest_window_shingles(items_df, docs_df, window_words)
    )

    scan_col = _candidate_occurrences(_build_bloom_filter(prefixes.rows), window_words)
    scanned_df = docs_df.select(document_key(), scan_col.alias("scan")).select(
        "document", "scan.*"
    )
    scanned_df = materialize(
        scanned_df.withColumn("row", F.monotonically_increasing_id())
    )
    occurrences_df = scanned_df.select(
        "row",
        "n_words",
        F.inline(F.arrays_zip("shingle", "position", "lead", "context")),
    )
    candidates_df = join(
        occurrences_df,
        prefixes.rows,
        ["shingle"],
        "inner",
        right_size=prefixes.size,
        broadcast_limit=BROADCAST_LIMIT,
    )

    matches_by_doc = _verify_candidates(candidates_df).groupBy("row")
    matches_df = matches_by_doc.agg(
        F.collect_set("span").alias("spans"), F.collect_set("item_ids").alias("items")
    )
    positions = F.transform(
        "spans", lambda span: F.sequence(span["first"], span["last"])
    )
    report_df = scanned_df.join(matches_df.hint("merge"), "row", "left").select(
        "document.doc_id",
        "document",
        "n_words",
        _sorted_array_union(positions).alias("hit_words"),
        _sorted_array_union("items").alias("item_ids"),
    )
    n_hit = F.size("hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= contaminated_percent * F.col("n_words")
    )
    return report_df.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})


def _shingle_benchmark_items(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return the words, window ``length``, shingle ``width`` and shingle hashes of each item that has words."""
    width = min(_SHINGLE_WORDS, window_words)

    def tokenize(texts: pa.Array) -> list[pa.ListArray]:
        words = Words(texts, _WORD_BYTES, lower=True)
        return [
            to_list_array(words.bounds, words.strings.cast(pa.string())),
            to_list_array(words.bounds, words.shingles(width)),
        ]

    tokens = apply_text_udf(
        "text", "words array<string>, shingles array<long>", lambda: tokenize
    )
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), tokens.alias("parts")
    ).select("item_id", "parts.*")
    indexed_df = materialize(
        items_df.withColumn("item", F.monotonically_increasing_id())
    )
    size_cols = {
        "length": F.least("size", F.lit(window_words)),
        "width": F.least("size", F.lit(width)),
    }
    return (
        indexed_df.withColumn("size", F.size("words"))
        .filter("size > 0")
        .withColumns(size_cols)
    )


def _rarest_window_shingles(
    items_df: DataFrame, docs_df: DataFrame, window_words: int
) -> DataFrame:
    """Select the rarest ``shingle`` of each window. Adjacent windows usually share it and are then merged into one row.

    ``passage`` holds the words spanned by the row's windows, and ``offset`` is the shingle's word offset within it.
    """
    shingles_df = items_df.select(
        "item",
        "size",
        "length",
        "width",
        F.posexplode("shingles").alias("place", "shingle"),
    )
    shingles_df = shingles_df.filter("place + width <= size")
    doc_shingles_df = docs_df.select(
        F.explode(_candidate_shingles(_build_bloom_filter(shingles_df))).alias(
            "shingle"
        )
    )
    counts = materialize_with_size(doc_shingles_df.groupBy("shingle").count())
    frequencies_df = join(
        shingles_df,
        counts.rows,
        ["shingle"],
        "left",
        right_size=counts.size,
        broadcast_limit=BROADCAST_LIMIT,
    )

    window = (
        Window.partitionBy("item")
        .orderBy("place")
        .rowsBetween(0, max(window_words - _SHINGLE_WORDS, 0))
    )
    rarest = F.min(
        F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "place")
    ).over(window)
    # A window cannot match if its rarest shingle does not occur in the corpus.
    windows_df = frequencies_df.withColumn("rarest", rarest).filter(
        "place + length <= size AND rarest.count > 0"
    )
    spans_df = windows_df.groupBy("item", "rarest").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    prefixes_df = spans_df.join(items_df.hint("merge"), "item").select(
        "item_id",
        "rarest.shingle",
        "width",
        "length",
        F.expr("rarest.place - first AS offset"),
        F.expr("slice(words, first + 1, last - first + length) AS passage"),
    )
    dedup_keys = ("shingle", "width", "length", "offset", "passage")
    return prefixes_df.groupBy(*dedup_keys).agg(
        F.collect_set("item_id").alias("item_ids")
    )


def _verify_candidates(candidates_df: DataFrame) -> DataFrame:
    """Keep candidates with an in-bounds, exactly matching window and return the ``span`` of matched document words."""
    in_bounds = "position - offset + shift BETWEEN 0 AND n_words - length"
    is_match = "slice(nearby, greatest(lead - offset + shift, 0) + 1, length) = slice(passage, shift + 1, length)"
    shifts = F.expr(
        f"filter(sequence(0, size(passage) - length), shift -> {in_bounds} AND {is_match})"
    )
    eligible_df = candidates_df.filter("length <= n_words").withColumn(
        "nearby", F.split("context", " ")
    )
    matched_df = eligible_df.select(
        "*", F.explode(F.array(shifts)).alias("shifts")
    ).filter("size(shifts) > 0")
    # All matching windows contain the shingle, so their union is one contiguous span.
    first = F.expr("position - offset + array_min(shifts) AS first")
    last = F.expr("position - offset + array_max(shifts) + length - 1 AS last")
    return matched_df.select("row", "item_ids", F.struct(first, last).alias("span"))


def _build_bloom_filter(shingles_df: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the shingles as (shingle widths, non-empty block indices, block bits)."""
    block = F.expr(
        f"int(shiftright(shingle, 12) & {_BLOOM_FILTER_BLOCKS - 1}) AS block"
    )
    bits = F.expr(
        "bit_or(shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int(shiftright(shingle, 6) & 63))) AS bits"
    )
    table = (
        shingles_df.groupBy(block)
        .agg(bits, F.expr("bit_or(tinyint(shiftleft(1, width))) AS widths"))
        .toArrow()
    )
    width_mask = np.bitwise_or.reduce(table["widths"].to_numpy())
    widths = [
        width for width in range(1, _SHINGLE_WORDS + 1) if width_mask >> width & 1
    ]
    return shingles_df.sparkSession.sparkContext.broadcast(
        (widths, table["block"].to_numpy(), table["bits"].to_numpy())
    )


def _make_shingle_matcher(bloom_filter: Broadcast):
    """Build a function that returns the word index, hash and width of each Bloom filter match, in word order."""
    widths, blocks, set_bits = bloom_filter.value
    bitmap = np.zeros(_BLOOM_FILTER_BLOCKS, np.int64)
    bitmap[blocks] = set_bits

    def match_shingles(words: Words) -> np.ndarray:
        matches = [np.zeros((3, 0), np.int64)]
        for width in widths:
            shingles = words.shingles(width)
            bits = 1 << (shingles & 63) | 1 << (shingles >> 6 & 63)
            indices = np.flatnonzero(
                (bitmap[shingles >> 12 & _BLOOM_FILTER_BLOCKS - 1] & bits == bits)
                & (words.remaining >= width)
            )
            matches.append(
                np.stack([indices, shingles[indices], np.full(len(indices), width)])
            )
        matches = np.concatenate(matches, axis=1)
        return matches.take(np.argsort(matches[0], kind="stable"), axis=1)

    return match_shingles


def _candidate_shingles(bloom_filter: Broadcast) -> Column:
    def make_batch_fn():
        match_shingles = _make_shingle_matcher(bloom_filter)

        def scan_batch(texts: pa.Array) -> list[pa.ListArray]:
            words = Words(texts, _WORD_BYTES, lower=True)
            indices, shingles, _ = match_shingles(words)
            return [to_list_array(np.searchsorted(indices, words.bounds), shingles)]

        return scan_batch

    return apply_text_udf("text", "shingles array<long>", make_batch_fn)["shingles"]


def _candidate_occurrences(bloom_filter: Broadcast, window_words: int) -> Column:
    """Return each shingle of a text that passes the Bloom filter, with its position and context.

    ``context`` holds the words that a window containing the shingle could cover; ``lead`` of them precede the shingle.
    """

    def make_batch_fn():
        match_shingles = _make_shingle_matcher(bloom_filter)

        def scan_batch(texts: pa.Array) -> list:
            words = Words(texts, _WORD_BYTES, lower=True)
            indices, shingles, width = match_shingles(words)
            # A shingle shorter than _SHINGLE_WORDS is an entire window, so it needs no extra context.
            context_radius = np.where(width == _SHINGLE_WORDS, window_words - width, 0)
            n_leading = np.minimum(words.position[indices], context_radius)
            context_lengths = n_leading + np.minimum(
                words.remaining[indices], width + context_radius
            )
            context_words = words.strings.take(
                concat_ranges(indices - n_leading, context_lengths)
            ).cast(pa.string())
            context = pc.binary_join(
                to_list_array(lengths_to_offsets(context_lengths), context_words), " "
            )
            columns = (
                shingles,
                words.position[indices].astype(np.int32),
                n_leading.astype(np.int32),
                context,
            )
            return [
                words.counts,
                *(
                    to_list_array(np.searchsorted(indices, words.bounds), column)
                    for column in columns
                ),
            ]

        return scan_batch

    schema_ddl = "n_words long, shingle array<long>, position array<int>, lead array<int>, context array<string>"
    return apply_text_udf("text", schema_ddl, make_batch_fn)


def _sorted_array_union(arrays: Column | str) -> Column:
    """Flatten, deduplicate and sort an array of arrays. Null input returns an empty array."""
    return F.coalesce(F.sort_array(F.array_distinct(F.flatten(arrays))), F.array())
