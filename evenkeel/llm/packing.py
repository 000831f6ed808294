"""Pack tokenized documents into training sequences with low padding overhead.

``pack_documents`` splits documents into chunks and assigns each to a sequence, and ``build_sequences`` concatenates the
token ids. Only a histogram of a few hundred lengths is collected to the driver, as input to ``packing_plan``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.batches import apply_text_udf, set_default_arrow_batch_size
from evenkeel.llm.grouping import (
    document_key,
    join_on_rank_ranges,
    join_to_documents,
    evaluate_once,
    with_rank,
)
from evenkeel.llm.inputs import broadcast_tokenizer
from evenkeel.llm.packing_plan import Pattern, plan_packing, drop_underfilled_sequences
from evenkeel.llm.tokenizing import Encoder
from evenkeel.sources.workspace import materialize

CONTEXT_LENGTH = 2048
MAX_PADDING_RATIO = 0.01
ID_BYTES = 4

# Lengths are quantized to at most this many units per context window, which keeps the pattern count in the thousands.
_UNITS_PER_WINDOW = 256
_SLICE_BYTES = 2 * 2**20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    context_length: int = CONTEXT_LENGTH,
    max_padding_ratio: float = MAX_PADDING_RATIO,
    digest: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and pack the tokens into sequences of at most ``context_length``.

    Every token goes into exactly one sequence. Each document is split into full-length chunks plus a shorter
    remainder, and the chunks are bin-packed intact. If padding would exceed ``max_padding_ratio``, as can happen with
    many copies of one text, the chunks of the least-filled sequences are concatenated and re-split. A null or empty
    text yields only the EOS token. Duplicate rows are each packed, other columns are ignored, and the result does not
    depend on the partitioning.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, and ``sequence_id`` and ``offset``, both contiguous from
    0. The ids are shuffled twice; if only the assignments are needed, pass a ``digest`` such as ``crc32`` to replace
    them before the shuffles.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    docs, ids = docs.select("doc_id", "text"), _encode_text(
        broadcast_tokenizer(docs.sparkSession, tokenizer_path), eos_id
    )

    def build_chunk(
        encoded: Column, start: Column, max_length: Column, *position_columns: Column
    ) -> Column:
        length = F.least(max_length, _token_count(encoded) - start)
        chunk_ids = digest(
            F.substring(encoded, start * ID_BYTES + 1, length * ID_BYTES)
        )
        columns = {
            "start": start,
            "length": length,
            "ids": chunk_ids,
            "doc_tokens": _token_count(encoded),
        }
        return F.struct(
            *(column.alias(name) for name, column in columns.items()), *position_columns
        )

    def split_into_chunks(encoded: Column) -> Column:
        starts = F.sequence(F.lit(0), _token_count(encoded) - 1, F.lit(context_length))
        return F.transform(
            starts, lambda start: build_chunk(encoded, start, F.lit(context_length))
        )

    def split_into_assigned_parts(encoded: Column) -> Column:
        return F.transform(
            "parts",
            lambda part: build_chunk(
                encoded, part["start"], part["length"], part.sequence_id, part.offset
            ),
        )

    chunks = docs.select(document_key(), ids).select(
        "document", F.inline(evaluate_once(F.col("ids"), split_into_chunks))
    )
    chunks = materialize(chunks)
    packed, needs_resplit = _place(chunks, context_length, max_padding_ratio)
    if needs_resplit:
        # Re-tokenize only the documents with re-split chunks, since a digest may have replaced their ids.
        packed = materialize(packed)
        parts = F.collect_list(
            F.struct("start", "length", "sequence_id", "offset")
        ).alias("parts")
        texts = join_to_documents(
            docs, packed.filter("cut_again").groupBy("document").agg(parts), "inner"
        )
        resplit = texts.select("document", "parts", "row.text").select(
            "document", "parts", ids
        )
        resplit = resplit.select(
            "document", F.inline(evaluate_once(F.col("ids"), split_into_assigned_parts))
        )
        packed = packed.filter("NOT cut_again").drop("cut_again").union(resplit)
    long_columns = {
        name: F.col(name).cast("long") for name in ("start", "length", "doc_tokens")
    }
    return packed.withColumns(long_columns).select(
        "document.doc_id", *chunks.columns[1:], "sequence_id", "offset"
    )


def build_sequences(
    packed: DataFrame, context_length: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, the chunk ``offsets``, and the concatenated ``ids``.

    A sequence is padded to ``context_length`` unless its length is a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))

    def pad_sequence(ids):
        return F.when(F.bit_count("n_tokens") == 1, ids).otherwise(
            F.rpad(ids, context_length * ID_BYTES, padding)
        )

    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        offsets,
        evaluate_once(concatenated_ids, pad_sequence).alias("ids"),
    )


def _encode_text(tokenizer_definition: Broadcast, eos_id: int) -> Column:
    """Tokenize the ``text`` column into a binary ``ids`` column, appending ``eos_id`` to each text."""

    def make_encoder():
        encoder = Encoder(tokenizer_definition.value)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids, bounds = encoder.encode(texts)
            ids_with_eos = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
            offsets = (bounds + np.arange(len(bounds))) * ID_BYTES
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids_with_eos)]
            return [pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)]

        return encode

    return apply_text_udf("text", "ids binary", make_encoder, _SLICE_BYTES)[
        "ids"
    ].alias("ids")


def _token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("int")


def _place(
    chunks: DataFrame, context_length: int, max_padding_ratio: float
) -> tuple[DataFrame, bool]:
    """Return the chunks with their sequence and offset, and whether any may have been re-split.

    Re-split chunks are flagged ``cut_again`` and have stale ``ids``. Chunks of the same quantized length are
    interchangeable, so the plan assigns slots to ranks and Spark ranks the chunks.
    """
    unit_size = -(-context_length // _UNITS_PER_WINDOW)
    capacity = context_length // unit_size
    quantized = chunks.withColumn(
        "units", F.least(F.ceil(F.col("length") / unit_size), F.lit(capacity))
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for units, count in quantized.groupBy("units").count().collect():
        histogram[units] = count
    plan, unassigned = drop_underfilled_sequences(
        plan_packing(histogram), capacity, max_padding_ratio
    )

    slots = join_on_rank_ranges(
        with_rank(quantized, "units", ["document", "start"], "rank"),
        _assign_slots(plan, unassigned, capacity),
        "units long, first_rank long, end_rank long, first_place long, together long, stride long",
    )
    positioned = slots.withColumn(
        "place", F.expr("first_place + (rank - first_rank) DIV together * stride")
    )
    head_length_sql = f"int(if(place % {capacity} + units > {capacity}, ({capacity} - place % {capacity}) * {unit_size}, length))"
    parts = positioned.withColumn("fitting", F.expr(head_length_sql)).selectExpr(
        "* EXCEPT (start, length)",
        "fitting < length AS cut_again",
        f"""stack(2, start, fitting, place DIV {capacity},
                     start + fitting, length - fitting, place DIV {capacity} + 1) AS (start, length, sequence_id)""",
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("place", F.desc("units"), "rank")
    )
    offset = (cumulative_length - F.col("length")).alias("offset")
    return parts.filter("length > 0").select(
        *chunks.columns, "sequence_id", offset, "cut_again"
    ), bool(unassigned)


def _assign_slots(
    plan: Counter[Pattern], unassigned: Counter[int], capacity: int
) -> list[tuple[int, ...]]:
    """Map rank ranges to positions as (length, first rank, end rank, first position, chunks per position, stride).

    Positions are offsets in units across all sequences. Planned chunks take the start position of their sequence;
    unassigned chunks are laid out contiguously after the planned sequences.
    """
    slots, next_rank, position = [], Counter(), 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        for length, per_sequence in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + repeats * per_sequence,
                    position,
                    per_sequence,
                    capacity,
                )
            )
            next_rank[length] += repeats * per_sequence
        position += repeats * capacity
    for length, count in sorted(unassigned.items(), reverse=True):
        slots.append(
            (length, next_rank[length], next_rank[length] + count, position, 1, length)
        )
        position += count * length
    return slots
