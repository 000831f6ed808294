"""Helpers for Arrow UDFs that process batches of whole texts in bounded memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchFunction = Callable[[pa.Array], Sequence]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
# Intermediate arrays use tens of bytes per byte of input text.
_SLICE_BYTES = 2**20


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB unless the session already sets a limit. Batches are allocated off-heap."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def apply_text_udf(
    text: Column | str,
    schema_ddl: str,
    make_batch_fn: Callable[[], BatchFunction],
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply a batch function to a text column and return a struct column matching ``schema_ddl``.

    Each task calls ``make_batch_fn`` once. The returned function receives about ``slice_bytes`` of whole texts per
    call, with nulls replaced by empty strings, and returns one column of values per struct field.
    """
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for texts in _iter_slices(
                batch.fill_null("").cast(pa.large_string()), slice_bytes
            ):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(batch_fn(texts), schema, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=list(schema))

    return F.arrow_udf(process_batches, return_type)(text)


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, side="right"))
            - 1,
        )
        yield texts.slice(start, end - start)
        start = end


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the ``len(texts) + 1`` text boundary offsets."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def count_flags_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set flags in each segment delimited by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
