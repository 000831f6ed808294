"""Bitmap-encoded sets of data files, which keep file name lists out of version records and query plans.

Part files from one Spark write differ in name only by task number. Each such *series* is identified by the pattern
``<write>/part-*-<job>-c000.snappy.parquet``, and its task numbers are stored as the set bits of an integer.
"""

from __future__ import annotations

import base64
import posixpath
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.joins import join_records

_TASK_NUMBER = r"(?<=/part-)\d+"
_MIN_DIGITS = 5
# Number of bits in one Spark bitmap bucket.
_BITMAP_BITS = 32_768


@dataclass(frozen=True)
class FileSet:
    """A set of files identified by relative paths (``<write>/<name>``), which stay valid if the table is moved."""

    series: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        object.__setattr__(
            self,
            "series",
            {name: bits for name, bits in sorted(self.series.items()) if bits},
        )

    @classmethod
    def named(cls, files: Iterable[str]) -> FileSet:
        series = defaultdict(bytearray)
        for file in files:
            bitmap, task_number = series[re.sub(_TASK_NUMBER, "*", file)], int(
                re.search(_TASK_NUMBER, file)[0]
            )
            bitmap += bytes(max(0, task_number // 8 + 1 - len(bitmap)))
            bitmap[task_number // 8] |= 1 << task_number % 8
        return cls(
            {name: int.from_bytes(bitmap, "little") for name, bitmap in series.items()}
        )

    @classmethod
    def of(cls, df: DataFrame) -> FileSet:
        """Build a set from the ``file`` column, collecting only aggregated bitmaps to the driver."""
        bitmap = F.bitmap_construct_agg(F.col("_number") % _BITMAP_BITS)
        buckets_df = (
            _parse_file_numbers(df)
            .groupBy("_series", F.expr(f"_number div {_BITMAP_BITS}"))
            .agg(bitmap)
        )
        series = defaultdict(int)
        for name, bucket, bits in buckets_df.collect():
            series[name] |= int.from_bytes(bits, "little") << bucket * _BITMAP_BITS
        return cls(series)

    def __len__(self) -> int:
        return sum(bits.bit_count() for bits in self.series.values())

    def __iter__(self) -> Iterator[str]:
        for name, bits in self.series.items():
            for match in re.finditer("1", _bitmap_to_string(bits)):
                yield name.replace("*", str(match.start()).zfill(_MIN_DIGITS))

    def __or__(self, other: FileSet) -> FileSet:
        return FileSet(
            self.series
            | {
                name: bits | self.series.get(name, 0)
                for name, bits in other.series.items()
            }
        )

    def __and__(self, other: FileSet) -> FileSet:
        return FileSet(
            {
                name: bits & other.series.get(name, 0)
                for name, bits in self.series.items()
            }
        )

    def __sub__(self, other: FileSet) -> FileSet:
        return FileSet(
            {
                name: bits & ~other.series.get(name, 0)
                for name, bits in self.series.items()
            }
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose ``file`` is in the set."""
        bitmaps = [(name, _bitmap_to_bytes(bits)) for name, bits in self.series.items()]
        joined_df = join_records(
            _parse_file_numbers(df), bitmaps, "_series string, _bits binary"
        )
        byte_expr = "int(conv(hex(substring(_bits, _number div 8 + 1, 1)), 16, 10))"
        return joined_df.filter(f"getbit({byte_expr}, _number % 8) = 1").select(
            *df.columns
        )

    def glob(self) -> str:
        """Return a glob matching exactly these file names, with ranges of task numbers encoded compactly."""
        patterns = (
            posixpath.basename(name).replace("*", _bitmap_to_glob(bits))
            for name, bits in self.series.items()
        )
        return _combine_globs(patterns)

    def to_json(self) -> dict[str, str]:
        return {
            name: base64.b64encode(zlib.compress(_bitmap_to_bytes(bits))).decode()
            for name, bits in self.series.items()
        }

    @classmethod
    def from_json(cls, record: Mapping[str, str]) -> FileSet:
        bitmaps = {
            name: zlib.decompress(base64.b64decode(encoded))
            for name, encoded in record.items()
        }
        return cls(
            {name: int.from_bytes(bits, "little") for name, bits in bitmaps.items()}
        )


def _parse_file_numbers(df: DataFrame) -> DataFrame:
    task_number = F.regexp_extract("file", _TASK_NUMBER, 0).cast("int")
    return df.withColumns(
        {"_series": F.regexp_replace("file", _TASK_NUMBER, "*"), "_number": task_number}
    )


def _bitmap_to_bytes(bits: int) -> bytes:
    return bits.to_bytes((bits.bit_length() + 7) // 8, "little")


def _bitmap_to_string(bits: int) -> str:
    """Return the bitmap as a string of 0s and 1s, least significant bit first."""
    return f"{bits:b}"[::-1]


def _bitmap_to_glob(bits: int) -> str:
    patterns, upper_bound = [], 10**_MIN_DIGITS
    while bits:
        if same_width_bits := bits & ((1 << upper_bound) - 1):
            patterns.append(
                _bit_string_to_glob(
                    _bitmap_to_string(same_width_bits).ljust(upper_bound, "0")
                )
            )
        bits = bits - same_width_bits
        upper_bound = upper_bound * 10
    return _combine_globs(patterns)


def _bit_string_to_glob(bit_string: str) -> str:
    """Build a glob digit by digit, grouping leading digits with identical suffixes into one character class."""
    if len(bit_string) == 1:
        return ""
    chunk_size = len(bit_string) // 10
    digits_by_suffix = defaultdict(str)
    for digit in range(10):
        digits_by_suffix[
            bit_string[digit * chunk_size : (digit + 1) * chunk_size]
        ] += str(digit)
    return _combine_globs(
        f"[{digits}]{_bit_string_to_glob(suffix_bits)}"
        for suffix_bits, digits in digits_by_suffix.items()
        if "1" in suffix_bits
    )


def _combine_globs(patterns: Iterable[str]) -> str:
    patterns = list(patterns)
    return patterns[0] if len(patterns) == 1 else "{" + ",".join(patterns) + "}"
