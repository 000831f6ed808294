"""Exact integer arithmetic. Floating-point division loses precision for counts above 2**53."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column | int, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding down."""
    return F.call_function("div", F.lit(dividend), F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)


def interleave_bits(columns: Sequence[str], bits: int) -> Column:
    """Interleave the lowest ``bits`` bits of each column into a Z-order value, first column most significant."""
    num_columns = len(columns)
    if num_columns * bits > 63:
        raise ValueError(f"{num_columns} columns of {bits} bits do not fit in a bigint")
    terms = [
        f"shiftleft(bigint(getbit(`{column}`, {bit})), {bit * num_columns + offset})"
        for offset, column in enumerate(reversed(columns))
        for bit in range(bits)
    ]
    return F.expr(" | ".join(terms))
