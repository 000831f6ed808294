"""Generate synthetic tables of any size from column specs.

Row ``i`` depends only on ``i``, so generation needs no shuffle and produces the same rows regardless of
partitioning::

    generate(spark, 2_000, [cycle("customer_id", "int", 1, 2_000), *repeat_column(discrete_uniform("c", "float", 350), 5)])
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.draws import uniform

ROW_INDEX = "id"

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 8_000_000


@dataclass(frozen=True)
class ColumnSpec:
    """A generated column. ``values`` receives the column name so that copies of a random spec are independent."""

    name: str
    data_type: str
    values: Callable[[str], Column]

    def column(self) -> Column:
        return self.values(self.name).cast(self.data_type).alias(self.name)


def cycle(name: str, data_type: str, low: int, high: int) -> ColumnSpec:
    """Define a column that cycles from ``low`` to ``high`` inclusive, covering the range evenly."""
    if high < low:
        raise ValueError(f"column {name} has the empty range {low} to {high}")
    return ColumnSpec(
        name, data_type, lambda _: F.col(ROW_INDEX) % (high - low + 1) + low
    )


def constant(name: str, data_type: str, value: object) -> ColumnSpec:
    """Define a column with the same value in every row, such as a hot key."""
    return ColumnSpec(name, data_type, lambda _: F.lit(value))


def discrete_uniform(
    name: str, data_type: str, count: int, step: float = 1, seed: int = 0
) -> ColumnSpec:
    """Define a column of integers sampled uniformly from 0 to ``count - 1`` and multiplied by ``step``."""
    return ColumnSpec(
        name,
        data_type,
        lambda col_name: F.floor(uniform(f"{seed}/{col_name}", ROW_INDEX) * count)
        * step,
    )


def expression(name: str, data_type: str, sql: str) -> ColumnSpec:
    """Define a column from a SQL expression, which may reference the row index ``id`` and earlier columns."""
    return ColumnSpec(name, data_type, lambda _: F.expr(sql))


def repeat_column(spec: ColumnSpec, num_copies: int) -> list[ColumnSpec]:
    """Expand a spec named ``c`` into the columns ``c_0``, ``c_1`` and so on."""
    return [replace(spec, name=f"{spec.name}_{i}") for i in range(num_copies)]


def generate(
    spark: SparkSession,
    num_rows: int,
    specs: Sequence[ColumnSpec],
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``num_rows`` rows. By default, use all cores, with partitions small enough to write one file each."""
    if num_rows < 0:
        raise ValueError(f"cannot generate {num_rows} rows")
    if partitions is None:
        parallelism = min(
            spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_TASK
        )
        partitions = max(1, parallelism, math.ceil(num_rows / _MAX_ROWS_PER_TASK))
    return spark.range(0, num_rows, 1, partitions).select(
        *(spec.column() for spec in specs)
    )
