"""DataFrame size measurement. Anything that grows with the data is measured before a broadcast is requested."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.rows import row_bytes
from evenkeel.sources.workspace import materialize

MB = 2**20
JOIN_BROADCAST_LIMIT = 100 * MB
UPSERT_BROADCAST_LIMIT = 200 * MB

# Per-row overhead in a broadcast hash table: padding, null bits, key copy and pointers.
_HASHED_ROW_OVERHEAD = 64


@dataclass(frozen=True)
class Size:
    """Row count and uncompressed size in bytes."""

    rows: int
    bytes: int

    def of_rows(self, num_rows: int) -> Size:
        """Estimate the size of a subset of ``num_rows`` rows."""
        return Size(num_rows, self.bytes * num_rows // max(self.rows, 1))

    def fits(self, limit: int) -> bool:
        """Return whether a hash table of these rows fits in ``limit`` bytes."""
        return self.bytes + self.rows * _HASHED_ROW_OVERHEAD <= limit


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with a known upper bound on its size."""

    rows: DataFrame
    size: Size


def _size_aggregates(df: DataFrame) -> list[Column]:
    return [
        F.expr("count(*) AS rows"),
        F.coalesce(F.sum(row_bytes(df.schema)), F.lit(0)).alias("bytes"),
    ]


def measure_size(df: DataFrame) -> Size:
    """Measure a DataFrame in one pass, reading only its variable-width columns."""
    return Size(*df.agg(*_size_aggregates(df)).first())


def materialize_with_size(df: DataFrame) -> SizedFrame:
    """Materialize an expensive or nondeterministic DataFrame and measure it in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *_size_aggregates(df)))
    return SizedFrame(materialized_df, Size(**observation.get))


def broadcasts_allowed(spark: SparkSession) -> bool:
    """Return whether broadcast joins are enabled in the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def can_broadcast(
    spark: SparkSession, size: Size, limit: int = JOIN_BROADCAST_LIMIT
) -> bool:
    return size.fits(limit) and broadcasts_allowed(spark)
